"""Tests that the reproducibility check caches only the current random forest's training data."""

import re

from riskloom.operators.classifiers import fit, random_forest
from riskloom.plans import training
from riskloom.runtime import task_count


def get_cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_only_current_training_data_is_cached_during_each_fit(
    spark, model_data, monkeypatch
):
    initial_ids = get_cached_rdd_ids(spark)
    ids_per_fit = []
    plans = []

    def fit_stump(_, train_df):
        ids_per_fit.append(get_cached_rdd_ids(spark) - initial_ids)
        plans.append(
            train_df.select("label")._jdf.queryExecution().executedPlan().toString()
        )
        return fit(random_forest(num_trees=1, max_depth=1), train_df)

    monkeypatch.setattr(training, "fit", fit_stump)
    training.repeatable_training(spark, model_data)

    assert [len(rdd_ids) for rdd_ids in ids_per_fit] == [1, 1] and ids_per_fit[
        0
    ] != ids_per_fit[1]
    assert ["xxhash64" in plan for plan in plans] == [False, True]


def test_reordered_input_is_shuffled_and_sorted_but_not_cached(
    spark, model_data, monkeypatch
):
    plans = []

    def fit_stump(_, train_df):
        plans.append(
            train_df.select("label")._jdf.queryExecution().executedPlan().toString()
        )
        return fit(random_forest(num_trees=1, max_depth=1), train_df)

    monkeypatch.setattr(training, "fit", fit_stump)
    training.repeatable_training(spark, model_data)

    assert [plan.count("InMemoryRelation") for plan in plans] == [1, 1]
    assert re.search(
        rf"hashpartitioning\(xxhash64\(.*\), {task_count(spark) + 1}\)", plans[1]
    )
    assert "Sort [xxhash64(" in plans[1]
