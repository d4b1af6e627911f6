"""Tests for classifiers on a single binary feature, where each fit has a closed-form solution."""

from math import exp

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskloom.operators.classifiers import (
    fit,
    gradient_boosting,
    logistic_regression,
    random_forest,
    score,
    training_set,
)

# Fraction of positive labels for each value of the binary feature.
POSITIVE_RATES = {0: 0.1, 1: 0.7}


@pytest.fixture(scope="module")
def rows(spark):
    flags_df = spark.range(400).selectExpr("id", "int(id >= 300) AS flag")
    label_expr = "double(id % 10 < IF(flag = 1, 7, 1)) AS label"
    return flags_df.selectExpr("*", label_expr, "array(double(flag)) AS features")


def fit_and_predict_probabilities(estimator, df):
    with training_set(df, "id") as train_df:
        model = fit(estimator, train_df)
    return dict(score(model, df).select("flag", "probability").distinct().collect())


def test_logistic_regression_recovers_positive_rates(rows):
    assert fit_and_predict_probabilities(logistic_regression(), rows) == pytest.approx(
        POSITIVE_RATES, abs=1e-5
    )


def test_stumps_without_bagging_recover_positive_rates(rows):
    stumps = random_forest(num_trees=3, max_depth=1).setBootstrap(False)
    assert fit_and_predict_probabilities(stumps, rows) == pytest.approx(POSITIVE_RATES)


def test_boosted_stumps_follow_logistic_loss_gradient(rows):
    def compute_boosted_probability(rate):
        margin = 2 * rate - 1
        for _ in range(4):
            margin += 0.4 * (
                rate / (1 + exp(2 * margin)) - (1 - rate) / (1 + exp(-2 * margin))
            )
        return 1 / (1 + exp(-2 * margin))

    expected = {
        flag: compute_boosted_probability(rate) for flag, rate in POSITIVE_RATES.items()
    }
    assert fit_and_predict_probabilities(
        gradient_boosting(5, max_depth=1), rows
    ) == pytest.approx(expected)


def test_random_forest_is_deterministic_after_cache_eviction(rows):
    with training_set(rows, "id") as train_df:
        baseline_model = fit(random_forest(num_trees=5), train_df)
    with training_set(rows.repartition(3), "id") as train_df:
        refit_model = fit(random_forest(num_trees=5), train_df.unpersist(blocking=True))
    assert score(baseline_model, rows).collect() == score(refit_model, rows).collect()


def test_scoring_works_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    df = session.range(20).selectExpr(
        "double(id % 2) AS label", "array(id / 2) AS features"
    )
    df.observe(Observation(), F.count("label")).collect()
    assert len(score(fit(logistic_regression(), df), df).collect()) == 20
