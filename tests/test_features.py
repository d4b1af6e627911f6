"""Tests for cleaning, splitting and feature transforms on non-questionnaire tables."""

from math import inf, nan, sqrt

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.cleaning import (
    drop_incomplete,
    count_rows_by_validity,
    select_valid_rows,
)
from riskloom.operators.encoding import Encoding
from riskloom.operators.imputation import Filling
from riskloom.operators.joins import BROADCAST_LIMIT_SETTING
from riskloom.operators.profiling import feature_moments
from riskloom.operators.scaling import Scaling
from riskloom.operators.splitting import (
    SplitRule,
    batch_number,
    split_into_batches,
    assign_random_splits,
)
from riskloom.operators.stages import fit_stages
from riskloom.plans.data_quality import PERCENTILES, approx_feature_quantiles
from riskloom.plans.preparation import random_split
from riskloom.questionnaire import FEATURES, LABEL
from riskloom.runtime import create_small_dataframe
from riskloom.sources.model_files import load_model, save_model
from tests.support import hash_bucket


def test_validation_reports_all_invalid_columns(spark):
    df = create_small_dataframe(spark, [], "y int, a string")
    with pytest.raises(
        ValueError, match="'a' is string, not numeric; column 'b' is absent"
    ):
        select_valid_rows(df, ["a", "b"], "y")


def test_rows_are_rejected_by_first_failed_check(spark):
    values = [
        (1, 1.0, 2),
        (0, None, 2),
        (7, nan, 2),
        (7, -inf, 2),
        (7, 1.0, 2),
        (None, 1.0, 2),
    ]
    df = create_small_dataframe(spark, values, "y int, a double, b int")
    counts = dict(count_rows_by_validity(df, ["a", "b"], "y").collect())
    assert counts == {
        "usable": 1,
        "missing_feature": 2,
        "infinite_feature": 1,
        "bad_label": 2,
    }
    assert select_valid_rows(df, ["b", "a"], "y").collect() == [(1.0, 2.0, 1.0)]
    assert drop_incomplete(df, ["a", "b"]).count() == 4


def test_scaling_uses_sample_stddev_and_zeroes_constant_columns(spark):
    df = create_small_dataframe(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "`a.b` int, `c d` double"
    )
    scaled_df = fit_stages(df, ["a.b", "c d"]).transform(df)
    assert [row.features for row in scaled_df.collect()] == [[-1, 0], [0, 0], [1, 0]]


def test_scaling_rejects_non_finite_values(spark):
    with pytest.raises(ValueError, match="'a' has no finite mean"):
        Scaling.fit(create_small_dataframe(spark, [(1.0,), (inf,)], "a double"), ["a"])


def test_wide_integer_table_can_be_filtered_after_scaling(spark):
    columns = [f"x{index}" for index in range(60)]
    df = spark.range(50).selectExpr(
        "id", "id % 2 AS y", *[f"int(id) AS {c}" for c in columns]
    )
    valid_df = select_valid_rows(df, columns, "y", ["id"])
    assert (
        fit_stages(valid_df, columns).transform(valid_df).where("id < 10").count() == 10
    )


def test_imputation_strategies(spark):
    values = [1.0, 1.0, 2.0, 4.0, 4.0, 12.0, None, nan, inf, inf, inf]
    df = create_small_dataframe(spark, zip(values), "a double").selectExpr(
        "a", "a b", "a c", "a * NULL d"
    )
    imputer = Filling.fit(df, {"a": "mean", "b": "median", "c": "mode", "d": "median"})
    assert imputer.values == {"a": 4.0, "b": 2.0, "c": 1.0, "d": 0.0}
    with pytest.raises(ValueError, match="Unknown fill"):
        Filling.fit(df, {"a": "guess"})


def test_categories_are_indexed_by_frequency_then_value(spark):
    values = [
        ("b", 10),
        ("\U0001f600", 9),
        ("\uffee", 2),
        ("c", 2),
        ("c", None),
        (None, None),
    ]
    df = create_small_dataframe(spark, values, "word string, code int")
    encoder = Encoding.fit(df, ["word", "code"])
    indexed_df = encoder.indexed(df, {"word": "i", "code": "j"}).select("i", "j")
    assert indexed_df.collect() == [(1, 2), (3, 1), (2, 0), (0, 0), (0, 3), (4, 3)]
    vectors = [list(row.features) for row in encoder.vectors(df).collect()]
    assert (vectors[0], vectors[-1]) == ([0, 1, 0, 0, 0, 0, 1], [0] * 7)


def test_high_cardinality_column_is_indexed_across_partitions(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "10000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(120_000).union(spark.range(119_999, 120_000))
    indexed_df = Encoding.fit(df, ["id"]).indexed(df, {"id": "index"})
    assert indexed_df.where("index = (id + 1) % 120000").count() == 120_001


def test_feature_moments_do_not_overflow_on_large_values(spark):
    df = create_small_dataframe(
        spark, [(1e200, 1.5e308), (1.0, 1.5e308), (2.0, 0.0)], "a double, b double"
    )
    moments = (
        feature_moments(df, ["a", "b"]).orderBy("slot").select("mean", "std").collect()
    )
    assert moments[0] == pytest.approx((1e200 / 3, 1e200 / sqrt(3)))
    assert moments[1] == pytest.approx((1e308, 1.5e308 / sqrt(3)))
    scaled_features = fit_stages(df, ["a", "b"]).transform(df).first().features
    assert scaled_features == pytest.approx([2 / sqrt(3), 1 / sqrt(3)])


def test_reloaded_pipeline_produces_same_vectors(spark, tmp_path):
    values = [(1.0, 0, 5.0), (None, 1, 3.0), (4.0, 1, 1.0), (2.0, 0, 8.0)]
    df = create_small_dataframe(spark, values, "a double, flag int, b double")
    stages = fit_stages(df, df.columns, fill={"a": "mean"}, components=2)
    save_model(spark, stages.bundle(), str(tmp_path), "chain")
    actual = load_model(str(tmp_path), "chain").transform(df).collect()
    expected = stages.transform(df).collect()
    assert [list(row.features) for row in actual] == [row.features for row in expected]


def test_splits_respect_seed_and_ratios(spark):
    rule = SplitRule("id", seed=7, train_share=0.5, val_share=0.2)
    df = spark.range(-50, 450)
    assignments = rule.assign(df.repartition(5)).collect()
    for key, bucket, split in assignments:
        assert bucket == hash_bucket(key, seed=7)
        assert split == (
            "train" if bucket < 5000 else "val" if bucket < 7000 else "test"
        )
    assert [split_df.count() for split_df in rule.parts(df)] == list(
        rule.sizes(df).values()
    )
    with pytest.raises(ValueError, match="shares"):
        SplitRule("id", train_share=0.9, val_share=0.2)


@pytest.mark.parametrize("key", ["id", None])
def test_random_split_sizes_match_weights(spark, key):
    counts_df = (
        assign_random_splits(spark.range(20_000), [5, 0, 3, 2], key)
        .groupBy("part_no")
        .count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {0: 10_000, 2: 6000, 3: 4000}, abs=350
    )


def test_random_split_is_deterministic_and_proportional_per_group(spark, medium_data):
    first, second = (random_split(spark, medium_data).toPandas() for _ in range(2))
    assert first.equals(second)
    responses = pd.read_parquet(f"{medium_data}/survey_responses.parquet")
    merged = responses.merge(first, on="response_id", validate="one_to_one")
    assert len(merged) == len(responses)
    for column in (LABEL, "survey_year", "site_id"):
        for _, group in merged.groupby(column, dropna=False):
            assert (
                abs((group.part_no == 0).sum() - 0.7 * len(group))
                <= 2.5 * sqrt(len(group)) + 3
            )


def test_consecutive_batches_contain_each_row_once(spark):
    df = spark.range(10).selectExpr("id", "nullif(id, 8) at")
    batch_keys = [
        [row.id for row in batch.collect()] for batch in split_into_batches(df, "at", 3)
    ]
    assert batch_keys == [[0, 1, 2, 8], [3, 4, 5], [6, 7, 9]]
    assignments = df.select("id", batch_number(df, "at", 3)).collect()
    assert all(key in batch_keys[batch_index] for key, batch_index in assignments)


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_approx_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    melted = pd.read_parquet(f"{data_dir}/survey_responses.parquet").melt(
        "survey_year", FEATURES
    )
    groups = (
        melted[np.isfinite(melted.value)].groupby(["survey_year", "variable"]).value
    )
    estimates = approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups * len(PERCENTILES)
    for year, feature, pct, n_values, estimate in estimates:
        values = groups.get_group((year, feature)).to_numpy()
        assert n_values == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * n_values + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n_values - 1
