"""Tests that operators keep partitions balanced and plans efficient on large, skewed tables."""

import statistics

import pytest
from pyspark.sql import functions as F

from riskloom.jobs import discover_jobs
from riskloom.operators.classifiers import fit
from riskloom.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from riskloom.operators.ordering import (
    RANGE_COLUMN,
    exact_medians,
    range_boundaries,
    with_range_id,
)
from riskloom.runtime import task_count
from riskloom.statements import sql_statements
from tests.support import assert_matches_sql, assert_same_rows

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def no_broadcasts(configure):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one hot key and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id END AS key"
    return spark.range(0, 8000, numPartitions=8).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, no_broadcasts, plan_of, how
):
    lookup_df = spark.range(7000).selectExpr(
        "CAST(id AS INT) AS key", "id * 2 AS doubled"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "Broadcast" not in plan_of(joined_df)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 8000 / 4


def test_small_lookup_join_broadcasts_without_shuffle(
    spark, skewed, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(lookup_join(skewed, spark.range(10).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_wide_values_count_toward_broadcast_limit(spark, skewed, configure, plan_of):
    configure(BROADCAST_LIMIT_SETTING, "1000")
    lookup_df = spark.range(2).selectExpr("id AS key", "repeat('x', 1000) AS text")
    assert "Broadcast" not in plan_of(lookup_join(skewed, lookup_df, ["key"]))


@pytest.mark.parametrize(
    "name",
    [
        "csv_schema_inference",
        "union_survey_years",
        "threshold_selection",
        "model_disagreement",
        "subgroup_metrics",
        "metrics_by_year",
        "encode_categoricals",
    ],
)
def test_jobs_match_sql_with_broadcasts_disabled(
    spark, awkward_data, no_broadcasts, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_data), sql_statements()[name], awkward_data
    )


def test_ranges_are_balanced_for_tightly_clustered_values(spark):
    df = spark.range(32_000).selectExpr(
        "IF(id < 10, id * 1e200, 0.5 + id * 1e-13) AS value"
    )
    sizes = (
        with_range_id(df, "value", range_boundaries(df, "value"))
        .groupBy(RANGE_COLUMN)
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) <= 2 * 32_000 / (4 * task_count(spark))


def test_medians_are_exact_across_ranges(spark):
    df = spark.range(3001).selectExpr(
        "nullif(id % 3, 0) AS part", "id * id % 997 * 1D AS value"
    )
    medians_df = exact_medians(
        df.groupBy("part", "value").count(), ["part"], "value", "count"
    )
    groups = {}
    for group_key, value in df.collect():
        groups.setdefault(group_key, []).append(value)
    expected = [
        (group_key, statistics.median_low(values), statistics.median_high(values))
        for group_key, values in groups.items()
    ]
    assert_same_rows(medians_df.collect(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "three_way_split",
        "random_split",
        "drop_invalid_rows",
        "assemble_features",
        "standardize_on_train",
        "impute_missing",
        "encode_categoricals",
        "outcome_filter",
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(
    spark, awkward_data, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward_data))
    assert (
        "Exchange" not in plan.replace("BroadcastExchange", "") and "Python" not in plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_data, plan_of):
    plan = plan_of(JOBS["calibration_bins"](spark, awkward_data))
    assert "EqualTo(split,test)" in plan
    assert (
        "struct<run_id:bigint,split:string,true_label:double,probability:double>"
        in plan
    )


@pytest.mark.parametrize(
    "name, tables", [("feature_drift_by_year", 1), ("request_drift", 2)]
)
def test_drift_jobs_scan_each_table_once(spark, awkward_data, plan_of, name, tables):
    assert plan_of(JOBS[name](spark, awkward_data)).count("ReadSchema") == tables
