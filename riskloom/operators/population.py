"""Prevalence and answer distributions, compared across groups and over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_binary, floor_as_double
from riskloom.functions.vectors import feature_name_at, posexplode_features


def answers(
    df: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and ``slot``. ``answer`` is the floored value, or null."""
    exploded_df = df.select(*passthrough_cols, posexplode_features(features))
    return exploded_df.select(
        *passthrough_cols, "slot", floor_as_double(F.col("value")).alias("answer")
    )


def prevalence_aggregates(label_col: str) -> list[Column]:
    """Build the ``n_rows``, ``n_positive`` and ``prevalence`` aggregates. Assumes 0/1 labels."""
    n_rows = F.count("*")
    n_positive = F.count_if(F.col(label_col) == 1)
    return [
        n_rows.alias("n_rows"),
        n_positive.alias("n_positive"),
        F.try_divide(n_positive, n_rows).alias("prevalence"),
    ]


def prevalence_by_answer(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compute prevalence per feature and answer, and its ``lift`` over the overall prevalence."""
    labelled_df = df.filter(is_binary(F.col(label_col)))
    overall_prevalence = labelled_df.agg(F.avg(label_col)).scalar()
    return (
        answers(labelled_df, features, [label_col])
        .groupBy("slot", "answer")
        .agg(*prevalence_aggregates(label_col))
        .select(
            feature_name_at(features), "answer", "n_rows", "n_positive", "prevalence"
        )
        .withColumn("lift", F.try_divide(F.col("prevalence"), overall_prevalence))
    )


def prevalence_trend(
    df: DataFrame, label_col: str, group_col: str, period_col: str
) -> DataFrame:
    """Compute prevalence per group and period.

    ``change`` is the difference from the same group exactly one period earlier, and
    ``overall_prevalence`` is the prevalence across all groups in the period.
    """
    counts_df = (
        df.filter(
            is_binary(F.col(label_col))
            & F.col(group_col).isNotNull()
            & F.col(period_col).isNotNull()
        )
        .groupBy(group_col, period_col)
        .agg(*prevalence_aggregates(label_col))
    )
    overall_df = counts_df.groupBy(period_col).agg(
        (F.sum("n_positive") / F.sum("n_rows")).alias("overall_prevalence")
    )
    prior_period_window = (
        Window.partitionBy(group_col)
        .orderBy(F.col(period_col).cast("bigint"))
        .rangeBetween(-1, -1)
    )
    change = F.col("prevalence") - F.max("prevalence").over(prior_period_window)
    return (
        counts_df.withColumn("change", change)
        .join(overall_df, period_col)
        .select(*counts_df.columns, "change", "overall_prevalence")
    )


def feature_drift(df: DataFrame, features: Sequence[str], period_col: str) -> DataFrame:
    """Compute the total variation ``distance`` of each feature's answers from the first period.

    Increases and decreases in share sum to the same amount, so adding up the increases for the
    answers present in a period gives the distance without enumerating the absent ones. The input
    is scanned once, and everything else is derived from the answer counts.
    """
    shares_df = (
        answers(df.filter(F.col(period_col).isNotNull()), features, [period_col])
        .groupBy(period_col, "slot", "answer")
        .count()
        .withColumn("base_period", F.min(period_col).over(Window.partitionBy("slot")))
        .withColumn(
            "n_rows", F.sum("count").over(Window.partitionBy("slot", period_col))
        )
        .withColumn("share", F.col("count") / F.col("n_rows"))
    )
    is_base_period = F.col(period_col) == F.col("base_period")
    base_share = F.max(F.when(is_base_period, F.col("share")).otherwise(0.0))
    share_change = F.col("share") - base_share.over(
        Window.partitionBy("slot", "answer")
    )
    return (
        shares_df.withColumn("gain", F.greatest(share_change, F.lit(0.0)))
        .filter(~is_base_period)
        .groupBy(period_col, "slot", "base_period", "n_rows")
        .agg(F.least(F.sum("gain"), F.lit(1.0)).alias("distance"))
        .select(
            period_col, feature_name_at(features), "base_period", "n_rows", "distance"
        )
    )
