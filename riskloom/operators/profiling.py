"""Data profiling: table shape, class distribution and feature statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import (
    all_finite,
    is_binary,
    is_finite,
    is_missing,
    missing_count,
    floor_as_double,
)
from riskloom.functions.vectors import (
    column_names,
    feature_name_at,
    posexplode_features,
)
from riskloom.operators.ordering import range_boundaries, running_totals
from riskloom.operators.splitting import SPLITS
from riskloom.runtime import checkpoint_to_shared_folder, create_small_dataframe

_LARGE_VALUE_THRESHOLD = 1e140
_DOWNSCALE_FACTOR = 2.0**560


def preview(df: DataFrame, n_rows: int = 5, key: str | None = None) -> DataFrame:
    """Return up to ``n_rows`` rows: those with the smallest ``key`` if given, else arbitrary."""
    return (df if key is None else df.orderBy(key)).limit(n_rows)


def table_shape(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return a single row with the row, column and feature counts."""
    return df.agg(
        F.count("*").alias("total_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(len(features)).alias("n_features"),
    )


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Count rows per label value. Null, NaN and unexpected values are each counted separately."""
    return df.groupBy(label_col).agg(F.count("*").alias("n_rows"))


def join_feature_names(summary_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Join feature names to a per-slot summary, adding a row of nulls for each missing slot."""
    slots_df = create_small_dataframe(
        summary_df.sparkSession, enumerate(features), "slot int, feature string"
    )
    metric_cols = [name for name in summary_df.columns if name != "slot"]
    return slots_df.join(summary_df, "slot", "left").select(
        "feature", "slot", *metric_cols
    )


def slot_moments(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max per group and slot.

    Features must be finite. The aggregates merge incrementally, so ``df`` may be a stream.
    """
    return (
        df.select(*by, posexplode_features(features))
        .groupBy(*by, "slot")
        .agg(*_moment_aggregates())
    )


def _moment_aggregates() -> list[Column]:
    value = F.col("value")
    min_value = F.min("value")
    max_value = F.max("value")
    # Squaring very large values overflows, so moments are also computed on downscaled values.
    # Values forty orders of magnitude below the threshold are negligible there and count as zero.
    has_large_values = F.greatest(-min_value, max_value) > _LARGE_VALUE_THRESHOLD
    downscaled = F.when(
        F.abs(value) > _LARGE_VALUE_THRESHOLD / 1e40, value / _DOWNSCALE_FACTOR
    ).otherwise(0.0)
    mean = F.when(is_finite(F.avg(value)), F.avg(value)).when(
        has_large_values, F.avg(downscaled) * _DOWNSCALE_FACTOR
    )
    std = F.when(
        has_large_values, F.stddev_samp(downscaled) * _DOWNSCALE_FACTOR
    ).otherwise(F.stddev_samp(value))
    return [
        F.count(value).alias("n_rows"),
        mean.alias("mean"),
        # Rounding error can give a constant feature a tiny nonzero std, so check min == max.
        F.when(min_value == max_value, 0.0).otherwise(std).alias("std"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    ]


def feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's moments over the rows in which all features are finite."""
    moments_df = slot_moments(df.filter(all_finite(features)), features)
    return join_feature_names(moments_df, features).fillna(0, ["n_rows"])


def profile_missing_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each feature's null, NaN and infinite values, and rows missing only that feature."""
    value = F.col("value")
    counts_df = (
        df.filter(~all_finite(features))
        .withColumn("_n_missing", missing_count(features))
        .select("_n_missing", posexplode_features(features))
        .groupBy("slot")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(F.isnan(value)).alias("n_nan"),
            F.count_if(F.abs(value) == math.inf).alias("n_infinite"),
            F.count_if(is_missing(value) & (F.col("_n_missing") == 1)).alias("n_sole"),
        )
    )
    total_rows = df.agg(F.count("*")).scalar()
    missing_share = F.try_divide(F.col("n_null") + F.col("n_nan"), total_rows)
    return (
        join_feature_names(counts_df, features)
        .fillna(0)
        .withColumn("missing_share", missing_share)
    )


def count_codebook_violations(
    df: DataFrame, codebook_df: DataFrame, features: Sequence[str], key: str
) -> DataFrame:
    """Count finite values that are out of range, or fractional where an integer code is expected.

    ``codebook_df`` has one row per ``feature`` with its ``kind``, ``min_value`` and ``max_value``.
    Missing bounds are not enforced, and only the ``measure`` kind allows fractional values.
    """
    slot = F.array_position(column_names(features), F.col("feature")).cast("int") - 1
    # At most one rule per feature remains, so this is safe to broadcast for any codebook size.
    rules_df = (
        codebook_df.withColumn("slot", slot)
        .filter(F.col("slot") >= 0)
        .dropDuplicates(["slot"])
    )
    value = F.col("value")
    is_below_min = (value < F.col("min_value")) & ~F.isnan("min_value")
    is_above_max = value > F.col("max_value")
    is_invalid_fraction = (value != floor_as_double(value)) & ~F.col("kind").eqNullSafe(
        "measure"
    )
    is_invalid = is_below_min | is_above_max | is_invalid_fraction
    count_exprs = {
        "n_checked": F.count("*"),
        "n_below": F.count_if(is_below_min),
        "n_above": F.count_if(is_above_max),
        "n_fractional": F.count_if(is_invalid_fraction),
        "n_invalid": F.count_if(is_invalid),
    }
    violations_df = (
        df.select(key, posexplode_features(features))
        .filter(is_finite(value))
        .join(F.broadcast(rules_df), "slot")
        .groupBy("slot")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min(F.when(is_invalid, F.col(key))).alias("first_invalid_id"),
        )
    )
    summary_df = rules_df.select("feature", "slot").join(violations_df, "slot", "left")
    return summary_df.drop("slot").fillna(0, list(count_exprs))


def summarize_dropped_rows(
    df: DataFrame, features: Sequence[str], label_col: str, by: Sequence[str]
) -> DataFrame:
    """Count each group's rows dropped for missing features, with prevalence before and after."""
    flagged_df = df.select(
        *by,
        (missing_count(features) > 0).alias("dropped"),
        F.when(is_binary(F.col(label_col)), F.col(label_col)).alias("label"),
    )
    return flagged_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_if("dropped").alias("n_dropped"),
        (F.count_if("dropped") / F.count("*")).alias("dropped_share"),
        F.avg("label").alias("prevalence_before"),
        F.avg(F.when(~F.col("dropped"), F.col("label"))).alias("prevalence_after"),
    )


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute nearest-rank percentiles of each feature's finite values.

    Answers have low cardinality, so counting rows per distinct value is cheaper than feeding
    every value to a quantile sketch, and the result is exact.
    """
    group_cols = [*by, "slot"]
    values_df = df.select(*by, posexplode_features(features)).filter(
        is_finite(F.col("value"))
    )
    counts_df = checkpoint_to_shared_folder(
        values_df.groupBy(*group_cols, "value").agg(F.count("*").alias("n"))
    )
    return (
        running_totals(
            counts_df, group_cols, "value", ["n"], range_boundaries(counts_df, "value")
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(100 * F.col("n_through") >= F.col("pct") * F.col("n_total"))
        .groupBy(*group_cols, "pct")
        .agg(F.max("n_total").alias("n_values"), F.min("value").alias("estimate"))
        .select(*by, feature_name_at(features), "pct", "n_values", "estimate")
    )


def split_balance(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each split's size, class balance and largest standardized shift in a feature mean.

    The overall moments are pooled from the per-split moments, so only one scan is needed.
    """
    moments_df = (
        df.select("split", "label", posexplode_features(features))
        .groupBy("split", "slot")
        .agg(*_moment_aggregates(), F.count_if(F.col("label") == 1).alias("n_positive"))
    )
    n = F.col("n_rows")
    mean = F.col("mean")
    std = F.col("std")
    slot_window = Window.partitionBy("slot")
    centred_df = moments_df.withColumns(
        {
            "total": F.sum(n).over(slot_window),
            "gap": mean
            - F.sum(n * mean).over(slot_window) / F.sum(n).over(slot_window),
            "varies": F.min("min_value").over(slot_window)
            < F.max("max_value").over(slot_window),
        }
    )
    mean_diff = F.col("gap")
    total_rows = F.col("total")
    sum_of_squares = F.sum((n - 1) * std * std + n * mean_diff * mean_diff).over(
        slot_window
    )
    shift = F.try_divide(
        F.abs(mean_diff), F.sqrt(F.try_divide(sum_of_squares, total_rows - 1))
    )
    balance_df = (
        centred_df.withColumn("shift", F.when(F.col("varies"), shift).otherwise(0.0))
        .groupBy("split")
        .agg(
            F.max(n).alias("n_rows"),
            F.max(n / total_rows).alias("row_share"),
            F.max("n_positive").alias("n_positive"),
            F.max(F.col("n_positive") / n).alias("prevalence"),
            F.max("shift").alias("max_shift"),
        )
    )
    splits_df = create_small_dataframe(df.sparkSession, zip(SPLITS), "split string")
    return splits_df.join(balance_df, "split", "left").fillna(
        0, ["n_rows", "n_positive"]
    )
