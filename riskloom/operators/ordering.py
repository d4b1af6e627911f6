"""Order-dependent operations on groups that are too large for a single task.

A window partitioned by group sends the whole group to one task. To avoid that, the sort column is
split into ranges of roughly equal size, each task processes one range of one group, and only the
per-range totals are combined. Range boundaries balance the load and never affect the results.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite_or_null
from riskloom.operators.joins import lookup_join
from riskloom.runtime import checkpoint_to_shared_folder, task_count

RANGE_COLUMN = "_range"
_RANGES_PER_PARTITION = 4


def range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return quantiles that split a numeric column into a few ranges per shuffle partition."""
    n_ranges = _RANGES_PER_PARTITION * task_count(df.sparkSession)
    values_df = df.select(finite_or_null(F.col(column).cast("double")).alias("value"))
    boundaries = values_df.approxQuantile(
        "value", [i / n_ranges for i in range(1, n_ranges)], 0.5 / n_ranges
    )
    return sorted({boundary + 0.0 for boundary in boundaries})


def with_range_id(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add a range ID by bucketizing ``column``. Nulls get a null ID, and NaN is not allowed."""
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct.
    normalized_df = df.withColumn("_value", F.col(column) + 0.0)
    bucketized_df = Bucketizer(
        splits=splits, inputCol="_value", outputCol=RANGE_COLUMN
    ).transform(normalized_df)
    return bucketized_df.select(
        *df.columns, F.col(RANGE_COLUMN).cast("int").alias(RANGE_COLUMN)
    )


def with_bisect_index(
    df: DataFrame, array_col: str, value: Column, depth: int, output_col: str
) -> DataFrame:
    """Add the number of elements in ``array_col`` that are less than or equal to ``value``.

    The array must be sorted and have fewer than ``2 ** depth`` elements. The binary search is
    unrolled, so it stays in generated code and the array is never copied.
    """
    index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for step in (2**power for power in reversed(range(depth))):
        should_advance = F.get(array_col, index + (step - 1)) <= value
        df = df.withColumn(
            output_col, F.when(should_advance, index + step).otherwise(index)
        )
    return df


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to run from its first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_totals(
    counts_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    boundaries: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add per-group ``<count>_through`` and ``<count>_total`` columns for each count column.

    ``counts_df`` must have one row per group and distinct value of ``order_col``, which must not
    be null or NaN. ``_through`` is the cumulative sum including the current row, and ``_total``
    is the group total. Null grouping keys are treated like any other key.
    """
    sort_order = F.desc_nulls_first if descending else F.asc_nulls_first
    bucketized_df = with_range_id(counts_df, order_col, boundaries)
    group_window = Window.partitionBy(*by)
    cross_range_window = cumulative_frame(
        group_window.orderBy(sort_order(RANGE_COLUMN))
    )
    in_range_window = cumulative_frame(
        Window.partitionBy(*by, RANGE_COLUMN).orderBy(sort_order(order_col))
    )

    # Prepend an offset row to each range, holding the sums of all preceding ranges.
    range_sums_df = bucketized_df.groupBy(*by, RANGE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets_df = range_sums_df.select(
        *by,
        RANGE_COLUMN,
        *[
            (F.sum(name).over(cross_range_window) - F.col(name)).alias(name)
            for name in count_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols],
    )
    running_sums = {
        f"{name}_through": F.sum(name).over(in_range_window) for name in count_cols
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(in_range_window)
        for name in count_cols
    }
    return (
        bucketized_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_sums | totals)
        .filter(F.col(order_col).isNotNull())
        .drop(RANGE_COLUMN)
    )


def exact_medians(
    counts_df: DataFrame, by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact ``lower_median`` and ``upper_median`` from value counts.

    ``counts_df`` is read more than once, so it should be cached or checkpointed.
    """
    cumulative_df = running_totals(
        counts_df, by, value_col, [count_col], range_boundaries(counts_df, value_col)
    )
    twice_running_sum = 2 * F.col(f"{count_col}_through")
    total = F.col(f"{count_col}_total")
    return cumulative_df.groupBy(*by).agg(
        F.min(F.when(twice_running_sum >= total, F.col(value_col))).alias(
            "lower_median"
        ),
        F.min(F.when(twice_running_sum > total, F.col(value_col))).alias(
            "upper_median"
        ),
    )


def with_row_index(
    df: DataFrame, group_col: str, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row index per group. Requires non-null groups and a sort without ties."""
    position_exprs = {
        "_task": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # The IDs depend on how the sort is partitioned, so checkpoint to give both uses the same IDs.
    sorted_df = checkpoint_to_shared_folder(
        df.orderBy(group_col, *order_cols).withColumns(position_exprs)
    )
    partition_stats_df = sorted_df.groupBy(group_col, "_task").agg(
        F.count("*").alias("n"), F.min("_place").alias("at")
    )
    n_preceding = F.sum("n").over(
        cumulative_frame(Window.partitionBy(group_col).orderBy("_task"))
    ) - F.col("n")
    offsets_df = partition_stats_df.select(
        group_col, "_task", (n_preceding - F.col("at")).alias("_shift")
    )
    joined_df = lookup_join(
        sorted_df, checkpoint_to_shared_folder(offsets_df), [group_col, "_task"]
    )
    return checkpoint_to_shared_folder(
        joined_df.select(*df.columns, F.expr("_place + _shift").alias(output_col))
    )


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the record with the greatest ``order_cols`` values.

    Uses an aggregate rather than a window, so duplicates are partially reduced before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in key]
    latest_record = F.max_by(F.struct(*non_key_cols), F.struct(*order_cols)).alias(
        "_winner"
    )
    return (
        df.groupBy(*key)
        .agg(latest_record)
        .select(*key, "_winner.*")
        .select(*df.columns)
    )
