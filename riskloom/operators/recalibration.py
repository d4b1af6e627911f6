"""Per-group probability calibration using exact isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Each
task therefore pools one range of one group's probabilities, and only the few remaining pools are
merged per group.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_binary
from riskloom.operators.joins import group_key, lookup_join
from riskloom.operators.ordering import (
    RANGE_COLUMN,
    range_boundaries,
    with_range_id,
    with_bisect_index,
)
from riskloom.runtime import checkpoint_to_shared_folder

_POOL_COLUMNS = ["low", "high", "n_rows", "n_positive"]


def fit_isotonic_steps(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a non-decreasing step function of ``probability`` to ``label`` by isotonic regression.

    Each step maps the probabilities from ``low`` to ``high`` to a single ``rate``. Only rows with
    a 0/1 label and a probability between 0 and 1 are used.
    """
    valid_df = labelled_df.filter(
        is_binary(F.col("label")) & F.col("probability").between(0, 1)
    )
    counts_df = (
        valid_df.groupBy(*by, F.col("probability").alias("low"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
        )
        .withColumn("high", F.col("low"))
        .select(*by, *_POOL_COLUMNS)
    )

    def apply_pava(group_table: pa.Table) -> pa.Table:
        return _pool_adjacent_violators(group_table.select([*by, *_POOL_COLUMNS]))

    bucketized_df = with_range_id(
        counts_df, "low", range_boundaries(valid_df, "probability")
    )
    range_pools_df = bucketized_df.groupBy(*by, RANGE_COLUMN).applyInArrow(
        apply_pava, counts_df.schema
    )
    steps_df = range_pools_df.groupBy(*by).applyInArrow(apply_pava, counts_df.schema)
    return steps_df.withColumn("rate", F.col("n_positive") / F.col("n_rows"))


def recalibrate(
    scored: DataFrame, steps_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Filter to rows with a ``probability`` between 0 and 1 and add a ``calibrated`` column.

    Values are linearly interpolated between steps and clamped outside the fitted range. Groups
    with no fitted steps get null.
    """
    endpoints = [
        F.struct(F.col(bound).alias("x"), F.col("rate").alias("y"))
        for bound in ("low", "high")
    ]
    knots = F.flatten(F.sort_array(F.collect_list(F.array(*endpoints)))).alias("_knots")
    curves_df = steps_df.groupBy(group_key(by).alias("_group")).agg(knots)
    curves_df = checkpoint_to_shared_folder(
        curves_df.selectExpr("_group", "_knots.x AS _xs", "_knots.y AS _ys")
    )
    max_knots = curves_df.agg(F.max(F.size("_xs"))).first()[0] or 0

    probability = F.col("probability")
    df = scored.filter(probability.between(0, 1)).withColumn("_group", group_key(by))
    df = lookup_join(df, curves_df, ["_group"], "left")
    df = with_bisect_index(df, "_xs", probability, max_knots.bit_length(), "_passed")
    left_index = F.greatest(F.col("_passed") - 1, F.lit(0))
    right_index = F.least(F.col("_passed"), F.size("_xs") - 1)
    x0, x1, y0, y1 = (
        F.get(axis, index)
        for axis in ("_xs", "_ys")
        for index in (left_index, right_index)
    )
    weight = F.coalesce(F.try_divide(probability - x0, x1 - x0), F.lit(0.0))
    return df.select(
        *scored.columns, F.least(y0 + weight * (y1 - y0), y1).alias("calibrated")
    )


def _pool_adjacent_violators(table: pa.Table) -> pa.Table:
    """Merge adjacent pools until rates strictly increase, comparing them as exact fractions."""
    sorted_table = table.sort_by("low")
    pools = []
    for low, high, n_rows, n_positive in zip(
        *(sorted_table[name].to_pylist() for name in _POOL_COLUMNS)
    ):
        while pools and pools[-1][3] * n_rows >= n_positive * pools[-1][2]:
            low, _, prev_n_rows, prev_n_positive = pools.pop()
            n_rows = n_rows + prev_n_rows
            n_positive = n_positive + prev_n_positive
        pools.append((low, high, n_rows, n_positive))
    group_values = (
        sorted_table.drop_columns(_POOL_COLUMNS).slice(0, len(pools)).to_pydict()
    )
    return pa.table(group_values | dict(zip(_POOL_COLUMNS, zip(*pools))), table.schema)
