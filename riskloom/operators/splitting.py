"""Dataset splitting and batching.

A row's split depends only on its key and a seed. Assignment needs no shuffle and is stable across
clusters, task retries and the addition of other rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "val", "test")
NUM_BUCKETS = 10_000
DEFAULT_SEED = 42


@dataclass(frozen=True)
class SplitRule:
    """Train/validation/test split based on a seeded hash of ``key``, which must be non-null."""

    key: str
    seed: int = DEFAULT_SEED
    train_share: float = 0.70
    val_share: float = 0.15

    def __post_init__(self) -> None:
        if not 0 <= self.train_end <= self.val_end <= NUM_BUCKETS:
            raise ValueError(
                "Split shares must not be negative or add up to more than 1"
            )

    @property
    def train_end(self) -> int:
        """Exclusive upper bound of the train buckets."""
        return round(self.train_share * NUM_BUCKETS)

    @property
    def val_end(self) -> int:
        """Exclusive upper bound of the validation buckets."""
        return round((self.train_share + self.val_share) * NUM_BUCKETS)

    def bucket(self) -> Column:
        """Return the hash bucket: the first 8 MD5 hex digits of ``<seed>:<key>``, modulo 10,000."""
        digest = F.md5(F.concat(F.lit(f"{self.seed}:"), F.col(self.key).cast("string")))
        return (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_BUCKETS
        ).cast("int")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` and ``split`` columns."""
        bucket = F.col("bucket")
        split = (
            F.when(bucket < self.train_end, "train")
            .when(bucket < self.val_end, "val")
            .otherwise("test")
        )
        return df.withColumn("bucket", self.bucket()).withColumn("split", split)

    def part(self, df: DataFrame, split: str) -> DataFrame:
        """Filter to one split without adding columns."""
        bucket = self.bucket()
        conditions = {
            "train": bucket < self.train_end,
            "val": (bucket >= self.train_end) & (bucket < self.val_end),
            "test": bucket >= self.val_end,
        }
        return df.filter(conditions[split])

    def parts(self, df: DataFrame) -> tuple[DataFrame, ...]:
        """Return the train, validation and test DataFrames."""
        return tuple(self.part(df, split) for split in SPLITS)

    def sizes(self, df: DataFrame) -> dict[str, int]:
        """Count the rows that would be assigned to each split."""
        return count_rows_by_split(self.assign(df))


def assign_random_splits(
    df: DataFrame,
    weights: Sequence[float],
    key: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random split index, ``part_no``, with probabilities proportional to ``weights``.

    If ``key`` is given, assignment is based on its hash. Otherwise it uses a seeded random
    generator and is reproducible only if the input's row order and partitioning are unchanged.
    """
    if not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("Weights must not be negative, and one must be above zero")
    if key is None:
        random_value = F.rand(seed)
    else:
        random_value = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(
            2**53
        )
    boundaries = [cum_weight / sum(weights) for cum_weight in accumulate(weights[:-1])]
    split_index = sum(
        ((F.col("_draw") >= bound).cast("int") for bound in boundaries), F.lit(0)
    )
    return (
        df.withColumn("_draw", random_value)
        .withColumn("part_no", split_index)
        .drop("_draw")
    )


def count_rows_by_split(df: DataFrame) -> dict[str, int]:
    """Count the rows in each of the three splits in a single aggregation."""
    return dict.fromkeys(SPLITS, 0) | dict(df.groupBy("split").count().collect())


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split all rows into ``num_batches`` equal-width ranges of an ID or time column.

    The range filters are pushed down to the scan, so a table sorted by ``order_col`` is read
    roughly once across all batches.
    """
    batches = []
    for bound in _compute_batch_boundaries(df, order_col, num_batches):
        batches.append(
            df.filter((F.col(order_col) < bound) | F.col(order_col).isNull())
        )
        df = df.filter(F.col(order_col) >= bound)
    return [*batches, df]


def batch_number(df: DataFrame, order_col: str, num_batches: int) -> Column:
    """Return each row's zero-based batch index, consistent with ``split_into_batches``."""
    bounds = _compute_batch_boundaries(df, order_col, num_batches)
    return sum(
        (F.when(F.col(order_col) >= bound, 1).otherwise(0) for bound in bounds),
        F.lit(0),
    )


def _compute_batch_boundaries(
    df: DataFrame, order_col: str, num_batches: int
) -> list[Column]:
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return []
    bounds = (
        min_value + (max_value - min_value) * i // num_batches
        for i in range(1, num_batches)
    )
    return [F.lit(str(bound)).cast(df.schema[order_col].dataType) for bound in bounds]
