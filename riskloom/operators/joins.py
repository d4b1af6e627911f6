"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from riskloom.functions.sql_text import quoted
from riskloom.runtime import task_count

BROADCAST_LIMIT_SETTING = "spark.riskloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 2**20

# Keys with at least this share of the rows are salted across all shuffle partitions.
_HOT_KEY_SHARE = 0.005
_SALTS_PER_PARTITION = 8
_SALT_COLUMN = "_salt"


def group_key(by: Sequence[str]) -> Column:
    """Combine zero or more grouping columns into a single null-safe join key."""
    return F.struct(F.lit(True).alias("_any"), *by)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large fact table to a lookup table on ``key``.

    ``lookup_df`` is scanned first to estimate its size, and is broadcast if it fits within
    ``spark.riskloom.broadcastLimitBytes``. Otherwise both sides are shuffled, with the hot keys
    of ``fact_df`` salted. ``how`` must be ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}")
    broadcast_limit = fact_df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    if _estimate_table_bytes(lookup_df) <= int(broadcast_limit):
        return fact_df.join(F.broadcast(lookup_df), list(key), how)
    return _salted_join(fact_df, lookup_df, key, how)


def _estimate_table_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        _estimate_value_bytes(F.col(quoted(field.name)), field.dataType)
        for field in df.schema
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(16),
        )
    if isinstance(data_type, (ArrayType, MapType)):
        # An eight-byte element takes at least two characters when serialized to JSON.
        return 8 + 4 * F.coalesce(F.octet_length(F.to_json(value)), F.lit(0))
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(8)


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    n_salts = _SALTS_PER_PARTITION * task_count(fact_df.sparkSession)
    key_hash = F.xxhash64(*[F.col(name).cast("string") for name in key])
    # The freqItems sketch returns at most 1 / _HOT_KEY_SHARE keys and has no false negatives.
    hot_key_hashes = (
        fact_df.select(key_hash.alias("digest"))
        .freqItems(["digest"], _HOT_KEY_SHARE)
        .first()[0]
    )
    is_hot_key = key_hash.isin(hot_key_hashes)
    # Hashing the input partition ID spreads out even duplicate rows. Unlike a random salt, this
    # one is deterministic across task retries, regardless of row order.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), "*"), n_salts).cast("int")
    salted_df = fact_df.withColumn(_SALT_COLUMN, F.when(is_hot_key, salt).otherwise(0))
    max_salt = F.when(is_hot_key, n_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(replicated_df.hint("merge"), [*key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
