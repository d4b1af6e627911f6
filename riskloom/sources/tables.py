"""Utilities for reading, writing and fingerprinting Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.sql_text import quoted
from riskloom.sources.filesystem import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the columns of ``schema`` from a directory that may be partitioned or empty."""
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``df`` and return the stored table."""
    return _write(df, path, partition_by, "static")


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full stored table."""
    return _write(df, path, partition_by, "dynamic")


def _write(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    folder = Folder(df.sparkSession, path)
    folder.claim()
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)
    folder.create()
    return read_parquet(df.sparkSession, path, df.schema)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of all files under a path or glob pattern.

    The fingerprint changes when a file is added, removed or rewritten. File contents are not read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return files.agg(F.concat_ws("-", F.count("*"), F.sum("length"), digest)).first()[0]


def fingerprint_rows(df: DataFrame) -> str:
    """Return a hash of all values in ``df`` that is independent of row order."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, df.columns))
    digest = F.sum(F.expr(f"xxhash64({hash_args})").cast("decimal(38, 0)"))
    return df.agg(F.concat_ws("-", F.count("*"), digest)).first()[0]


def stable_row_key(path: str) -> Column:
    """Build a surrogate key for the Parquet table at ``path`` from each row's file and row index.

    Unlike a generated ID, the key is stable across scan partitionings and task retries.
    """
    table_name = path.rstrip("/").rpartition("/")[2]
    relative_path = F.substring_index("_metadata.file_path", f"/{table_name}/", -1)
    file_key = F.when(F.col("_metadata.file_name") != table_name, relative_path)
    return F.xxhash64(file_key, "_metadata.row_index")
