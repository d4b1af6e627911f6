"""Read CSV files as typed DataFrames or as numbered lines for strict parsing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import cumulative_frame
from riskloom.runtime import checkpoint_to_shared_folder


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed CSV files that have a header.

    If ``schema`` is omitted, it is inferred. This costs an extra scan, and a single non-numeric
    value makes its whole column a string. Prefer ``read_lines`` for files that may be malformed.
    """
    return spark.read.csv(path, schema=schema, header=True, inferSchema=schema is None)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` as numbered lines for the ``csv_lines`` parsers."""
    return number_lines(
        with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's source file path and block offset to a batch or streaming text DataFrame."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame, after: int = 0) -> DataFrame:
    """Add a per-file ``line_no`` and a global ``line_id`` to the output of ``with_file_metadata``.

    IDs start at ``after + 1`` and follow file name order, so they don't depend on the cluster. To
    avoid moving a whole file into one task, lines are numbered within each block, and only one row
    per block is sorted to compute the block offsets.
    """
    # Positions depend on the scan's partitioning, so checkpoint to give both uses the same values.
    indexed_df = checkpoint_to_shared_folder(
        text_df.withColumn("position", F.monotonically_increasing_id())
    )
    block_keys = ["file_name", "block"]
    file_window = cumulative_frame(Window.partitionBy("file_name").orderBy("block"))
    global_window = cumulative_frame(Window.orderBy(*block_keys))
    block_ends_df = (
        indexed_df.groupBy(*block_keys)
        .agg(F.count("*").alias("n"), F.max("position").alias("last_position"))
        .withColumns(
            {
                "last_no": F.sum("n").over(file_window),
                "last_id": F.sum("n").over(global_window),
            }
        )
    )
    offset_from_end = F.col("last_position") - F.col("position")
    return lookup_join(
        indexed_df, checkpoint_to_shared_folder(block_ends_df), block_keys
    ).select(
        (F.col("last_id") - offset_from_end + after).alias("line_id"),
        "file_name",
        (F.col("last_no") - offset_from_end).alias("line_no"),
        "line_text",
    )
