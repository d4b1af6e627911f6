"""Streaming ingestion of CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.questionnaire import CSV_COLUMNS, CSV_HEADER_MARKER, LABEL
from riskloom.runtime import cached
from riskloom.sources.csv_files import number_lines, with_file_metadata
from riskloom.sources.csv_lines import is_accepted, parse_lines, get_rejected_lines
from riskloom.streaming.control import (
    append_batch,
    create_file_stream_reader,
    start_stream,
)

# Each micro-batch assigns line IDs from its own non-overlapping range.
_IDS_PER_BATCH = 2**40


def start_line_intake(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of numbered lines to ``<folder>/records`` or ``<folder>/quarantine``."""
    return start_stream(
        lines, partial(_write_intake_batch, folder=folder), folder, interval
    )


def start_file_intake(
    spark: SparkSession, input_dir: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest CSV files arriving in ``input_dir``, with the same output as ``start_line_intake``."""

    def ingest_batch(batch_df: DataFrame, number: int) -> None:
        _write_intake_batch(
            number_lines(batch_df, after=number * _IDS_PER_BATCH), number, folder
        )

    raw_lines = with_file_metadata(create_file_stream_reader(spark).text(input_dir))
    return start_stream(raw_lines, ingest_batch, folder, interval)


def _write_intake_batch(lines: DataFrame, number: int, folder: str) -> None:
    """Write a micro-batch to its own records and quarantine partitions, overwriting on retry."""
    rejected_text = F.when(~is_accepted(), F.col("line_text"))
    parsed = parse_lines(lines, CSV_COLUMNS, CSV_HEADER_MARKER).withColumn(
        "line_text", rejected_text
    )
    with cached(parsed):
        records = parsed.filter(is_accepted()).select(
            "line_id", "file_name", *CSV_COLUMNS
        )
        append_batch(records, f"{folder}/records", number)
        append_batch(get_rejected_lines(parsed), f"{folder}/quarantine", number)


def intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the accepted and rejected lines per source file from the output tables."""
    records = spark.read.parquet(f"{folder}/records").select("file_name", LABEL, "bmi")
    rejected = spark.read.parquet(f"{folder}/quarantine").select("file_name", "reason")
    return (
        records.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count(LABEL).alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.count_if(F.col(LABEL) == 1).alias("n_positive"),
            F.avg("bmi").alias("mean_bmi"),
        )
    )
