"""Jobs that ingest raw CSV exports into typed tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.questionnaire import CSV_COLUMNS, CSV_HEADER_MARKER
from riskloom.runtime import resolve_output_folder, repartition_small_scan
from riskloom.sources import csv_lines
from riskloom.sources.tables import read_table, write_partitions, write_table

log = logging.getLogger(__name__)


def _parse_export_lines(lines_df: DataFrame) -> DataFrame:
    return csv_lines.parse_lines(
        repartition_small_scan(lines_df), CSV_COLUMNS, CSV_HEADER_MARKER
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports into the typed ``records`` table.

    A malformed value invalidates only its field, not the whole row.
    """
    lines_df = read_table(spark, data_dir, "survey_csv_lines")
    records_df = _parse_export_lines(lines_df).filter(csv_lines.is_record())
    typed_df = records_df.select("line_id", "file_name", *CSV_COLUMNS, "bad_fields")
    output_df = write_table(
        typed_df, f"{resolve_output_folder(spark, out_dir)}/records"
    )
    log.info(
        "Skipped %d headers and lines that are no records",
        lines_df.count() - output_df.count(),
    )
    return output_df


def csv_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write lines that are invalid for training to the ``quarantine`` table for later repair."""
    rejected_df = csv_lines.get_rejected_lines(
        _parse_export_lines(read_table(spark, data_dir, "survey_csv_lines"))
    )
    return write_table(
        rejected_df, f"{resolve_output_folder(spark, out_dir)}/quarantine"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archived file's schema from all of its lines."""
    return csv_lines.infer_columns(read_table(spark, data_dir, "archive_csv_lines"))


def union_survey_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union archived exports with different headers into the ``archive`` table.

    The table is partitioned by year, and a rerun overwrites only the partitions in its input.
    """
    lines_df = read_table(spark, data_dir, "archive_csv_lines")
    records_df = csv_lines.parse_by_header(
        lines_df, CSV_COLUMNS, keep=["line_id", "survey_year"]
    )
    return write_partitions(
        records_df, f"{resolve_output_folder(spark, out_dir)}/archive", ["survey_year"]
    )
