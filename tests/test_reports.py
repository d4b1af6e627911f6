"""Tests for how jobs log or quarantine skipped rows."""

import re

import pandas as pd

from riskloom.plans import data_quality, ingestion, preparation, results


def test_ingestion_logs_skipped_line_count(spark, awkward_data, reports):
    lines = pd.read_parquet(f"{awkward_data}/survey_csv_lines.parquet")
    n_skipped = len(lines) - ingestion.csv_ingest(spark, awkward_data).count()
    assert n_skipped > 0 and f"Skipped {n_skipped} headers and lines" in reports.text


def test_preparation_and_quarantine_report_same_rejection_reasons(
    spark, awkward_data, tmp_path
):
    preparation.prepare_dataset(spark, awkward_data, str(tmp_path))
    reasons = (
        pd.read_parquet(tmp_path / "parsed")
        .set_index("line_id")
        .reason.dropna()
        .to_dict()
    )
    quarantined_df = ingestion.csv_quarantine(spark, awkward_data).select(
        "line_id", "reason"
    )
    assert reasons == dict(quarantined_df.collect()) and "header" in reasons.values()


def test_keyless_preparation_logs_dropped_row_count(spark, awkward_data, reports):
    prepared_df = preparation.prepare_keyless_table(spark, awkward_data)
    assert prepared_df.columns == ["split", "label", "features"]
    n_dropped = (
        len(pd.read_parquet(f"{awkward_data}/survey_responses.parquet"))
        - prepared_df.count()
    )
    assert n_dropped > 0 and f"Dropped {n_dropped} unusable rows" in reports.text


def test_corrupt_metrics_files_are_quarantined_and_counted(
    spark, awkward_data, tmp_path, reports
):
    ingested = results.metrics_files_ingest(
        spark, awkward_data, str(tmp_path)
    ).toPandas()
    corrupt_ids = ingested.file_id[ingested.status == "corrupt"].sort_values()
    source_bodies, quarantined_bodies = (
        pd.read_parquet(path).set_index("file_id").body.sort_index()
        for path in (f"{awkward_data}/metric_files.parquet", tmp_path / "corrupt_files")
    )
    assert len(quarantined_bodies) > 0 and quarantined_bodies.equals(
        source_bodies[corrupt_ids]
    )
    results.results_table(spark, awkward_data)
    assert f"Passed over {len(quarantined_bodies)} unreadable" in reports.text


def test_dataset_profile_logs_five_sample_rows(spark, awkward_data, reports):
    data_quality.dataset_profile(spark, awkward_data)
    assert reports.text.count("'highbp'") == 5
