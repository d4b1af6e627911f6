"""Tests for streaming with late data, duplicates and a crash between batch write and commit."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from riskloom.operators.classifiers import fit, logistic_regression
from riskloom.operators.stages import FeatureStages
from riskloom.runtime import create_small_dataframe
from riskloom.sources.tables import fingerprint_rows
from riskloom.streaming.answering import read_predictions, start_answering
from riskloom.streaming.control import BATCH_BYTES_SETTING, replay
from riskloom.streaming.intake import intake_report, start_file_intake
from riskloom.streaming.leaderboard import read_best_records, start_leaderboard
from riskloom.streaming.monitors import CLASS_MONITOR
from tests.awkward_tables import HEADER

RESPONSE_SCHEMA = (
    "interviewed_at timestamp_ntz, received_at timestamp_ntz, diabetes_binary double"
)


def count_committed_batches(folder):
    return len(list((folder / "checkpoint" / "commits").glob("[0-9]*")))


def delete_last_commit(folder):
    """Delete the last checkpoint commit to simulate a crash after the batch wrote its output."""
    last_commit = max(
        (folder / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that streams rows to a job, simulates a pre-commit crash and restarts it."""

    def run_with_recovery(job, schema, rows):
        input_dir = str(tmp_path / "inbox")
        create_small_dataframe(spark, rows, schema).write.mode("append").parquet(
            input_dir
        )
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        job(stream_df, str(tmp_path)).awaitTermination()
        delete_last_commit(tmp_path)
        job(stream_df, str(tmp_path)).awaitTermination()

    return run_with_recovery


def test_late_response_updates_its_event_time_month(spark, tmp_path, feed):
    january = datetime(2020, 1, 31, 23)
    december = datetime(2020, 12, 1)
    feed(
        CLASS_MONITOR.start,
        RESPONSE_SCHEMA,
        [(january, january, 0.0), (december, december, None)],
    )
    feed(CLASS_MONITOR.start, RESPONSE_SCHEMA, [(january, december, 1.0)])
    monthly_stats = sorted(CLASS_MONITOR.read(spark, str(tmp_path)).collect())
    assert [row[1:] for row in monthly_stats] == [(1, 1, 0, 1, 0.5), (0, 0, 1, 0, None)]


def test_replay_is_idempotent_and_rejects_changed_input(spark, tmp_path):
    days = [datetime(2020, 1, day) for day in range(1, 10)]
    df = create_small_dataframe(
        spark, [(day, day, 1.0) for day in days], RESPONSE_SCHEMA
    )
    for _ in range(2):
        replay(df, "received_at", str(tmp_path), CLASS_MONITOR.start)
    assert CLASS_MONITOR.read(spark, str(tmp_path)).first().n_positive == 9
    assert count_committed_batches(tmp_path) in (2, 3)
    for changed_df in (df.union(df), df.withColumn("diabetes_binary", F.lit(0.0))):
        with pytest.raises(ValueError, match="replay of other rows"):
            replay(changed_df, "received_at", str(tmp_path), CLASS_MONITOR.start)
    with pytest.raises(ValueError, match="replay of other rows"):
        replay(df, "received_at", str(tmp_path), CLASS_MONITOR.start, [spark.range(1)])


def test_fingerprint_depends_on_null_position_but_not_row_order(spark):
    tables = [[(1, None), (2, 2)], [(2, 2), (1, None)], [(None, 1), (2, 2)]]
    original, reordered, null_moved = (
        fingerprint_rows(create_small_dataframe(spark, t, "a int, b int"))
        for t in tables
    )
    assert original == reordered != null_moved


def test_large_input_is_split_into_micro_batches(spark, tmp_path, configure):
    configure(BATCH_BYTES_SETTING, "1")
    day = datetime(2020, 1, 1)
    df = create_small_dataframe(
        spark, [(day, day, 1.0)] * 50, RESPONSE_SCHEMA
    ).repartition(5)
    replay(df, "received_at", str(tmp_path), CLASS_MONITOR.start, deliveries=1)
    assert count_committed_batches(tmp_path) == 5
    assert CLASS_MONITOR.read(spark, str(tmp_path)).first().n_positive == 50


def test_reruns_replace_and_remove_leaderboard_entries(spark, tmp_path, feed):
    schema = (
        "study_id long, num_vms int, record_id long, algorithm string, "
        "written_at timestamp_ntz, auc_roc double"
    )

    def ingest_and_get_leaders(*records):
        rows = [
            (1, 1, key, name, datetime(2021, 1, day), auc)
            for key, name, day, auc in records
        ]
        feed(start_leaderboard, schema, rows)
        return [
            (row.algorithm, row.n_candidates)
            for row in read_best_records(spark, output_dir).collect()
        ]

    output_dir = str(tmp_path)
    assert ingest_and_get_leaders((1, "a", 5, 0.9), (2, "b", 5, 0.8)) == [("a", 2)]
    assert ingest_and_get_leaders((3, "a", 6, None), (4, "b", 1, 0.1)) == [("b", 1)]
    assert ingest_and_get_leaders((5, "b", 5, float("nan"))) == []


def test_scoring_deduplicates_requests(spark, tmp_path, feed):
    stages = FeatureStages(("x",))
    train_df = spark.range(40).selectExpr(
        "double(id % 10 > 2 AND id > 9) AS label", "id AS x"
    )
    model = stages.bundle(fit(logistic_regression(), stages.transform(train_df)))
    job = partial(start_answering, model=model, key="id", features=["x"])
    feed(job, "id long, x double", [(1, 0.0), (1, 0.0), (2, None)])
    feed(job, "id long, x double", [(1, 0.0), (2, None), (3, 39.0)])
    predictions = read_predictions(spark, str(tmp_path)).drop("probability").collect()
    assert sorted(predictions) == [
        (1, "scored", 0),
        (2, "incomplete", None),
        (3, "scored", 1),
    ]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "intake"
    input_dir.mkdir()
    # The record and the malformed line are synthetic.
    record = ",".join(["1"] * 22)
    for name in ("a.csv", "b.csv"):
        (input_dir / name).write_text(f"{HEADER}\n{record}\n1,2\n{record}\n")
        start_file_intake(spark, str(input_dir), str(output_dir)).awaitTermination()
        delete_last_commit(output_dir)
        start_file_intake(spark, str(input_dir), str(output_dir)).awaitTermination()

    assert [row[1:] for row in intake_report(spark, str(output_dir)).collect()] == [
        (2, 1, 2, 1.0)
    ] * 2
    assert (
        spark.read.parquet(str(output_dir / "records"))
        .select("line_id")
        .distinct()
        .count()
        == 4
    )
    quarantined_df = spark.read.parquet(str(output_dir / "quarantine")).select(
        "line_no", "reason"
    )
    assert quarantined_df.collect() == [(3, "field_count")] * 2
