"""Backfill jobs that replay a stored table through a streaming job and return its output.

Each job builds a stream's output tables from historical data. The stream can then resume from the
same directory under ``out_dir`` and process new files that land in its inbox.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.classifiers import (
    fit,
    repartition_if_oversized,
    logistic_regression,
)
from riskloom.operators.stages import FeatureStages
from riskloom.plans.inputs import (
    RESPONSE_KEY,
    RESPONSE_SPLITS,
    read_response_vectors,
    responses,
    scored_rows,
)
from riskloom.questionnaire import FEATURES, LABEL
from riskloom.runtime import resolve_output_folder, repartition_small_scan
from riskloom.sources.model_files import load_model, save_model
from riskloom.sources.tables import read_table
from riskloom.streaming.answering import read_predictions, start_answering
from riskloom.streaming.control import replay
from riskloom.streaming.intake import intake_report, start_line_intake
from riskloom.streaming.leaderboard import (
    RECORD_COLUMNS,
    read_best_records,
    start_leaderboard,
)
from riskloom.streaming.monitors import CLASS_MONITOR, MOMENT_MONITOR, OUTCOME_MONITOR


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest CSV lines, quarantine invalid ones, and report both counts per file."""
    folder = f"{resolve_output_folder(spark, out_dir)}/csv_intake"
    lines = repartition_small_scan(read_table(spark, data_dir, "survey_csv_lines"))
    replay(lines, "line_id", folder, start_line_intake)
    return intake_report(spark, folder)


def stream_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression model, then score each incoming request exactly once."""
    folder = f"{resolve_output_folder(spark, out_dir)}/answering"
    train_df = RESPONSE_SPLITS.part(read_response_vectors(spark, data_dir), "train")

    def start_scoring(stream: DataFrame, folder: str) -> StreamingQuery:
        model = fit(logistic_regression(), repartition_if_oversized(train_df))
        save_model(spark, FeatureStages(FEATURES).bundle(model), folder, "lr")
        return start_answering(
            stream, folder, load_model(folder, "lr"), "request_id", FEATURES
        )

    requests = read_table(spark, data_dir, "screening_requests")
    input_df = requests.select("request_id", "received_at", *FEATURES)
    replay(input_df, "received_at", folder, start_scoring, depends_on=[train_df])
    return read_predictions(spark, folder)


def stream_class_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the class distribution per interview month, including arbitrarily late responses."""
    folder = f"{resolve_output_folder(spark, out_dir)}/class_monitor"
    input_df = responses(spark, data_dir).select("interviewed_at", "received_at", LABEL)
    replay(input_df, "received_at", folder, CLASS_MONITOR.start)
    return CLASS_MONITOR.read(spark, folder)


def stream_feature_moments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update scaling statistics per survey year, reading each response only once."""
    folder = f"{resolve_output_folder(spark, out_dir)}/moment_monitor"
    input_df = responses(spark, data_dir).select(
        "survey_year", "received_at", *FEATURES
    )
    replay(input_df, "received_at", folder, MOMENT_MONITOR.start)
    return MOMENT_MONITOR.read(spark, folder)


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a daily confusion matrix per run from scored rows that may arrive out of order."""
    folder = f"{resolve_output_folder(spark, out_dir)}/outcome_monitor"
    scored = scored_rows(spark, data_dir)
    input_df = scored.select("run_id", RESPONSE_KEY, "scored_at", "label", "prediction")
    replay(input_df, RESPONSE_KEY, folder, OUTCOME_MONITOR.start)
    return OUTCOME_MONITOR.read(spark, folder)


def stream_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the best model per study as metrics from new runs and reruns arrive."""
    folder = f"{resolve_output_folder(spark, out_dir)}/leaderboard"
    records = read_table(spark, data_dir, "metric_records").select(*RECORD_COLUMNS)
    replay(records, "record_id", folder, start_leaderboard)
    return read_best_records(spark, folder)
