"""Jobs that ingest and compare metrics records across studies."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.outcomes import OUTCOMES
from riskloom.operators import studies
from riskloom.operators.ordering import get_latest_records
from riskloom.operators.splitting import split_into_batches
from riskloom.runtime import cached, resolve_output_folder, repartition_small_scan
from riskloom.sources.metrics_json import FIGURES, MetricsStore, parse_metric_files
from riskloom.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def _read_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_records")


def metrics_files_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load JSON metrics into ``typed_metrics`` and save corrupt files to ``corrupt_files``."""
    out_dir = resolve_output_folder(spark, out_dir)
    files_df = read_table(spark, data_dir, "metric_files").select(
        "file_id", "folder_id", "body"
    )
    is_corrupt = F.col("status") == "corrupt"
    parsed_df = parse_metric_files(repartition_small_scan(files_df)).withColumn(
        "body", F.when(is_corrupt, F.col("body"))
    )
    with cached(parsed_df):
        write_table(
            parsed_df.filter(is_corrupt).select(*files_df.columns),
            f"{out_dir}/corrupt_files",
        )
        return write_table(parsed_df.drop("body"), f"{out_dir}/typed_metrics")


def publish_results(files_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``results`` table with one row per folder, algorithm and cluster size.

    Uses the latest valid file, so a corrupt update does not replace an earlier valid version.
    """
    key_cols = ["folder_id", "algorithm", "num_vms"]
    order_cols = ["written_at", "file_id"]
    parsed_df = parse_metric_files(repartition_small_scan(files_df)).select(
        "status",
        *key_cols,
        *order_cols,
        "accuracy",
        "auc_roc",
        "weighted_f1",
        "train_time",
    )
    is_valid = F.col("status") == "ok"
    nodes_label = F.concat(
        "num_vms", F.when(F.col("num_vms") == 1, " VM").otherwise(" VMs")
    )
    with cached(parsed_df):
        log.info(
            "Passed over %d unreadable metrics files",
            parsed_df.filter(~is_valid).count(),
        )
        results_df = get_latest_records(
            parsed_df.filter(is_valid), key_cols, order_cols
        ).select(
            *key_cols,
            "file_id",
            nodes_label.alias("nodes"),
            (100 * F.col("accuracy")).alias("accuracy_pct"),
            (100 * F.col("auc_roc")).alias("auc_pct"),
            (100 * F.col("weighted_f1")).alias("f1_pct"),
            "train_time",
        )
        return write_table(results_df, f"{out_dir}/results")


def results_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the published results table from all versions of all metrics files."""
    files_df = read_table(spark, data_dir, "metric_files")
    return publish_results(files_df, resolve_output_folder(spark, out_dir))


def metrics_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Upsert batches of records into the JSON store ``metrics_store`` in arrival order."""
    metrics_df = _read_metric_records(spark, data_dir)
    store = MetricsStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/metrics_store"
    )
    for batch_df in split_into_batches(metrics_df, "record_id", num_batches):
        store.merge(batch_df)
    confusion_cols = [f"confusion.{name}" for name in OUTCOMES]
    return store.read().select(
        *studies.SETUP_COLUMNS,
        "record_id",
        "network_architecture",
        *FIGURES,
        *confusion_cols,
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank algorithms by quality and training time within each study and cluster size."""
    return studies.leaderboard(_read_metric_records(spark, data_dir))


def scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each multi-VM run's training time and quality with its single-VM baseline."""
    return studies.scaling_comparison(_read_metric_records(spark, data_dir))


def scaling_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest dataset size at which each algorithm trains faster on multiple VMs."""
    return studies.scaling_break_even(_read_metric_records(spark, data_dir))


def rerun_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variation in quality and training time across reruns of the same setup."""
    return studies.rerun_stability(_read_metric_records(spark, data_dir))


def quality_time_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal setups by AUC, training time and VM count."""
    return studies.pareto_frontier(_read_metric_records(spark, data_dir))
