"""Streaming leaderboard that tracks the best model per study as metrics records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.studies import (
    RECENCY_COLUMNS,
    SETUP_COLUMNS,
    select_best_records,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.control import start_stream

RECORD_COLUMNS = (*SETUP_COLUMNS, *RECENCY_COLUMNS, "auc_roc")


def start_leaderboard(
    records: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record per setup and the best record per study.

    They are stored in ``<folder>/setups`` and ``<folder>/leaders``. A rerun with a worse score can
    demote the best setup, so the best records are recomputed from the stored setups. Each
    micro-batch shuffles and writes rows only for the studies it affects.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        setups = KeyedTable(spark, f"{folder}/setups", SETUP_COLUMNS, RECENCY_COLUMNS)
        study_ids = setups.upsert(batch_df).select("study_id")
        _best_records_table(spark, folder).upsert(
            select_best_records(setups.read(among=study_ids))
        )

    return start_stream(records.select(*RECORD_COLUMNS), upsert_batch, folder, interval)


def read_best_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the best record for each study that has at least one candidate."""
    return _best_records_table(spark, folder).read().filter(F.col("n_candidates") > 0)


def _best_records_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/leaders", ["study_id"])
