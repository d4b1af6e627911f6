"""Streaming inference for screening requests."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.numeric import all_finite
from riskloom.functions.sql_text import quoted
from riskloom.operators.classifiers import score
from riskloom.streaming.control import (
    ROCKSDB_STATE_SETTINGS,
    append_batch,
    start_stream,
)


def _score_requests(
    requests: DataFrame, model: PipelineModel, key: str, features: Sequence[str]
) -> DataFrame:
    """Return each request's probability and prediction, both null if any feature is not finite."""
    # Zero-fill incomplete rows so they can pass through the model and the input is read only once.
    fill_exprs = [
        f"IF(_complete, {name}, 0) AS {name}" for name in map(quoted, features)
    ]
    flagged = requests.withColumn("_complete", all_finite(features))
    scored = score(model, flagged.selectExpr(quoted(key), "_complete", *fill_exprs))
    is_complete = F.col("_complete")
    return scored.select(
        key,
        F.when(is_complete, F.col("probability")).alias("probability"),
        F.when(is_complete, F.col("prediction")).alias("prediction"),
    )


def start_answering(
    requests: DataFrame,
    folder: str,
    model: PipelineModel,
    key: str,
    features: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Append exactly one result per ``key`` to ``<folder>/answers``, marked scored or incomplete.

    Requests are deduplicated with an aggregation. Unlike streaming ``dropDuplicates``, it does a
    partial aggregation before the shuffle, so a heavily duplicated request cannot cause skew.
    Duplicates can arrive arbitrarily late, so there is no watermark to evict keys. The state holds
    a few numbers per request and is stored on disk in RocksDB, regardless of the session config.
    """
    batch_time = F.col("batch_time")
    deduplicated = (
        _score_requests(requests, model, key, features)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(
            F.max("probability").alias("probability"),
            F.max("prediction").alias("prediction"),
            (F.min(batch_time) == F.max(batch_time)).alias("is_new"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("probability").isNull(), "incomplete").otherwise("scored")
        columns = [key, status.alias("status"), "probability", "prediction"]
        append_batch(
            batch_df.filter("is_new").select(*columns), f"{folder}/answers", batch_id
        )

    return start_stream(
        deduplicated, write_batch, folder, interval, ROCKSDB_STATE_SETTINGS
    )


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions from all completed micro-batches."""
    return spark.read.parquet(f"{folder}/answers").drop("batch")
