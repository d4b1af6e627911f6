"""Utilities for starting streaming queries and replaying stored tables through them."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from riskloom.operators.splitting import batch_number
from riskloom.runtime import SHUFFLE_PARTITIONS_SETTING, task_count
from riskloom.sources.filesystem import Folder
from riskloom.sources.tables import fingerprint_rows, write_table

BATCH_BYTES_SETTING = "spark.riskloom.batchBytes"
_BATCH_BYTES_PER_TASK = 64 * 2**20

# Use for state that grows with the row count and must therefore stay off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    spark: SparkSession, at_most: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader that limits the size of each micro-batch.

    The limit is ``spark.riskloom.batchBytes`` (default: 64 MiB per task) or ``at_most`` bytes,
    whichever is smaller. A file that exceeds the limit is processed in its own batch.
    """
    default_bytes = _BATCH_BYTES_PER_TASK * task_count(spark)
    limit = int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))
    batch_bytes = min(limit, at_most or limit)
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None = None,
    settings: Mapping[str, str | int] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    Progress is checkpointed in ``<folder>/checkpoint``. After a failure the last batch is retried
    with the same batch ID, so ``write_batch`` must be idempotent.
    """
    spark = stream.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the overrides apply only to this query.
    with _override_settings(
        spark, {SHUFFLE_PARTITIONS_SETTING: task_count(spark), **(settings or {})}
    ):
        return writer.start(checkpointLocation=f"{folder}/checkpoint")


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def append_batch(batch_df: DataFrame, table_path: str, batch_id: int) -> None:
    """Append a micro-batch idempotently as its own partition, which a retry overwrites."""
    write_table(batch_df, f"{table_path}/batch={batch_id}")


def replay(
    df: DataFrame,
    arrival_col: str,
    folder: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    depends_on: Sequence[DataFrame] = (),
    deliveries: int = 3,
) -> None:
    """Stage ``df`` in ``<folder>/inbox``, batched by ``arrival_col``, and stream it through a job.

    An interrupted replay is safe to rerun and resumes from its checkpoint. Raises ``ValueError``
    if the contents of ``df`` or any ``depends_on`` table have changed since the first run, because
    the results in ``folder`` would be stale.
    """
    spark = df.sparkSession
    inbox = Folder(spark, f"{folder}/inbox")
    fingerprints = [fingerprint_rows(table) for table in (df, *depends_on)]
    stored_fingerprints = inbox.read_json("_receipt.json")
    if stored_fingerprints is None and not Folder(spark, folder).contains("checkpoint"):
        batched_df = df.withColumn(
            "delivery", batch_number(df, arrival_col, deliveries)
        )
        write_table(batched_df, f"{inbox.path}/history", ["delivery"])
        if inbox.size("history") == 0:
            # The job creates its tables in its first batch, which requires at least one input file.
            write_table(df, f"{inbox.path}/history")
        inbox.publish_json("_receipt.json", fingerprints)
    elif stored_fingerprints != fingerprints:
        raise ValueError(
            f"{folder} holds the replay of other rows; choose a new folder"
        )
    reader = create_file_stream_reader(
        spark, at_most=inbox.size("history") // 2
    ).schema(df.schema)
    start_query(reader.parquet(inbox.path), folder).awaitTermination()
