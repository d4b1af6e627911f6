"""Utilities for the caller's Spark session: shared storage, caching and small DataFrames."""

import os
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
LOCAL_FOLDER_VARIABLE = "RISKLOOM_LOCAL_FOLDER"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A cluster without the setting is an error, because files on one machine's disk would vanish
    with that machine. A local session falls back on the folder that its owner has named in
    ``RISKLOOM_LOCAL_FOLDER``, or else on one in its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        default_folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/riskloom"
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE, default_folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique output path under the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/riskloom-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. An already cached DataFrame stays cached on exit."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def default_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Set a session config value within a ``with`` block, unless it is already set."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at the core count in local mode."""
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def count_machines(spark: SparkSession) -> int:
    """Return the number of hosts the application currently uses, including the driver's."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return 1 if is_local(spark) else len({executor.host() for executor in executors})


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan to one partition per core. Larger scans are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Iterative fits leave the cluster idle between short jobs, so concurrency improves utilization.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_timed(action: Callable[[], Result]) -> tuple[Result, float]:
    """Run ``action`` and return its result and the elapsed time in seconds."""
    start_time = time.perf_counter()
    result = action()
    return result, time.perf_counter() - start_time
