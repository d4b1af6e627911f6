"""Spark session factory tuned for the bundled jobs. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from riskloom.runtime import SHUFFLE_PARTITIONS_SETTING, task_count

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study reuses more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording each expression's Python call site costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless overridden by the cluster configuration or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def create_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the Spark UI disabled. If ``master`` is omitted, Spark resolves it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    defaults = DEFAULT_SETTINGS | {SHUFFLE_PARTITIONS_SETTING: str(task_count(spark))}
    for setting, value in defaults.items():
        if not spark_conf.contains(setting):
            spark.conf.set(setting, value)
    return spark
