"""Streaming aggregations for data and model monitoring."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.numeric import all_finite
from riskloom.functions.outcomes import accuracy, sensitivity, specificity
from riskloom.functions.vectors import feature_name_at
from riskloom.operators.confusion import count_outcomes
from riskloom.operators.profiling import slot_moments
from riskloom.questionnaire import FEATURES, LABEL
from riskloom.runtime import SHUFFLE_PARTITIONS_SETTING, task_count
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.control import start_stream

LATE_AFTER_HOURS = 168


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation, stored with one row per ``key``.

    No watermark is set, because late rows must always be counted. The state stays small since it
    holds one partial aggregate per key, and keys identify time periods rather than rows. Each
    micro-batch upserts the new totals for the keys it changed, so retries are idempotent.
    """

    summarize: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]

    def start(
        self, stream: DataFrame, folder: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that maintains the summary of ``stream`` in ``<folder>/summary``."""

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            self._table(batch_df.sparkSession, folder).upsert(batch_df)

        # Each state partition writes a file per batch, so use few for these low-cardinality keys.
        settings = {
            SHUFFLE_PARTITIONS_SETTING: max(task_count(stream.sparkSession) // 16, 2)
        }
        return start_stream(
            self.summarize(stream), upsert_batch, folder, interval, settings
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the summary as of the last written micro-batch."""
        return self._table(spark, folder).read()

    def _table(self, spark: SparkSession, folder: str) -> KeyedTable:
        return KeyedTable(spark, f"{folder}/summary", self.key)


def classes_by_month(responses: DataFrame) -> DataFrame:
    """Compute class counts, late-arrival counts and prevalence per interview month."""
    positives = F.count_if(F.col(LABEL) == 1)
    negatives = F.count_if(F.col(LABEL) == 0)
    is_late = F.expr(
        f"received_at > interviewed_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
    )
    return (
        responses.filter(F.col("interviewed_at").isNotNull())
        .groupBy(F.trunc(F.to_date("interviewed_at"), "month").alias("month_start"))
        .agg(
            positives.alias("n_positive"),
            negatives.alias("n_negative"),
            (F.count("*") - positives - negatives).alias("n_other"),
            F.count_if(is_late).alias("n_late"),
            F.try_divide(positives, positives + negatives).alias("prevalence"),
        )
    )


def moments_by_year(responses: DataFrame) -> DataFrame:
    """Compute each feature's yearly mean and sample standard deviation over complete responses."""
    complete_df = responses.filter(
        F.col("survey_year").isNotNull() & all_finite(FEATURES)
    )
    moments = slot_moments(complete_df, FEATURES, by=["survey_year"])
    return moments.select(
        "survey_year", feature_name_at(FEATURES), "n_rows", "mean", "std"
    )


def outcomes_by_day(scored: DataFrame) -> DataFrame:
    """Compute confusion matrix counts and derived metrics per run and scoring date."""
    with_day = scored.withColumn("scored_day", F.to_date("scored_at"))
    counts = count_outcomes(with_day, ["run_id", "scored_day"])
    return counts.select("*", accuracy(), sensitivity(), specificity())


CLASS_MONITOR = Monitor(classes_by_month, ("month_start",))
MOMENT_MONITOR = Monitor(moments_by_year, ("survey_year", "feature"))
OUTCOME_MONITOR = Monitor(outcomes_by_day, ("run_id", "scored_day"))
