"""Readers that load job input tables with the schemas the operators expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.splitting import SplitRule
from riskloom.operators.stages import FeatureStages
from riskloom.questionnaire import FEATURES, LABEL
from riskloom.sources.tables import read_table
from riskloom.study import Preparation

RESPONSE_KEY = "response_id"
RESPONSE_SPLITS = SplitRule(RESPONSE_KEY)

# The study standardizes before splitting so that all splits share the same scale.
RESPONSE_PREPARATION = Preparation(FEATURES, LABEL, RESPONSE_SPLITS, scale_on="all")
EXPORT_PREPARATION = Preparation(FEATURES, LABEL, SplitRule("line_id"), scale_on="all")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered survey responses."""
    return read_table(spark, data_dir, "survey_responses")


def read_valid_responses(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the key, ``label`` and features of responses with finite features and a 0/1 label."""
    return RESPONSE_PREPARATION.usable(responses(spark, data_dir), keep)


def read_response_vectors(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read valid responses and assemble their unscaled values into a ``features`` array."""
    return FeatureStages(FEATURES).transform(
        read_valid_responses(spark, data_dir, keep)
    )


def read_deduplicated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key and features of screening requests, deduplicated by ``request_id``."""
    requests_df = read_table(spark, data_dir, "screening_requests")
    return requests_df.select("request_id", *FEATURES).dropDuplicates(["request_id"])


def scored_rows(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read earlier runs' predictions on held-out responses, optionally filtered to one split."""
    scored_df = read_table(spark, data_dir, "scored_rows").withColumnRenamed(
        "true_label", "label"
    )
    return scored_df if split is None else scored_df.filter(F.col("split") == split)
