"""Jobs that profile and validate survey responses before training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import profiling
from riskloom.plans.inputs import RESPONSE_KEY, responses
from riskloom.questionnaire import FEATURES, LABEL
from riskloom.sources.tables import read_table

log = logging.getLogger(__name__)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the label and features of the first ``num_rows`` responses, ordered by key."""
    responses_df = responses(spark, data_dir).select(RESPONSE_KEY, LABEL, *FEATURES)
    return profiling.preview(responses_df, num_rows, RESPONSE_KEY)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table's shape and class distribution before any rows are dropped."""
    responses_df = responses(spark, data_dir)
    for row in profiling.preview(
        responses_df.select(RESPONSE_KEY, LABEL, *FEATURES)
    ).collect():
        log.info("Sample response: %s", row.asDict())
    shape = profiling.table_shape(responses_df, FEATURES).select(F.struct("*")).scalar()
    class_fraction = F.col("n_rows") / F.col("shape.total_rows")
    class_counts_df = profiling.class_distribution(responses_df, LABEL).withColumn(
        "shape", shape
    )
    return class_counts_df.select(
        LABEL, "n_rows", class_fraction.alias("row_share"), "shape.*"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's missing values and the responses missing only that feature."""
    return profiling.profile_missing_values(responses(spark, data_dir), FEATURES)


def codebook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refusal codes and invalid values that training would treat as ordinary numbers."""
    responses_df = responses(spark, data_dir)
    codebook_df = read_table(spark, data_dir, "feature_codebook")
    return profiling.count_codebook_violations(
        responses_df, codebook_df, FEATURES, RESPONSE_KEY
    )


def dropped_rows_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how dropping incomplete rows affects row count and positive rate by site and year."""
    responses_df = responses(spark, data_dir)
    return profiling.summarize_dropped_rows(
        responses_df, FEATURES, LABEL, by=["site_id", "survey_year"]
    )


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, sample standard deviation and range over complete responses."""
    return profiling.feature_moments(responses(spark, data_dir), FEATURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles per feature and survey year in a single scan."""
    responses_df = responses(spark, data_dir).dropna(subset=["survey_year"])
    return profiling.feature_quantiles(
        responses_df, FEATURES, ["survey_year"], PERCENTILES
    )
