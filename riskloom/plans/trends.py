"""Jobs that report prevalence and drift across answers, sites, years and screening requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import population
from riskloom.plans.inputs import (
    RESPONSE_SPLITS,
    read_deduplicated_requests,
    responses,
    read_valid_responses,
)
from riskloom.questionnaire import FEATURES, LABEL


def prevalence_by_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prevalence for each answer to each question, including missing answers."""
    return population.prevalence_by_answer(responses(spark, data_dir), FEATURES, LABEL)


def prevalence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's yearly prevalence with its previous year and the all-site prevalence."""
    trend_df = population.prevalence_trend(
        responses(spark, data_dir), LABEL, "site_id", "survey_year"
    )
    return trend_df.withColumnsRenamed(
        {"change": "yearly_change", "overall_prevalence": "all_sites_prevalence"}
    )


def feature_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift relative to the first survey year."""
    drift_df = population.feature_drift(
        responses(spark, data_dir), FEATURES, "survey_year"
    )
    return drift_df.withColumnRenamed("base_period", "base_year")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training data and the screening requests."""
    train_df = RESPONSE_SPLITS.part(read_valid_responses(spark, data_dir), "train")
    baseline_df = train_df.select(F.lit(0).alias("origin"), *FEATURES)
    requests_df = read_deduplicated_requests(spark, data_dir).select(
        F.lit(1).alias("origin"), *FEATURES
    )
    drift_df = population.feature_drift(
        baseline_df.union(requests_df), FEATURES, "origin"
    )
    return drift_df.select("feature", F.col("n_rows").alias("n_requests"), "distance")
