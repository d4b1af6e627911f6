"""Jobs that build feature vectors from survey responses."""

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.cleaning import drop_incomplete, count_rows_by_validity
from riskloom.operators.encoding import Encoding
from riskloom.operators.imputation import Filling
from riskloom.operators.stages import FeatureStages, fit_stages
from riskloom.plans.inputs import (
    RESPONSE_KEY,
    RESPONSE_SPLITS,
    read_deduplicated_requests,
    read_response_vectors,
    responses,
    read_valid_responses,
)
from riskloom.questionnaire import (
    CODED_FEATURES,
    FEATURES,
    IMPUTATION_STRATEGIES,
    LABEL,
)
from riskloom.runtime import resolve_output_folder
from riskloom.sources.model_files import load_model, save_model

log = logging.getLogger(__name__)


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop responses with missing feature values and return the rest unchanged."""
    complete_df = drop_incomplete(responses(spark, data_dir), FEATURES)
    return complete_df.select(
        RESPONSE_KEY,
        "site_id",
        "survey_year",
        "interview_mode",
        LABEL,
        *FEATURES,
        "remarks",
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each valid response and log why other rows are excluded."""
    counts_df = count_rows_by_validity(responses(spark, data_dir), FEATURES, LABEL)
    log.info("Responses by usability: %s", dict(counts_df.collect()))
    return read_response_vectors(spark, data_dir)


def standardize_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all splits using train split statistics to avoid data leakage."""
    valid_df = read_valid_responses(spark, data_dir)
    stages = fit_stages(RESPONSE_SPLITS.part(valid_df, "train"), FEATURES)
    scaled_df = stages.transform(RESPONSE_SPLITS.assign(valid_df))
    return scaled_df.select(RESPONSE_KEY, "split", "label", "features")


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with values learned from the train split instead of dropping rows."""
    responses_df = responses(spark, data_dir)
    imputer = Filling.fit(
        RESPONSE_SPLITS.part(responses_df, "train"), IMPUTATION_STRATEGIES
    )
    stages = FeatureStages(FEATURES).then(imputer.expressions())
    imputed_df = stages.transform(RESPONSE_SPLITS.assign(responses_df))
    return imputed_df.select(RESPONSE_KEY, "split", "features", "n_filled")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode interview mode and coded features using train split categories."""
    index_cols = {"interview_mode": "mode_index"} | {
        name: f"{name}_index" for name in CODED_FEATURES
    }
    responses_df = responses(spark, data_dir).select(RESPONSE_KEY, *index_cols)
    encoder = Encoding.fit(
        RESPONSE_SPLITS.part(responses_df, "train"), list(index_cols)
    )
    indexed_df = encoder.indexed(responses_df, index_cols).select(
        RESPONSE_KEY, *index_cols.values()
    )
    one_hot_arrays = [
        encoder.one_hot(name, F.col(index_col))
        for name, index_col in index_cols.items()
    ]
    return indexed_df.withColumn("encoded", F.concat(*one_hot_arrays))


def apply_feature_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit median imputation and scaling on the train split, save them, and transform requests.

    The pipeline is reloaded from ``models/feature_stages`` before it is applied, just as it would
    be in another application.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    train_df = RESPONSE_SPLITS.part(responses(spark, data_dir), "train").select(
        *FEATURES
    )
    stages = fit_stages(train_df, FEATURES, fill=dict.fromkeys(FEATURES, "median"))
    save_model(spark, stages.bundle(), out_dir, "feature_stages")
    requests_df = load_model(out_dir, "feature_stages").transform(
        read_deduplicated_requests(spark, data_dir)
    )
    return requests_df.select(
        "request_id", vector_to_array("features").alias("features"), "n_filled"
    )
