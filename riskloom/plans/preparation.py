"""Jobs that split the data and write training-ready datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import profiling
from riskloom.operators.splitting import assign_random_splits
from riskloom.plans.inputs import (
    EXPORT_PREPARATION,
    RESPONSE_KEY,
    RESPONSE_PREPARATION,
    RESPONSE_SPLITS,
    responses,
    read_valid_responses,
)
from riskloom.questionnaire import CSV_HEADER_MARKER, FEATURES, LABEL
from riskloom.runtime import resolve_output_folder
from riskloom.sources.split_store import PeriodStore, SplitStore
from riskloom.sources.tables import table_path
from riskloom.study import ROW_KEY, Preparation, prepare_csv, prepare_table


def get_or_build_export_splits(
    spark: SparkSession, data_dir: str, out_dir: str
) -> SplitStore:
    """Return the prepared CSV export splits, building them if they are missing or stale."""
    store = SplitStore(spark, out_dir)
    path = table_path(data_dir, "survey_csv_lines")
    prepare_csv(EXPORT_PREPARATION, path, spark.read.parquet, store, CSV_HEADER_MARKER)
    return store


def get_or_build_response_splits(
    spark: SparkSession, data_dir: str, out_dir: str
) -> SplitStore:
    """Return the prepared response splits, building them if they are missing or stale."""
    store = SplitStore(spark, out_dir)
    prepare_table(RESPONSE_PREPARATION, table_path(data_dir, "survey_responses"), store)
    return store


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each response to split 0 or 1 using a reproducible 70/30 random split."""
    return assign_random_splits(
        responses(spark, data_dir).select(RESPONSE_KEY), [0.7, 0.3], RESPONSE_KEY
    )


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each response to train, val or test by key hash, consistently across clusters."""
    return RESPONSE_SPLITS.assign(responses(spark, data_dir).select(RESPONSE_KEY))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each split's class balance and feature means with the full dataset."""
    assigned_df = RESPONSE_SPLITS.assign(read_valid_responses(spark, data_dir))
    return profiling.split_balance(assigned_df, FEATURES)


def prepare_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write standardized splits of the raw CSV exports to ``splits`` and return them."""
    return get_or_build_export_splits(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    ).read()


def prepare_keyless_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write standardized splits using only the label and features, ignoring the key column."""
    store = SplitStore(spark, resolve_output_folder(spark, out_dir))
    preparation = Preparation(FEATURES, LABEL, scale_on="all")
    prepare_table(preparation, table_path(data_dir, "survey_responses"), store)
    return store.read().drop(ROW_KEY)


def read_validation_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the response splits and read back only the validation split.

    The write runs twice to simulate a scheduler retry and must be idempotent.
    """
    store = SplitStore(spark, resolve_output_folder(spark, out_dir))
    valid_df = read_valid_responses(spark, data_dir)
    scaler = RESPONSE_PREPARATION.fit(valid_df)
    prepared_df = RESPONSE_PREPARATION.apply(valid_df, scaler)
    for _ in range(2):
        store.write(prepared_df, scaler)
    return store.read("val")


def append_survey_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write earlier survey years to ``periods``, then append the latest using the saved scaler.

    Existing rows stay valid for models already trained on them. The append runs twice to
    simulate a scheduler retry and must be idempotent.
    """
    year = F.col("survey_year")
    store = PeriodStore(spark, resolve_output_folder(spark, out_dir), "survey_year")
    valid_df = read_valid_responses(spark, data_dir, keep=["survey_year"])
    latest_year = valid_df.agg(F.max(year)).first()[0]

    historical_df = valid_df.filter(year < latest_year)
    scaler = RESPONSE_PREPARATION.fit(historical_df)
    store.write(RESPONSE_PREPARATION.apply(historical_df, scaler), scaler)

    if latest_year is not None:
        latest_df = RESPONSE_PREPARATION.apply(
            valid_df.filter(year == latest_year), store.scaling()
        )
        for _ in range(2):
            store.write_period(latest_df, latest_year)
    return store.read()
