"""Tests that training partition sizes are bounded regardless of the input file layout."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from riskloom.jobs import discover_jobs
from riskloom.operators import classifiers

ROWS_PER_PARTITION = 400


class FitReached(Exception):
    """Raised to abort a job at its first fit and report the largest training partition size."""


@pytest.fixture(autouse=True)
def small_partitions(monkeypatch):
    monkeypatch.setattr(classifiers, "_ROWS_PER_PARTITION", ROWS_PER_PARTITION)


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_oversized_partition_of_duplicates_is_repartitioned_without_data_loss(spark):
    df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "IF(id < 4000, 1, NULL) AS answer"
    )
    repartitioned_df = classifiers.repartition_if_oversized(df)
    assert max_partition_size(repartitioned_df) <= ROWS_PER_PARTITION
    assert dict(repartitioned_df.groupBy("answer").count().collect()) == {
        1: 4000,
        None: 1000,
    }


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_small_partitions_are_not_shuffled(spark, n_rows):
    df = spark.range(0, n_rows, numPartitions=2)
    assert classifiers.repartition_if_oversized(df) is df


@pytest.mark.parametrize(
    "job, options",
    [
        ("chi_square_logistic_regression", {}),
        ("pca_logistic_regression", {}),
        ("imputed_encoded_model", {}),
        ("held_out_metrics", {}),
        ("train_logistic_regression", {}),
        ("stream_score_requests", {}),
    ],
)
def test_job_fits_on_bounded_partitions(spark, model_data, monkeypatch, job, options):
    def fake_fit(_, train_df):
        raise FitReached(max_partition_size(train_df))

    monkeypatch.setattr(LogisticRegression, "fit", fake_fit)
    with pytest.raises(FitReached) as exc_info:
        discover_jobs()[job](spark, model_data, **options)
    assert exc_info.value.args[0] <= ROWS_PER_PARTITION
