"""Tests for model jobs on single-class, zero-variance and empty data."""

import pyarrow as pa
import pytest

from riskloom.operators.classifiers import (
    ALGORITHMS,
    fit,
    compute_model_auc,
    score,
    training_set,
)
from riskloom.plans import training
from riskloom.questionnaire import FEATURES, LABEL
from tests import awkward_tables


def write_with_constant_columns(folder, columns, value):
    table = awkward_tables.build()["survey_responses"]
    for name in columns:
        table = table.set_column(
            table.schema.names.index(name), name, pa.repeat(value, len(table))
        )
    return awkward_tables.write(folder, {"survey_responses": table})


@pytest.fixture(scope="module")
def negative_data(tmp_path_factory):
    return write_with_constant_columns(
        tmp_path_factory.mktemp("negative"), [LABEL], 0.0
    )


@pytest.fixture(scope="module")
def constant_data(tmp_path_factory):
    return write_with_constant_columns(
        tmp_path_factory.mktemp("constant"), FEATURES, 0.3
    )


@pytest.mark.parametrize("label", [0.0, 1.0])
@pytest.mark.parametrize("algorithm", ALGORITHMS, ids=lambda algorithm: algorithm.key)
def test_single_class_model_predicts_that_class(spark, algorithm, label):
    df = spark.range(40).selectExpr(
        "id", f"{label}D AS label", "array(id / 9, 1D) AS features"
    )
    with training_set(df, "id") as train_df:
        model = fit(algorithm.build(2), train_df)
    assert {row.prediction for row in score(model, df).collect()} == {label}
    assert compute_model_auc(model, df) is None


@pytest.mark.parametrize(
    "job",
    [
        training.train_logistic_regression,
        training.chi_square_logistic_regression,
        training.pca_logistic_regression,
        training.imputed_encoded_model,
        training.held_out_metrics,
    ],
)
def test_training_on_empty_data_raises(spark, empty_data, job):
    with pytest.raises(ValueError, match="no rows to train on"):
        job(spark, empty_data)
