"""Test the training jobs against a reference logistic regression and brute-force AUC."""

import json
import re

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import training
from riskloom.plans.trends import request_drift
from riskloom.questionnaire import CODED_FEATURES, FEATURES, LABEL
from riskloom.sources.split_store import SplitStore
from riskloom.streaming.backfill import stream_score_requests
from tests.support import (
    ReferenceLogisticRegression,
    assert_probabilities,
    to_pandas_by_key,
    load_responses,
    to_matrix,
    pairwise_auc,
    sigmoid,
    standardized,
    copy_with_modified_responses,
)


@pytest.fixture(scope="module")
def splits(model_data):
    return dict(list(load_responses(model_data).groupby("split")))


@pytest.fixture(scope="module")
def exact(splits):
    return ReferenceLogisticRegression(
        to_matrix(splits["train"]), splits["train"].label
    )


@pytest.fixture(scope="module")
def requests(model_data):
    pdf = pd.read_parquet(f"{model_data}/screening_requests.parquet")
    return pdf.drop_duplicates("request_id").set_index("request_id").sort_index()


@pytest.fixture(scope="module")
def flipped_data(model_data, tmp_path_factory, splits):
    def flip_held_out_labels(pdf):
        pdf.loc[~pdf.response_id.isin(splits["train"].index), LABEL] = 1 - pdf[LABEL]

    return copy_with_modified_responses(
        model_data, tmp_path_factory.mktemp("flipped"), flip_held_out_labels
    )


@pytest.fixture(scope="module")
def stray_codes_data(model_data, tmp_path_factory):
    def inject_invalid_codes(pdf):
        pdf.loc[:4499, "income"] = 100.0 + np.arange(4500) % 1500

    return copy_with_modified_responses(
        model_data, tmp_path_factory.mktemp("stray"), inject_invalid_codes
    )


@pytest.mark.parametrize(
    "job, key, title, probability_of, allowance",
    [
        (
            training.train_logistic_regression,
            "lr",
            "Logistic Regression",
            sigmoid,
            0.001,
        ),
        (
            training.train_random_forest,
            "rf",
            "Random Forest",
            lambda raw: raw / 100,
            0.06,
        ),
        (
            training.train_gradient_boosting,
            "gbt",
            "Gradient Boosting Trees",
            lambda raw: sigmoid(2 * raw),
            0.05,
        ),
        (training.train_perceptron, "mlp", "Multi-Layer Perceptron (DNN)", None, 0.06),
    ],
)
def test_classifier_scores_test_split_and_writes_metrics(
    spark,
    model_data,
    tmp_path,
    splits,
    exact,
    job,
    key,
    title,
    probability_of,
    allowance,
):
    scored = to_pandas_by_key(job(spark, model_data, str(tmp_path), num_vms=3))
    test = splits["test"]
    assert scored.label.equals(test.label)
    assert scored.probability.between(0, 1).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()
    if probability_of:
        assert np.allclose(scored.probability, probability_of(scored.raw_score))
    if key == "lr":
        assert_probabilities(scored, test, exact.probability(to_matrix(test)))
    auc = pairwise_auc(scored.label, scored.raw_score)
    assert auc >= exact.auc(test) - allowance

    (metrics_file,) = (tmp_path / "metrics" / f"record={key}_3vm").glob("*.json")
    record = json.loads(metrics_file.read_text())
    confusion_counts = scored.value_counts(["prediction", "label"])
    outcomes = {"TP": (1, 1), "TN": (0, 0), "FP": (1, 0), "FN": (0, 1)}
    assert record["confusion"] == {
        name: confusion_counts.get(cell, 0) for name, cell in outcomes.items()
    }
    assert (record["algorithm"], record["num_vms"]) == (title, 3)
    assert record.get("network_architecture") == (
        "21->32->16->2" if key == "mlp" else None
    )
    assert record["auc_roc"] == pytest.approx(auc)
    assert record["recall"] == pytest.approx((scored.prediction == scored.label).mean())
    assert record["train_time"] > 0 and record["pred_time"] > 0


@pytest.mark.parametrize(
    "job, settings",
    [
        (training.train_logistic_regression, {"max_iter": 3}),
        (training.train_random_forest, {"num_trees": 3}),
        (training.train_gradient_boosting, {"num_trees": 2}),
        (training.train_perceptron, {"max_iter": 2}),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, model_data, flipped_data, job, settings
):
    baseline, flipped = (
        to_pandas_by_key(job(spark, data, **settings))
        for data in (model_data, flipped_data)
    )
    assert (baseline.label != flipped.label).all()
    assert np.allclose(baseline.raw_score, flipped.raw_score, rtol=0, atol=1e-9)


def test_max_train_rows_only_limits_model_fitting(
    spark, model_data, tmp_path, splits, reports
):
    out_dir = str(tmp_path)
    scored = training.train_logistic_regression(
        spark, model_data, out_dir, max_train_rows=900
    )
    assert to_pandas_by_key(scored).label.equals(splits["test"].label)
    assert int(re.search(r"Training on (\d+) rows", reports.text)[1]) == pytest.approx(
        900, abs=120
    )
    assert SplitStore(spark, out_dir).scaling().n_rows == sum(map(len, splits.values()))
    with pytest.raises(ValueError, match="not .'depth'."):
        training.train_random_forest(spark, model_data, depth=3)


def test_request_drift_ignores_non_training_responses(
    spark, model_data, tmp_path, splits
):
    def corrupt_non_training_rows(pdf):
        pdf.loc[~pdf.response_id.isin(splits["train"].index), ["income", LABEL]] = 77.0

    baseline, corrupted = (
        to_pandas_by_key(request_drift(spark, data), "feature")
        for data in (
            model_data,
            copy_with_modified_responses(
                model_data, tmp_path, corrupt_non_training_rows
            ),
        )
    )
    assert len(baseline) == len(FEATURES) and np.allclose(baseline, corrupted)


def test_random_forest_is_invariant_to_input_layout(spark, model_data, splits, exact):
    scored = to_pandas_by_key(training.repeatable_training(spark, model_data))
    assert scored.index.equals(splits["test"].index)
    assert np.abs(scored.probability_a - scored.probability_b).max() <= 1e-9
    assert (
        pairwise_auc(scored.label, scored.probability_a)
        >= exact.auc(splits["test"]) - 0.06
    )


def test_held_out_metrics_cover_both_splits(spark, model_data, splits, exact):
    metrics = to_pandas_by_key(training.held_out_metrics(spark, model_data), "split")
    assert list(metrics.index) == ["test", "val"]
    for split, row in metrics.iterrows():
        assert row.tp + row.tn + row.fp + row.fn == len(splits[split])
        assert row.auc_roc == pytest.approx(exact.auc(splits[split]), abs=0.001)
        assert (row.algorithm, row.num_vms) == ("Logistic Regression", 1)
        assert row.train_time > 0 and row.pred_time > 0


def test_pca_model_matches_numpy_svd_reference(spark, model_data, splits):
    train_features = to_matrix(splits["train"])
    train = standardized(train_features, train_features)
    test = standardized(to_matrix(splits["test"]), train_features)
    components = np.linalg.svd(train, full_matrices=False)[2][:10].T
    reference_model = ReferenceLogisticRegression(
        train @ components, splits["train"].label
    )
    scored = to_pandas_by_key(training.pca_logistic_regression(spark, model_data))
    assert_probabilities(
        scored, splits["test"], reference_model.probability(test @ components)
    )


@pytest.mark.parametrize("tables", ["model_data", "awkward_data", "stray_codes_data"])
def test_imputed_model_scores_incomplete_responses(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    responses = load_responses(data_dir, usable=False)
    train_mask = responses.split == "train"
    test_mask = responses.split == "test"
    features = responses[list(FEATURES)].where(np.isfinite)
    imputed = features.fillna(features[train_mask].quantile(0.5, interpolation="lower"))
    one_hot_columns = [
        imputed[name] == value
        for name in CODED_FEATURES
        for value in set(imputed[name][train_mask])
    ]
    design_matrix = np.column_stack(
        [imputed.drop(columns=list(CODED_FEATURES)), *one_hot_columns]
    )
    reference_model = ReferenceLogisticRegression(
        design_matrix[train_mask], responses.label[train_mask], strength=0.01
    )

    scored = to_pandas_by_key(training.imputed_encoded_model(spark, data_dir))
    assert_probabilities(
        scored,
        responses[test_mask],
        reference_model.probability(design_matrix[test_mask]),
    )
    assert (scored.n_filled == features[test_mask].isna().sum(axis=1)).all()


def test_stream_scoring_returns_one_result_per_request(
    spark, model_data, exact, requests
):
    is_complete = np.isfinite(to_matrix(requests)).all(axis=1)
    results = to_pandas_by_key(stream_score_requests(spark, model_data), "request_id")
    assert results.index.equals(requests.index)
    assert (results.status == np.where(is_complete, "scored", "incomplete")).all()
    assert results[~is_complete][["probability", "prediction"]].isna().all(axis=None)
    expected = exact.probability(to_matrix(requests[is_complete]))
    assert_probabilities(results[is_complete], requests[is_complete], expected)
