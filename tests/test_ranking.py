"""Tests for ranking metrics against pairwise references, MLlib and hand-computed values."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from riskloom.operators.evaluation import evaluate, tune_thresholds
from riskloom.operators.ranking import (
    auc_interval,
    binned_auc,
    cumulative_gains,
    roc_auc,
)
from riskloom.plans import run_quality
from riskloom.runtime import create_small_dataframe
from riskloom.statements import sql_statements
from tests.support import pairwise_concordance, pairwise_auc, run_sql

POSITIVE_SCORES = [0.9, 0.7, 0.4, 0.2]
NEGATIVE_SCORES = [0.7, 0.4, 0.3, 0.2, 0.1, 0.1]


@pytest.fixture(scope="module")
def ten_rows(spark):
    pairs = [(1.0, score) for score in POSITIVE_SCORES] + [
        (0.0, score) for score in NEGATIVE_SCORES
    ]
    rows = [(label, score, score, float(score > 0.5)) for label, score in pairs]
    schema = "label double, raw_score double, probability double, prediction double"
    return create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="module")
def hard_scores():
    """Return groups whose score distributions break equal-width or equal-frequency binning."""
    rng = np.random.default_rng(3)
    size = 6000
    common_labels = rng.random(size) < 0.4
    rare_labels = np.arange(size) < 3
    noise = rng.normal(size=size)
    groups = {
        "narrow": (common_labels, 0.5 + 1e-12 * (noise + common_labels)),
        "wide": (common_labels, np.exp(100 * (noise + common_labels))),
        "spike": (
            common_labels,
            np.where(rng.random(size) < 0.6, 0.0, noise + common_labels),
        ),
        "ends": (
            common_labels,
            np.where(np.abs(noise) > 1, noise * inf, noise + common_labels),
        ),
        "few positives": (rare_labels, noise),
        None: (~rare_labels, noise),
    }
    return pd.concat(
        pd.DataFrame(
            {"group": name, "label": labels.astype(float), "raw_score": scores}
        )
        for name, (labels, scores) in groups.items()
    )


def filter_by_group(scores, group):
    return scores[scores.group.isna() if group is None else scores.group == group]


def test_metrics_match_hand_computed_values(ten_rows):
    expected = (2, 5, 1, 2, 0.7, 0.770833, 0.695238, 0.7, 0.690110, 0.5, 0.833333)
    assert tuple(evaluate(ten_rows).first()) == pytest.approx(expected, abs=1e-6)


def test_metrics_match_mllib(ten_rows):
    metrics = evaluate(ten_rows).first()
    mllib_metric_names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "weighted_f1": "f1",
    }
    for column, metric_name in mllib_metric_names.items():
        evaluator = MulticlassClassificationEvaluator(metricName=metric_name)
        assert metrics[column] == pytest.approx(
            evaluator.evaluate(ten_rows.drop("probability"))
        )
    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="raw_score", numBins=0
    )
    assert metrics.auc_roc == pytest.approx(auc_evaluator.evaluate(ten_rows))


def test_empty_input_returns_zero_counts_and_null_auc(ten_rows):
    metrics = evaluate(ten_rows.limit(0)).first().asDict()
    assert metrics.pop("auc_roc") is None and set(metrics.values()) == {0}


@pytest.mark.parametrize("cuts", [[], [0.4], [0.1, 0.2, 0.25, 0.7, 5.0]])
def test_auc_is_independent_of_range_boundaries(ten_rows, cuts):
    assert roc_auc(ten_rows, cuts=cuts).first().auc_roc == 18.5 / 24


def test_auc_treats_signed_zeros_as_ties_and_excludes_nan(spark):
    df = create_small_dataframe(
        spark, [(1, 0.0), (0, -0.0), (1, nan)], "label int, raw_score double"
    )
    assert tuple(roc_auc(df, cuts=[0.0]).first()) == (1, 1, 0.5)


@pytest.mark.parametrize("measure, tolerance", [(roc_auc, 1e-12), (binned_auc, 0.0011)])
def test_auc_matches_pairwise_reference_on_pathological_scores(
    spark, hard_scores, measure, tolerance
):
    results = measure(spark.createDataFrame(hard_scores), ["group"]).collect()
    assert len(results) == 6
    for group, n_positive, n_negative, auc in results:
        rows = filter_by_group(hard_scores, group)
        assert (n_positive, n_positive + n_negative) == (rows.label.sum(), len(rows))
        assert auc == pytest.approx(
            pairwise_auc(rows.label, rows.raw_score), abs=tolerance
        )


def test_auc_standard_error_matches_delong(spark, hard_scores):
    for result in auc_interval(spark.createDataFrame(hard_scores), ["group"]).collect():
        rows = filter_by_group(hard_scores, result.group)
        concordance = pairwise_concordance(rows.label, rows.raw_score)
        variance = sum(
            concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
        assert result.std_error == pytest.approx(np.sqrt(variance))


def test_tunes_threshold_for_single_model(ten_rows):
    result = tune_thresholds(ten_rows, ten_rows.where("label = 0")).first()
    assert tuple(result) == pytest.approx((0.4, 3 / 4, 4 / 6, 0, 4 / 6))


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data", "empty_data"])
def test_binned_auc_job_approximates_exact_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(run_sql(sql_statements()["roc_auc"], data_dir)[1])
    binned = sorted(run_quality.roc_auc_binned(spark, data_dir).collect())
    assert [tuple(row) for row in binned] == [
        pytest.approx(row, abs=0.0011) for row in exact
    ]


def test_cumulative_gains_respects_screening_budget_and_prorates_ties(spark):
    tied_rows = [(1, float(i < 40), 0.5) for i in range(200)]
    ranked_rows = [
        (2, label, score)
        for score, label in [(9.0, 1.0), (5.0, 1.0), (5.0, 0.0), (5.0, 0.0)]
    ]
    rows = tied_rows + ranked_rows + [(2, 0.0, 1.0)] * 6
    scored_df = create_small_dataframe(
        spark, rows, "run int, label double, raw_score double"
    )
    assert sorted(cumulative_gains(scored_df, [1, 20], ["run"]).collect()) == [
        pytest.approx((1, 1, 0.5, 2, 0.4, 0.01, 1)),
        pytest.approx((1, 20, 0.5, 40, 8, 0.2, 1)),
        (2, 1, None, 0, 0, 0, None),
        pytest.approx((2, 20, 5.0, 2, 4 / 3, 2 / 3, 10 / 3)),
    ]
