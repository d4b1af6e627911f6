"""Tests for isotonic recalibration against the min-max reference formula."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.recalibration import fit_isotonic_steps, recalibrate
from riskloom.plans.run_quality import recalibrate_probabilities
from riskloom.runtime import create_small_dataframe


def reference_isotonic_fit(labels, probabilities):
    """For each probability p, compute max over a <= p of min over b >= p of mean label in [a, b]."""
    label_stats = labels.groupby(probabilities + 0.0).agg(["sum", "count"])
    sums, counts = (
        np.append(0, label_stats[name].cumsum()) for name in ("sum", "count")
    )
    means = (sums[1:] - sums[:-1, None]) / np.maximum(counts[1:] - counts[:-1, None], 1)
    suffix_min = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return label_stats.index, np.triu(suffix_min).max(axis=0)


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data", "empty_data"])
def test_each_run_is_calibrated_on_its_own_validation_split(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = pd.read_parquet(f"{data_dir}/scored_rows.parquet")
    scores = scores[scores.probability.between(0, 1)]
    calibrated = (
        recalibrate_probabilities(spark, data_dir).toPandas().sort_values("probability")
    )
    assert len(calibrated) == (scores.split == "test").sum()
    for run_id, rows in calibrated.groupby("run_id"):
        val = scores[
            (scores.run_id == run_id)
            & (scores.split == "val")
            & scores.true_label.isin([0, 1])
        ]
        if val.empty:
            assert rows.calibrated.isna().all()
        else:
            expected = np.interp(
                rows.probability,
                *reference_isotonic_fit(val.true_label, val.probability),
            )
            assert np.allclose(rows.calibrated, expected, rtol=0, atol=1e-12)
            assert rows.calibrated.is_monotonic_increasing


def test_recalibration_interpolates_linearly_and_clips_out_of_range(spark):
    values = [(0.2, 0), (0.4, 1), (0.5, 0), (0.8, 1), (0.9, 2), (1.5, 0)]
    steps = fit_isotonic_steps(
        create_small_dataframe(spark, values, "probability double, label int")
    )
    input_df = create_small_dataframe(
        spark, zip([0.0, 0.3, 0.45, 0.65, 1.0, None]), "probability double"
    )
    calibrated = [row.calibrated for row in recalibrate(input_df, steps).collect()]
    assert calibrated == pytest.approx([0, 0.25, 0.5, 0.75, 1])
