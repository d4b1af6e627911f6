"""Assertion helpers and brute-force reference implementations shared by the tests."""

import hashlib
import math
import shutil
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from riskloom.questionnaire import FEATURES, LABEL


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df, statement, data_dir):
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance and NaNs treated as equal."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def _order(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.11e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def hash_bucket(key, seed=42):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 10_000


def load_responses(data_dir, usable=True):
    """Load responses labeled 0 or 1, indexed by ID, with ``bucket`` and ``split`` columns."""
    pdf = pd.read_parquet(f"{data_dir}/survey_responses.parquet").set_index(
        "response_id"
    )
    pdf = pdf[pdf[LABEL].isin([0, 1])].rename(columns={LABEL: "label"}).sort_index()
    if usable:
        pdf = pdf[np.isfinite(to_matrix(pdf)).all(axis=1)]
    pdf = pdf.assign(bucket=[hash_bucket(response_id) for response_id in pdf.index])
    split = np.select([pdf.bucket < 7000, pdf.bucket < 8500], ["train", "val"], "test")
    return pdf.assign(split=split)


def copy_with_modified_responses(data_dir, folder, mutate):
    """Copy requests and responses to ``folder``; ``mutate`` edits the loaded responses in place."""
    pdf = pd.read_parquet(f"{data_dir}/survey_responses.parquet")
    mutate(pdf)
    pdf[["response_id", LABEL, *FEATURES]].to_parquet(
        folder / "survey_responses.parquet"
    )
    shutil.copyfile(
        f"{data_dir}/screening_requests.parquet", folder / "screening_requests.parquet"
    )
    return str(folder)


def to_pandas_by_key(df, key="response_id"):
    return df.toPandas().set_index(key).sort_index()


def assert_probabilities(scored_pdf, input_pdf, expected):
    assert scored_pdf.index.equals(input_pdf.index)
    errors = np.abs(scored_pdf.probability - expected)
    assert errors.max() < 0.02 and errors.mean() < 0.002
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()


def to_matrix(pdf, columns=FEATURES):
    return pdf[list(columns)].to_numpy(dtype=float)


def standardized(values, reference):
    stddevs = reference.std(axis=0, ddof=1)
    has_variance = reference.min(axis=0) < reference.max(axis=0)
    return np.where(
        has_variance,
        (values - reference.mean(axis=0)) / np.where(has_variance, stddevs, 1),
        0.0,
    )


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


class ReferenceLogisticRegression:
    """Logistic regression that minimizes mean log loss on standardized features by Newton's method."""

    def __init__(self, features, labels, strength=0.0, row_weights=1.0):
        self.basis = features
        design_matrix = self._design(features)
        labels = np.asarray(labels)
        penalty = np.diag([0.0] + [strength] * features.shape[1])
        weighted_transpose = design_matrix.T * row_weights / len(labels)
        self.weights = np.zeros(design_matrix.shape[1])
        for _ in range(25):
            probabilities = sigmoid(design_matrix @ self.weights)
            gradient = (
                weighted_transpose @ (probabilities - labels) + penalty @ self.weights
            )
            if np.abs(gradient).max() < 1e-12:
                break
            hessian = (
                weighted_transpose * (probabilities * (1 - probabilities))
            ) @ design_matrix + penalty
            # A small ridge term keeps the Hessian invertible with constant or collinear features.
            self.weights -= np.linalg.solve(
                hessian + 1e-9 * np.eye(len(gradient)), gradient
            )

    def _design(self, features):
        return np.column_stack(
            [np.ones(len(features)), standardized(features, self.basis)]
        )

    def probability(self, features):
        return sigmoid(self._design(features) @ self.weights)

    def auc(self, pdf):
        return pairwise_auc(pdf.label, self.probability(to_matrix(pdf)))


def pairwise_concordance(labels, scores):
    """Score each positive-negative pair: 1 if the positive ranks higher, 0.5 if tied, else 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, np.newaxis]
    negatives = scores[labels == 0]
    return (positives > negatives) + 0.5 * (positives == negatives)


def pairwise_auc(labels, scores):
    return float(pairwise_concordance(labels, scores).mean())


def get_file_mtimes(folder):
    """Return the modification time of every file under ``folder``, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
