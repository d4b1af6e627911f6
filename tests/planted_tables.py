"""Synthetic test tables with labels from a known logistic model and some invalid values."""

import numpy as np
import pandas as pd
import pyarrow as pa

from riskloom.questionnaire import FEATURES, LABEL
from tests.awkward_tables import HEADER

# Maximum values of the non-binary features, and the true coefficients (log-odds per unit).
FEATURE_MAX_VALUES = {
    "genhlth": 5,
    "menthlth": 30,
    "physhlth": 30,
    "age": 13,
    "education": 6,
    "income": 8,
}
TRUE_COEFFICIENTS = {
    "highbp": 0.9,
    "highchol": 0.6,
    "bmi": 0.08,
    "genhlth": 0.4,
    "age": 0.15,
}


def build():
    """Build the response, request and CSV line tables, keyed by table name."""
    rng = np.random.default_rng(11)
    responses = _generate_interviews(rng, 9000)
    responses["survey_year"] = pd.array(
        rng.choice([2015, 2016, 2018, None], 9000), "Int32"
    )
    requests = _generate_interviews(rng, 600).drop(columns=LABEL)
    requests["received_at"] = pd.date_range(
        "2021-01-01", periods=600, freq="h", unit="us"
    )
    requests_with_duplicates = pd.concat([requests, requests.iloc[[5] * 200 + [6, 7]]])
    line_texts = [
        HEADER,
        *_generate_interviews(rng, 8000).to_csv(header=False, index=False).splitlines(),
        None,
    ]
    lines = pd.DataFrame({"file_name": "a.csv", "line_text": line_texts})
    lines["line_no"] = np.arange(1, len(lines) + 1, dtype="int32")
    return {
        "survey_responses": _to_keyed_arrow_table(responses, "response_id"),
        "screening_requests": _to_keyed_arrow_table(
            requests_with_duplicates, "request_id"
        ),
        "survey_csv_lines": _to_keyed_arrow_table(lines, "line_id"),
    }


def _generate_interviews(rng, num_rows):
    features = {
        name: rng.integers(0, FEATURE_MAX_VALUES.get(name, 1) + 1, num_rows) * 1.0
        for name in FEATURES
    }
    features["bmi"] = rng.normal(28, 6, num_rows).round(1)
    log_odds = (
        sum(
            coefficient * features[name]
            for name, coefficient in TRUE_COEFFICIENTS.items()
        )
        - 6.5
    )
    labels = (rng.logistic(size=num_rows) < log_odds) * 1.0
    pdf = pd.DataFrame({LABEL: labels, **features}, dtype=object)
    for edge_case_value in (None, np.nan, np.inf, -np.inf, 9.0):
        for row, column in zip(*np.nonzero(rng.random(pdf.shape) < 0.0005)):
            pdf.iat[row, column] = edge_case_value
    return pdf


def _to_keyed_arrow_table(pdf, key):
    columns = pdf.rename_axis(key).reset_index().items()
    return pa.table(
        {name: pa.array(values, from_pandas=False) for name, values in columns}
    )
