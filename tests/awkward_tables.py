"""Small tables of edge cases. All rows, including the malformed text, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.questionnaire import CSV_HEADER_MARKER, FEATURES, LABEL

HEADER = ",".join([CSV_HEADER_MARKER, *map(str.title, FEATURES)])
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, -0.0, -1.5, 0.5, 77.0]
EDGE_CASE_TEXTS = ["web", "Web", "", None, "it's ${x} \\ __THIS__", "\u00e9", "e\u0301"]
EDGE_CASE_FIELDS = [
    *[
        "",
        "  ",
        " 3 ",
        "+1",
        "-0",
        "1.",
        ".5",
        "2E1",
        "1e-400",
        "1e999",
        "-1e999",
        "1e",
        ".",
        "-",
    ],
    *[
        "NaN",
        "nan",
        "inf",
        "Infinity",
        "1f",
        "1d",
        "0x1p3",
        "1_0",
        "1/2",
        "1 2",
        "\t1",
        "1\n",
    ],
    *['"1"', "\uff11", "no", "2147483648", "-2147483648", "9223372036854775808"],
]

# Daylight saving time starts on this night in the session time zone, and the month ends soon after.
START_TIME = datetime(2021, 3, 14, 1, 30)


def build():
    """Build all edge-case tables, keyed by table name."""
    rng = random.Random(7)
    return {
        "survey_responses": _table(_generate_responses(rng), survey_year=pa.int32()),
        "screening_requests": _table(_generate_requests(rng)),
        "survey_csv_lines": _table(_generate_export_lines(rng), line_no=pa.int32()),
        "archive_csv_lines": _table(
            _generate_archive_lines(rng), line_no=pa.int32(), survey_year=pa.int32()
        ),
        "scored_rows": _table(_generate_scored_rows(rng)),
        "model_runs": _table(_generate_model_runs(), num_vms=pa.int32()),
        "metric_records": _table(_generate_metric_records(rng), num_vms=pa.int32()),
        "metric_files": _table(_generate_metric_files(rng)),
        "feature_codebook": _table(_generate_codebook(), slot=pa.int32()),
    }


def write(folder, tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _table(rows, **type_overrides):
    table = pa.Table.from_pylist(list(rows))
    return table.cast(
        pa.schema([(f.name, type_overrides.get(f.name, f.type)) for f in table.schema])
    )


def _generate_answers(rng):
    answers = {name: float(rng.randint(0, 3)) for name in FEATURES}
    answers |= {
        "bmi": round(rng.gauss(28, 6), 1),
        "stroke": 0.1,
        "veggies": answers["fruits"],
    }
    for name in rng.sample(FEATURES, rng.choice([0, 0, 0, 1, 1, 2])):
        if name not in ("stroke", "fruits", "veggies"):
            answers[name] = rng.choice(EDGE_CASE_NUMBERS)
    return answers


def _generate_responses(rng):
    for response_id in [-5, 0, 2**62, *range(1, 500)]:
        interviewed_at = START_TIME + timedelta(hours=rng.randint(-400, 500))
        delay = timedelta(hours=168, microseconds=rng.choice([-1, 0, 1]))
        answers = _generate_answers(rng)
        label = float(rng.random() < (0.6 if answers["fruits"] > 1 else 0.1))
        yield {
            "response_id": response_id,
            "site_id": rng.choice([17, 17, 17, 2, response_id % 40, None]),
            "survey_year": rng.choice([2015, 2016, 2016, 2018, None]),
            "interviewed_at": rng.choice([interviewed_at] * 9 + [None]),
            "received_at": interviewed_at + delay,
            "interview_mode": rng.choice([*EDGE_CASE_TEXTS, f"m{response_id % 90}"]),
            LABEL: rng.choice([label] * 12 + [None, nan, 2.0]),
            **answers,
            "remarks": rng.choice([None, 'said "no",\nthen left ']),
        }


def _generate_requests(rng):
    rows = [
        {
            "request_id": request_id,
            "received_at": START_TIME + timedelta(hours=request_id),
            **_generate_answers(rng),
        }
        for request_id in range(60)
    ]
    return rows + [rows[3]] * 30 + rows[:5]


def _generate_csv_lines(rng, header, num_rows):
    num_columns = len((header or HEADER).split(","))
    yield header
    for _ in range(num_rows):
        fields = [rng.choice(["0", "1", "1.0"]) for _ in range(num_columns)]
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            fields[rng.choice([0, rng.randrange(num_columns)])] = rng.choice(
                EDGE_CASE_FIELDS
            )
        line = ",".join(fields)
        malformed_lines = [
            None,
            "",
            "   ",
            header,
            f" {header}",
            line + ",",
            line[:9],
            "," * (num_columns - 1),
        ]
        yield rng.choice([line] * 30 + malformed_lines)


def _number_lines(files):
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=2 if name == "headless" else 1)
    ]
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]


def _generate_export_lines(rng):
    row_counts = {"a.csv": 500, "b.csv": 40, "bare.csv": 0, "headless": 5}
    return _number_lines(
        {
            name: _generate_csv_lines(rng, HEADER, count)
            for name, count in row_counts.items()
        }
    )


def _generate_archive_lines(rng):
    files = {
        "plain": _generate_csv_lines(rng, HEADER, 60),
        "mixed": _generate_csv_lines(
            rng, "AGE, bmi ,Wave,BMI,,smo\u212aer,diabetes_BINARY", 60
        ),
        "bare": _generate_csv_lines(rng, "Age,Sex", 0),
        "headless": _generate_csv_lines(rng, HEADER, 5),
        "nameless": _generate_csv_lines(rng, None, 5),
        "kinds": [
            ",".join(f"c{i}" for i in range(len(EDGE_CASE_FIELDS))),
            ",".join(EDGE_CASE_FIELDS),
        ],
    }
    return [
        {**row, "survey_year": rng.choice([2009, 2010, None])}
        for row in _number_lines(files)
    ]


def _generate_scored_rows(rng):
    for _ in range(1500):
        run_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 9])
        label = {4: 1.0, 5: nan}.get(run_id, float(rng.random() < 0.3))
        score = {2: 0.25, 3: float(rng.randint(0, 3))}.get(run_id, rng.gauss(0, 1))
        yield {
            "run_id": run_id,
            "response_id": rng.choice([7, rng.randint(1, 60), rng.randint(450, 550)]),
            "split": (
                "val"
                if run_id == 6
                else rng.choice(["test"] * 5 + ["val"] * 4 + ["Test"])
            ),
            "true_label": rng.choice([label] * 20 + [None, nan, 2.0]),
            "prediction": rng.choice([0.0, 0.0, 1.0] * 6 + [None, nan, 0.5]),
            "raw_score": rng.choice([score] * 20 + [None, nan, inf, -inf, 0.0, -0.0]),
            "probability": rng.choice(
                [rng.randint(0, 20) / 20] * 20 + [None, nan, -0.1, 1.5]
            ),
            "scored_at": START_TIME + timedelta(hours=rng.choice([-2, 0, 1, 2, 23])),
        }


def _generate_model_runs():
    for run_id, experiment_id in {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 2,
        6: 2,
        7: 1,
        8: 3,
    }.items():
        yield {
            "run_id": run_id,
            "experiment_id": experiment_id,
            "algorithm": "Random Forest",
            "num_vms": 1,
            "network_architecture": "4->2" if run_id == 2 else None,
            "train_time": [1.5, None, nan][run_id % 3],
            "pred_time": 0.5,
        }


def _generate_metric_records(rng):
    def random_metric():
        return rng.choice([0.7, 0.8, 0.9, rng.random()] * 3 + [None, nan, inf])

    quality_metrics = ["accuracy", "auc_roc", "sensitivity", "specificity"]
    quality_metrics += ["weighted_precision", "weighted_recall", "weighted_f1"]
    rows = [
        {
            "record_id": record_id,
            "study_id": rng.choice([1, rng.randint(2, 12), rng.randint(2, 60)]),
            "dataset_rows": rng.choice([9, 10, 99, 5000, 5000, 0, None]),
            "written_at": START_TIME
            + timedelta(hours=1, microseconds=rng.randint(0, 3)),
            "algorithm": rng.choice(["forest", "forest", "Forest ", "", "a/b=c"]),
            "num_vms": rng.choice([1, 1, 2, 4, 0]),
            "network_architecture": rng.choice([None, "", "4->2"]),
            **{name: random_metric() for name in quality_metrics},
            "train_time": rng.choice(
                [1.0, 2.0, 4.0, 9 * rng.random()] * 3 + [0.0, nan, None]
            ),
            "pred_time": random_metric(),
            "confusion": rng.choice(
                [None, {"tp": record_id, "tn": 1, "fp": record_id or None, "fn": 2**40}]
            ),
        }
        for record_id in range(900)
    ]
    return rows + rng.sample(rows, 60)


def _generate_metric_files(rng):
    record = {
        "algorithm": "forest",
        "num_vms": 2,
        "accuracy": 0.8,
        "f1": 1,
        "train_time": 2e3,
    }
    overrides = [
        *[{"num_vms": value} for value in (1, -3, "2", 2.0, 2**31, None, True)],
        *[{"algorithm": value} for value in (5, None, "", ["forest"], "caf\u00e9 }")],
        *[
            {"accuracy": value}
            for value in ("0.9", "NaN", [1], True, None, 10**30, 1e-7)
        ],
        *[
            {"confusion": value}
            for value in ({"TP": 1, "TN": 2, "FP": 3, "FN": 2**40}, 5, [1], "")
        ],
        {"confusion": {"tp": 1, "TN": "2", "FP": 3.5, "FN": 2**64}},
        {"network_architecture": 4, "Accuracy": 0.1, "extra": {"accuracy": 0.2}},
        {"network_architecture": "4->2", "auc_roc": 0.1234567890123456789},
    ]
    valid_json = json.dumps(record, indent=2)
    bodies = [json.dumps(record | override, indent=1) for override in overrides]
    bodies += [
        None,
        "",
        " ",
        "{}",
        "null",
        "7",
        "a note",
        f"[{valid_json}]",
        f"\n {valid_json}\r\n",
    ]
    bodies += [
        valid_json + " note",
        valid_json + valid_json,
        valid_json + "}",
        valid_json.replace('"', "'"),
    ]
    bodies += [bodies[19][:length] for length in range(1, len(bodies[19]), 7)] + [
        bodies[19][:-1]
    ]
    for file_id, body in enumerate(bodies):
        yield {
            "file_id": file_id,
            "folder_id": rng.randint(1, 4),
            "file_name": "rf_1vm.json",
            "written_at": START_TIME + timedelta(microseconds=rng.randint(0, 2)),
            "body": body,
        }


def _generate_codebook():
    rules = [
        ("highbp", "flag", 0.0, 1.0),
        ("bmi", "measure", 20.0, nan),
        ("age", "Measure", nan, 2.0),
        ("sex", "flag", None, None),
        ("stroke", "flag", 1.0, 0.0),
        ("Income", "ordinal", 1.0, 8.0),
    ]
    for slot, (feature, kind, low, high) in enumerate(rules):
        yield {
            "feature": feature,
            "slot": slot,
            "kind": kind,
            "min_value": low,
            "max_value": high,
        }
