"""End-to-end CLI tests, from CSV input to results and scores."""

import csv
import json
import logging

import pandas as pd

from riskloom.cli import main
from tests.support import get_file_mtimes, load_responses


def test_study_results_and_score_commands(spark, small_data, tmp_path, caplog):
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "out"
    exports_dir.mkdir()
    lines = pd.read_parquet(f"{small_data}/survey_csv_lines.parquet").sort_values(
        "line_no"
    )
    for file_index, (_, file_lines) in enumerate(lines.groupby("file_name")):
        (exports_dir / f"{file_index}.csv").write_text(
            "\n".join(file_lines.line_text.fillna(""))
        )

    with caplog.at_level(logging.INFO, "riskloom"):
        main(
            [
                "study",
                str(exports_dir),
                "--output",
                str(output_dir),
                "--models",
                "lr",
                "rf",
            ]
        )
    assert all(
        keyword in caplog.text for keyword in ("dropped", "Sample record", "Total time")
    )
    split_mtimes = get_file_mtimes(output_dir / "splits")
    main(
        [
            "study",
            str(exports_dir),
            "--output",
            str(output_dir),
            "--models",
            "lr",
            "--num-vms",
            "1",
            "2",
        ]
    )
    assert get_file_mtimes(output_dir / "splits") == split_mtimes

    main(["results", str(output_dir / "metrics"), "--output", str(output_dir)])
    results = pd.read_parquet(output_dir / "results")
    assert sorted(zip(results.algorithm, results.nodes)) == [
        ("Logistic Regression", "1 VM"),
        ("Logistic Regression", "2 VMs"),
        ("Random Forest", "1 VM"),
    ]

    requests_path = f"{small_data}/screening_requests.parquet"
    main(["score", requests_path, "--output", str(output_dir), "--models", "rf"])
    scores = pd.read_parquet(output_dir / "request_scores")
    assert len(scores) > 0 and scores.request_id.is_unique


def test_study_ignores_column_order_quoting_and_extra_columns(
    spark, model_data, tmp_path
):
    baseline_pdf = load_responses(model_data)[["label", "bmi", "age", "highbp"]].rename(
        columns=str.upper
    )
    variant_pdf = baseline_pdf.iloc[:, ::-1].assign(note='said "no", twice')

    def run_study(name, pdf, quoting):
        pdf.to_csv(tmp_path / f"{name}.csv", index=False, quoting=quoting)
        column_args = ["--label", "label", "--features", "bmi", "age", "highbp"]
        model_args = [
            "--models",
            "rf",
            "--set",
            "rf.num_trees=3",
            "--max-train-rows",
            "4000",
        ]
        output_dir = tmp_path / name
        main(
            [
                "study",
                f"{output_dir}.csv",
                "--output",
                str(output_dir),
                *column_args,
                *model_args,
            ]
        )
        metrics = json.loads(next((output_dir / "metrics").rglob("*.json")).read_text())
        splits = (
            pd.read_parquet(output_dir / "splits").set_index("line_id").split.to_dict()
        )
        return (
            splits,
            metrics["confusion"],
            metrics["auc_roc"],
            metrics["settings"]["num_trees"],
        )

    expected = run_study("plain", baseline_pdf, csv.QUOTE_MINIMAL)
    assert run_study("dressed", variant_pdf, csv.QUOTE_ALL) == expected
    assert len(expected[0]) == len(baseline_pdf) and expected[-1] == 3


def test_job_command_writes_result(spark, small_data, tmp_path):
    main(["job", "feature_moments", small_data, "--output", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "reports" / "feature_moments")) == 21


def test_jobs_command_lists_available_jobs(capsys):
    main(["jobs"])
    assert {"roc_auc", "train_perceptron"} <= set(capsys.readouterr().out.split())
