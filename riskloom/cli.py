"""Train, score and compare binary risk classifiers on Spark."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import discover_jobs
from riskloom.operators.classifiers import ALGORITHMS, configured_algorithms
from riskloom.operators.stages import FeatureStages
from riskloom.plans.inputs import EXPORT_PREPARATION
from riskloom.plans.results import publish_results
from riskloom.plans.scoring import score_with_saved_models
from riskloom.questionnaire import FEATURES, LABEL
from riskloom.session import create_session
from riskloom.sources.csv_files import read_lines
from riskloom.sources.metrics_json import read_metric_files
from riskloom.sources.model_files import save_model
from riskloom.sources.split_store import SplitStore
from riskloom.sources.tables import write_table
from riskloom.streaming.intake import start_file_intake
from riskloom.study import Preparation, prepare_named_csv, run_study, union_run_records

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Reports are logged and result tables are printed to stdout."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    model_keys = [algorithm.key for algorithm in ALGORITHMS]

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="folder for everything that is written"
        )
        subparser.add_argument(
            "--master", help="cluster address; by default Spark's own choice"
        )
        subparser.set_defaults(command=handler)
        return subparser

    study = add_command("study", _run_study)
    study.add_argument(
        "csv", help="CSV file, folder or pattern, or a .parquet table of lines"
    )
    study.add_argument("--label", default=LABEL, help="header name of the 0/1 label")
    study.add_argument(
        "--features", nargs="+", default=FEATURES, help="header names of the inputs"
    )
    study.add_argument(
        "--num-vms", type=int, nargs="+", help="cluster sizes to run (default: 1)"
    )
    study.add_argument("--models", nargs="+", choices=model_keys, default=model_keys)
    study.add_argument("--scale-on", choices=["all", "train"], default="all")
    study.add_argument("--held-out", choices=["test", "val"], default="test")
    study.add_argument(
        "--max-train-rows", type=int, help="fit on about so many rows of train"
    )
    _add_set_option(
        study, "model settings, such as lr.strength=0.01 mlp.max_iter=50 mlp.hidden=[8]"
    )

    results = add_command("results", _build_results)
    results.add_argument("metrics", help="folder or pattern of JSON metrics files")

    score = add_command("score", _run_scoring)
    score.add_argument(
        "requests", help="Parquet table with request_id and the features"
    )
    score.add_argument(
        "--models", nargs="+", default=model_keys, help="names under <output>/models"
    )

    intake = add_command("intake", _run_ingestion)
    intake.add_argument("inbox", help="folder in which CSV files arrive")
    intake.add_argument(
        "--interval", help="keep running at this pace, such as '1 minute'"
    )

    job = add_command("job", _run_job)
    job.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the command 'jobs'"
    )
    job.add_argument("tables", help="folder of the Parquet tables")
    _add_set_option(job, "further arguments of the job, such as num_vms=2")

    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )
    return parser


def _add_set_option(parser: argparse.ArgumentParser, description: str) -> None:
    help_text = f"{description}; values are JSON"
    parser.add_argument(
        "--set",
        type=_parse_assignment,
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _parse_assignment(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    return name, json.loads(value)


@contextmanager
def _spark_session(
    options: argparse.Namespace, settings: Mapping[str, str] | None = None
) -> Iterator[SparkSession]:
    """Yield the active session (e.g. in a notebook), or create one scoped to this context."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    with create_session("riskloom", options.master, settings) as spark:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{options.output}/work")
        yield spark


def _read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    is_parquet = path.rstrip("/").endswith(".parquet")
    return spark.read.parquet(path) if is_parquet else read_lines(spark, path)


def _parse_model_settings(
    assignments: Sequence[tuple[str, object]],
) -> dict[str, dict[str, object]]:
    settings = {}
    for name, value in assignments:
        model, _, setting = name.partition(".")
        settings.setdefault(model, {})[setting] = value
    return settings


def _run_study(options: argparse.Namespace) -> None:
    """Prepare CSV exports, then train, test, record and save the classifiers."""
    start_time = time.perf_counter()
    splits = EXPORT_PREPARATION.splits
    preparation = Preparation(options.features, options.label, splits, options.scale_on)
    algorithms = configured_algorithms(_parse_model_settings(options.set))
    run_selected_models = partial(
        run_study,
        key=splits.key,
        out_dir=options.output,
        algorithms=[
            algorithm for algorithm in algorithms if algorithm.key in options.models
        ],
        held_out=options.held_out,
        max_train_rows=options.max_train_rows,
    )
    for num_vms in options.num_vms or [1]:
        executor_conf = (
            {"spark.executor.instances": str(num_vms)} if options.num_vms else {}
        )
        with _spark_session(options, executor_conf) as spark:
            store = SplitStore(spark, options.output)
            prepare_named_csv(
                preparation, options.csv, partial(_read_export_lines, spark), store
            )
            runs = run_selected_models(store, num_vms=num_vms)
            stages = FeatureStages.standardizing(store.scaling())
            for run in runs:
                save_model(
                    spark, stages.bundle(run.model), options.output, run.algorithm.key
                )
            union_run_records(runs).show(truncate=False, vertical=True)
    log.info("Total time: %.1f s", time.perf_counter() - start_time)


def _build_results(options: argparse.Namespace) -> None:
    """Build the results table from JSON metrics files."""
    with _spark_session(options) as spark:
        results_df = publish_results(
            read_metric_files(spark, options.metrics), options.output
        )
        results_df.orderBy("folder_id", "algorithm", "num_vms").drop("file_id").show(
            100, False
        )


def _run_scoring(options: argparse.Namespace) -> None:
    """Score requests with the models that a study saved in the output folder."""
    with _spark_session(options) as spark:
        requests_df = spark.read.parquet(options.requests)
        score_with_saved_models(requests_df, options.output, options.models).show()


def _run_ingestion(options: argparse.Namespace) -> None:
    """Ingest new CSV files, storing valid records and quarantining invalid lines."""
    with _spark_session(options) as spark:
        start_file_intake(
            spark, options.inbox, options.output, options.interval
        ).awaitTermination()


def _run_job(options: argparse.Namespace) -> None:
    """Run a built-in job and write its result to <output>/reports/<name>."""
    job = partial(discover_jobs()[options.name], **dict(options.set))
    if "out_dir" in inspect.signature(job).parameters:
        job = partial(job, out_dir=options.output)
    with _spark_session(options) as spark:
        write_table(
            job(spark, options.tables), f"{options.output}/reports/{options.name}"
        ).show()


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
