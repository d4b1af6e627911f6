"""End-to-end study: prepare splits once, then train and evaluate each classifier and save metrics.

These workflows accept any labelled table. All output is written under a single directory::

    parsed/     typed CSV rows, with a rejection reason for each dropped row
    lacking/    CSV files whose header is missing a required column
    splits/     prepared rows and their manifest
    scores/     scored test rows for each run
    metrics/    JSON metrics record for each run
    val/        scores/ and metrics/ for runs evaluated on the validation split
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.classifiers import (
    ALGORITHMS,
    Algorithm,
    describe_architecture,
    fit,
    repartition_if_oversized,
    score,
    training_set,
)
from riskloom.operators.cleaning import select_features, select_valid_rows
from riskloom.operators.evaluation import evaluate
from riskloom.operators.profiling import preview
from riskloom.operators.scaling import Scaling
from riskloom.operators.splitting import SplitRule
from riskloom.operators.stages import FeatureStages
from riskloom.runtime import create_small_dataframe, repartition_small_scan, run_timed
from riskloom.sources.csv_lines import (
    find_files_missing_columns,
    is_accepted,
    parse_lines,
    parse_named_csv,
)
from riskloom.sources.metrics_json import write_metric_files
from riskloom.sources.split_store import SplitStore
from riskloom.sources.tables import fingerprint_files, stable_row_key, write_table

log = logging.getLogger(__name__)

# Surrogate key column, added to tables that do not already have it.
ROW_KEY = "row_key"


@dataclass(frozen=True)
class Preparation:
    """Preprocessing configuration for turning labelled rows into standardized splits.

    With ``scale_on="train"``, held-out rows do not leak into the scaling; with ``"all"``, it is
    fitted before splitting. The default ``splits`` needs no key column: each row, including
    duplicates, is assigned independently, and the same input files always produce the same splits.
    """

    features: Sequence[str]
    label: str
    splits: SplitRule = SplitRule(ROW_KEY)
    scale_on: str = "train"

    def __post_init__(self) -> None:
        if self.scale_on not in ("train", "all"):
            raise ValueError(f"scale_on is 'train' or 'all', not {self.scale_on!r}")

    @property
    def columns(self) -> list[str]:
        """The label column followed by the feature columns."""
        return [self.label, *self.features]

    def usable(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the key, ``keep`` columns, ``label`` and features of rows valid for training."""
        return select_valid_rows(
            df, self.features, self.label, [self.splits.key, *keep]
        )

    def fit(self, valid_df: DataFrame) -> Scaling:
        """Fit the feature scaling on valid rows."""
        fit_df = (
            self.splits.part(valid_df, "train")
            if self.scale_on == "train"
            else valid_df
        )
        return Scaling.fit(fit_df, self.features)

    def apply(self, valid_df: DataFrame, scaling: Scaling) -> DataFrame:
        """Assign each valid row a ``split`` and build its standardized ``features`` array."""
        keep_cols = [
            name for name in valid_df.columns if name not in (*self.features, "label")
        ]
        prepared = FeatureStages.standardizing(scaling).transform(
            self.splits.assign(valid_df)
        )
        return prepared.select(*keep_cols, "split", "label", "features")

    def write(
        self, valid_df: DataFrame, store: SplitStore, config: dict | None = None
    ) -> None:
        """Fit and apply the scaling, then write the splits, overwriting any existing ones."""
        scaling = self.fit(valid_df)
        store.write(self.apply(valid_df, scaling), scaling, config)
        log.info("Wrote splits to %s: %s", store.path, store.sizes())


def prepare_table(preparation: Preparation, path: str, store: SplitStore) -> bool:
    """Build splits from a Parquet table unless they are up to date; return True if built."""

    def build(config: dict) -> None:
        df = store.spark.read.parquet(path)
        if ROW_KEY not in df.columns:
            df = df.withColumn(ROW_KEY, stable_row_key(path))
        preparation.write(preparation.usable(df), store, config)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Dropped %d unusable rows", df.count() - sum(store.sizes().values())
            )

    return _build_if_stale(preparation, path, "parquet", store, build)


def prepare_csv(
    preparation: Preparation,
    path: str,
    read_lines: Callable[[str], DataFrame],
    store: SplitStore,
    header_marker: str | None = None,
) -> bool:
    """Build splits from strict CSV exports unless they are up to date; return True if built.

    ``read_lines`` loads ``path`` as a DataFrame of lines whose fields must be exactly the label and
    the features; see ``parse_lines``. A summary of the parsed and dropped rows is logged.
    """

    def build(config: dict) -> None:
        parsed = parse_lines(
            repartition_small_scan(read_lines(path)), preparation.columns, header_marker
        )
        _prepare_parsed_lines(preparation, parsed, store, config)

    return _build_if_stale(preparation, path, "strict csv", store, build)


def prepare_named_csv(
    preparation: Preparation,
    path: str,
    read_lines: Callable[[str], DataFrame],
    store: SplitStore,
) -> bool:
    """Build splits like ``prepare_csv``, resolving columns by name from each file's header.

    Column order, quoting and extra columns have no effect. Files missing a column are reported.
    """

    def build(config: dict) -> None:
        lines = read_lines(path)
        invalid_files = write_table(
            find_files_missing_columns(lines, preparation.columns),
            f"{store.root}/lacking",
        )
        if count := invalid_files.count():
            log.warning(
                "%d files lack a named column; see %s/lacking", count, store.root
            )
        _prepare_parsed_lines(
            preparation, parse_named_csv(lines, preparation.columns), store, config
        )

    return _build_if_stale(preparation, path, "named csv", store, build)


def _prepare_parsed_lines(
    preparation: Preparation, parsed: DataFrame, store: SplitStore, config: dict
) -> None:
    key = preparation.splits.key
    # Parsing is expensive, so materialize the result. Parquet is far more compact than caching.
    stored = write_table(
        parsed.select(key, "reason", *preparation.columns), f"{store.root}/parsed"
    )
    _log_intake_summary(stored, preparation.columns)
    accepted_df = stored.filter(is_accepted())
    valid_df = select_features(
        accepted_df, preparation.features, preparation.label, [key]
    )
    preparation.write(valid_df, store, config)


def _build_if_stale(
    preparation: Preparation,
    path: str,
    input_format: str,
    store: SplitStore,
    build: Callable[[dict], None],
) -> bool:
    source = {"input": fingerprint_files(store.spark, path), "read_as": input_format}
    config = {**source, **asdict(preparation)}
    if store.is_current(config):
        log.info("Reusing the splits in %s: %s", store.path, store.sizes())
        return False
    build(config)
    return True


def _log_intake_summary(parsed: DataFrame, columns: Sequence[str]) -> None:
    label = F.col(columns[0])
    counts = parsed.agg(
        F.count("*").alias("records"),
        F.lit(len(columns)).alias("columns"),
        F.count_if(label == 0).alias("class_0"),
        F.count_if(label == 1).alias("class_1"),
        F.count_if(label.isNull() | ~label.isin(0, 1)).alias("other_or_no_class"),
        F.count_if(~is_accepted()).alias("dropped"),
    ).first()
    log.info("Read CSV lines: %s", counts.asDict())
    for row in preview(parsed.select(*columns)).collect():
        log.info("Sample record: %s", row.asDict())


@dataclass(frozen=True)
class TrainingRun:
    """A trained classifier with its stored held-out scores and single-row metrics record."""

    algorithm: Algorithm
    model: Model
    scored: DataFrame
    record: DataFrame


def run_study(
    store: SplitStore,
    key: str,
    out_dir: str,
    algorithms: Sequence[Algorithm] = ALGORITHMS,
    num_vms: int = 1,
    held_out: str = "test",
    max_train_rows: int | None = None,
    class_weights: tuple[float, float] | None = None,
) -> list[TrainingRun]:
    """Train each algorithm on the stored train split and evaluate it on the ``held_out`` split.

    Metrics and hyperparameters are written as soon as each run finishes, overwriting any previous
    record for the same algorithm and ``num_vms``. Runs share one training set and execute
    sequentially so that their timings are comparable.

    MLlib caches training data on the executors. If the train split is too large for that, set
    ``max_train_rows`` to sample approximately that many rows by key hash. Both this sampling and
    ``class_weights`` (for labels 0 and 1) affect only model fitting: scaling, scoring and
    evaluation always use unsampled, unweighted data.
    """
    if held_out != "test":
        out_dir = f"{out_dir}/{held_out}"
    n_features = len(store.scaling().columns)
    eval_df = store.read(held_out)
    log.info("Measuring on %d rows", store.sizes()[held_out])

    def train_and_evaluate(algorithm: Algorithm) -> TrainingRun:
        run_name = f"{algorithm.key}_{num_vms}vm"
        estimator = algorithm.build(n_features)
        model, train_time = run_timed(lambda: fit(estimator, train_df, class_weights))
        # Scoring is lazy, so time the write action that triggers it.
        scores_path = f"{out_dir}/scores/{run_name}"
        scored, pred_time = run_timed(
            lambda: write_table(score(model, eval_df), scores_path)
        )
        metrics_df = build_metrics_record(
            evaluate(scored), algorithm, n_features, num_vms, train_time, pred_time
        )
        metrics_row = metrics_df.first()
        record = create_small_dataframe(
            store.spark, [metrics_row], metrics_df.schema.toDDL()
        )
        with_settings = record.withColumn("settings", _settings_struct(algorithm))
        write_metric_files(with_settings, f"{out_dir}/metrics", F.lit(run_name))
        log.info("Finished %s: %s", run_name, metrics_row.asDict())
        return TrainingRun(algorithm, model, scored, record)

    with _load_train_split(store, key, algorithms, max_train_rows) as train_df:
        return [train_and_evaluate(algorithm) for algorithm in algorithms]


def _load_train_split(
    store: SplitStore, key: str, algorithms: Sequence[Algorithm], max_rows: int | None
) -> AbstractContextManager[DataFrame]:
    """Load the training data, sorting and caching it only if an algorithm requires that."""
    train_df = store.read("train")
    n_rows = store.sizes()["train"]
    if max_rows is not None and max_rows < n_rows:
        train_df = train_df.filter(F.pmod(F.xxhash64(key), n_rows) < max_rows)
        n_rows = train_df.count()
    log.info("Training on %d rows", n_rows)
    if n_rows and all(algorithm.convex for algorithm in algorithms):
        return nullcontext(repartition_if_oversized(train_df))
    return training_set(train_df, key, n_rows)


def _settings_struct(algorithm: Algorithm) -> Column:
    fields = [
        F.lit(list(value) if isinstance(value, tuple) else value).alias(name)
        for name, value in algorithm.settings.items()
    ]
    return F.struct(*fields)


def build_metrics_record(
    metrics_df: DataFrame,
    algorithm: Algorithm,
    n_features: int,
    num_vms: int,
    train_time: float,
    pred_time: float,
) -> DataFrame:
    """Add run metadata and timings to the metrics returned by ``evaluate``."""
    architecture = describe_architecture(algorithm.build(n_features))
    return metrics_df.select(
        F.lit(algorithm.title).alias("algorithm"),
        F.lit(num_vms).alias("num_vms"),
        F.lit(architecture).cast("string").alias("network_architecture"),
        "*",
        F.lit(train_time).alias("train_time"),
        F.lit(pred_time).alias("pred_time"),
    )


def union_run_records(runs: Sequence[TrainingRun]) -> DataFrame:
    """Union the metrics records of several runs into one DataFrame."""
    return reduce(DataFrame.unionByName, [run.record for run in runs])
