"""The four supported classifiers, and helpers to fit and score any MLlib classifier.

Labelled rows have a ``label`` of 0 or 1 and ``features`` as an array of doubles or a vector.
"""

import inspect
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskloom.operators.ranking import roc_auc
from riskloom.operators.splitting import DEFAULT_SEED
from riskloom.runtime import cached, default_setting, task_count

# Target size of a training partition. The partition count grows in fixed steps up to the limit
# that a shuffle handles well; beyond that, the partitions get larger instead.
_ROWS_PER_PARTITION = 250_000
_PARTITION_STEP = 8
_MAX_PARTITIONS = 100_000

# Spark's default cache batch of 10,000 vectors is a multi-megabyte array. The JVM rounds such arrays
# up to whole heap regions, which Spark does not track, so it can OOM before the cache spills.
_CACHE_BATCH_SETTING = "spark.sql.inMemoryColumnarStorage.batchSize"
_ROWS_PER_CACHE_BATCH = 1_000

# Up to this many rows per core, a fit's jobs are too short to keep the cores busy.
_SMALL_FIT_ROWS_PER_CORE = 100_000
_MAX_CONCURRENT_FITS = 4

_NO_ROWS_MESSAGE = "There are no rows to train on"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def random_forest(
    num_trees: int = 100, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Build a random forest with Gini impurity. The raw score sums the trees' probabilities."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)


def logistic_regression(
    strength: float = 0.0, max_iter: int = 100
) -> LogisticRegression:
    """Build a logistic regression with an intercept. The raw score is the log-odds.

    It minimizes the mean loss plus an L2 penalty of ``strength / 2`` times the squared
    coefficients, measured on features standardized over the training data.
    """
    return LogisticRegression(family="binomial", regParam=strength, maxIter=max_iter)


def gradient_boosting(
    num_trees: int = 20, max_depth: int = 4, step: float = 0.1, seed: int = DEFAULT_SEED
) -> GBTClassifier:
    """Build gradient-boosted trees with logistic loss. The raw score is half the log-odds."""
    return GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=step, seed=seed
    )


def perceptron(
    n_features: int,
    hidden: Sequence[int] = (32, 16),
    max_iter: int = 20,
    block_size: int = 128,
    seed: int = DEFAULT_SEED,
) -> MultilayerPerceptronClassifier:
    """Build an MLP with sigmoid hidden layers and a softmax. The raw score is the class-1 logit."""
    return MultilayerPerceptronClassifier(
        layers=[n_features, *hidden, 2],
        maxIter=max_iter,
        blockSize=block_size,
        seed=seed,
    )


@dataclass(frozen=True)
class Algorithm:
    """A classifier with the short ``key`` used in paths and the ``title`` used in records.

    ``make`` is one of the factory functions above, and ``changes`` overrides its default arguments.
    A ``convex`` algorithm converges to the same model regardless of partitioning and row order.
    """

    key: str
    title: str
    make: Callable[..., Estimator]
    convex: bool = False
    changes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def settings(self) -> dict[str, Any]:
        """The effective hyperparameters: the defaults with overrides applied."""
        parameters = inspect.signature(self.make).parameters.values()
        defaults = {
            param.name: param.default
            for param in parameters
            if param.default is not param.empty
        }
        return {**defaults, **self.changes}

    def configured(self, **changes: Any) -> "Algorithm":
        """Return a copy with the given hyperparameters overridden."""
        if unknown := sorted(changes.keys() - self.settings.keys()):
            raise ValueError(
                f"'{self.key}' has the settings {list(self.settings)}, not {unknown}"
            )
        return replace(self, changes={**self.changes, **changes})

    def build(self, n_features: int) -> Estimator:
        """Build the estimator for ``n_features`` input features."""
        needs_n_features = "n_features" in inspect.signature(self.make).parameters
        return (
            self.make(n_features, **self.changes)
            if needs_n_features
            else self.make(**self.changes)
        )


FOREST = Algorithm("rf", "Random Forest", random_forest)
LOGISTIC = Algorithm("lr", "Logistic Regression", logistic_regression, convex=True)
BOOSTING = Algorithm("gbt", "Gradient Boosting Trees", gradient_boosting)
PERCEPTRON = Algorithm("mlp", "Multi-Layer Perceptron (DNN)", perceptron)
ALGORITHMS = (FOREST, LOGISTIC, BOOSTING, PERCEPTRON)

# Hyperparameter overrides by algorithm key, such as {"lr": {"strength": 0.01}}.
ModelSettings = Mapping[str, Mapping[str, Any]]


def configured_algorithms(settings: ModelSettings | None = None) -> list[Algorithm]:
    """Return the four algorithms with ``settings`` applied. Omitted settings keep their defaults."""
    settings, keys = settings or {}, [algorithm.key for algorithm in ALGORITHMS]
    if unknown := sorted(settings.keys() - keys):
        raise ValueError(f"The algorithms are {keys}, not {unknown}")
    return [
        algorithm.configured(**settings.get(algorithm.key, {}))
        for algorithm in ALGORITHMS
    ]


def describe_architecture(estimator: Estimator) -> str | None:
    """A perceptron's layer sizes, such as ``21->32->16->2``; None for other classifiers."""
    if isinstance(estimator, MultilayerPerceptronClassifier):
        return "->".join(map(str, estimator.getLayers()))
    return None


def as_vectors(rows: DataFrame) -> DataFrame:
    """Convert ``features`` to an MLlib vector if the column exists and is an array."""
    if "features" in rows.columns and isinstance(
        rows.schema["features"].dataType, ArrayType
    ):
        return rows.withColumn("features", array_to_vector("features"))
    return rows


def repartition_if_oversized(rows: DataFrame) -> DataFrame:
    """Repartition the rows if any partition is too large to cache or train on.

    Scans are split by compressed size, and the cached features are over thirty times larger.
    MLlib keeps the input partitioning and reads each partition in one task on every iteration.
    """
    partition_sizes = rows.groupBy(F.spark_partition_id()).count()
    n_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not n_rows or max_partition_rows <= 2 * _ROWS_PER_PARTITION:
        return rows
    return rows.repartition(
        max(_partition_count(n_rows), task_count(rows.sparkSession))
    )


def _partition_count(n_rows: int) -> int:
    steps = math.ceil(n_rows / (_PARTITION_STEP * _ROWS_PER_PARTITION))
    return min(steps * _PARTITION_STEP, _MAX_PARTITIONS)


@contextmanager
def training_set(
    rows: DataFrame, key: str, n_rows: int | None = None
) -> Iterator[DataFrame]:
    """Cache labelled rows with deterministic partitioning and ordering.

    MLlib seeds its sampling per partition, so the same seed gives different trees when rows move.
    Here the unique ``key`` determines each row's partition and position, and the row count
    determines the partition count. The same data thus gives the same model on any cluster, even
    when a lost partition is recomputed. Pass ``n_rows`` to skip counting the input.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError(_NO_ROWS_MESSAGE)
    partitioned = rows.repartition(_partition_count(n_rows), key).sortWithinPartitions(
        key
    )
    with ExitStack() as stack:
        with default_setting(
            rows.sparkSession, _CACHE_BATCH_SETTING, str(_ROWS_PER_CACHE_BATCH)
        ):
            train = stack.enter_context(
                cached(as_vectors(partitioned.select("label", "features")))
            )
            train.count()
        yield train


def fit_parallelism(train: DataFrame) -> int:
    """Return the number of classifiers to fit concurrently on the cached ``train`` data.

    Each fit caches its own copy of the data and reads it on every iteration. Large copies would
    repeatedly evict each other to disk, so those fits run sequentially.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return (
        _MAX_CONCURRENT_FITS if train.count() <= cores * _SMALL_FIT_ROWS_PER_CORE else 1
    )


def has_both_classes(rows: DataFrame) -> bool:
    """Return whether the rows contain both positive and negative labels."""
    min_label, max_label = rows.agg(F.min("label"), F.max("label")).first()
    return min_label != max_label


def balanced_class_weights(rows: DataFrame) -> tuple[float, float] | None:
    """Return weights that give labels 0 and 1 half the total each, or None if either is absent."""
    counts = rows.agg(
        *[F.count_if(F.col("label") == label) for label in (0, 1)]
    ).first()
    return tuple(sum(counts) / (2 * count) for count in counts) if all(counts) else None


def fit(
    estimator: Estimator,
    rows: DataFrame,
    class_weights: tuple[float, float] | None = None,
) -> Model:
    """Fit a classifier on labelled rows. Use a ``training_set`` for trees and neural networks.

    ``class_weights`` holds the weights for labels 0 and 1. The MLP does not support weights.
    """
    labelled = as_vectors(rows.select("label", "features"))
    if class_weights:
        if not estimator.hasParam("weightCol"):
            raise ValueError(f"{type(estimator).__name__} cannot weigh its rows")
        weight = F.when(F.col("label") == 1, class_weights[1]).otherwise(
            class_weights[0]
        )
        labelled = labelled.withColumn("weight", weight)
        estimator = estimator.copy().setWeightCol("weight")
    if isinstance(estimator, RandomForestClassifier):
        # Without label metadata, the random forest scans for the max label and fails if it is 0.
        labelled = labelled.withMetadata("label", _BINARY_LABEL_METADATA)
    try:
        return _detach_summary(estimator.fit(labelled))
    except (IllegalArgumentException, Py4JJavaError) as error:
        if labelled.isEmpty():
            raise ValueError(_NO_ROWS_MESSAGE) from error
        raise


def _detach_summary(model: Model) -> Model:
    """Detach the training summary to avoid serializing the SparkSession into every scoring task.

    In Spark 4.1 that serialization fails once anything in the session has used an ``Observation``.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    return model


def score(model: Transformer, rows: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``raw_score``, ``probability`` and ``prediction`` for class 1.

    ``model`` is a fitted classifier, or a bundle that builds its features from raw columns.
    """
    passthrough_columns = [name for name in rows.columns if name != "features"]
    scored = model.transform(as_vectors(rows)).select(
        *passthrough_columns,
        vector_to_array("rawPrediction")[1].alias("raw_score"),
        vector_to_array("probability")[1].alias("probability"),
    )
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def compute_model_auc(model: Transformer, rows: DataFrame) -> float | None:
    """Score labelled rows once and return the exact ROC AUC, or None if either class is absent."""
    with cached(score(model, rows).select("label", "raw_score")) as scored:
        return roc_auc(scored).first().auc_roc
