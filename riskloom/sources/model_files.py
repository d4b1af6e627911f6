"""Save and load fitted models in MLlib format, and export them as tables for use outside Spark."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.vectors import feature_name_at
from riskloom.operators.scaling import Scaling
from riskloom.runtime import create_small_dataframe
from riskloom.sources.filesystem import Folder

TreeEnsemble = RandomForestClassificationModel | GBTClassificationModel


def model_path(root: str, name: str) -> str:
    """Return the path of a named model under an output folder."""
    return f"{root}/models/{name}"


def save_model(spark: SparkSession, model: Model, root: str, name: str) -> None:
    """Save a model to an output folder, overwriting any existing model with the same name."""
    Folder(spark, model_path(root, name)).claim()
    model.write().overwrite().save(model_path(root, name))


def load_model(root: str, name: str) -> PipelineModel:
    """Load a saved pipeline of feature stages, including its classifier if it has one."""
    return PipelineModel.load(model_path(root, name))


def scaling_table(spark: SparkSession, scaling: Scaling) -> DataFrame:
    """Return the per-feature ``mean`` and ``deviation`` used to standardize model inputs."""
    stats = {"mean": scaling.means, "deviation": scaling.deviations}
    rows = [
        (kind, feature, value)
        for kind, values in stats.items()
        for feature, value in zip(scaling.columns, values)
    ]
    return create_small_dataframe(
        spark, rows, "kind string, feature string, value double"
    )


def tree_table(
    spark: SparkSession, model: TreeEnsemble, model_dir: str, scaling: Scaling
) -> DataFrame:
    """Return one row per node of the tree ensemble saved in ``model_dir``.

    Traversal starts at node 0 and goes left when the standardized feature is at most
    ``threshold``. ``answer_threshold`` is the same threshold in the feature's original units.
    Summing the ``value`` of the leaf reached in each tree gives the model's raw score.
    """
    nodes_df = spark.read.parquet(f"{model_dir}/data").select(
        F.col("treeID").alias("tree"), "nodeData.*"
    )
    is_split = F.col("leftChild") >= 0
    feature_index = F.col("slot")
    threshold = F.col("threshold")
    if isinstance(model, RandomForestClassificationModel):
        class_weights = F.col("impurityStats")
        leaf_value = F.try_divide(class_weights[1], class_weights[0] + class_weights[1])
    else:
        leaf_value = F.col("prediction") * F.lit(list(model.treeWeights))[F.col("tree")]
    split_columns = {
        "slot": F.when(is_split, F.col("split.featureIndex")),
        "threshold": F.when(is_split, F.col("split.leftCategoriesOrThreshold")[0]),
    }
    means = F.lit(scaling.means)
    stddevs = F.lit(scaling.deviations)
    unscaled_threshold = threshold * F.get(stddevs, feature_index) + F.get(
        means, feature_index
    )
    return nodes_df.withColumns(split_columns).select(
        F.when(is_split, "split").otherwise("leaf").alias("kind"),
        "tree",
        F.col("id").alias("node"),
        feature_name_at(scaling.columns),
        threshold,
        unscaled_threshold.alias("answer_threshold"),
        F.when(is_split, F.col("leftChild")).alias("left_node"),
        F.when(is_split, F.col("rightChild")).alias("right_node"),
        F.col("rawCount").alias("n_rows"),
        F.when(~is_split, leaf_value).alias("value"),
    )


def network_table(
    spark: SparkSession,
    model: MultilayerPerceptronClassificationModel,
    features: Sequence[str],
) -> DataFrame:
    """Return one row per perceptron ``weight`` and ``bias``. ``features`` names layer 1's inputs."""
    schema = "kind string, layer int, from_unit int, to_unit int, feature string, value double"
    return create_small_dataframe(spark, _iter_network_rows(model, features), schema)


def _iter_network_rows(
    model: MultilayerPerceptronClassificationModel, features: Sequence[str]
) -> Iterator[tuple]:
    # MLlib stores each layer's weights grouped by input unit, followed by the layer's biases.
    weights = iter(model.weights.toArray().tolist())
    for layer, (n_inputs, n_outputs) in enumerate(pairwise(model.getLayers()), start=1):
        for from_unit in range(n_inputs):
            feature = features[from_unit] if layer == 1 else None
            for to_unit in range(n_outputs):
                yield "weight", layer, from_unit, to_unit, feature, next(weights)
        for to_unit in range(n_outputs):
            yield "bias", layer, None, to_unit, None, next(weights)
