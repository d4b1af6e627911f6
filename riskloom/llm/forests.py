"""Evaluate a fitted random forest as a column expression, so it can also score array elements."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.expressions import array_literal, let
from riskloom.runtime import resolve_output_folder
from riskloom.sources.model_files import model_path, save_model


@dataclass(frozen=True)
class _Node:
    """A decision tree node. In a leaf, both child indices point to the node itself."""

    feature: int
    threshold: float
    left: int
    right: int
    positive_share: float


@dataclass(frozen=True)
class Forest:
    """A flattened random forest: the nodes of all trees, the root indices and the maximum depth."""

    nodes: list[_Node]
    roots: list[int]
    depth: int

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "Forest":
        """Save ``model`` and read back its trees. Expects a binary classifier on continuous features."""
        folder = resolve_output_folder(spark, None)
        save_model(spark, model, folder, "forest")
        model_data = spark.read.parquet(f"{model_path(folder, 'forest')}/data")
        rows = sorted(model_data.select("treeID", "nodeData.*").collect())
        node_indices = {(row.treeID, row.id): index for index, row in enumerate(rows)}
        nodes = [
            _Node(
                max(row.split.featureIndex, 0),
                next(iter(row.split.leftCategoriesOrThreshold), 0.0),
                node_indices.get((row.treeID, row.leftChild), index),
                node_indices.get((row.treeID, row.rightChild), index),
                row.impurityStats[1] / (sum(row.impurityStats) or 1),
            )
            for index, row in enumerate(rows)
        ]
        roots = [node_indices[tree_id, 0] for tree_id in range(model.getNumTrees)]
        return cls(nodes, roots, model.getMaxDepth())

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""

        def field_array(field: str, sql_type: str) -> Column:
            return array_literal(
                [getattr(node, field) for node in self.nodes], sql_type
            )

        def predict_tree(values: Column, root: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                go_left = (
                    values[field_array("feature", "int")[node]]
                    <= field_array("threshold", "double")[node]
                )
                return F.when(go_left, field_array("left", "int")).otherwise(
                    field_array("right", "int")
                )[node]

            leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
            return field_array("positive_share", "double")[leaf]

        def sum_tree_predictions(values: Column) -> Column:
            roots = array_literal(self.roots, "int")
            return F.aggregate(
                roots, F.lit(0.0), lambda acc, root: acc + predict_tree(values, root)
            )

        return let(features, sum_tree_predictions) / len(self.roots)
