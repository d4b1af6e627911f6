"""Connected components using alternating large-star and small-star contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.runtime import checkpoint_to_shared_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, given arbitrary ``(node, root)`` edges.

    The root is the smallest node in the component and has no row of its own. The iteration count
    is logarithmic in component size. Each iteration is checkpointed and computes each node's
    minimum neighbour with map-side aggregation, so high-degree nodes do not cause task skew.
    """
    oriented_edges = input_edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = checkpoint_to_shared_folder(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    node = F.col("node")
    root = F.col("root")
    least = F.col("least")
    while True:
        min_neighbours = checkpoint_to_shared_folder(_min_neighbours(edges))
        if min_neighbours.filter("tangled").isEmpty():
            return edges
        edges = _rewire_edges(
            edges, min_neighbours, "root", node, F.coalesce(least, root)
        )
        min_neighbours = checkpoint_to_shared_folder(_min_neighbours(edges))
        edges = _rewire_edges(
            edges,
            min_neighbours,
            "node",
            F.when(root == least, node).otherwise(root),
            least,
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``least``) of each node (``end``) that has a smaller one.

    ``tangled`` is true if the node has more than one edge.
    """
    endpoints = F.array(
        F.struct(F.col("node").alias("end"), F.col("root").alias("smaller")),
        F.struct(F.col("root").alias("end"), F.lit(None).cast("long").alias("smaller")),
    )
    neighbours = edges.select(F.inline(endpoints)).groupBy("end")
    min_neighbours = neighbours.agg(
        F.min("smaller").alias("least"), (F.count("*") > 1).alias("tangled")
    )
    return min_neighbours.filter(F.col("least").isNotNull())


def _rewire_edges(
    edges: DataFrame,
    min_neighbours: DataFrame,
    join_key: str,
    node: Column,
    root: Column,
) -> DataFrame:
    """Join edges to ``min_neighbours`` on ``join_key`` and rewrite each as ``(node, root)``."""
    joined_df = lookup_join(
        edges,
        min_neighbours.select(F.col("end").alias(join_key), "least"),
        [join_key],
        "left",
    )
    return checkpoint_to_shared_folder(
        joined_df.select(node.alias("node"), root.alias("root")).distinct()
    )
