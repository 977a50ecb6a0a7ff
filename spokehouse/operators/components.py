"""Find connected components by iterative graph contraction.

Each iteration ranks the nodes pseudorandomly with a new seed and labels every node with the lowest-ranked node
within two hops. Nodes with the same label are merged. Each iteration removes a constant fraction of the nodes, so
even a long chain needs only a logarithmic number of iterations over a shrinking graph (Lacki, Mirrokni and
Wlodarczyk, "Connected components at scale via local contractions", 2018).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.scratch import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Return the `component` of each `node` connected to another in the (`node`, `neighbour`) edge list.

    Each component is identified by one of its nodes.
    """
    reversed_df = df.select(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    edges_df = materialize(
        _simplify_edges(df.select("node", "neighbour").union(reversed_df))
    )
    label_mappings = []
    for seed in count():
        if edges_df.isEmpty():
            break
        labels_df = materialize(_find_two_hop_labels(edges_df, seed))
        label_mappings.append(labels_df)
        edges_df = materialize(
            _simplify_edges(
                _relabel_nodes(
                    _relabel_nodes(edges_df, "node", labels_df), "neighbour", labels_df
                )
            )
        )

    components_df = edges_df.select("node", F.col("node").alias("name"))
    for labels_df in reversed(label_mappings):
        components_df = _relabel_nodes(labels_df, "name", components_df)
    return components_df.select("node", F.col("name").alias("component"))


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter(F.col("node") != F.col("neighbour")).distinct()


def _find_two_hop_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    node_rank, neighbour_rank = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "neighbour")
    )
    # Materialize the aggregate so that adaptive execution can split join partitions skewed by high-degree nodes.
    one_hop_df = materialize(
        edges_df.groupBy("neighbour").agg(
            F.min(F.least(node_rank, neighbour_rank)).alias("first")
        )
    )
    return (
        edges_df.join(one_hop_df, "neighbour")
        .groupBy("node")
        .agg(F.min("first")["name"].alias("name"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its `name` from `labels_df`, leaving unmatched nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias("_old"), F.col("name").alias("_new")
    )
    joined_df = df.join(lookup_df, F.col(node_col) == F.col("_old"), "left")
    return joined_df.withColumn(node_col, F.coalesce("_new", node_col)).select(
        *df.columns
    )
