"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from panelcast.llm.scratch import materialize_compactly
from panelcast.operators.joins import join_null_safe


def connected_components(input_edges: DataFrame, n_edges: int) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration uses only aggregations and joins, so adjacency lists are never collected. It adds no edges and
    materializes its result to shared storage. The number of iterations is logarithmic in component size.
    ``n_edges`` is an estimate used only to size the files.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        edges = materialize_compactly(edges.filter("node <> root").distinct(), n_edges)
        endpoints = edges.selectExpr("node", "1 AS up").union(
            edges.selectExpr("root", "0")
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("up").alias("up"), count("*").alias("links")
        )
        if degrees.filter("up > 0 AND links > 1").count() == 0:
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_null_safe(edges, min_neighbours, ["root"]).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return join_null_safe(edges, _get_min_neighbours(edges), ["node"]).select(
        new_node.alias("node"), col("lowest").alias("root")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
