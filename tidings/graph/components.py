"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from tidings.operators.skew import KeySalter, skew_join
from tidings.storage.scratch import materialize_and_measure


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node connected to another; a component's ID is its smallest node.

    Each iteration rewires edges towards smaller nodes until every component is a star rooted at its
    smallest node. The number of iterations is logarithmic, rather than linear, in path length.
    """
    canonical_edges = input_edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    edges, metrics = materialize_and_measure(
        canonical_edges.distinct(), count("*").alias("moved")
    )
    while metrics["moved"]:
        # The large-star step preserves each edge's `high` endpoint, so hot keys can be detected before it runs.
        salter = KeySalter(edges, ["high"], metrics["rows"], broadcast=False)
        rewired = _small_star(_large_star(edges, metrics["rows"]), salter)
        edges, metrics = materialize_and_measure(
            rewired, count_if("moved").alias("moved")
        )

    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    sizes = leaves.groupBy("component").agg((count("*") + 1).alias("size"))
    roots = sizes.select(col("component").alias("node"), "component", "size")
    return roots.unionByName(
        skew_join(leaves, sizes, ["component"], max_key_rows=metrics["rows"])
    )


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lower"))
        .withColumnRenamed("high", "low")
    )
    joined = skew_join(
        edges.select("high", "low"),
        min_neighbours,
        ["low"],
        "left",
        edge_count,
        broadcast=False,
    )
    # Keep the previous endpoint so that rows stay distinct for salting in the next join.
    return joined.select(
        "high", coalesce("lower", "low").alias("low"), col("low").alias("was")
    )


def _small_star(edges: DataFrame, salter: KeySalter) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    rewired = salter.join(edges, min_neighbours).select(
        when(col("low") == col("lowest"), col("high"))
        .otherwise(col("low"))
        .alias("high"),
        col("lowest").alias("low"),
        (col("was") != col("lowest")).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
