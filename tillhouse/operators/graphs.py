"""Iterative graph algorithms. Each runs until convergence and stages its intermediate results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, when

from tillhouse.operators.skew import join_parent, with_group_summary
from tillhouse.sources.scratch import restage, stage

DAMPING = 0.85
STEPS_PER_CHECK = 6


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `(a, b)` with its `component`, the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014), which halve path
    lengths and never add edges, until every component is a star centred on its smallest node.
    """
    edges = stage(
        input_edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("other"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = restage(_small_star(_large_star(edges)), edges)
    roots = edges.select("other", "other").distinct()
    return edges.union(roots).withColumnRenamed("other", "component")


def page_rank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank, returning each `node` with its `degree` and `rank`.

    `edges` must have `source`, `target` and a positive `weight`, with each edge in both directions.
    The ranks sum to 1, and their L1 error is at most `tolerance`.
    """
    edges = stage(edges)
    nodes = stage(edges.groupBy("source").agg(F.sum("weight").alias("total")))
    # A zero-weight self-loop on each node keeps its previous rank available during an iteration.
    transitions = stage(
        join_parent(edges, nodes, "source")
        .select("source", "target", (col("weight") / col("total")).alias("share"))
        .union(nodes.select("source", "source", lit(0.0)))
    )
    uniform_rank = 1 / max(nodes.count(), 1)

    def update_ranks(ranks: DataFrame) -> DataFrame:
        old_rank = F.max(when(col("share") == 0, col("rank")))
        new_rank = (1 - damping) * uniform_rank + damping * F.sum(
            col("rank") * col("share")
        )
        return (
            transitions.join(
                ranks.select(col("node").alias("source"), "rank"), "source"
            )
            .groupBy(col("target").alias("node"))
            .agg(
                (count("*") - 1).alias("degree"),
                new_rank.alias("rank"),
                F.abs(new_rank - old_rank).alias("change"),
            )
        )

    ranks = nodes.select(col("source").alias("node"), lit(uniform_rank).alias("rank"))
    error = float("inf")
    while error > tolerance:
        next_ranks = ranks
        for _ in range(STEPS_PER_CHECK):
            next_ranks = update_ranks(next_ranks)
        ranks = restage(next_ranks, ranks)
        # Each iteration scales the error by at most `damping`, so the last delta bounds the error.
        delta = ranks.agg(F.sum("change")).first()[0] or 0.0
        error = min(error * damping**STEPS_PER_CHECK, delta * damping / (1 - damping))
    return ranks.drop("change")


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_summary(
        edges, "node", ["other"], [F.min("other").alias("lowest")]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    larger = _with_lowest_neighbour(symmetric_edges).filter(col("other") > col("node"))
    return larger.select(
        col("other").alias("node"), least("node", "lowest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    new_edges = _with_lowest_neighbour(edges).select(source, "lowest")
    return new_edges.toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("other", lit(False))
    )
    not_star = bool_or("points") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_star.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
