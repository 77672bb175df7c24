"""Graph algorithms built on iterative joins. No step collects an adjacency list, so high-degree nodes are safe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tillstone.concurrency import run_concurrently
from tillstone.operators.joins import join_on_id
from tillstone.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

# A longer lineage increases both planning time and the recomputation needed when an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` root (the smallest node in it), omitting roots and isolated nodes.

    `edges` has the integer columns `node` and `other`, in either direction. The large-star and small-star steps of
    Kiveris et al. (2014) alternate until every component is a star; a chain of n nodes takes about log n iterations.
    """
    graph = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    folder = create_scratch_folder(edges.sparkSession, "links")
    graph = materialize(graph.distinct(), folder)
    while not _is_star_forest(graph):
        previous_folder = folder
        folder = create_scratch_folder(edges.sparkSession, "links")
        graph = materialize(_small_star(_large_star(graph)), folder)
        previous_folder.remove()
    return graph.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if smaller. Edges always point to the smaller node."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("other").alias("smallest")
    )
    joined = join_on_id(
        edges.withColumnRenamed("other", "via"), min_neighbours, "via", "left"
    )
    return joined.selectExpr("node", "coalesce(smallest, via) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    joined = join_on_id(edges, min_neighbours, "node")
    return joined.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (id, is_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(is_leaf) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations, returning `node`, `neighbours` (degree) and `score`.

    `nodes` lists each `node` once. `edges` lists each undirected edge once, as `node`, `other` and a positive `weight`.
    Isolated nodes distribute their score uniformly over all nodes. They have no incoming edges either, so they all
    share one score, tracked as a scalar per iteration; only connected nodes take part in the iterative joins.
    """
    directed_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "weight"
    )
    strengths = directed_edges.groupBy("node").agg(
        expr("count(*) AS neighbours"), expr("sum(weight) AS strength")
    )
    (degrees, counts), transitions = run_concurrently(
        nodes.sparkSession,
        lambda: materialize_with_metrics(
            join_on_id(nodes, strengths, "node", "left"),
            nodes="count(*)",
            isolated="count_if(neighbours IS NULL)",
        ),
        lambda: materialize(
            join_on_id(directed_edges, strengths, "node").selectExpr(
                "node", "other", "weight / strength AS share"
            )
        ),
    )
    node_count = max(counts["nodes"], 1)
    isolated_score = 1 / node_count
    scores = degrees.where("neighbours IS NOT NULL").select(
        "node", lit(isolated_score).alias("score")
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        isolated_score = (
            1 - damping + damping * counts["isolated"] * isolated_score
        ) / node_count
        contributions = join_on_id(transitions, scores, "node").selectExpr(
            "other AS node", "share * score AS amount"
        )
        scores = contributions.groupBy("node").agg(
            (isolated_score + damping * F.sum("amount")).alias("score")
        )
    return join_on_id(degrees, scores, "node", "left").select(
        "node",
        expr("coalesce(neighbours, 0) AS neighbours"),
        coalesce("score", lit(isolated_score)).alias("score"),
    )
