"""Connected components and PageRank as iterative joins, with each iteration materialized to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, xxhash64

from tripmill.operators.keyed import join_lookup
from tripmill.workspace import materialize

# Number of PageRank iterations per query, after which the scores are materialized and checked for convergence.
STEPS_PER_QUERY = 8


def connected_components(edges: DataFrame, max_steps: int = 100) -> DataFrame:
    """Return `node` and `component` (the component's minimum node) for each node connected to another node.

    `edges` is an undirected, two-column edge list. Each iteration contracts every node into the neighbour with
    the smallest hash, which shrinks even a long chain by a constant factor (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The first iteration orders by node value instead, which
    resolves every component whose minimum node is its hub. High-degree nodes need only a partially aggregated
    minimum; adjacency lists are never collected.
    """
    remaining = materialize(_normalize_edges(edges.toDF("a", "b")))
    mappings = []
    while not remaining.isEmpty():
        if len(mappings) == max_steps:
            raise RuntimeError(f"links are left after {max_steps} steps")
        neighbours = remaining.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
        )
        priority = (
            xxhash64("neighbour", lit(len(mappings))) if mappings else col("neighbour")
        )
        mappings.append(
            materialize(
                neighbours.groupBy("node").agg(
                    min_by("neighbour", priority).alias("leader")
                )
            )
        )
        remaining = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
    if len(mappings) < 2:
        return (mappings or [remaining])[0].toDF("node", "component")
    # Compose the mappings in reverse, so each is joined once and the large early ones are joined last.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "leader", labels)
    labels = materialize(labels)
    min_nodes = materialize(
        labels.groupBy("leader").agg(F.min("node").alias("smallest"))
    )
    return join_lookup(
        labels, "leader", min_nodes, "leader", component="smallest"
    ).drop("leader")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 500,
) -> DataFrame:
    """Return each `node` and its weighted PageRank `score`, iterating until the L1 change is below `tolerance`.

    `nodes` has one column; `edges` has a source, a target and a positive weight, with both endpoints in `nodes`.
    A dangling node (one with no outgoing edges) distributes its score uniformly over all nodes.
    """
    nodes = nodes.toDF("node")
    edges = edges.toDF("source", "target", "weight")
    # Add zero-weight self-loops so that nodes with no incoming edges are not dropped.
    edges = edges.union(nodes.select("node", "node", lit(0)))
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    transitions = materialize(
        edges.join(out_weights, "source").selectExpr(
            "source", "target", "try_divide(weight, total) share"
        )
    )
    num_nodes, num_dangling = out_weights.selectExpr(
        "greatest(count(*), 1)", "count_if(total = 0)"
    ).first()
    scores = out_weights.withColumn("score", lit(1 / num_nodes))
    dangling_mass = num_dangling / num_nodes
    for _ in range(0, max_steps, STEPS_PER_QUERY):
        # The dangling mass is held constant within a query; renormalizing the scores to sum to 1 compensates.
        score_expr = (
            1 - damping + damping * dangling_mass
        ) / num_nodes + damping * expr("zeroifnull(sum(score * share))")
        new_scores = scores
        for _ in range(STEPS_PER_QUERY):
            new_scores = (
                transitions.join(new_scores, "source")
                .groupBy("target")
                .agg(score_expr)
                .toDF("source", "score")
            )
        joined = materialize(
            scores.withColumnRenamed("score", "before").join(new_scores, "source")
        )
        scores = joined.withColumn(
            "score", col("score") / (joined.agg(F.sum("score")).first()[0] or 1)
        )
        dangling_mass, delta = scores.selectExpr(
            "sum(if(total = 0, score, 0))", "sum(abs(score - before))"
        ).first()
        scores = scores.drop("before")
        if not delta or delta < tolerance:
            return scores.select(col("source").alias("node"), "score")
    raise RuntimeError(f"PageRank has not settled after {max_steps} steps")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = join_lookup(df, column, mapping, "node", _leader="leader")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
