"""K-means run to convergence: every point is assigned to its nearest centroid, and no cluster is empty.

MLlib's k-means uses a single initialization and may return empty clusters. Here multiple runs are batched: each
initialization step and each Lloyd iteration is one aggregation over all points, and only centroids are collected.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    log,
    max_by,
    shiftrightunsigned,
    xxhash64,
)

from tripmill.operators.columns import with_computed_columns

CONVERGENCE_TOLERANCE = 1e-9

# Centroids keyed by run id.
CentroidsByRun = Mapping[int, list[list[float]]]


def k_means(
    points: DataFrame,
    vector_col: str,
    num_clusters: int,
    num_runs: int = 12,
    max_steps: int = 300,
) -> DataFrame:
    """Add `cluster` and Euclidean `centre_distance` for the array column `vector_col`, from the best of `num_runs`.

    Produces fewer than `num_clusters` clusters only if there are fewer distinct vectors. `points` is scanned
    once per step, so checkpoint it first.
    """
    vectors = points.select(col(vector_col).alias("vector"))
    active_runs = _init_centroids(vectors, num_clusters, num_runs)
    converged_runs = []
    if not active_runs:
        return points.withColumns({"centre_distance": lit(0.0), "cluster": lit(0)})
    for _ in range(max_steps):
        for run_id, (inertia, centroids, all_nonempty) in _lloyd_step(
            vectors, active_runs
        ).items():
            if (
                all_nonempty
                and np.abs(np.subtract(centroids, active_runs[run_id])).max()
                < CONVERGENCE_TOLERANCE
            ):
                converged_runs.append((inertia, run_id, active_runs.pop(run_id)))
            else:
                active_runs[run_id] = centroids
        if not active_runs:
            return _assign_clusters(
                points, vector_col, {0: min(converged_runs)[2]}
            ).drop("_start")
    raise RuntimeError(f"k-means has not settled after {max_steps} steps")


def _assign_clusters(
    points: DataFrame, vector_col: str, centroids_by_run: CentroidsByRun
) -> DataFrame:
    """Return one row per point and run (`_start`), with the `centre_distance` and `cluster` of the nearest centroid."""
    runs_json = json.dumps(
        [
            {"_start": run_id, "_centres": centroids}
            for run_id, centroids in centroids_by_run.items()
        ]
    )
    exploded_runs = inline(
        from_json(
            lit(runs_json), "array<struct<_start: int, _centres: array<array<double>>>>"
        )
    )
    squared_distance_sql = f"aggregate(zip_with({vector_col}, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
    distances_sql = f"transform(_centres, (centre, i) -> named_struct('centre_distance', sqrt({squared_distance_sql}), 'cluster', i))"
    nearest = with_computed_columns(
        points.select("*", exploded_runs), _nearest=expr(f"array_min({distances_sql})")
    )
    return nearest.select(*points.columns, "_start", "_nearest.*")


def _init_centroids(
    vectors: DataFrame, num_clusters: int, num_runs: int
) -> dict[int, list[list[float]]]:
    """Initialize centroids with k-means++. Maximizing `log(uniform) / weight` samples a point in proportion to its weight."""
    log_uniform = log(
        (shiftrightunsigned(xxhash64("vector", "_start", "_draw"), 12) + 0.5) / 2.0**52
    )
    centroids_by_run = defaultdict(list)
    weighted = vectors.select(
        "*",
        explode(lit(list(range(num_runs)))).alias("_start"),
        lit(1.0).alias("weight"),
    )
    for draw in range(num_clusters):
        candidates = (
            weighted.filter("weight > 0")
            .withColumn("_draw", lit(draw))
            .groupBy("_start")
        )
        for run_id, centroid in candidates.agg(
            max_by("vector", log_uniform / col("weight"))
        ).collect():
            centroids_by_run[run_id].append(centroid)
        weighted = _assign_clusters(vectors, "vector", centroids_by_run).withColumn(
            "weight", F.pow("centre_distance", 2)
        )
    return dict(centroids_by_run)


def _lloyd_step(
    vectors: DataFrame, centroids_by_run: CentroidsByRun
) -> dict[int, tuple[float, list[list[float]], bool]]:
    """Run one Lloyd iteration, returning each run's inertia, updated centroids, and whether all clusters had points.

    An empty cluster is reinitialized at the point farthest from its assigned centroid.
    """
    num_clusters, dimensions = np.shape(next(iter(centroids_by_run.values())))
    cluster_stats = (
        _assign_clusters(vectors, "vector", centroids_by_run)
        .groupBy("_start", "cluster")
        .agg(
            expr(
                f"array({', '.join(f'avg(vector[{dim}])' for dim in range(dimensions))}) AS mean"
            ),
            expr("sum(centre_distance * centre_distance) AS error"),
            expr("max(struct(centre_distance, vector)) AS farthest"),
        )
    )
    stats_by_run = defaultdict(dict)
    for row in cluster_stats.collect():
        stats_by_run[row["_start"]][row.cluster] = row
    results = {}
    for run_id, stats in stats_by_run.items():
        farthest_point = max(row.farthest for row in stats.values()).vector
        centroids = [
            stats[cluster].mean if cluster in stats else farthest_point
            for cluster in range(num_clusters)
        ]
        results[run_id] = (
            sum(row.error for row in stats.values()),
            centroids,
            len(stats) == num_clusters,
        )
    return results
