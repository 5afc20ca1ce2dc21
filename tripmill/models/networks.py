"""Graph analytics on trips: PageRank over zone flows, and connected components of bases that share vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, trim, upper

from tripmill.operators.columns import union_all
from tripmill.operators.graphs import connected_components, pagerank
from tripmill.operators.keyed import join_lookup, semi_join
from tripmill.sources.dataset import read_table, read_taxi_tables
from tripmill.workspace import checkpoint


def zone_flow_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank on the pickup-to-dropoff graph, weighted by taxi trip count."""
    zones = read_table(spark, data_dir, "zone_lookup").select("locationid")
    endpoint_cols = ("pulocationid", "dolocationid")
    flows = (
        union_all(
            raw_df.select(*endpoint_cols)
            for raw_df in read_taxi_tables(spark, data_dir).values()
        )
        .groupBy(*endpoint_cols)
        .count()
    )
    for endpoint in endpoint_cols:
        flows = semi_join(flows, zones.toDF(endpoint), [endpoint], nulls_equal=False)
    flows = checkpoint(flows)
    scores = pagerank(zones, flows.select(*endpoint_cols, "count"), damping)
    for endpoint, total_col in zip(endpoint_cols, ("trips_out", "trips_in")):
        scores = join_lookup(
            scores,
            "node",
            flows.groupBy(endpoint).agg(F.sum("count").alias("trips")),
            endpoint,
            **{total_col: "trips"},
        )
    return scores.fillna(0).select(
        col("node").alias("location_id"), "trips_out", "trips_in", "score"
    )


def fhv_base_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group for-hire bases that share vehicles into connected components, and total their trips.

    Each trip is an edge between its dispatching and affiliated bases. Base numbers are trimmed and uppercased.
    """
    base_cols = {
        "dispatcher": "dispatching_base_num",
        "owner": "affiliated_base_number",
    }
    normalized_cols = [
        nullif(upper(trim(source_col)), lit("")).alias(name)
        for name, source_col in base_cols.items()
    ]
    edges = checkpoint(
        read_table(spark, data_dir, "fhv_tripdata")
        .select(*normalized_cols)
        .groupBy(*base_cols)
        .count()
    )
    base_trips = (
        edges.selectExpr(
            "stack(2, dispatcher, count, owner, 0L) AS (base_number, trips)"
        )
        .filter("base_number IS NOT NULL")
        .groupBy("base_number")
        .agg(F.sum("trips").alias("base_trips"))
    )
    with_components = join_lookup(
        base_trips,
        "base_number",
        connected_components(edges.select(*base_cols)),
        "node",
        group_id="component",
    )
    base_groups = checkpoint(
        with_components.withColumn("group_id", coalesce("group_id", "base_number"))
    )
    group_totals = base_groups.groupBy("group_id").agg(
        count("*").alias("group_bases"), F.sum("base_trips").alias("group_trips")
    )
    output_cols = (
        "base_number",
        "group_id",
        "group_bases",
        "base_trips",
        "group_trips",
    )
    return base_groups.join(group_totals, "group_id").select(*output_cols)
