"""Compute hourly revenue per pickup borough from the ride topic, deduplicating redelivered messages.

Deduplication uses an hourly partitioned table of payload digests instead of streaming state. Duplicates
are therefore detected however late they arrive, late rides are never dropped, and executor state does not grow.
Each micro-batch looks up digests only for its own hours, and hourly totals are summed from per-batch aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, unhex

from tripmill.functions.times import from_epoch_millis
from tripmill.operators.keyed import join_lookup, semi_join, anti_join
from tripmill.session import persisted
from tripmill.sinks.database import DatabaseTable
from tripmill.sinks.incremental import IncrementalTable
from tripmill.sources.dataset import read_table
from tripmill.streaming.messages import RIDE_FORMAT, filter_valid
from tripmill.streaming.outputs import BatchKey, build_writer_with_rejects
from tripmill.streaming.running import (
    Destination,
    Outputs,
    RunConfig,
    StreamJob,
    consume_topic,
)
from tripmill.streaming.topics import Topic, get_recorded_topic
from tripmill.streaming.window_jobs import get_results_table
from tripmill.streaming.windows import HOUR, window_start_millis
from tripmill.workspace import checkpoint

KEY_COLUMNS = ("window_start", "borough")
METRIC_COLUMNS = ("num_trips", "total_revenue")


def borough_revenue(rides: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by `window_start` and pickup borough (null for unknown locations)."""
    location_totals_df = rides.groupBy("window_start", "pulocationid").agg(
        count("*").alias("num_trips"), F.sum("total_amount").alias("total_revenue")
    )
    return (
        join_lookup(
            location_totals_df,
            "pulocationid",
            zone_lookup,
            "locationid",
            borough="borough",
        )
        .groupBy(*KEY_COLUMNS)
        .agg(*(F.sum(metric).alias(metric) for metric in METRIC_COLUMNS))
    )


def start_borough_revenue_stream(
    topic: Topic,
    zone_lookup: DataFrame,
    target: IncrementalTable | DatabaseTable,
    digest_table_name: str,
    rejects_table_name: str,
    run_config: RunConfig,
) -> StreamJob:
    """Start a stream that upserts the hourly totals affected by each micro-batch into `target`.

    Digests of new rides are written to `digest_table_name` and their partial aggregates to `<digest_table_name>_sums`,
    both tagged with the batch ID. A replayed batch ignores its own digests and overwrites its own aggregates.
    """
    digest_table = IncrementalTable(
        topic.spark, digest_table_name, "window_start", grain="hour"
    )
    partial_sums_table = IncrementalTable(
        topic.spark, f"{digest_table_name}_sums", "window_start", grain="day"
    )

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        batch_id = lit(f"{batch_key.query_id}/{batch_key.number}").alias("batch")
        window_start = from_epoch_millis(window_start_millis(HOUR)).alias(
            "window_start"
        )
        with persisted(
            filter_valid(batch_df)
            .select("digest", window_start, "pulocationid", "total_amount")
            .distinct()
        ) as rides_df:
            affected_hours, new_rides_df = digest_table.periods_of(rides_df), rides_df
            if digest_table.exists():
                duplicates_df = semi_join(
                    digest_table.read(affected_hours).filter(col("batch") != batch_id),
                    rides_df,
                    ["digest"],
                )
                new_rides_df = anti_join(
                    rides_df, checkpoint(duplicates_df.select("digest")), ["digest"]
                )
            partial_sums_table.merge(
                borough_revenue(new_rides_df, zone_lookup).select("*", batch_id),
                [*KEY_COLUMNS, "batch"],
            )
            digest_table.append(new_rides_df.select("digest", "window_start", batch_id))
        partial_sums_df = partial_sums_table.read(
            {hour // 100 for hour in affected_hours}
        )
        affected_sums_df = semi_join(
            partial_sums_df,
            partial_sums_df.filter(col("batch") == batch_id),
            KEY_COLUMNS,
        )
        target.merge(
            affected_sums_df.groupBy(*KEY_COLUMNS).agg(
                *(F.sum(metric).alias(metric) for metric in METRIC_COLUMNS)
            ),
            KEY_COLUMNS,
        )

    def build_outputs(messages_df: DataFrame) -> Outputs:
        decoded_df = RIDE_FORMAT.decode_events(messages_df).withColumn(
            "digest", unhex(sha2("payload", 256))
        )
        return {
            "results": build_writer_with_rejects(
                decoded_df, process_batch, rejects_table_name, run_config
            )
        }

    return consume_topic(topic, build_outputs, run_config)


def stream_borough_revenue(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Stream the recorded rides into hourly revenue per pickup borough, deduplicating by payload."""
    topic = get_recorded_topic(spark, data_dir, "ride_messages")
    zones_df = read_table(spark, data_dir, "zone_lookup")
    destination = Destination.named(spark, namespace, "borough_revenue")
    results_table = get_results_table(spark, destination.table)
    start_borough_revenue_stream(
        topic,
        zones_df,
        results_table,
        f"{destination.table}_seen",
        destination.rejects_table,
        destination.run,
    ).wait()
    return results_table.read()
