"""Summaries of the trips ingested from the paginated API, and of each feed's load completeness.

If `table` names the loaded table, a summary reads from it instead of parsing the recorded API responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    to_date,
)

from tripmill.functions.measures import percent
from tripmill.ingestion.api_trips import (
    build_page_index,
    read_api_trips,
    find_stop_pages,
)
from tripmill.sources.dataset import read_table
from tripmill.workspace import checkpoint


def api_trip_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    credit_spelling: str = "Credit",
    table: str | None = None,
) -> DataFrame:
    """Return the pickup time range, the share of trips paid by credit card, and tip statistics."""
    credit_trip_count = count_if(col("payment_type") == credit_spelling)
    return read_api_trips(spark, data_dir, table).agg(
        F.min("trip_pickup_date_time").alias("first_pickup"),
        F.max("trip_pickup_date_time").alias("last_pickup"),
        count("*").alias("total_trips"),
        credit_trip_count.alias("credit_trips"),
        percent(credit_trip_count, count("*"), places=2).alias("credit_percentage"),
        F.sum("tip_amt").alias("total_tips"),
        avg("tip_amt").alias("avg_tip"),
        F.min("tip_amt").alias("min_tip"),
        F.max("tip_amt").alias("max_tip"),
    )


def api_payment_shares(
    spark: SparkSession, data_dir: str, *, table: str | None = None
) -> DataFrame:
    """Return the trip count and percentage per payment type, without normalizing the payment type values."""
    trips = read_api_trips(spark, data_dir, table)
    # The counts are used twice (total and shares), so checkpoint them to avoid re-reading the pages.
    counts = checkpoint(trips.groupBy("payment_type").agg(count("*").alias("trips")))
    return counts.withColumn(
        "percentage",
        percent(col("trips"), counts.agg(F.sum("trips")).scalar(), places=2),
    )


def api_trips_by_day(
    spark: SparkSession, data_dir: str, *, table: str | None = None
) -> DataFrame:
    """Rank pickup dates by descending trip count. Trips without a valid timestamp yield a null date with count 0."""
    daily_counts = (
        read_api_trips(spark, data_dir, table)
        .groupBy(to_date("trip_pickup_date_time").alias("pickup_date"))
        .agg(count("trip_pickup_date_time").alias("trip_count"))
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    return daily_counts.withColumn(
        "rank_no", row_number().over(Window.orderBy(desc("trip_count"), "pickup_date"))
    )


def api_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's load progress, and whether it reached an empty page or stopped at a missing one.

    A load stops silently at a page with no successful response; `pages_ignored` counts the non-empty pages after it.
    """
    responses = read_table(spark, data_dir, "trip_api_pages")
    page_index = build_page_index(responses)
    progress = (
        page_index.join(find_stop_pages(page_index), "feed_id")
        .groupBy("feed_id")
        .agg(
            expr("count_if(page_no < stop_page)").alias("pages_loaded"),
            expr("count_if(page_no > stop_page AND NOT empty)").alias("pages_ignored"),
            expr("bool_or(page_no = stop_page)").alias("reached_end"),
        )
    )
    feeds = responses.groupBy("feed_id").agg(count("*").alias("responses"))
    return feeds.join(progress, "feed_id", "left").fillna(
        {"pages_loaded": 0, "pages_ignored": 0, "reached_end": False}
    )
