"""Revenue reports over the warehouse's deduplicated trips. Monetary amounts are summed exactly.

By default, each report is computed from the raw tables. If `warehouse` names the namespace of a built
warehouse, the report reads the stored fact table or mart instead and skips deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    col,
    desc,
    desc_nulls_last,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tripmill.functions.measures import sum_money, percent
from tripmill.functions.times import (
    in_calendar_period,
    count_minute_boundaries,
    month_start,
)
from tripmill.operators.keyed import join_lookup
from tripmill.operators.ordering import rank_top_n
from tripmill.plans.dimensions import read_zones
from tripmill.plans.fact import with_payment_description
from tripmill.plans.mart import MART_KEY, aggregate_zone_revenue
from tripmill.plans.staging import stage_taxi_records
from tripmill.plans.trips import TRIP_KEY, read_trips
from tripmill.sources.dataset import read_table, read_taxi_tables

_REVENUE = "revenue_monthly_total_amount"
_TRIPS = "total_monthly_trips"


def top_revenue_zone_months(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "Green",
    year: int = 2020,
    count: int = 20,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the mart's top `count` zone-months by revenue for one service and year."""
    service_filter = col("service_type") == service.capitalize()
    if warehouse:
        monthly_totals = _read_mart(spark, warehouse).filter(
            service_filter & in_calendar_period("revenue_month", year)
        )
    else:
        trips = read_trips(spark, data_dir, ["total_amount"]).filter(
            service_filter & in_calendar_period("pickup_datetime", year)
        )
        monthly_totals = _aggregate_monthly_totals(trips, read_zones(spark, data_dir))
    order_by = [desc_nulls_last(_REVENUE), asc("revenue_month"), asc("pickup_zone")]
    return rank_top_n(
        monthly_totals.select("pickup_zone", "revenue_month", _REVENUE, _TRIPS),
        order_by,
        count,
    )


def total_monthly_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str = "Green",
    year: int = 2019,
    month: int = 10,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the mart's trip count across all zones for one service and month, or null if the month has no data.

    This equals the month's number of distinct trip keys, so no measure columns are read from the raw tables.
    """
    service_filter = col("service_type") == service.capitalize()
    if warehouse:
        counts = _read_mart(spark, warehouse).filter(
            service_filter & in_calendar_period("revenue_month", year, month)
        )
    else:
        records = stage_taxi_records(read_taxi_tables(spark, data_dir))
        trip_keys = (
            records.filter(
                service_filter & in_calendar_period("pickup_datetime", year, month)
            )
            .select(*TRIP_KEY)
            .distinct()
        )
        counts = trip_keys.withColumn(_TRIPS, lit(1))
    return counts.agg(F.sum(_TRIPS).alias("sum_total_monthly_trips"))


def yearly_zone_ranking(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rank pickup zones by revenue per service and year, with each zone's highest-revenue month."""
    trips = read_trips(spark, data_dir, ["total_amount"], warehouse).filter(
        col("total_amount").isNotNull()
    )
    yearly_totals = (
        _aggregate_monthly_totals(trips, read_zones(spark, data_dir))
        .groupBy(
            "service_type", F.year("revenue_month").alias("revenue_year"), "pickup_zone"
        )
        .agg(
            F.sum(_TRIPS).alias("trips"),
            F.sum(_REVENUE).alias("revenue"),
            min_by("revenue_month", struct(-col(_REVENUE), "revenue_month")).alias(
                "best_month"
            ),
        )
    )
    # Window partitions stay small: one row per zone name.
    rank_window = Window.partitionBy("service_type", "revenue_year").orderBy(
        desc("revenue"), "pickup_zone"
    )
    return yearly_totals.withColumn("rank_no", row_number().over(rank_window))


def zone_revenue_trends(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return monthly revenue per zone and service, with month-over-month growth and the year-to-date total."""
    if warehouse:
        monthly_totals = _read_mart(spark, warehouse)
    else:
        monthly_totals = _aggregate_monthly_totals(
            read_trips(spark, data_dir, ["total_amount"]), read_zones(spark, data_dir)
        )
    # Window partitions stay small: one row per calendar month.
    zone_window = Window.partitionBy("pickup_zone", "service_type").orderBy(
        "revenue_month"
    )
    ytd_window = Window.partitionBy(
        "pickup_zone", "service_type", F.year("revenue_month")
    ).orderBy("revenue_month")
    is_consecutive = add_months(lag("revenue_month").over(zone_window), 1) == col(
        "revenue_month"
    )
    revenue = col(_REVENUE)
    previous_revenue = col("previous_revenue")
    growth_pct = (
        100
        * (revenue - previous_revenue).cast("double")
        / previous_revenue.cast("double")
    )
    return monthly_totals.withColumn(
        "previous_revenue", when(is_consecutive, lag(revenue).over(zone_window))
    ).select(
        *MART_KEY,
        revenue.alias("revenue"),
        previous_revenue,
        when(previous_revenue > 0, growth_pct).alias("growth_percentage"),
        F.sum(revenue).over(ytd_window).alias("year_to_date_revenue"),
    )


def borough_flows(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return monthly trip count, revenue and average duration per service and pickup/drop-off borough pair."""
    trips = read_trips(
        spark, data_dir, ["dropoff_location_id", "total_amount"], warehouse
    )
    zones = read_zones(spark, data_dir)
    for prefix in ("pickup", "dropoff"):
        trips = join_lookup(
            trips,
            f"{prefix}_location_id",
            zones,
            "location_id",
            **{f"{prefix}_borough": "borough"},
        )
    duration_minutes = count_minute_boundaries(
        col("pickup_datetime"), col("dropoff_datetime")
    )
    trip_month = month_start("pickup_datetime").alias("trip_month")
    return trips.groupBy(
        trip_month, "service_type", "pickup_borough", "dropoff_borough"
    ).agg(
        F.count("*").alias("trips"),
        sum_money("total_amount").alias("revenue"),
        avg(duration_minutes).alias("avg_duration_minutes"),
    )


def vendor_payment_mix(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Break down each vendor's trips, revenue and tips by payment type."""
    vendor_key = ("service_type", "vendor_id")
    trips = read_trips(
        spark, data_dir, ["payment_type", "tip_amount", "total_amount"], warehouse
    )
    enriched_trips = with_payment_description(
        trips, read_table(spark, data_dir, "payment_lookup")
    )
    payment_totals = enriched_trips.groupBy(
        *vendor_key, "payment_type_description"
    ).agg(
        F.count("*").alias("trips"),
        sum_money("total_amount").alias("revenue"),
        sum_money("tip_amount").alias("tips"),
    )
    # Window partitions stay small: one row per payment type description.
    share = percent(col("trips"), F.sum("trips").over(Window.partitionBy(*vendor_key)))
    return payment_totals.select(
        *vendor_key,
        "payment_type_description",
        "trips",
        share.alias("percentage"),
        "revenue",
        "tips",
    )


def _read_mart(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.table(f"{warehouse}.fct_monthly_zone_revenue")


def _aggregate_monthly_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return aggregate_zone_revenue(trips, zones, charges=["total_amount"], averaged=[])
