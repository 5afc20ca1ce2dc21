"""Full and incremental builds of the trip fact table: one keyed row per trip, with payment and zone names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.functions.casts import MONEY_TYPE
from tripmill.functions.keys import surrogate_key
from tripmill.functions.times import count_minute_boundaries, timestamp_ntz_literal
from tripmill.operators.keyed import join_lookup
from tripmill.plans.dimensions import read_zones
from tripmill.plans.staging import (
    CHARGE_COLUMNS,
    stage_taxi_records,
    cast_to_warehouse_types,
)
from tripmill.plans.trips import monthly_trip_table, deduplicate_records_by_month
from tripmill.quality.schema_contract import SchemaContractError, enforce_contract
from tripmill.sources.dataset import read_table, read_taxi_tables
from tripmill.workspace import Workspace

# Schema contract for the 27 columns that downstream consumers rely on. Every write is validated against it.
FACT_COLUMNS = (
    "trip_id string, vendor_id int, service_type string, rate_code_id int, "
    "pickup_location_id int, pickup_borough string, pickup_zone string, "
    "dropoff_location_id int, dropoff_borough string, dropoff_zone string, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "passenger_count int, trip_distance float, trip_type int, trip_duration_minutes bigint, "
    + "".join(f"{charge} {MONEY_TYPE}, " for charge in CHARGE_COLUMNS)
    + "payment_type int, payment_type_description string"
)

DEFAULT_PAYMENT_TYPE = 0
UNKNOWN_PAYMENT = "Unknown"


def with_default_payment(trips: DataFrame) -> DataFrame:
    """Fill null payment types with `DEFAULT_PAYMENT_TYPE`."""
    return trips.fillna({"payment_type": DEFAULT_PAYMENT_TYPE})


def with_payment_description(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Fill null payment types with 0 and add each code's description, or 'Unknown' if it is not in the lookup."""
    joined = join_lookup(
        with_default_payment(trips),
        "payment_type",
        payments,
        "payment_type_id",
        payment_type_description="payment_type_name",
    )
    return joined.fillna({"payment_type_description": UNKNOWN_PAYMENT})


def build_keyed_trips(
    raw_tables: Mapping[str, DataFrame], payments: DataFrame
) -> DataFrame:
    """Deduplicate the raw taxi trips and add the `trip_id` surrogate key and the payment description."""
    trips = cast_to_warehouse_types(
        deduplicate_records_by_month(stage_taxi_records(raw_tables))
    ).drop("congestion_surcharge")
    trip_id = surrogate_key(
        *map(
            col, ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")
        )
    )
    return with_payment_description(
        trips.select(trip_id.alias("trip_id"), "*"), payments
    )


def build_trip_fact(keyed_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the trip duration and the pickup and dropoff borough and zone. Trips with unknown locations are kept."""
    fact = keyed_trips.withColumn(
        "trip_duration_minutes",
        count_minute_boundaries(col("pickup_datetime"), col("dropoff_datetime")),
    )
    for prefix in ("pickup", "dropoff"):
        zone_columns = {f"{prefix}_borough": "borough", f"{prefix}_zone": "zone"}
        fact = join_lookup(
            fact, f"{prefix}_location_id", zones, "location_id", **zone_columns
        )
    return fact


def build_fact_from_raw(
    raw_tables: Mapping[str, DataFrame], zones: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the fact from the raw taxi tables as a single query plan that shuffles only raw columns."""
    return build_trip_fact(build_keyed_trips(raw_tables, payments), zones)


def read_fact(
    spark: SparkSession, data_dir: str, through: str | None = None
) -> DataFrame:
    """Build the fact from a raw dataset, optionally limited to the monthly files up to and including `through`."""
    raw_tables = read_taxi_tables(spark, data_dir, through=through)
    payments = read_table(spark, data_dir, "payment_lookup")
    return build_fact_from_raw(raw_tables, read_zones(spark, data_dir), payments)


def replace_fact(fact: DataFrame, name: str) -> DataFrame:
    """Overwrite the fact table and return it. Raises before writing if `fact` violates `FACT_COLUMNS`."""
    table = monthly_trip_table(fact.sparkSession, name)
    table.replace(enforce_contract(fact, FACT_COLUMNS))
    return table.read()


def merge_newer_trips(fact: DataFrame, name: str) -> DataFrame:
    """Upsert the trips in `fact` that are newer than the table's high watermark, and return the table.

    The watermark is the latest stored pickup time; a missing or empty table receives all trips. Late-arriving
    rows and corrections at or before the watermark are skipped until the next full build. The filter is pushed
    down to the source scans, so older records are not shuffled.
    """
    table = monthly_trip_table(fact.sparkSession, name)
    fact = enforce_contract(fact, FACT_COLUMNS)
    watermark = table.latest_time()
    if watermark is not None:
        fact = fact.filter(col("pickup_datetime") > timestamp_ntz_literal(watermark))
    # `trip_id` already hashes the pickup time; adding it to the merge key limits the merge to the new trips' months.
    table.merge(fact, ["trip_id", "pickup_datetime"])
    return table.read()


def try_replace_fact(
    spark: SparkSession, candidates: Mapping[str, DataFrame], name: str
) -> DataFrame:
    """Try to overwrite the fact table with each candidate in turn, reporting schema violations instead of raising.

    Returns one row per candidate: whether it was `accepted`, the `column_name` and `problem` of its first
    violation if it was not, and the table's row count after the attempt (`stored_rows`).
    """
    attempts = []
    for candidate, fact in candidates.items():
        column = problem = None
        try:
            replace_fact(fact, name)
        except SchemaContractError as exc:
            column, problem = exc.breaches[0]
        stored_rows = (
            spark.table(name).count() if spark.catalog.tableExists(name) else 0
        )
        outcome = {
            "accepted": problem is None,
            "column_name": column,
            "problem": problem,
            "stored_rows": stored_rows,
        }
        attempts.append({"candidate": candidate, **outcome})
    schema = "candidate string, accepted boolean, column_name string, problem string, stored_rows bigint"
    return spark.createDataFrame(pa.Table.from_pylist(attempts), schema)


def trip_fact_build(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Build the trip fact from the raw taxi tables and overwrite `fct_trips` with it."""
    return replace_fact(
        read_fact(spark, data_dir), Workspace(spark, namespace).table("fct_trips")
    )


def trip_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    refreshed_at: Sequence[str] = ("2019-12", "2024-02"),
    namespace: str | None = None,
) -> DataFrame:
    """Load `fct_trips` incrementally: one refresh as of each file month in `refreshed_at`, then one over all files."""
    name = Workspace(spark, namespace).table("fct_trips")
    for month in refreshed_at:
        merge_newer_trips(read_fact(spark, data_dir, through=month), name)
    return merge_newer_trips(read_fact(spark, data_dir), name)
