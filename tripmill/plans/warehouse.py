"""Build the star-schema warehouse in one namespace and run its data quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tripmill.filesystem import qualify_path
from tripmill.operators.columns import union_all
from tripmill.plans.dimensions import build_vendor_dimension, build_zone_dimension
from tripmill.plans.fact import (
    build_keyed_trips,
    merge_newer_trips,
    replace_fact,
    build_trip_fact,
)
from tripmill.plans.for_hire import staged_fhv_checks
from tripmill.plans.mart import (
    MART_KEY,
    refresh_mart_incrementally,
    aggregate_zone_revenue,
)
from tripmill.plans.staging import FHV_STAGING, TAXI_STAGING, union_staged_trips
from tripmill.plans.trips import monthly_trip_table
from tripmill.quality import checks
from tripmill.quality.checks import CheckReport
from tripmill.session import run_concurrently
from tripmill.sinks.tables import define_external_table, ensure_namespace, replace_table
from tripmill.sources.dataset import SCHEMAS, read_table, table_path
from tripmill.workspace import Workspace

MODELS = (
    "stg_yellow_tripdata",
    "stg_green_tripdata",
    "stg_fhv_tripdata",
    "int_trips_unioned",
    "int_trips",
    "dim_zones",
    "dim_vendors",
    "fct_trips",
    "fct_monthly_zone_revenue",
)

_TAXI_TABLES = {service: f"{service.lower()}_tripdata" for service in TAXI_STAGING}


def register_raw_tables(
    spark: SparkSession, data_dir: str, namespace: str, *names: str
) -> None:
    """Register raw dataset tables as external tables in `namespace`, without copying data."""
    ensure_namespace(spark, namespace)
    for name in names:
        location = qualify_path(spark, table_path(data_dir, name))
        define_external_table(
            spark, f"{namespace}.{name}", StructType.fromDDL(SCHEMAS[name]), location
        )


def create_taxi_views(
    spark: SparkSession, raw_namespace: str, namespace: str
) -> Mapping[str, DataFrame]:
    """Create `stg_yellow_tripdata` and `stg_green_tripdata`, and return their raw source tables by service."""
    for service, table in _TAXI_TABLES.items():
        TAXI_STAGING[service].create_view(
            spark, f"{namespace}.stg_{table}", f"{raw_namespace}.{table}"
        )
    return {
        service: spark.table(f"{raw_namespace}.{table}")
        for service, table in _TAXI_TABLES.items()
    }


def build_warehouse(
    spark: SparkSession,
    raw_namespace: str,
    zone_lookup: DataFrame,
    payment_lookup: DataFrame,
    namespace: str,
    incremental: bool = False,
    store_intermediates: bool = True,
) -> None:
    """Build all `MODELS` in `namespace` from the three raw trip tables in `raw_namespace`.

    Every step fully overwrites its table, so an interrupted run can be completed by rerunning it.
    With `incremental`, the fact table instead merges only trips after its latest pickup, and the mart
    is recomputed only from its latest month onward.

    The two `int_` models each contain every trip. If `store_intermediates` is false they are not written,
    and an incremental build then shuffles only the new records.
    """

    def write_model(df: DataFrame, model: str) -> DataFrame:
        return replace_table(df, f"{namespace}.{model}")

    def maybe_write_intermediate(df: DataFrame, model: str) -> DataFrame:
        return write_model(df, model) if store_intermediates else df

    def build_fact_and_mart() -> None:
        fact_df = build_trip_fact(
            maybe_write_intermediate(
                build_keyed_trips(raw_dfs, payments_df), "int_trips"
            ),
            zones_df,
        )
        fact_name = f"{namespace}.fct_trips"
        mart_name = f"{namespace}.fct_monthly_zone_revenue"
        if incremental and spark.catalog.tableExists(fact_name):
            merge_newer_trips(fact_df, fact_name)
            refresh_mart_incrementally(
                monthly_trip_table(spark, fact_name), zones_df, mart_name
            )
        else:
            replace_table(
                aggregate_zone_revenue(replace_fact(fact_df, fact_name), zones_df),
                mart_name,
            )

    def build_vendors() -> None:
        write_model(
            build_vendor_dimension(
                maybe_write_intermediate(
                    union_staged_trips(raw_dfs), "int_trips_unioned"
                )
            ),
            "dim_vendors",
        )

    ensure_namespace(spark, namespace)
    setup_tasks = [
        lambda: create_taxi_views(spark, raw_namespace, namespace),
        lambda: write_model(
            build_zone_dimension(write_model(zone_lookup, "zone_lookup")), "dim_zones"
        ),
        lambda: write_model(payment_lookup, "payment_lookup"),
        lambda: FHV_STAGING.create_view(
            spark, f"{namespace}.stg_fhv_tripdata", f"{raw_namespace}.fhv_tripdata"
        ),
    ]
    raw_dfs, zones_df, payments_df, _ = run_concurrently(spark, setup_tasks)
    run_concurrently(spark, [build_fact_and_mart, build_vendors])


def fact_checks(zones_df: DataFrame) -> list[checks.Check]:
    """Return the data quality checks for the trip fact table."""
    return [
        *map(
            checks.not_null,
            ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"),
        ),
        checks.unique("trip_id"),
        checks.accepted_values("service_type", list(TAXI_STAGING)),
        checks.relationships("pickup_location_id", zones_df, "location_id"),
        checks.relationships("dropoff_location_id", zones_df, "location_id"),
    ]


def mart_checks() -> list[checks.Check]:
    """Return the data quality checks for the monthly revenue mart."""
    return [
        *map(
            checks.not_null,
            (*MART_KEY, "revenue_monthly_total_amount", "total_monthly_trips"),
        ),
        checks.unique_combination(*MART_KEY),
        checks.accepted_values("service_type", list(TAXI_STAGING)),
    ]


def check_warehouse(spark: SparkSession, namespace: str) -> CheckReport:
    """Run the warehouse's 22 data quality checks and return the combined report."""
    zones_df = spark.table(f"{namespace}.dim_zones")
    checks_by_model = {
        "stg_fhv_tripdata": staged_fhv_checks(),
        "dim_zones": [checks.not_null("location_id"), checks.unique("location_id")],
        "dim_vendors": [checks.not_null("vendor_id"), checks.unique("vendor_id")],
        "fct_trips": fact_checks(zones_df),
        "fct_monthly_zone_revenue": mart_checks(),
    }
    return CheckReport.of_all(
        [
            checks.run_checks(model, spark.table(f"{namespace}.{model}"), model_checks)
            for model, model_checks in checks_by_model.items()
        ]
    )


def build_from_dataset(
    spark: SparkSession,
    data_dir: str,
    namespace: str,
    incremental: bool = False,
    store_intermediates: bool = True,
    raw_namespace: str | None = None,
) -> None:
    """Build the warehouse from a raw dataset, or from its lookups and the trip tables loaded into `raw_namespace`."""
    if raw_namespace is None:
        register_raw_tables(
            spark, data_dir, namespace, *_TAXI_TABLES.values(), "fhv_tripdata"
        )
    zones_df, payments_df = (
        read_table(spark, data_dir, name) for name in ("zone_lookup", "payment_lookup")
    )
    build_warehouse(
        spark,
        raw_namespace or namespace,
        zones_df,
        payments_df,
        namespace,
        incremental,
        store_intermediates,
    )


def staged_trip_union(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Create a staging view per taxi service and write their union, including duplicates, to `int_trips_unioned`."""
    namespace = Workspace(spark, namespace).namespace
    register_raw_tables(spark, data_dir, namespace, *_TAXI_TABLES.values())
    raw_dfs = create_taxi_views(spark, namespace, namespace)
    return replace_table(union_staged_trips(raw_dfs), f"{namespace}.int_trips_unioned")


def warehouse_build(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Build the full warehouse and return the row count of each model."""
    namespace = Workspace(spark, namespace).namespace
    build_from_dataset(spark, data_dir, namespace)
    return union_all(
        spark.table(f"{namespace}.{model}").agg(
            lit(model).alias("model"), count("*").alias("row_count")
        )
        for model in MODELS
    )


def warehouse_tests(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Build the models that have data quality checks and return the failure count and status of each check."""
    namespace = Workspace(spark, namespace).namespace
    build_from_dataset(spark, data_dir, namespace, store_intermediates=False)
    results_df = check_warehouse(spark, namespace).results
    return results_df.selectExpr(
        "table_name AS model",
        "column_name",
        "check_name AS test_name",
        "failures",
        "passed",
    )
