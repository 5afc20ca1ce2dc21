"""Production write-audit-publish build: quarantine invalid trips, run the data quality checks, then publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    lit,
    size,
    when,
    zeroifnull,
)

from tripmill.functions.casts import MONEY_TOTAL_TYPE
from tripmill.functions.times import month_start
from tripmill.operators.keyed import join_lookup
from tripmill.plans.dimensions import read_zones
from tripmill.plans.fact import FACT_COLUMNS, read_fact
from tripmill.plans.mart import aggregate_zone_revenue
from tripmill.plans.trips import monthly_trip_table
from tripmill.plans.warehouse import fact_checks, mart_checks
from tripmill.quality.checks import CheckReport, run_checks
from tripmill.quality.schema_contract import enforce_contract
from tripmill.sinks.tables import replace_table
from tripmill.workspace import Workspace, materialize

FACT = "fct_trips"
MART = "fct_monthly_zone_revenue"
QUARANTINE = "quarantined_trips"
QUARANTINE_REASONS = ("null_total", "unknown_pickup", "unknown_dropoff")


def with_quarantine_reasons(fact_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add a `reasons` array column listing the `QUARANTINE_REASONS` that apply to each trip."""
    failure_conditions = [col("total_amount").isNull()]
    joined_df = fact_df
    for location_col in ("pickup_location_id", "dropoff_location_id"):
        joined_df = join_lookup(
            joined_df,
            location_col,
            zones_df,
            "location_id",
            **{f"_{location_col}": "location_id"},
        )
        failure_conditions.append(
            col(location_col).isNotNull() & col(f"_{location_col}").isNull()
        )
    return joined_df.select(
        *fact_df.columns,
        array_compact(array(*map(when, failure_conditions, QUARANTINE_REASONS))).alias(
            "reasons"
        ),
    )


def write_audit_publish(
    fact_df: DataFrame, zones_df: DataFrame, namespace: str
) -> None:
    """Replace the quarantine table, then publish the fact and mart from the valid trips if all checks pass.

    The fact table is computed and written once, and is not visible to readers until published. If a check fails,
    `ChecksFailed` is raised and the existing fact and mart are unchanged. Rerun to recover from an interruption.
    """
    annotated_df = with_quarantine_reasons(
        enforce_contract(fact_df, FACT_COLUMNS), zones_df
    )
    flagged_df = annotated_df.withColumn("faulty", size("reasons") > 0).drop("reasons")
    pending_load = monthly_trip_table(
        fact_df.sparkSession, f"{namespace}.{FACT}"
    ).prepare(flagged_df, withhold="faulty")
    replace_table(
        with_quarantine_reasons(pending_load.withheld, zones_df),
        f"{namespace}.{QUARANTINE}",
    )
    mart_df = materialize(aggregate_zone_revenue(pending_load.rows, zones_df))
    reports = [
        run_checks(FACT, pending_load.rows, fact_checks(zones_df)),
        run_checks(MART, mart_df, mart_checks()),
    ]
    CheckReport.of_all(reports).logged().raise_if_failed()
    pending_load.publish()
    replace_table(mart_df, f"{namespace}.{MART}")


def publish_tested_warehouse(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Publish the fact and mart if their checks pass, and return published and quarantined trip counts per month."""
    workspace = Workspace(spark, namespace)
    write_audit_publish(
        read_fact(spark, data_dir), read_zones(spark, data_dir), workspace.namespace
    )
    published_df = spark.table(workspace.table(MART)).selectExpr(
        "service_type",
        "revenue_month AS trip_month",
        "total_monthly_trips AS published_trips",
        "revenue_monthly_total_amount AS published_revenue",
    )
    quarantined_df = spark.table(workspace.table(QUARANTINE)).select(
        "service_type",
        month_start("pickup_datetime").alias("trip_month"),
        lit(1).alias("quarantined_trips"),
        *(
            array_contains("reasons", reason).cast("int").alias(f"{reason}s")
            for reason in QUARANTINE_REASONS
        ),
    )
    combined_df = published_df.unionByName(quarantined_df, allowMissingColumns=True)
    monthly_df = combined_df.groupBy(*combined_df.columns[:2]).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[2:])
    )
    return monthly_df.withColumn(
        "published_revenue", col("published_revenue").cast(MONEY_TOTAL_TYPE)
    )
