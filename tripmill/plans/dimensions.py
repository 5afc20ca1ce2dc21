"""The zone and vendor dimensions of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tripmill.operators.keyed import join_lookup
from tripmill.plans.staging import union_staged_trips
from tripmill.quality.checks import CheckReport, not_null, run_checks, unique
from tripmill.sinks.tables import replace_table
from tripmill.sources.csv_files import read_csv_lookup
from tripmill.sources.dataset import SCHEMAS, read_table, read_taxi_tables
from tripmill.workspace import Workspace

# Taxi meter vendor names by vendor code.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "VeriFone Inc.",
    4: "Unknown Vendor",
}

UNKNOWN_ZONE = "Unknown Zone"


def build_zone_dimension(lookup: DataFrame) -> DataFrame:
    """Build the zone dimension from the zone lookup, keyed by `location_id`."""
    return lookup.select(
        col("locationid").cast("int").alias("location_id"),
        "borough",
        "zone",
        "service_zone",
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone dimension from a raw dataset."""
    return build_zone_dimension(read_table(spark, data_dir, "zone_lookup"))


def load_zone_dimension(
    spark: SparkSession, lookup_csv: str, table: str
) -> CheckReport:
    """Overwrite the zone dimension from the lookup CSV and check that its key is non-null and unique."""
    zones = replace_table(
        build_zone_dimension(
            read_csv_lookup(spark, lookup_csv, SCHEMAS["zone_lookup"])
        ),
        table,
    )
    return run_checks(
        table, zones, [not_null("location_id"), unique("location_id")]
    ).logged()


def with_pickup_zone(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `pickup_zone`, the zone name that reports group by. Several locations may share the same name."""
    joined = join_lookup(
        rows, "pickup_location_id", zones, "location_id", pickup_zone="zone"
    )
    return joined.withColumn("pickup_zone", coalesce("pickup_zone", lit(UNKNOWN_ZONE)))


def vendor_name(vendor_id: Column) -> Column:
    """Map a vendor code to its name, or to null if the code is unmapped."""
    return coalesce(
        *(when(vendor_id == code, name) for code, name in VENDOR_NAMES.items())
    )


def build_vendor_dimension(staged_trips: DataFrame) -> DataFrame:
    """Return the distinct vendors in the staged trips, with their names."""
    return (
        staged_trips.select("vendor_id")
        .distinct()
        .withColumn("vendor_name", vendor_name(col("vendor_id")))
    )


def dim_vendors(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Overwrite `dim_vendors` with the vendors of both taxi services."""
    vendors = build_vendor_dimension(
        union_staged_trips(read_taxi_tables(spark, data_dir))
    )
    return replace_table(vendors, Workspace(spark, namespace).table("dim_vendors"))
