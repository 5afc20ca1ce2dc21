"""Load for-hire vehicle (FHV) trips from monthly gzip CSV files and expose them as a staging view."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripmill.ingestion.csv_conversion import MonthlyCsv
from tripmill.plans.staging import FHV_STAGING
from tripmill.quality.checks import Check, CheckReport, not_null, run_checks
from tripmill.sources.csv_files import EXACT_TEXT
from tripmill.sources.dataset import FHV_COLUMNS


def staged_fhv_checks() -> list[Check]:
    """Return the data quality checks for `stg_fhv_tripdata`."""
    return [not_null("dispatching_base_number"), not_null("pickup_datetime")]


def load_for_hire_trips(
    spark: SparkSession, csv_dir: str, parquet_dir: str, namespace: str
) -> CheckReport:
    """Convert new months to Parquet, replace `fhv_tripdata`, then create and check the `stg_fhv_tripdata` view.

    The schema is explicit because inference would read all-digit base numbers as integers.
    """
    monthly_csv = MonthlyCsv(
        spark, "fhv", csv_dir, parquet_dir, FHV_COLUMNS, EXACT_TEXT
    )
    monthly_csv.convert()
    monthly_csv.replace_raw_table(f"{namespace}.fhv_tripdata")
    staged_df = FHV_STAGING.create_view(
        spark, f"{namespace}.stg_fhv_tripdata", f"{namespace}.fhv_tripdata"
    )
    return run_checks("stg_fhv_tripdata", staged_df, staged_fhv_checks()).logged()
