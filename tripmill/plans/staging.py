"""Staging layer: map each service's raw trips to the warehouse column names and types.

Projections are SQL strings so that catalog views and DataFrames share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.functions.casts import MONEY_TYPE, strict_cast_sql
from tripmill.functions.names import sql_text
from tripmill.operators.columns import union_all
from tripmill.sinks.tables import create_view

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

# Warehouse type of each staged taxi column, in table order.
TAXI_TYPES = {
    "vendor_id": "int",
    "rate_code_id": "int",
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "int",
    "trip_distance": "float",
    "trip_type": "int",
    **dict.fromkeys(CHARGE_COLUMNS, MONEY_TYPE),
    "payment_type": "int",
    "congestion_surcharge": MONEY_TYPE,
}

FHV_TYPES = {
    "dispatching_base_number": "string",
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "sr_flag": "bigint",
    "affiliated_base_number": "string",
}


@dataclass(frozen=True)
class StagingSpec:
    """Mapping from one service's raw table to the warehouse schema.

    `sources` maps staged columns to their raw column or constant; columns not listed keep their raw name.
    A row is staged only if all `required` columns are non-null.
    """

    types: Mapping[str, str]
    sources: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def is_complete(self) -> str:
        """SQL predicate over the raw columns that is true when all required columns are non-null."""
        return " AND ".join(
            f"{self._source(name)} IS NOT NULL" for name in self.required
        )

    def renamed(self, raw_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the complete rows with staged column names and raw types, plus the SQL `extra_exprs`."""
        select_exprs = [f"{self._source(name)} AS {name}" for name in self.types]
        return raw_df.filter(self.is_complete).selectExpr(*select_exprs, *extra_exprs)

    def create_view(
        self, spark: SparkSession, view_name: str, raw_table: str
    ) -> DataFrame:
        """Create a staging view over the catalog table `raw_table`. Reads fail if a value does not fit its type."""
        cast_exprs = _build_cast_exprs(
            self.renamed(spark.table(raw_table)).schema, self.types, self.sources
        )
        return create_view(
            spark,
            view_name,
            f"SELECT {', '.join(cast_exprs)} FROM {raw_table} WHERE {self.is_complete}",
        )

    def _source(self, column: str) -> str:
        return self.sources.get(column, column)


def _build_taxi_staging_spec(time_prefix: str, **constants: str) -> StagingSpec:
    sources = {
        "vendor_id": "vendorid",
        "rate_code_id": "ratecodeid",
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
        "pickup_datetime": f"{time_prefix}_pickup_datetime",
        "dropoff_datetime": f"{time_prefix}_dropoff_datetime",
    }
    return StagingSpec(
        TAXI_TYPES,
        sources | constants,
        ("vendor_id", "pickup_datetime", "dropoff_datetime"),
    )


# Yellow cabs are street-hail only (trip type 1) and charge no e-hail fee.
TAXI_STAGING = {
    "Yellow": _build_taxi_staging_spec("tpep", trip_type="1", ehail_fee="0"),
    "Green": _build_taxi_staging_spec("lpep"),
}

FHV_STAGING = StagingSpec(
    FHV_TYPES,
    {
        "dispatching_base_number": "dispatching_base_num",
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
    },
    ("dispatching_base_number",),
)


def stage_taxi_records(
    raw_dfs: Mapping[str, DataFrame], *extra_exprs: str
) -> DataFrame:
    """Union the complete rows of the given services, renamed and tagged with `service_type` but not yet cast."""
    return union_all(
        TAXI_STAGING[service].renamed(
            raw_df, f"{sql_text(service)} AS service_type", *extra_exprs
        )
        for service, raw_df in raw_dfs.items()
    )


def cast_to_warehouse_types(df: DataFrame) -> DataFrame:
    """Cast the staged taxi columns of `df` to their warehouse types, failing if a value does not fit."""
    return df.selectExpr(*_build_cast_exprs(df.schema, TAXI_TYPES, {}))


def union_staged_trips(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union all staged taxi rows without deduplicating them."""
    return cast_to_warehouse_types(
        stage_taxi_records(raw_dfs).drop("congestion_surcharge")
    )


def _build_cast_exprs(
    schema: StructType, target_types: Mapping[str, str], sources: Mapping[str, str]
) -> list[str]:
    return [
        (
            f"{strict_cast_sql(sources.get(field.name, field.name), field.dataType, target_types[field.name])} AS {field.name}"
            if field.name in target_types
            else field.name
        )
        for field in schema
    ]
