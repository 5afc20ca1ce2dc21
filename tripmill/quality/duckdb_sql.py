"""What the checks and audits return, stated independently in DuckDB SQL. The tests compare the two."""

from tripmill.plans.duckdb_sql import STAGED_TRIP_UNION, TAXI_TRIPS, TRIP_FACT

_TIME_PREFIXES = {
    "yellow_tripdata": "tpep_",
    "green_tripdata": "lpep_",
    "fhv_tripdata": "",
}

MISSING_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, file_month, {prefix}pickup_datetime AS pickup_datetime,
           {prefix}dropoff_datetime AS dropoff_datetime, pulocationid
    FROM {table} WHERE {column} IS NULL
    """
    for table, prefix in _TIME_PREFIXES.items()
    for column in (
        (
            "vendorid",
            f"{prefix}pickup_datetime",
            f"{prefix}dropoff_datetime",
            "total_amount",
        )
        if prefix
        else ("dispatching_base_num", "pickup_datetime")
    )
)

WRONG_SIGNS_SQL = f"WITH {TAXI_TRIPS}" + " UNION ALL ".join(
    f"""
    SELECT lower(service_type) || '_tripdata' AS table_name, '{check}' AS check_name, '{column}' AS column_name,
           {column}::DOUBLE AS bad_value, file_month, pickup_datetime, pulocationid
    FROM taxi WHERE {column} {broken}
    """
    for check, column, broken in (
        ("non_negative", "passenger_count", "< 0"),
        ("non_negative", "trip_distance", "< 0"),
        ("non_negative", "total_amount", "< 0"),
        ("positive", "fare_amount", "<= 0"),
    )
)

REPEATED_TRIP_KEYS = f"""
SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, count(*) AS occurrences
FROM ({STAGED_TRIP_UNION}) GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

UNACCEPTED_PAYMENT_TYPES = f"""
SELECT payment_type, count(*) AS trips FROM ({TRIP_FACT}) WHERE payment_type NOT BETWEEN 1 AND 5 GROUP BY 1
"""

UNKNOWN_LOCATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS location_id, count(*) AS orphan_rows
    FROM {table} ANTI JOIN zone_lookup ON {column} = locationid
    WHERE {column} IS NOT NULL GROUP BY 3
    """ for table in _TIME_PREFIXES for column in ("pulocationid", "dolocationid"))

DELIVERY_AUDIT = f"""
WITH {TAXI_TRIPS},
files AS (
    SELECT service_type, file_month, count(*) AS raw_rows,
           count(*) FILTER (vendorid IS NULL OR pickup_datetime IS NULL OR dropoff_datetime IS NULL) AS incomplete_rows,
           count(*) FILTER (strftime(pickup_datetime, '%Y-%m') < file_month) AS late_rows,
           count(*) FILTER (strftime(pickup_datetime, '%Y-%m') > file_month) AS early_rows
    FROM taxi GROUP BY 1, 2
),
winners AS (SELECT service_type, file_month, count(*) AS kept FROM trips GROUP BY 1, 2)
SELECT service_type, file_month, raw_rows, incomplete_rows,
       raw_rows - incomplete_rows - coalesce(kept, 0) AS duplicate_rows, coalesce(kept, 0) AS kept_rows,
       late_rows, early_rows
FROM files LEFT JOIN winners USING (service_type, file_month)
"""

RECONCILED_DAILY_TOTALS = f"""
WITH {TAXI_TRIPS},
records AS (
    SELECT DISTINCT vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, total_amount
    FROM taxi WHERE pickup_datetime IS NOT NULL AND total_amount >= 0
),
sides AS (
    SELECT true AS in_warehouse, pickup_datetime, total_amount::DECIMAL(18,3) AS amount FROM trips
    UNION ALL SELECT false, pickup_datetime, total_amount::DECIMAL(18,3) FROM records
)
SELECT pickup_datetime::DATE AS pickup_date, count(*) FILTER (in_warehouse) AS warehouse_trips,
       count(*) FILTER (NOT in_warehouse) AS interval_trips, warehouse_trips - interval_trips AS trip_gap,
       coalesce(sum(amount) FILTER (in_warehouse), 0) AS warehouse_revenue,
       coalesce(sum(amount) FILTER (NOT in_warehouse), 0) AS interval_revenue,
       warehouse_revenue - interval_revenue AS revenue_gap
FROM sides GROUP BY 1
"""

INCREMENTAL_FACT_GAPS = f"""
WITH {TAXI_TRIPS},
first_seen AS (
    SELECT pickup_datetime, min(file_month) AS file_month FROM complete
    GROUP BY service_type, vendorid, pickup_datetime, pulocationid
),
marked AS (
    SELECT *, (SELECT max(pickup_datetime) FROM complete WHERE complete.file_month < first_seen.file_month) AS mark
    FROM first_seen
)
SELECT file_month, mark, count(*) AS new_trips, count(*) FILTER (pickup_datetime <= mark) AS missed_trips
FROM marked GROUP BY 1, 2
"""
