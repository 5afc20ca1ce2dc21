"""What the batch pipelines return, stated independently in DuckDB SQL. The tests compare the two."""

TIE_BREAK_ORDER = """
    passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST, ratecodeid DESC NULLS LAST,
    store_and_fwd_flag DESC NULLS LAST, dolocationid DESC NULLS LAST, payment_type DESC NULLS LAST,
    fare_amount DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST,
    tolls_amount DESC NULLS LAST, improvement_surcharge DESC NULLS LAST, total_amount DESC NULLS LAST,
    congestion_surcharge DESC NULLS LAST, trip_type DESC NULLS LAST, ehail_fee DESC NULLS LAST, file_month DESC
"""

# Common table expressions: `taxi` is every raw row, `complete` those that are staged, `trips` one row per trip.
TAXI_TRIPS = f"""
taxi AS (
    SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, *
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT 'Green' AS service_type, lpep_pickup_datetime AS pickup_datetime,
           lpep_dropoff_datetime AS dropoff_datetime, *
    FROM green_tripdata
),
complete AS (
    SELECT * REPLACE (if(service_type = 'Yellow', 1, trip_type) AS trip_type,
                      if(service_type = 'Yellow', 0, ehail_fee) AS ehail_fee)
    FROM taxi
    WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
),
trips AS (
    SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month
    FROM complete
    QUALIFY row_number() OVER (PARTITION BY service_type, vendorid, pickup_datetime, pulocationid
                               ORDER BY dropoff_datetime, {TIE_BREAK_ORDER}) = 1
)"""

_CHARGE_CASTS = """
    fare_amount::DECIMAL(18,3) AS fare_amount, extra::DECIMAL(18,3) AS extra, mta_tax::DECIMAL(18,3) AS mta_tax,
    tip_amount::DECIMAL(18,3) AS tip_amount, tolls_amount::DECIMAL(18,3) AS tolls_amount,
    ehail_fee::DECIMAL(18,3) AS ehail_fee, improvement_surcharge::DECIMAL(18,3) AS improvement_surcharge,
    total_amount::DECIMAL(18,3) AS total_amount
"""

STAGED_TRIP_UNION = f"""
WITH {TAXI_TRIPS}
SELECT vendorid::INT AS vendor_id, ratecodeid::INT AS rate_code_id, pulocationid::INT AS pickup_location_id,
       dolocationid::INT AS dropoff_location_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
       passenger_count::INT AS passenger_count, trip_distance::FLOAT AS trip_distance, trip_type::INT AS trip_type,
       {_CHARGE_CASTS}, payment_type::INT AS payment_type, service_type
FROM complete
"""

# The fact's columns over a common table expression `kept`, which has one raw row per trip.
FACT_FROM_DEDUPED_TRIPS = f"""
SELECT md5(concat_ws('-', vendorid, strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                     coalesce(pulocationid::VARCHAR, '_dbt_utils_surrogate_key_null_'), service_type)) AS trip_id,
       vendorid::INT AS vendor_id, service_type, ratecodeid::INT AS rate_code_id,
       pulocationid::INT AS pickup_location_id, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       dolocationid::INT AS dropoff_location_id, goal.borough AS dropoff_borough, goal.zone AS dropoff_zone,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count::INT AS passenger_count,
       trip_distance::FLOAT AS trip_distance, trip_type::INT AS trip_type,
       date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_duration_minutes, {_CHARGE_CASTS},
       coalesce(payment_type, 0)::INT AS payment_type,
       coalesce(payment_type_name, 'Unknown') AS payment_type_description
FROM kept
LEFT JOIN zone_lookup origin ON pulocationid = origin.locationid
LEFT JOIN zone_lookup goal ON dolocationid = goal.locationid
LEFT JOIN payment_lookup ON coalesce(payment_type, 0) = payment_type_id
"""

TRIP_FACT = f"WITH {TAXI_TRIPS}, kept AS (FROM trips) {FACT_FROM_DEDUPED_TRIPS}"

MONTHLY_ZONE_REVENUE = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       date_trunc('month', pickup_datetime)::DATE AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount, sum(ehail_fee) AS revenue_monthly_ehail_fee,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount, count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance) AS avg_monthly_trip_distance
FROM ({TRIP_FACT})
GROUP BY 1, 2, 3
"""

DIM_VENDORS = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown Vendor' END AS vendor_name
FROM ({STAGED_TRIP_UNION})
"""

_MODEL_CTES = f"""
int_trips_unioned AS ({STAGED_TRIP_UNION}),
stg_fhv_tripdata AS (
    SELECT dispatching_base_num AS dispatching_base_number, pickup_datetime
    FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL
),
dim_zones AS (SELECT locationid AS location_id FROM zone_lookup),
dim_vendors AS ({DIM_VENDORS}),
fct_trips AS ({TRIP_FACT}),
fct_monthly_zone_revenue AS ({MONTHLY_ZONE_REVENUE})"""

WAREHOUSE_ROW_COUNTS = f"""
WITH {_MODEL_CTES}
SELECT 'stg_yellow_tripdata' AS model, count(*) AS row_count FROM int_trips_unioned WHERE service_type = 'Yellow'
UNION ALL SELECT 'stg_green_tripdata', count(*) FROM int_trips_unioned WHERE service_type = 'Green'
UNION ALL SELECT 'stg_fhv_tripdata', count(*) FROM stg_fhv_tripdata
UNION ALL SELECT 'int_trips_unioned', count(*) FROM int_trips_unioned
UNION ALL SELECT 'int_trips', count(*) FROM fct_trips
UNION ALL SELECT 'dim_zones', count(*) FROM dim_zones
UNION ALL SELECT 'dim_vendors', count(*) FROM dim_vendors
UNION ALL SELECT 'fct_trips', count(*) FROM fct_trips
UNION ALL SELECT 'fct_monthly_zone_revenue', count(*) FROM fct_monthly_zone_revenue
"""

_FAILING_ROWS_TEMPLATES = {
    "not_null": "FROM {model} WHERE {column} IS NULL",
    "unique": "SELECT {column} FROM {model} WHERE {column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1",
    "unique_combination": "SELECT {column} FROM {model} GROUP BY ALL HAVING count(*) > 1",
    "accepted_values": "SELECT DISTINCT {column} FROM {model} WHERE {column} NOT IN ('Green', 'Yellow')",
    "relationships": "FROM {model} ANTI JOIN dim_zones ON {column} = location_id WHERE {column} IS NOT NULL",
}
_TESTED_COLUMNS = {
    ("stg_fhv_tripdata", "not_null"): "dispatching_base_number pickup_datetime",
    ("dim_zones", "not_null"): "location_id",
    ("dim_zones", "unique"): "location_id",
    ("dim_vendors", "not_null"): "vendor_id",
    ("dim_vendors", "unique"): "vendor_id",
    (
        "fct_trips",
        "not_null",
    ): "trip_id vendor_id service_type pickup_datetime total_amount",
    ("fct_trips", "unique"): "trip_id",
    ("fct_trips", "accepted_values"): "service_type",
    ("fct_trips", "relationships"): "pickup_location_id dropoff_location_id",
    ("fct_monthly_zone_revenue", "not_null"): (
        "pickup_zone revenue_month service_type revenue_monthly_total_amount total_monthly_trips"
    ),
    ("fct_monthly_zone_revenue", "accepted_values"): "service_type",
    (
        "fct_monthly_zone_revenue",
        "unique_combination",
    ): "pickup_zone,revenue_month,service_type",
}

WAREHOUSE_TEST_RESULTS = f"WITH {_MODEL_CTES}" + "UNION ALL".join(
    f"""
    SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test_name,
           count(*) AS failures, count(*) = 0 AS passed
    FROM ({_FAILING_ROWS_TEMPLATES[test].format(model=model, column=column)})
    """
    for (model, test), columns in _TESTED_COLUMNS.items()
    for column in columns.split()
)

PLAYER_STATS = (
    "SELECT name, count(*) AS player_count FROM player_profiles GROUP BY name"
)

PLAYER_STATS_CHECK_RESULTS = f"""
WITH stats AS ({PLAYER_STATS}),
counted (check_name, column_name, failures) AS (
    SELECT 'not_null', 'name', count(*) - count(name) FROM stats
    UNION ALL SELECT 'unique', 'name', count(name) - count(DISTINCT name) FROM stats
    UNION ALL SELECT 'not_null', 'player_count', count(*) - count(player_count) FROM stats
    UNION ALL SELECT 'positive', 'player_count', count(*) FROM stats WHERE player_count <= 0
    UNION ALL SELECT 'more_than_one_row', '*', (count(*) <= 1)::BIGINT FROM stats
)
SELECT *, failures = 0 AS passed FROM counted
"""

TRIPS_BY_DROPOFF_DATE_AND_VENDOR = """
SELECT tpep_dropoff_datetime::DATE AS dropoff_date, vendorid, count(*) AS trips,
       min(tpep_dropoff_datetime) AS first_dropoff, max(tpep_dropoff_datetime) AS last_dropoff,
       sum(total_amount) AS total_amount
FROM yellow_tripdata
WHERE file_month LIKE '2024-%'
GROUP BY 1, 2
"""

_PARTITION_BY_TRIP_KEY = (
    "PARTITION BY service_type, vendorid, pickup_datetime, pulocationid"
)
_DEDUP_PREDICATE = f"row_number() OVER ({_PARTITION_BY_TRIP_KEY} ORDER BY dropoff_datetime, {TIE_BREAK_ORDER}) = 1"

INCREMENTAL_TRIP_FACT = f"""
WITH {TAXI_TRIPS},
first_run AS (FROM complete WHERE file_month <= '2019-12' QUALIFY {_DEDUP_PREDICATE}),
second_run AS (
    FROM first_run
    UNION ALL
    FROM complete WHERE file_month <= '2024-02'
      AND pickup_datetime > (SELECT coalesce(max(pickup_datetime), '-infinity') FROM first_run)
    QUALIFY {_DEDUP_PREDICATE}
),
kept AS (
    FROM second_run
    UNION ALL
    FROM complete WHERE pickup_datetime > (SELECT coalesce(max(pickup_datetime), '-infinity') FROM second_run)
    QUALIFY {_DEDUP_PREDICATE}
)
{FACT_FROM_DEDUPED_TRIPS}
"""

MERGED_DELIVERIES = f"""
WITH {TAXI_TRIPS},
latest AS (
    FROM complete
    QUALIFY row_number() OVER ({_PARTITION_BY_TRIP_KEY} ORDER BY file_month DESC, dropoff_datetime, {TIE_BREAK_ORDER}) = 1
)
SELECT service_type, vendorid::INT AS vendor_id, pickup_datetime, pulocationid::INT AS pickup_location_id,
       dropoff_datetime, dolocationid::INT AS dropoff_location_id, passenger_count::INT AS passenger_count,
       tip_amount::DECIMAL(18,3) AS tip_amount, total_amount::DECIMAL(18,3) AS total_amount, file_month
FROM latest
"""


def _staged_window_sql(start: str, end: str, *extractions: tuple[str, str, str]) -> str:
    """The rows staged for a window from the extractions (first month, last month, time) made so far."""
    raw = " UNION ALL ".join(
        f"SELECT *, TIMESTAMP '{at}' AS extracted_at FROM taxi WHERE file_month BETWEEN '{first}' AND '{last}'"
        for first, last, at in extractions
    )
    return f"""
    FROM ({raw}) WHERE pickup_datetime >= '{start}' AND pickup_datetime < '{end}' AND total_amount >= 0
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, total_amount
        ORDER BY extracted_at DESC, service_type DESC, {TIE_BREAK_ORDER}) = 1
    """


_SINGLE_RUN_CTES = f"""{TAXI_TRIPS}, staging AS ({_staged_window_sql("2019-10-01", "2025-12-01", ("2019-10", "2025-12", "2026-01-01"))})"""

DAILY_REPORT = f"""
WITH {_SINGLE_RUN_CTES}
SELECT pickup_datetime::DATE AS report_date, lower(service_type) AS service_type, count(*) AS trips_count,
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount,
       avg(tip_amount) AS avg_tip_amount, sum(total_amount) AS total_revenue,
       avg(passenger_count) AS avg_passenger_count
FROM staging GROUP BY 1, 2
"""

INTERVAL_CHECK_RESULTS = f"""
WITH {_SINGLE_RUN_CTES},
counted (table_name, check_name, column_name, failures) AS (
    SELECT 'payment_lookup', 'not_null', 'payment_type_id', count(*) - count(payment_type_id) FROM payment_lookup
    UNION ALL
    SELECT 'payment_lookup', 'not_null', 'payment_type_name', count(*) - count(payment_type_name) FROM payment_lookup
    UNION ALL
    SELECT 'payment_lookup', 'unique', 'payment_type_id', count(payment_type_id)
    FROM (SELECT payment_type_id FROM payment_lookup GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'staging', 'not_null', 'pickup_datetime', count(*) - count(pickup_datetime) FROM staging
    UNION ALL SELECT 'staging', 'non_negative', 'passenger_count', count(*) FROM staging WHERE passenger_count < 0
    UNION ALL SELECT 'staging', 'non_negative', 'trip_distance', count(*) FROM staging WHERE trip_distance < 0
    UNION ALL SELECT 'staging', 'non_negative', 'total_amount', count(*) FROM staging WHERE total_amount < 0
    UNION ALL SELECT unnest(['staging', 'report']), 'row_count_positive', '*', (count(*) = 0)::BIGINT FROM staging
)
SELECT *, failures = 0 AS passed FROM counted
"""

_FIRST = ("2019-10", "2024-02", "2026-01-01")
_SECOND = ("2024-02", "2025-12", "2026-01-02")

STAGED_OVERLAPPING_WINDOWS = f"""
WITH {TAXI_TRIPS},
staging AS (
    FROM ({_staged_window_sql("2019-10-01", "2024-02-15", _FIRST)}) WHERE pickup_datetime < '2024-02-01'
    UNION ALL {_staged_window_sql("2024-02-01", "2025-12-01", _FIRST, _SECOND)}
)
SELECT vendorid::INT AS vendor_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
       ratecodeid::INT AS rate_code_id, pulocationid::INT AS pickup_location_id,
       dolocationid::INT AS dropoff_location_id, passenger_count::INT AS passenger_count, trip_distance, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type_name,
       trip_type::INT AS trip_type, congestion_surcharge, extracted_at, lower(service_type) AS service_type
FROM staging LEFT JOIN payment_lookup ON payment_type = payment_type_id
"""

BACKFILLED_REPORT = f"""
WITH {TAXI_TRIPS},
staging AS (
    {_staged_window_sql("2019-10-01", "2020-01-01", ("2019-10", "2020-01", "2026-01-01"))}
    UNION ALL {_staged_window_sql("2020-01-01", "2024-02-01", ("2019-10", "2024-02", "2026-01-01"))}
    UNION ALL {_staged_window_sql("2024-02-01", "2025-12-01", ("2019-10", "2025-12", "2026-01-01"))}
)
SELECT pickup_datetime::DATE AS report_date, lower(service_type) AS service_type, count(*) AS trips_count,
       sum(total_amount) AS total_revenue
FROM staging GROUP BY 1, 2
"""

REFRESHED_TABLE_FIGURES = f"""
WITH {TAXI_TRIPS}, staging AS ({_staged_window_sql("2022-01-01", "2025-12-01", ("2022-01", "2025-12", "2026-01-01"))}),
both_tables AS (
    SELECT pickup_datetime, service_type, total_amount, false AS staged
    FROM taxi WHERE file_month BETWEEN '2022-01' AND '2025-12'
    UNION ALL SELECT pickup_datetime, service_type, total_amount, true FROM staging
)
SELECT pickup_datetime::DATE AS pickup_date, lower(service_type) AS service_type,
       count(*) FILTER (NOT staged) AS raw_rows, count(*) FILTER (staged) AS staged_rows,
       nullif(staged_rows, 0) AS trips_count, sum(total_amount) FILTER (staged) AS total_revenue
FROM both_tables GROUP BY 1, 2
"""

PUBLISHED_AND_QUARANTINED_TRIPS = f"""
WITH judged AS (
    SELECT *, total_amount IS NULL AS no_total,
           coalesce(pickup_location_id NOT IN (SELECT locationid FROM zone_lookup), false) AS bad_pickup,
           coalesce(dropoff_location_id NOT IN (SELECT locationid FROM zone_lookup), false) AS bad_dropoff
    FROM ({TRIP_FACT})
)
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS trip_month,
       count(*) FILTER (NOT faulty) AS published_trips,
       coalesce(sum(total_amount) FILTER (NOT faulty), 0) AS published_revenue,
       count(*) FILTER (faulty) AS quarantined_trips, count(*) FILTER (no_total) AS null_totals,
       count(*) FILTER (bad_pickup) AS unknown_pickups, count(*) FILTER (bad_dropoff) AS unknown_dropoffs
FROM (SELECT *, no_total OR bad_pickup OR bad_dropoff AS faulty FROM judged)
GROUP BY 1, 2
"""
