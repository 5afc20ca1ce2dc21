"""Independent DuckDB SQL reference queries that the tests compare with the streaming jobs' final output."""

from tripmill.functions.duckdb_sql import (
    json_document_sql,
    json_field_sql,
    parse_timestamp_sql,
)


def _build_decode_query(topic: str, **field_types: str) -> str:
    """Build a query that returns a topic's messages with their typed fields and validation flags."""
    field_exprs = ", ".join(
        f"{json_field_sql('doc', f'$.{name}', data_type)} AS {name.lower()}"
        for name, data_type in field_types.items()
    )
    has_wrong_type = " OR ".join(
        f"({name.lower()} IS NULL AND coalesce(json_type(doc, '$.{name}'), 'NULL') <> 'NULL')"
        for name in field_types
    )
    return f"""
    SELECT *, NOT list_has_all(json_keys(doc), {list(field_types)}) AS lacks_key,
           NOT list_has_all({list(field_types)}, json_keys(doc)) AS has_extra_key, {has_wrong_type} AS mistyped
    FROM (SELECT *, {field_exprs} FROM (SELECT *, {json_document_sql("payload", "OBJECT")} AS doc FROM {topic}))
    """


_RIDES = _build_decode_query(
    "ride_messages",
    PULocationID="INT",
    DOLocationID="INT",
    trip_distance="DOUBLE",
    total_amount="DOUBLE",
    tpep_pickup_datetime="BIGINT",
)
_GREEN_RIDES = _build_decode_query(
    "green_messages",
    lpep_pickup_datetime="BIGINT",
    lpep_dropoff_datetime="BIGINT",
    string_lpep_pickup_datetime="VARCHAR",
    string_lpep_dropoff_datetime="VARCHAR",
    PULocationID="INT",
    DOLocationID="INT",
    passenger_count="INT",
    trip_distance="DOUBLE",
    tip_amount="DOUBLE",
    total_amount="DOUBLE",
)
_STRICTLY_VALID = "doc IS NOT NULL AND NOT (lacks_key OR has_extra_key OR mistyped)"

RIDE_EVENTS = f"""
SELECT *, epoch_ms(tpep_pickup_datetime) AS event_time FROM ({_RIDES}) WHERE NOT mistyped AND event_time IS NOT NULL
"""
_GREEN_EVENTS = f"""
SELECT *, {parse_timestamp_sql("string_lpep_pickup_datetime")} AS event_time
FROM ({_GREEN_RIDES}) WHERE NOT mistyped AND event_time IS NOT NULL
"""

RIDE_COLUMNS = """
pulocationid, dolocationid, trip_distance, total_amount, epoch_ms(tpep_pickup_datetime) AS pickup_datetime
"""
LENIENTLY_VALID_RIDES = f"FROM ({_RIDES}) WHERE doc IS NOT NULL AND NOT mistyped"

RIDE_TABLE = f"SELECT {RIDE_COLUMNS} FROM ({_RIDES}) WHERE {_STRICTLY_VALID}"

GREEN_RIDE_TABLE = f"""
SELECT epoch_ms(lpep_pickup_datetime) AS pickup_datetime, epoch_ms(lpep_dropoff_datetime) AS dropoff_datetime,
       string_lpep_pickup_datetime AS pickup_date, string_lpep_dropoff_datetime AS dropoff_date,
       pulocationid, dolocationid, passenger_count, trip_distance, tip_amount, total_amount
FROM ({_GREEN_RIDES}) WHERE {_STRICTLY_VALID}
"""

REJECTED_MESSAGES = " UNION ALL ".join(
    f"""
    SELECT '{topic}' AS topic, message_id,
           CASE WHEN doc IS NULL THEN 'not_object' WHEN lacks_key THEN 'missing_key'
                WHEN has_extra_key THEN 'extra_key' WHEN mistyped THEN 'wrong_type' END AS reason
    FROM ({decode_query}) WHERE reason IS NOT NULL
    """
    for topic, decode_query in (
        ("ride_messages", _RIDES),
        ("green_messages", _GREEN_RIDES),
    )
)

HOURLY_LOCATION_REVENUE = f"""
SELECT date_trunc('hour', event_time) AS window_start, pulocationid, count(*) AS num_trips,
       sum(total_amount) AS total_revenue
FROM ({RIDE_EVENTS}) GROUP BY 1, 2
"""

HOURLY_BOROUGH_REVENUE = f"""
SELECT date_trunc('hour', event_time) AS window_start, borough, count(*) AS num_trips,
       sum(total_amount) AS total_revenue
FROM (SELECT DISTINCT payload, event_time, pulocationid, total_amount FROM ({RIDE_EVENTS}))
LEFT JOIN zone_lookup ON pulocationid = locationid
GROUP BY 1, 2
"""

FIVE_MINUTE_PICKUPS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, pulocationid, count(*) AS num_trips
FROM ({_GREEN_EVENTS}) GROUP BY 1, 2
"""

HOURLY_TIPS = f"""
SELECT date_trunc('hour', event_time) AS window_start, sum(tip_amount) AS sum_tips FROM ({_GREEN_EVENTS}) GROUP BY 1
"""

_SESSIONS_OF_EVENTS = """
instants AS (
    SELECT pulocationid, event_time, count(*) AS trips,
           event_time - lag(event_time) OVER (PARTITION BY pulocationid ORDER BY event_time) AS pause
    FROM events GROUP BY 1, 2
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE) OVER (PARTITION BY pulocationid ORDER BY event_time) AS run
    FROM instants
)
SELECT min(event_time) AS window_start, max(event_time) + INTERVAL 5 MINUTE AS window_end, pulocationid,
       sum(trips)::BIGINT AS num_trips
FROM numbered GROUP BY pulocationid, run
"""

PICKUP_SESSIONS = f"WITH events AS ({_GREEN_EVENTS}), {_SESSIONS_OF_EVENTS}"

GREEN_TRIP_SESSIONS = f"""
WITH events AS (
    SELECT pulocationid::INT AS pulocationid, lpep_pickup_datetime AS event_time FROM green_tripdata
    WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
), {_SESSIONS_OF_EVENTS}
"""

OUT_OF_ORDER_RIDES_BY_HOUR = f"""
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS messages,
       count(*) FILTER (event_time < mark) AS out_of_order,
       count(*) FILTER (event_time < mark - INTERVAL 5 SECOND) AS beyond_tolerance,
       count(*) FILTER (mark >= date_trunc('hour', event_time) + INTERVAL 3605 SECOND) AS would_drop
FROM (
    SELECT event_time, max(event_time) OVER (ORDER BY appended_at, message_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM ({RIDE_EVENTS})
)
GROUP BY 1
"""

# Field values of the published messages. `payload` is excluded because its exact JSON formatting is unspecified.
PUBLISHED_RIDE_VALUES = """
SELECT pulocationid::INT AS pulocationid, dolocationid::INT AS dolocationid, trip_distance, total_amount,
       epoch_ms(tpep_pickup_datetime) AS tpep_pickup_datetime
FROM yellow_tripdata
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
"""

PUBLISHED_GREEN_VALUES = """
SELECT epoch_ms(trip.lpep_pickup_datetime) AS lpep_pickup_datetime,
       epoch_ms(trip.lpep_dropoff_datetime) AS lpep_dropoff_datetime,
       strftime(trip.lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS string_lpep_pickup_datetime,
       strftime(trip.lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS string_lpep_dropoff_datetime,
       pulocationid::INT AS pulocationid, dolocationid::INT AS dolocationid,
       coalesce(passenger_count, 0)::INT AS passenger_count, trip_distance, tip_amount, total_amount
FROM green_tripdata trip
WHERE trip.lpep_pickup_datetime IS NOT NULL AND trip.lpep_dropoff_datetime IS NOT NULL
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
"""

RECONCILED_RIDE_DAYS = """
SELECT lpep_pickup_datetime::DATE AS pickup_date, count(*) AS source_rows, count(*) FILTER (aside) AS set_aside_rows,
       count(*) FILTER (NOT aside) AS stored_rides, count(*) FILTER (NOT aside AND trip_distance > 5) AS long_rides
FROM (SELECT *, lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL
                OR pulocationid IS NULL OR dolocationid IS NULL AS aside FROM green_tripdata)
GROUP BY 1
"""
