"""The reports with their default arguments, stated independently in DuckDB SQL. The tests compare the two."""

from tripmill.ingestion.duckdb_sql import API_PAGES_CTE, API_TRIPS
from tripmill.plans.duckdb_sql import MONTHLY_ZONE_REVENUE, TAXI_TRIPS, TRIP_FACT
from tripmill.streaming.duckdb_sql import (
    FIVE_MINUTE_PICKUPS,
    GREEN_RIDE_TABLE,
    HOURLY_TIPS,
    PICKUP_SESSIONS,
)

SHORT_TRIP_COUNTS = """
SELECT count(*) FILTER (lpep_pickup_datetime >= '2025-11-01' AND lpep_pickup_datetime < '2025-12-01') AS trips_in_range,
       count(*) FILTER (month(lpep_pickup_datetime) = 11) AS trips_in_any_november
FROM green_tripdata WHERE trip_distance <= 1
"""

LONGEST_TRIPS = """
SELECT row_number() OVER (ORDER BY trip_distance DESC, lpep_pickup_datetime NULLS LAST,
                                   lpep_dropoff_datetime NULLS LAST)::INT AS rank_no,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, trip_distance,
       trip_distance = max(trip_distance) OVER () AS is_longest
FROM green_tripdata WHERE trip_distance < 100
QUALIFY rank_no <= 50
"""

LONGEST_TRIP_BY_DAY = """
SELECT row_number() OVER (ORDER BY longest_hours DESC, pickup_date)::INT AS rank_no, *
FROM (
    SELECT tpep_pickup_datetime::DATE AS pickup_date,
           max(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600 AS longest_hours
    FROM yellow_tripdata GROUP BY 1
)
WHERE longest_hours IS NOT NULL
QUALIFY rank_no <= 10
"""

_ZONE_74_IN_NOVEMBER = (
    "pulocationid = 74 AND strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11'"
)

LARGEST_TIP_DROPOFFS = f"""
SELECT lpep_pickup_datetime AS pickup_datetime, pulocationid, dolocationid, zone AS dropoff_zone, tip_amount,
       coalesce({_ZONE_74_IN_NOVEMBER}, false) AS in_scope
FROM green_tripdata LEFT JOIN zone_lookup ON dolocationid = locationid
WHERE tip_amount = (SELECT max(tip_amount) FROM green_tripdata WHERE {_ZONE_74_IN_NOVEMBER})
"""

ZONE_TRIPS_BY_TIP = f"""
SELECT row_number() OVER (ORDER BY tip_amount DESC NULLS LAST, lpep_pickup_datetime, lpep_dropoff_datetime NULLS LAST,
                                   dolocationid NULLS LAST, total_amount NULLS LAST) AS rank_no,
       tip_amount, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       dolocationid, total_amount
FROM green_tripdata WHERE {_ZONE_74_IN_NOVEMBER}
"""

TRIPS_ON_DAY = """
SELECT DATE '2025-11-15' AS pickup_date, count(*) AS trips
FROM yellow_tripdata WHERE tpep_pickup_datetime::DATE = DATE '2025-11-15'
"""

VENDORS_IN_DROPOFF_RANGE = """
SELECT DISTINCT vendorid FROM yellow_tripdata
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00'
"""

ZONE_ACTIVITY_ON_DAY = """
SELECT lpep_pickup_datetime::DATE AS pickup_date, pulocationid, zone AS pickup_zone, count(*) AS trips,
       sum(total_amount) AS total_amount,
       row_number() OVER (ORDER BY count(*) DESC, pulocationid NULLS LAST)::INT AS rank_no
FROM green_tripdata LEFT JOIN zone_lookup ON pulocationid = locationid
WHERE lpep_pickup_datetime::DATE = DATE '2025-11-18'
GROUP BY 1, 2, 3
"""

PICKUP_COUNTS_BY_ZONE = """
SELECT pulocationid, zone, borough, count(*) AS trip_count
FROM yellow_tripdata LEFT JOIN zone_lookup ON pulocationid = locationid
GROUP BY 1, 2, 3
"""

LEAST_FREQUENT_ZONES = """
SELECT row_number() OVER (ORDER BY count(*), pulocationid)::INT AS rank_no,
       pulocationid, borough, zone, service_zone, count(*) AS trip_count
FROM yellow_tripdata JOIN zone_lookup ON pulocationid = locationid
GROUP BY 2, 3, 4, 5
QUALIFY rank_no <= 10
"""

SERVICE_SHARE_BY_ZONE = f"""
WITH {TAXI_TRIPS},
pickups AS (
    SELECT service_type, pickup_datetime, pulocationid FROM trips
    UNION ALL
    SELECT 'fhv', pickup_datetime, pulocationid FROM fhv_tripdata
    WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL
)
SELECT coalesce(zone, 'Unknown Zone') AS pickup_zone, date_trunc('month', pickup_datetime)::DATE AS trip_month,
       count(*) FILTER (service_type = 'Yellow') AS yellow_trips,
       count(*) FILTER (service_type = 'Green') AS green_trips,
       count(*) FILTER (service_type = 'fhv') AS fhv_trips, 100 * fhv_trips / count(*) AS fhv_percentage
FROM pickups LEFT JOIN zone_lookup ON pulocationid = locationid
GROUP BY 1, 2
"""

TOP_REVENUE_ZONE_MONTHS = f"""
SELECT row_number() OVER (ORDER BY revenue_monthly_total_amount DESC NULLS LAST, revenue_month, pickup_zone)::INT
           AS rank_no,
       pickup_zone, revenue_month, revenue_monthly_total_amount, total_monthly_trips
FROM ({MONTHLY_ZONE_REVENUE}) WHERE service_type = 'Green' AND year(revenue_month) = 2020
QUALIFY rank_no <= 20
"""

TOTAL_MONTHLY_TRIPS = f"""
SELECT sum(total_monthly_trips)::BIGINT AS sum_total_monthly_trips
FROM ({MONTHLY_ZONE_REVENUE}) WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""

YEARLY_ZONE_RANKING = f"""
WITH months AS (
    SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS revenue_month,
           coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, count(*) AS counted, sum(total_amount) AS earned
    FROM ({TRIP_FACT}) WHERE total_amount IS NOT NULL
    GROUP BY 1, 2, 3
),
years AS (
    SELECT service_type, year(revenue_month)::INT AS revenue_year, pickup_zone, sum(counted)::BIGINT AS trips,
           sum(earned) AS revenue, first(revenue_month ORDER BY earned DESC, revenue_month) AS best_month
    FROM months GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (PARTITION BY service_type, revenue_year ORDER BY revenue DESC, pickup_zone)::INT AS rank_no
FROM years
"""

BOROUGH_FLOWS = f"""
SELECT date_trunc('month', pickup_datetime)::DATE AS trip_month, service_type, pickup_borough, dropoff_borough,
       count(*) AS trips, sum(total_amount) AS revenue, avg(trip_duration_minutes) AS avg_duration_minutes
FROM ({TRIP_FACT}) GROUP BY 1, 2, 3, 4
"""

VENDOR_PAYMENT_MIX = f"""
SELECT service_type, vendor_id, payment_type_description, count(*) AS trips,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY service_type, vendor_id) AS percentage,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM ({TRIP_FACT}) GROUP BY 1, 2, 3
"""

API_TRIP_SUMMARY = f"""
SELECT min(trip_pickup_date_time) AS first_pickup, max(trip_pickup_date_time) AS last_pickup, count(*) AS total_trips,
       count(*) FILTER (payment_type = 'Credit') AS credit_trips,
       ((20000 * credit_trips + total_trips) // nullif(2 * total_trips, 0)) / 100 AS credit_percentage,
       sum(tip_amt) AS total_tips, avg(tip_amt) AS avg_tip, min(tip_amt) AS min_tip, max(tip_amt) AS max_tip
FROM ({API_TRIPS})
"""

API_PAYMENT_SHARES = f"""
SELECT payment_type, trips, ((20000 * trips + sum(trips) OVER ()) // (2 * sum(trips) OVER ())) / 100 AS percentage
FROM (SELECT payment_type, count(*) AS trips FROM ({API_TRIPS}) GROUP BY 1)
"""

API_TRIPS_BY_DAY = f"""
SELECT *, row_number() OVER (ORDER BY trip_count DESC, pickup_date)::INT AS rank_no
FROM (
    SELECT trip_pickup_date_time::DATE AS pickup_date, count(trip_pickup_date_time) AS trip_count
    FROM ({API_TRIPS}) GROUP BY 1
)
"""

API_FEED_HEALTH = f"""
WITH {API_PAGES_CTE},
feeds AS (
    SELECT feed_id, count(*) AS responses,
           (SELECT count(*) FROM pages WHERE pages.feed_id = recorded.feed_id) AS pages_loaded
    FROM trip_api_pages recorded GROUP BY feed_id
)
SELECT feed_id, responses, pages_loaded, count(*) FILTER (json_array_length(page) > 0) - pages_loaded AS pages_ignored,
       count(*) FILTER (page_no = pages_loaded + 1) > 0 AS reached_end
FROM feeds LEFT JOIN answers USING (feed_id)
GROUP BY 1, 2, 3
"""

_RANK_BY_TRIPS = "row_number() OVER (ORDER BY num_trips DESC, window_start, pulocationid NULLS LAST)::INT AS rank_no"

BUSIEST_PICKUP_WINDOWS = (
    f"SELECT {_RANK_BY_TRIPS}, * FROM ({FIVE_MINUTE_PICKUPS}) QUALIFY rank_no <= 3"
)

LONGEST_PICKUP_SESSIONS = (
    f"SELECT {_RANK_BY_TRIPS}, * FROM ({PICKUP_SESSIONS}) QUALIFY rank_no <= 3"
)

BEST_TIP_HOURS = f"""
SELECT row_number() OVER (ORDER BY sum_tips DESC, window_start)::INT AS rank_no, *
FROM (SELECT window_start, round(sum_tips, 2) AS sum_tips FROM ({HOURLY_TIPS}) WHERE sum_tips IS NOT NULL)
QUALIFY rank_no <= 3
"""

LONG_RIDE_COUNT = f"""
SELECT count(*) AS accepted_rides, count(*) FILTER (trip_distance > 5) AS long_rides FROM ({GREEN_RIDE_TABLE})
"""

ZONE_REVENUE_TRENDS = f"""
WITH months AS (
    SELECT pickup_zone, revenue_month, service_type, revenue_monthly_total_amount AS revenue
    FROM ({MONTHLY_ZONE_REVENUE})
),
previous AS (
    SELECT pickup_zone, (revenue_month + INTERVAL 1 MONTH)::DATE AS revenue_month, service_type,
           revenue AS previous_revenue
    FROM months
)
SELECT months.*, previous_revenue,
       if(previous_revenue > 0, 100 * (revenue - previous_revenue) / previous_revenue, NULL) AS growth_percentage,
       sum(revenue) OVER (PARTITION BY pickup_zone, service_type, year(revenue_month) ORDER BY revenue_month)
           AS year_to_date_revenue
FROM months LEFT JOIN previous USING (pickup_zone, revenue_month, service_type)
"""
