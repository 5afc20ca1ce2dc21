"""Independent DuckDB SQL implementations of the models with a unique solution, used as references in tests."""

from tripmill.plans.duckdb_sql import TAXI_TRIPS

# Partialling distance out of fare and minutes reduces the per-minute price to a simple regression on the residuals.
TARIFFS_SQL = f"""
WITH {TAXI_TRIPS},
metered AS (
    SELECT service_type, file_month[:4]::INT AS file_year, trip_distance AS miles, fare_amount AS fare,
           (epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60 AS mins
    FROM taxi
    WHERE ratecodeid = 1 AND fare > 0 AND miles > 0 AND miles < 100 AND mins BETWEEN 1 AND 180
),
residuals AS (
    SELECT *, fare - miles * regr_slope(fare, miles) OVER tariff AS fare_rest,
              mins - miles * regr_slope(mins, miles) OVER tariff AS mins_rest
    FROM metered WINDOW tariff AS (PARTITION BY service_type, file_year)
),
timed AS (
    SELECT *, regr_slope(fare_rest, mins_rest) OVER (PARTITION BY service_type, file_year) AS minute_price
    FROM residuals
),
priced AS (
    SELECT *, regr_slope(fare - minute_price * mins, miles) OVER (PARTITION BY service_type, file_year) AS mile_price
    FROM timed
)
SELECT service_type, file_year, count(*) AS training_rows,
       avg(fare - mile_price * miles - minute_price * mins) AS base_fare,
       any_value(mile_price) AS per_mile, any_value(minute_price) AS per_minute,
       stddev_pop(fare - mile_price * miles - minute_price * mins) AS rmse
FROM priced WHERE isfinite(mile_price) GROUP BY 1, 2 HAVING count(*) >= 30
"""

BASE_GROUPS_SQL = """
WITH RECURSIVE
cleaned AS (
    SELECT nullif(upper(trim(dispatching_base_num, ' ')), '') AS dispatcher,
           nullif(upper(trim(affiliated_base_number, ' ')), '') AS car_base
    FROM fhv_tripdata
),
links AS (SELECT dispatcher AS a, car_base AS b FROM cleaned UNION SELECT car_base, dispatcher FROM cleaned),
reached (base_number, origin) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = base_number WHERE origin < b
),
bases AS (
    SELECT base_number, min(origin) AS group_id,
           (SELECT count(*) FROM cleaned WHERE dispatcher = base_number) AS base_trips
    FROM reached GROUP BY 1
)
SELECT base_number, group_id, count(*) OVER (PARTITION BY group_id) AS group_bases, base_trips,
       sum(base_trips) OVER (PARTITION BY group_id)::BIGINT AS group_trips
FROM bases
"""
