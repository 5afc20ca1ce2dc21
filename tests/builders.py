"""Builders for small test tables. All rows here and in the tests that use them are synthetic."""

import gzip
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.sources.dataset import SCHEMAS, table_path

ZONE_ROWS = [
    {"locationid": 1, "borough": "North", "zone": "Harbour", "service_zone": "Inner"},
    {"locationid": 2, "borough": "North", "zone": "Harbour", "service_zone": "Inner"},
    {"locationid": 3, "borough": "South", "zone": "Market", "service_zone": "Outer"},
    {"locationid": 4, "borough": None, "zone": None, "service_zone": "N/A"},
]
PAYMENT_TYPE_ROWS = [
    {"payment_type_id": 0, "payment_type_name": "flex_fare"},
    {"payment_type_id": 1, "payment_type_name": "credit_card"},
]


def at(text):
    return text and datetime.fromisoformat(text)


def to_epoch_millis(text):
    return (at(text) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_arrow_table(schema_ddl, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema_ddl, rows):
    return spark.createDataFrame(
        make_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def make_raw_df(spark, table_name, rows):
    return make_df(spark, SCHEMAS[table_name], rows)


def trip(pickup="2024-01-10 10:00:00", dropoff="2024-01-10 10:20:00", **overrides):
    """Build a raw trip row compatible with the yellow, green and for-hire schemas."""
    timestamps = {
        f"{prefix}{event}_datetime": at(timestamp)
        for prefix in ("tpep_", "lpep_", "")
        for event, timestamp in (("pickup", pickup), ("dropoff", dropoff))
    }
    defaults = {
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 3,
        "payment_type": 1,
        "total_amount": 10.0,
    }
    return {
        **timestamps,
        **defaults,
        "file_month": (pickup or "2024-01")[:7],
        **overrides,
    }


def generate_edge_case_trips(count, seed):
    """Generate eight weeks of trips with per-location peak hours, nulls, duplicates, bad timestamps and a hot key."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        location = rng.choice([1, 1, 1, 2, 3, 98, 99, None])
        miles = round(rng.uniform(0.5, 15), 2)
        hour = rng.gauss(5 * (location or 0), 1) % 24
        pickup = at("2025-10-06") + timedelta(
            days=rng.randrange(56), seconds=int(3600 * hour)
        )
        dropoff = pickup + timedelta(
            seconds=int((120 + 180 * miles) * rng.uniform(0.9, 1.1))
        )
        route = {
            "pulocationid": location,
            "dolocationid": rng.choice([1, 2, 4, 99, None]),
            "trip_distance": miles,
        }
        rows.append(
            trip(
                str(pickup),
                str(dropoff),
                total_amount=rng.choice([3 * miles, -miles, None]),
                **route,
            )
        )
    outliers = [
        trip(None),
        trip(dropoff=None),
        trip("2071-01-01", trip_distance=0.0),
        trip(trip_distance=2e5),
    ]
    return rows + rows[: count // 10] + outliers


def make_taxi_dfs(spark, yellow=(), green=()):
    return {
        "Yellow": make_raw_df(spark, "yellow_tripdata", yellow),
        "Green": make_raw_df(spark, "green_tripdata", green),
    }


def write_parquet(path, schema_ddl, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema_ddl, rows), path)


def write_dataset(folder, **tables):
    """Write a raw dataset. Lookup tables default to the rows above; all other tables default to empty."""
    tables = {"zone_lookup": ZONE_ROWS, "payment_lookup": PAYMENT_TYPE_ROWS, **tables}
    for name, schema_ddl in SCHEMAS.items():
        write_parquet(table_path(str(folder), name), schema_ddl, tables.get(name, []))
    return str(folder)


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(
        gzip.compress(content) if path.name.lower().endswith(".gz") else content
    )


def ride(pickup, location=1, total=10.0, **overrides):
    """Build the JSON payload of a ride message."""
    fields = {
        "PULocationID": location,
        "DOLocationID": 3,
        "trip_distance": 1.5,
        "total_amount": total,
    }
    return json.dumps(
        {
            **fields,
            "tpep_pickup_datetime": pickup and to_epoch_millis(pickup),
            **overrides,
        }
    )


def make_green_ride_payload(pickup, location=1, **overrides):
    """Build the JSON message payload for a ten-minute green taxi ride."""
    dropoff = str(at(pickup) + timedelta(minutes=10))
    fields = {
        "lpep_pickup_datetime": to_epoch_millis(pickup),
        "lpep_dropoff_datetime": to_epoch_millis(dropoff),
        "string_lpep_pickup_datetime": pickup,
        "string_lpep_dropoff_datetime": dropoff,
        "PULocationID": location,
        "DOLocationID": 3,
        "passenger_count": 1,
        "trip_distance": 1.5,
        "tip_amount": 2.0,
        "total_amount": 10.0,
    }
    return json.dumps(fields | overrides)
