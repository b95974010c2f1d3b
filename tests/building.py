"""Builders for small test inputs. All trips, deliveries and zones are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from curbline.plans.feed import FEED_SCHEMA, MANIFEST_SCHEMA
from curbline.plans.trips import FIELDS, FILE_SCHEMA
from curbline.queries import inputs

EPOCH = datetime(1970, 1, 1)
NEW_YEAR = datetime(2023, 1, 1)
NAN = float("nan")

FILE_ARROW_SCHEMA = to_arrow_schema(FILE_SCHEMA)
FEED_ARROW_SCHEMA = to_arrow_schema(FEED_SCHEMA)
NOTICE_ARROW_SCHEMA = to_arrow_schema(MANIFEST_SCHEMA)
ZONE_ARROW_SCHEMA = pa.schema(
    {"location_id": pa.int64(), "borough": pa.string(), "zone_name": pa.string()}
)
CODE_ARROW_SCHEMA = pa.schema(
    {"code_set": pa.string(), "code_value": pa.int64(), "code_label": pa.string()}
)

_SOURCE_NAMES = {field.name: field.source_name for field in FIELDS}
_TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def override_types(schema: pa.Schema, **types: pa.DataType) -> pa.Schema:
    return pa.schema(
        {field.name: types.get(field.name, field.type) for field in schema}
    )


RAW_ARROW_SCHEMA = override_types(
    FILE_ARROW_SCHEMA, **dict.fromkeys(_TIMESTAMP_COLUMNS, pa.int64())
)
DRIFTED_ARROW_SCHEMA = (
    override_types(
        FILE_ARROW_SCHEMA,
        passenger_count=pa.int64(),
        RatecodeID=pa.int64(),
        payment_type=pa.int32(),
    )
    .set(
        FILE_ARROW_SCHEMA.get_field_index("airport_fee"),
        pa.field("Airport_fee", pa.float64()),
    )
    .append(pa.field("dispatch_note", pa.string()))
)


def at(**offset: float) -> datetime:
    return NEW_YEAR + timedelta(**offset)


def to_epoch_nanos(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1) * 1000


def make_trip(**overrides) -> dict:
    """Build a valid trip keyed by source column names; ``overrides`` use the staged names."""
    defaults = {
        "vendor_id": 2,
        "pickup_datetime": NEW_YEAR,
        "dropoff_datetime": at(minutes=10),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "rate_code_id": 1.0,
        "store_and_fwd_flag": "N",
        "pu_location_id": 100,
        "do_location_id": 200,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 16.5,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
    }
    return {
        _SOURCE_NAMES.get(name, name): value
        for name, value in (defaults | overrides).items()
    }


def trip_on(day: int, **overrides) -> dict:
    """Build a trip that starts ``day`` days after ``NEW_YEAR``."""
    timestamps = {
        "pickup_datetime": at(days=day),
        "dropoff_datetime": at(days=day, minutes=10),
    }
    return make_trip(**(timestamps | overrides))


def drifted(row: dict) -> dict:
    """Add the columns that ``DRIFTED_ARROW_SCHEMA`` expects to a trip."""
    return row | {"Airport_fee": row["airport_fee"], "dispatch_note": "two\nlines"}


def make_delivery(
    delivery_id: int, received_at: datetime, row: dict, batch_id: int = 1
) -> dict:
    return {
        "delivery_id": delivery_id,
        "batch_id": batch_id,
        "received_at": received_at,
        **row,
    }


def df_from_dicts(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = FILE_ARROW_SCHEMA
) -> DataFrame:
    table = pa.Table.from_pylist(list(rows), schema)
    return spark.createDataFrame(
        table, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def df_from_tuples(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df_from_dicts(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def write(
    path: Path, rows: Iterable[dict], schema: pa.Schema = FILE_ARROW_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def generate_edge_case_trips(rng: random.Random, count: int) -> list[dict]:
    """Generate trips from a few edge-case values, so keys, times and routes often collide."""
    pickup_times = [
        datetime(1969, 12, 31, 23, 59, 52),
        datetime(2022, 11, 6, 1, 30),
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 1, 17, 23, 59, 55),
        datetime(2023, 1, 24, 23, 59, 55),
        datetime(2023, 1, 31, 23, 59, 55),
    ]
    edge_values = {
        "passenger_count": [0.0, 1.7, 2.5, -2.5, NAN, None],
        "trip_distance": [0.0, -1.0, 0.00004, 7.12345, NAN, None],
        "rate_code_id": [1.5, 99.0, None],
        "store_and_fwd_flag": ["", "n", " N", "Ｎ", "Y", "🚕" * 50, None],
        "vendor_id": [1, 7, None],
        "pu_location_id": [1, 999, None],
        "do_location_id": [1, -1, None],
        "payment_type": [0, 2, 5, None],
        "fare_amount": [1.005, -0.125, 0.004, 900.0, 99999999.994, NAN, None],
        "tip_amount": [-0.0, 0.0, 2.675, None],
        "total_amount": [
            -16.5,
            16.501,
            16.504,
            0.0,
            0.0001,
            1e7,
            12345678.9,
            NAN,
            None,
        ],
        "airport_fee": [1.25, None],
    }
    rows = []
    for _ in range(count):
        pickup = rng.choice(pickup_times) + timedelta(
            seconds=rng.choice([0, 0, 5, 10, 10.000001])
        )
        duration_seconds = rng.choice([600, 600, 600, 595, 5, 0, -0.5, 3 * 86400])
        dropoff = pickup + timedelta(seconds=duration_seconds)
        overrides = {"pickup_datetime": pickup, "dropoff_datetime": dropoff}
        for name in list(overrides):
            if rng.random() < 0.06:
                overrides[name] = None
        overrides |= {
            n: rng.choice(v) for n, v in edge_values.items() if rng.random() < 0.15
        }
        rows += [make_trip(**overrides)] * rng.choice([1, 1, 1, 2])
    return [
        *rows,
        make_trip(dropoff_datetime=None, fare_amount=1e9, total_amount=float("inf")),
    ]


def generate_edge_case_feed(rng: random.Random, count: int) -> list[dict]:
    """Generate out-of-order deliveries with duplicates and tied arrival times."""
    rows = []
    for delivery_id, row in enumerate(generate_edge_case_trips(rng, count)):
        received_at = rng.choice(
            [at(days=17), at(days=40), datetime(2023, 3, 12, 2, 15)]
        )
        received_at += timedelta(minutes=rng.choice([0, 0, 10, 60]))
        rows += [
            make_delivery(delivery_id, received_at, row, rng.randrange(8))
        ] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def notice(batch_id: int, declared_rows: int | None, vendor_id: int | None = 1) -> dict:
    return {
        "batch_id": batch_id,
        "vendor_id": vendor_id,
        "declared_rows": declared_rows,
    }


def write_inputs(folder: Path, size: int) -> Path:
    """Write all query inputs, with roughly ``size`` edge-case trips each; 0 writes empty files."""
    rng = random.Random(7)

    def rows_or_empty(rows: list[dict]) -> list[dict]:
        return rows if size else []

    def as_raw(row: dict) -> dict:
        epoch_nanos = {
            name: row[name] and to_epoch_nanos(row[name]) for name in _TIMESTAMP_COLUMNS
        }
        edge_values = {
            name: rng.choice([-1, 0, 999, 10**10, 10**13 - 1, 10**16])
            for name in _TIMESTAMP_COLUMNS
        }
        return row | (edge_values if rng.random() < 0.1 else epoch_nanos)

    def as_drifted(row: dict) -> dict:
        int_values = {
            name: rng.choice([1, None]) for name in ("passenger_count", "RatecodeID")
        }
        return drifted(row | int_values)

    overflow_trips = [
        make_trip(fare_amount=99999999.995),
        make_trip(trip_distance=float("inf"), extra=-1e8),
    ]
    next_month = [
        *map(as_drifted, [*generate_edge_case_trips(rng, size // 2), *overflow_trips])
    ]
    declared_counts = [None, 0, 1, 2, size // 16, 10**12, -1]
    files = {
        inputs.MONTH: (generate_edge_case_trips(rng, size), FILE_ARROW_SCHEMA),
        inputs.NEXT_MONTH: (next_month, DRIFTED_ARROW_SCHEMA),
        inputs.EARLIER_LOAD: (
            [*map(as_raw, generate_edge_case_trips(rng, size // 2))],
            RAW_ARROW_SCHEMA,
        ),
        inputs.FEED: (generate_edge_case_feed(rng, size // 2), FEED_ARROW_SCHEMA),
        inputs.BATCH_MANIFESTS: (
            [*map(notice, range(1, 8), declared_counts), notice(99, 3, None)],
            NOTICE_ARROW_SCHEMA,
        ),
    }
    for name, (rows, schema) in files.items():
        write(folder / f"{name}.parquet", rows_or_empty(rows), schema)
    zones = [
        (1, None, None),
        (100, "East", " Dock "),
        (200, "east", " Dock "),
        (300, "East", "Ö"),
    ]
    codes = [
        ("payment_type", 1, "Card"),
        ("payment_type", 5, None),
        ("rate_code", 2, "Flat"),
    ]
    for name, rows, schema in (
        (inputs.ZONES, zones, ZONE_ARROW_SCHEMA),
        (inputs.CODES, codes, CODE_ARROW_SCHEMA),
    ):
        write(
            folder / f"{name}.parquet",
            rows_or_empty([dict(zip(schema.names, r)) for r in rows]),
            schema,
        )
    return folder
