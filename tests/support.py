"""Helpers for building test data and comparing results."""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from adtally import schemas
from adtally.sources.dataset import TABLES, table_path

_id_counter = count(1)


def uid(number: int) -> str:
    return str(uuid.UUID(int=number))


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp like ``2026-03-01 10:00`` or ``10:00`` (default date: 2026-03-01)."""
    return datetime.fromisoformat(
        text if "-" in text else f"2026-03-01 {text}"
    ).replace(tzinfo=UTC)


def make_producer_fields(**overrides) -> dict:
    """Return the fields a producer sends for a typical impression, with overrides applied."""
    return {
        "event_time": "2026-03-01T10:00:00Z",
        "event_type": "impression",
        "campaign_id": "spring",
        "advertiser_id": "acme",
        "publisher_id": "news",
        "content_type": "ctv",
        "device_id": "tv-1",
        "device_type": "tv_panel",
        "bid_price": 1.0,
        "geo_region": "coast",
        **overrides,
    }


def event(
    time="10:00", event_type="impression", price="1", stored=None, **overrides
) -> dict:
    """Build a stored event record with a unique ID."""
    return {
        "event_id": uid(10**9 + next(_id_counter)),
        **make_producer_fields(
            event_time=parse_utc(time), event_type=event_type, bid_price=Decimal(price)
        ),
        "created_at": parse_utc(stored or time),
        **overrides,
    }


def payload(payload_id: int, **overrides) -> dict:
    return {
        "payload_id": payload_id,
        "received_at": parse_utc("12:00"),
        **make_producer_fields(**overrides),
    }


def make_json_body(**overrides) -> str:
    return json.dumps(make_producer_fields(**overrides))


def message(
    offset: int, value: str | None, partition: int = 0, published="12:00"
) -> dict:
    return {
        "kafka_offset": offset,
        "kafka_partition": partition,
        "published_at": parse_utc(published),
        "message_value": value,
    }


def make_df(spark, schema, records) -> DataFrame:
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def make_events_df(spark, *events) -> DataFrame:
    return make_df(spark, schemas.EVENTS, events)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    tuples = (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*")))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def column(df: DataFrame, name: str) -> list:
    """Collect one column as a list, preserving row order."""
    return df.toArrow()[name].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def corrupt_parquet_files(folder: Path) -> None:
    """Corrupt the Parquet files under ``folder`` so a test can verify they are never read."""
    paths = list(folder.rglob("*.parquet"))
    assert paths
    for path in paths:
        path.write_text("not parquet")


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run ``statement`` on the folder's tables in DuckDB, outside UTC to catch time zone bugs."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'America/St_Johns'")
        for name in TABLES:
            connection.read_parquet(table_path(folder, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    left, right = _normalize_types(actual), _normalize_types(expected)
    assert left.schema == right.schema
    left, right = (Counter(zip(*table.to_pydict().values())) for table in (left, right))
    assert (list(left - right)[:3], list(right - left)[:3]) == ([], [])


def _normalize_types(table: pa.Table) -> pa.Table:
    ts_type = pa.timestamp("us")
    fields = [
        (f.name, ts_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))
