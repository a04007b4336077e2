"""Test data builders. All names, titles and comments are synthetic."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from editlens import schemas

MONDAY = datetime(2026, 1, 5)

# Sentinel for a key omitted from a JSON object.
ABSENT = object()


def at(**offset: float) -> datetime:
    return MONDAY + timedelta(**offset)


def format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"


def without_absent(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def edit(**overrides: object) -> dict:
    """Build a stored edit row. The defaults match the result of loading ``delivery()``."""
    return {
        "event_id": "1",
        "revision_id": 11,
        "wiki": "enwiki",
        "title": "Alpha",
        "normalized_title": "Alpha",
        "namespace": 0,
        "event_type": "edit",
        "user": "Ada",
        "user_is_anon": False,
        "byte_delta": 20,
        "is_minor": False,
        "comment": "fix",
        "server_name": "en.wiki.example",
        "event_timestamp": at(minutes=10),
        "publisher_ts": at(minutes=65),
        "ingested_at": at(minutes=65),
        "window_start": MONDAY,
    } | overrides


def change(**overrides: object) -> dict:
    """Build a change event in the source feed's format, with valid defaults."""
    defaults = {
        "rcid": 1,
        "revid": 11,
        "type": "edit",
        "ns": 0,
        "title": "Alpha",
        "user": "Ada",
        "userid": 7,
        "oldlen": 100,
        "newlen": 120,
        "comment": "fix",
        "timestamp": format_timestamp(at(minutes=10)),
    }
    return without_absent(defaults | overrides)


def run(hour: int = 0, delay: int = 0) -> dict:
    """Return the columns identifying a run attempt for the given hour of ``MONDAY``."""
    return {
        "run_id": f"scheduled__{at(hours=hour).isoformat()}+00:00",
        "window_start": at(hours=hour),
        "ingested_at": at(hours=hour, minutes=65 + delay),
    }


def delivery(
    payload: dict | str | None = ABSENT, hour: int = 0, delay: int = 0
) -> dict:
    payload = change() if payload is ABSENT else payload
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"payload": text, **run(hour, delay)}


def body(changes: object, next_cursor: object = ABSENT) -> str:
    pagination = (
        {} if next_cursor is ABSENT else {"continue": {"rccontinue": next_cursor}}
    )
    return json.dumps({**pagination, "query": {"recentchanges": changes}})


def response(
    cursor: str | None,
    text: str | None,
    status: int | None = 200,
    fetch: int = 1,
    hour: int = 0,
) -> dict:
    return {
        "fetch_id": fetch,
        "request_cursor": cursor,
        "http_status": status,
        "body": text,
        **run(hour),
    }


def numbered(rows: Iterable[dict], column: str) -> list[dict]:
    return [{column: row_id} | row for row_id, row in enumerate(rows, 1)]


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, rows: Sequence[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema.toNullable())


def make_edits_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.EDIT)


def make_changes_df(spark: SparkSession, deliveries: Sequence[dict]) -> DataFrame:
    return make_df(spark, numbered(deliveries, "delivery_id"), schemas.RAW_CHANGE)


def make_pages_df(spark: SparkSession, responses: Sequence[dict]) -> DataFrame:
    return make_df(spark, numbered(responses, "response_id"), schemas.PAGE)


def append_parquet_file(folder: Path, rows: Sequence[dict], schema: StructType) -> None:
    """Add one Parquet file to ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, schema), folder / f"{uuid.uuid4().hex}.parquet"
    )


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``folder``; unspecified tables are empty."""
    for name, schema in schemas.BY_TABLE.items():
        append_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def list_data_files(folder: str | Path) -> set[Path]:
    """List all Parquet and JSON files under ``folder``, as an external reader would find them."""
    return {
        path for path in Path(folder).rglob("*") if path.suffix in (".parquet", ".json")
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if a single column is requested."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def sorted_values(df: DataFrame, *columns: str) -> list:
    """Return ``values`` in ascending order, nulls last."""

    def sort_key(row: object) -> list:
        return [
            (value is None, value)
            for value in (row if isinstance(row, tuple) else (row,))
        ]

    return sorted(values(df, *columns), key=sort_key)
