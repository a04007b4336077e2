"""Schemas for all inputs and tables. Timestamps are timezone-naive and represent UTC."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

HUMAN_TABLE = "wiki_edits"
BOT_TABLE = "wiki_bot_edits"
DEAD_LETTER_TABLE = "wiki_dlq"
RUN_TABLE = "load_runs"


def record(required: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a schema whose columns are nullable unless listed in ``required``."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


# An edit, as stored in the human table, the bot table and the archive.
EDIT = record(
    required=("wiki", "title", "ingested_at"),
    event_id=TEXT,
    revision_id=INTEGER,
    wiki=TEXT,
    title=TEXT,
    normalized_title=TEXT,
    namespace=INTEGER,
    event_type=TEXT,
    user=TEXT,
    user_is_anon=BOOLEAN,
    byte_delta=INTEGER,
    is_minor=BOOLEAN,
    comment=TEXT,
    server_name=TEXT,
    event_timestamp=TIMESTAMP,
    publisher_ts=TIMESTAMP,
    ingested_at=TIMESTAMP,
    window_start=TIMESTAMP,
)

# A rejected change with the reason for its rejection.
DEAD_LETTER = record(
    required=("ingested_at",), raw_payload=TEXT, error=TEXT, ingested_at=TIMESTAMP
)

# A single delivery of a change, landed as raw JSON and not yet loaded.
RAW_CHANGE = record(
    required=("delivery_id", "run_id", "window_start", "ingested_at"),
    delivery_id=INTEGER,
    payload=TEXT,
    run_id=TEXT,
    window_start=TIMESTAMP,
    ingested_at=TIMESTAMP,
)

# A saved recent-changes API response. A fetch is a sequence of cursor-paginated responses.
PAGE = record(
    required=("response_id", "fetch_id", "run_id", "window_start", "ingested_at"),
    response_id=INTEGER,
    fetch_id=INTEGER,
    run_id=TEXT,
    window_start=TIMESTAMP,
    ingested_at=TIMESTAMP,
    request_cursor=TEXT,
    http_status=INTEGER,
    body=TEXT,
)

# An unparsed line of an NDJSON archive.
ARCHIVE_LINE = record(
    required=("line_id", "object_name"), line_id=INTEGER, object_name=TEXT, line=TEXT
)

# A patroller's vandalism label for a revision.
PATROL_LABEL = record(
    required=("revision_id", "reviewed_at"),
    revision_id=INTEGER,
    reviewed_at=TIMESTAMP,
    is_vandalism=BOOLEAN,
)

# An entry in the scheduler's run log.
LOAD_RUN = record(
    required=("run_id", "execution_time"),
    run_id=TEXT,
    execution_time=TIMESTAMP,
    started_at=TIMESTAMP,
    tries=INTEGER,
    state=TEXT,
)

BY_TABLE = {
    HUMAN_TABLE: EDIT,
    BOT_TABLE: EDIT,
    DEAD_LETTER_TABLE: DEAD_LETTER,
    "raw_changes": RAW_CHANGE,
    "api_pages": PAGE,
    "archive_lines": ARCHIVE_LINE,
    "patrol_labels": PATROL_LABEL,
    RUN_TABLE: LOAD_RUN,
}


class SchemaError(ValueError):
    """Raised when a DataFrame's columns or types do not match the target schema."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and select the schema's columns without casting.

    A missing column or type mismatch raises immediately. Parquet cannot enforce required columns,
    so a null in one of them fails the job that evaluates the result.
    """
    dtypes = dict(df.dtypes)
    errors = [
        f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(*map(_null_check_sql, schema))


def _null_check_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    if field.nullable:
        return column
    return f"coalesce({column}, raise_error('required column is null: {field.name}')) AS {column}"
