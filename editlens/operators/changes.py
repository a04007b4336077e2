"""Parse, validate, enrich and route raw changes in a single stage with no shuffle.

The input DataFrame has a ``payload`` column (JSON string or variant), plus the ``window_start`` and
``ingested_at`` of the run that fetched it. Other columns pass through. A variant payload may have
its raw JSON in ``payload_text``, which then replaces ``payload`` in the routed output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when

from editlens import schemas
from editlens.frames import with_materialized_column, aliased_columns
from editlens.functions.json_values import (
    FIELDS,
    IS_OBJECT,
    NOT_AN_OBJECT,
    field,
    coerce_digits_to_integer,
    with_fields,
)
from editlens.functions.text import has_bot_name, stripped

HUMAN = "human"
BOT = "bot"
REJECTED = "dlq"

MISSING_FIELDS = "missing required fields"
WRONG_TYPE = "invalid field type: "
BAD_TIMESTAMP = "invalid timestamp"

# Payload keys read by the load, grouped by type, and the required subset.
INTEGER_KEYS = ("rcid", "revid", "ns", "userid", "oldlen", "newlen")
TEXT_KEYS = ("title", "user", "comment", "type", "timestamp")
FLAG_KEYS = ("minor", "bot")
REQUIRED_KEYS = ("title", "timestamp", "user")

# The page's size before and after the change.
SIZE_KEYS = ("oldlen", "newlen")

# Keys to type-check, in order; the error message reports the first mismatch.
TYPE_CHECKED_KEYS = ("title", "oldlen", "newlen", "comment", "user", "revid", "ns")

# Maximum length of the tables' comment column, in code points.
COMMENT_LENGTH = 500


@dataclass(frozen=True)
class Site:
    """Source wiki metadata, which the feed does not include."""

    wiki: str = "enwiki"
    server_name: str = "en.wiki.example"


DEFAULT_SITE = Site()


def parse_changes(changes: DataFrame) -> DataFrame:
    """Extract the fields used by the load as typed columns; JSON type mismatches become null."""
    columns = aliased_columns(
        is_object=IS_OBJECT,
        **{key: field(key).integer for key in INTEGER_KEYS},
        **{key: field(key).text for key in ("title", "user", "comment")},
        change_type=field("type").text,
        timestamp_text=field("timestamp").text,
        has_minor=f"CASE WHEN {IS_OBJECT} THEN {field('minor').is_present} END",
        bot_flag=f"CASE WHEN {IS_OBJECT} THEN NOT {field('bot').is_falsy} END",
    )
    return _with_all_fields(changes).select("*", *columns).drop(FIELDS)


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add ``is_valid`` and a ``missing_`` flag for each required field, without checking types."""
    missing_flags = {f"missing_{key}": field(key).is_falsy for key in REQUIRED_KEYS}
    flagged_df = with_fields(changes, "payload", REQUIRED_KEYS).select(
        "*", *aliased_columns(**missing_flags)
    )
    return flagged_df.select(
        *changes.columns,
        *aliased_columns(is_valid=f"NOT ({' OR '.join(missing_flags)})"),
        *missing_flags,
    )


def route_changes(
    changes: DataFrame,
    site: Site = DEFAULT_SITE,
    repair_sizes: bool = False,
    integers: Sequence[str] = (),
) -> DataFrame:
    """Assign each change one ``route``, and add its validation ``error`` and edit record columns.

    A valid change takes the bot route if its ``bot`` value is truthy (``bot_flag``; null if the key
    is absent) or its username matches ``has_bot_name``. The edit columns are undefined for rejected
    changes; use ``accepted`` and ``dead_letters`` to split the result. With ``repair_sizes``, page
    sizes sent as digit strings are coerced to integers. The keys in ``integers`` are extracted in
    the same parse, into a struct column of that name.
    """
    parsed_df = _with_all_fields(changes, *integers)
    if integers:
        integer_columns = aliased_columns(
            **{key: field(key).integer for key in integers}
        )
        parsed_df = parsed_df.withColumn("integers", struct(*integer_columns))
    for key in SIZE_KEYS if repair_sizes else ():
        parsed_df = coerce_digits_to_integer(parsed_df, key, max_digits=9)
    if "payload_text" in changes.columns:
        parsed_df = parsed_df.drop("payload").withColumnRenamed(
            "payload_text", "payload"
        )
    elif dict(changes.dtypes)["payload"] == "variant":
        parsed_df = parsed_df.withColumn("payload", to_json("payload"))
    bot_field = field("bot")
    validated_df = with_materialized_column(
        parsed_df, "error", _first_error_sql()
    ).withColumns(
        {
            "bot_flag": F.expr(
                f"CASE WHEN {bot_field.is_present} THEN NOT {bot_field.is_falsy} END"
            ),
            **_edit_record(site),
        }
    )
    route = (
        when(F.expr("error IS NOT NULL"), REJECTED)
        .when(col("bot_flag") | has_bot_name("`user`"), BOT)
        .otherwise(HUMAN)
    )
    return validated_df.withColumn("route", route).drop(FIELDS)


def accepted(
    routed_df: DataFrame, *extra_columns: str, route: str | None = None
) -> DataFrame:
    """Select ``extra_columns`` and the edit columns for ``route`` (default: human and bot)."""
    accepted_df = routed_df.filter(
        "error IS NULL" if route is None else col("route") == route
    )
    return accepted_df.select(*extra_columns, *schemas.EDIT.names)


def dead_letters(routed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return rejected changes with their raw payload, with ``extra_columns`` first."""
    rejected_df = routed_df.filter("error IS NOT NULL").withColumnRenamed(
        "payload", "raw_payload"
    )
    return rejected_df.select(*extra_columns, *schemas.DEAD_LETTER.names)


def _with_all_fields(changes: DataFrame, *extra_keys: str) -> DataFrame:
    keys = dict.fromkeys(INTEGER_KEYS + TEXT_KEYS + FLAG_KEYS + extra_keys)
    return with_fields(changes, "payload", list(keys))


def _first_error_sql() -> str:
    error_conditions = {
        NOT_AN_OBJECT: f"NOT {IS_OBJECT}",
        MISSING_FIELDS: " OR ".join(field(key).is_falsy for key in REQUIRED_KEYS),
    }
    for key in TYPE_CHECKED_KEYS:
        json_field = field(key)
        has_expected_type = (
            json_field.is_text if key in TEXT_KEYS else json_field.is_integer
        )
        error_conditions[WRONG_TYPE + key] = (
            f"NOT ({has_expected_type} OR {json_field.is_falsy})"
        )
    error_conditions[BAD_TIMESTAMP] = f"{field('timestamp').time} IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{error}'"
        for error, condition in error_conditions.items()
    )
    return f"CASE {when_clauses} END"


def _edit_record(site: Site) -> dict[str, Column]:
    rcid_field = field("rcid")
    type_field = field("type")
    old_size, new_size = (f"coalesce({field(key).integer}, 0)" for key in SIZE_KEYS)
    payload_exprs = {
        # Existing tables encode a missing id as '' and a null id as 'None', so new rows must match.
        "event_id": f"if({rcid_field.is_present}, coalesce({rcid_field.printed}, 'None'), '')",
        "revision_id": field("revid").integer,
        "title": field("title").text,
        "namespace": field("ns").integer,
        "event_type": f"if({type_field.is_present}, {type_field.text}, '')",
        "user": field("user").text,
        "user_is_anon": field("userid").is_zero,
        "byte_delta": f"try_subtract({new_size}, {old_size})",
        "is_minor": field("minor").is_present,
        "comment": f"left(coalesce({field('comment').text}, ''), {COMMENT_LENGTH})",
        "event_timestamp": field("timestamp").time,
    }
    return {
        **{name: F.expr(expr) for name, expr in payload_exprs.items()},
        "normalized_title": stripped(field("title").text),
        "wiki": lit(site.wiki),
        "server_name": lit(site.server_name),
        "publisher_ts": col("ingested_at"),
    }
