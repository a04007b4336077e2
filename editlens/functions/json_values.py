"""Strict parsing of schemaless JSON using Spark's variant type.

``from_json`` conflates missing with null and ``12`` with ``"12"``. Variants distinguish them, and
the validation rules depend on the difference. For duplicate keys, the last value is used.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from editlens.frames import with_materialized_column

FIELDS = "_fields"
IS_OBJECT = f"{FIELDS}.`is object`"
NOT_AN_OBJECT = "not a JSON object"
INTEGER_KIND = "BIGINT"

_ZERO_LITERALS = "'0', '0.0', '-0.0'"
_TIMESTAMP_REGEX = (
    r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})Z\z"
)

# Match the next non-integer number after the previous match, skipping strings and integers.
_NEXT_FLOAT_REGEX = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
)
_MAYBE_FLOAT_REGEX = r"[:,\[]\s*-?\d++[.eE]"
_NUMBER_TAG = uuid.uuid4().hex


@dataclass(frozen=True)
class JsonValue:
    """SQL expressions for inspecting a JSON value that may be missing.

    All are derived from ``kind``, the Spark type name, and ``spelling``, the string form: a
    string's contents, or the JSON text of any other non-null value. Predicates never return null.
    Typed accessors return null unless the value has exactly that JSON type.
    """

    kind: str
    spelling: str

    @classmethod
    def of(cls, variant: str) -> "JsonValue":
        return cls(f"schema_of_variant({variant})", f"CAST({variant} AS STRING)")

    @property
    def is_present(self) -> str:
        """Whether the key exists, even if its value is null."""
        return f"({self.kind} IS NOT NULL)"

    @property
    def has_value(self) -> str:
        """Whether the key exists and its value is not null."""
        return f"({self.spelling} IS NOT NULL)"

    @property
    def is_text(self) -> str:
        return f"({self.kind} <=> 'STRING')"

    @property
    def is_integer(self) -> str:
        return f"({self.kind} <=> '{INTEGER_KIND}')"

    @property
    def is_zero(self) -> str:
        """Whether the value is numeric zero, in any notation."""
        return f"(NOT {self.is_text} AND array_contains(array({_ZERO_LITERALS}), {self.spelling}) <=> true)"

    @property
    def is_falsy(self) -> str:
        """Whether the value is missing, null, false, 0, or an empty string, array or object."""
        falsy = f"if({self.is_text}, array(''), array('false', {_ZERO_LITERALS}, '[]', '{{}}'))"
        return f"(array_contains({falsy}, {self.spelling}) IS NOT false)"

    @property
    def json_type(self) -> str:
        """The JSON type name, or null if the value is missing."""
        return f"""map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
                       'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object'
                   )[left({self.kind}, 3)]"""

    @property
    def printed(self) -> str:
        """``spelling`` with the ``.0`` restored, to distinguish ``7.0`` from the integer ``7``."""
        # Integers that overflow 64 bits also parse as decimals, despite having no decimal point.
        fits = f"try_cast({self.spelling} AS BIGINT) IS NOT NULL"
        return f"concat({self.spelling}, if({self.kind} LIKE 'DECIMAL(%,0)' AND {fits}, '.0', ''))"

    @property
    def text(self) -> str:
        return f"if({self.is_text}, {self.spelling}, NULL)"

    @property
    def integer(self) -> str:
        return f"CAST(if({self.is_integer}, {self.spelling}, NULL) AS BIGINT)"

    @property
    def flag(self) -> str:
        return f"if({self.kind} = 'BOOLEAN', {self.spelling} = 'true', NULL)"

    @property
    def time(self) -> str:
        """A valid timestamp in the form ``2026-01-05T09:30:00Z``; a plain cast is too lenient."""
        return f"try_cast(regexp_extract({self.spelling}, r'{_TIMESTAMP_REGEX}') AS TIMESTAMP_NTZ)"


def with_json(df: DataFrame, json_col: str, name: str, schema: str) -> DataFrame:
    """Parse ``json_col`` (string or variant) as SQL type ``schema`` into a new column ``name``.

    The result is null unless ``json_col`` holds exactly one JSON value matching the schema.
    """
    return with_materialized_column(
        _with_parsed_json(df, json_col, schema), name, "_parsed"
    ).drop("_parsed")


def with_fields(df: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    """Extract the top-level ``keys`` of the JSON object in ``json_col`` for use with ``field``."""
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    values = {key: JsonValue.of(f"_parsed.`{key}`") for key in keys}
    field_exprs = ", ".join(
        f"{value.kind} AS `{key} kind`, {value.spelling} AS `{key}`"
        for key, value in values.items()
    )
    struct_expr = f"struct(_parsed IS NOT NULL AS `is object`, {field_exprs})"
    parsed = _with_parsed_json(df, json_col, f"struct<{fields_ddl}>")
    return with_materialized_column(parsed, FIELDS, struct_expr).drop("_parsed")


def field(key: str) -> JsonValue:
    """Return the ``JsonValue`` for a key extracted by ``with_fields``."""
    return JsonValue(f"{FIELDS}.`{key} kind`", f"{FIELDS}.`{key}`")


def coerce_digits_to_integer(df: DataFrame, key: str, max_digits: int) -> DataFrame:
    """Coerce ``field(key)`` to an integer if it is a string of 1 to ``max_digits`` ASCII digits."""
    value = field(key)
    kind = rf"if({value.text} RLIKE r'^[0-9]{{1,{max_digits}}}\z', '{INTEGER_KIND}', {value.kind})"
    return df.withColumn(FIELDS, col(FIELDS).withField(f"`{key} kind`", expr(kind)))


def parse_json_lossless(json_col: str) -> str:
    """Build SQL to parse valid JSON for ``to_json_lossless``; null if a plain variant is lossless.

    A variant serialises ``120.0`` as ``120`` and ``1e400`` as a string, so non-integer numbers
    are encoded as tagged strings before parsing.
    """
    tagged = (
        f"""regexp_replace({json_col}, r'{_NEXT_FLOAT_REGEX}', '$1"{_NUMBER_TAG}$2"')"""
    )
    return f"CASE WHEN {json_col} RLIKE r'{_MAYBE_FLOAT_REGEX}' THEN try_parse_json({tagged}) END"


def to_json_lossless(variant: str) -> str:
    """Build SQL to serialise part of a ``parse_json_lossless`` result, with numbers as written."""
    return f"""regexp_replace(to_json({variant}), '"{_NUMBER_TAG}([^"]*)"', '$1')"""


def _with_parsed_json(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    if dict(df.dtypes)[json_col] == "variant":
        return df.selectExpr(
            "*", f"try_variant_get({json_col}, '$', '{schema}') AS _parsed"
        )
    # Spark exposes this only as a session config. Without it, a single duplicate key makes the
    # whole document fail to parse.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing content after the first value. To detect it, parse the array
    # [text, hash of text]: the hash is the second element only if the text is one complete value.
    sentinel = f"xxhash64({json_col})"
    pair = f"try_parse_json(concat('[', {json_col}, ',', {sentinel}, ']')) AS _pair"
    return df.selectExpr("*", pair).selectExpr(
        "* EXCEPT (_pair)",
        f"""if(try_variant_get(_pair, '$[1]', 'bigint') = {sentinel},
               try_variant_get(_pair, '$[0]', '{schema}'), NULL) AS _parsed""",
    )
