"""Validate NDJSON lines against a table schema, without type coercion."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from editlens import schemas
from editlens.functions.json_values import IS_OBJECT, NOT_AN_OBJECT, field, with_fields


def enforce_schema(lines: DataFrame, schema: StructType = schemas.EDIT) -> DataFrame:
    """Parse the JSON object in ``line`` into the schema's columns and add an ``error`` column.

    ``error`` reports the first column with a missing required value or a JSON type mismatch.
    Invalid lines have null in all schema columns. Unknown keys are ignored.
    """
    typed_df = with_fields(lines, "line", schema.names).selectExpr(
        "*", *(f"{_column_value_sql(column)} AS `{column.name}`" for column in schema)
    )
    error_clauses = " ".join(
        clause for column in schema for clause in _column_error_sql(column)
    )
    validated_df = typed_df.selectExpr(
        "*",
        f"CASE WHEN NOT {IS_OBJECT} THEN '{NOT_AN_OBJECT}' {error_clauses} END AS error",
    )
    value_exprs = (
        f"CASE WHEN error IS NULL THEN `{name}` END AS `{name}`"
        for name in schema.names
    )
    return validated_df.selectExpr(*lines.columns, "error", *value_exprs)


def _column_value_sql(column: StructField) -> str:
    json_field = field(column.name)
    sql_by_type = {
        schemas.TEXT: json_field.text,
        schemas.INTEGER: json_field.integer,
        schemas.BOOLEAN: json_field.flag,
        schemas.TIMESTAMP: json_field.time,
    }
    if column.dataType not in sql_by_type:
        raise schemas.SchemaError(f"{column.name}: no JSON form for {column.dataType}")
    return sql_by_type[column.dataType]


def _column_error_sql(column: StructField) -> list[str]:
    name = column.name
    has_value = field(column.name).has_value
    missing_clause = f"WHEN NOT {has_value} THEN 'missing required field: {name}'"
    type_error_clause = (
        f"WHEN `{name}` IS NULL AND {has_value} THEN 'invalid field type: {name}'"
    )
    return (
        [type_error_clause] if column.nullable else [missing_clause, type_error_clause]
    )
