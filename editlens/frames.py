"""DataFrame helpers shared across jobs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from editlens import schemas

HUMAN_TYPE = "Human"
BOT_TYPE = "Bot"


def aliased_columns(**expressions: str | Column) -> list[Column]:
    """Convert ``name=expression`` pairs to aliased columns; strings are parsed as SQL."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def with_materialized_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive SQL expression as a column that downstream steps will not recompute.

    Spark inlines an expression into every filter that references its column, but cannot do so
    across an ``explode``, even of one element. The ``explode`` also starts a new codegen method,
    which keeps each method under the JVM's size limit for compilation.
    """
    computed = df.selectExpr("*", f"{expression} AS _once")
    return computed.selectExpr(
        "* EXCEPT (_once)", f"explode_outer(array(_once)) AS {name}"
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's key as ``label_col``."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled)


def union_by_editor_type(human: DataFrame, bot: DataFrame) -> DataFrame:
    """Union human and bot rows, labelled by ``editor_type``."""
    return union_with_label("editor_type", {HUMAN_TYPE: human, BOT_TYPE: bot})


def union_by_table_name(human: DataFrame, bot: DataFrame) -> DataFrame:
    """Union rows derived from the two edit tables, labelled by ``table_name``."""
    return union_with_label(
        "table_name", {schemas.HUMAN_TABLE: human, schemas.BOT_TABLE: bot}
    )


def top_n(df: DataFrame, limit: int | None, *order_by: Column | str) -> DataFrame:
    """Sort and return the first ``limit`` rows, or all rows if ``limit`` is ``None``.

    With a limit, each task keeps only its own top rows, which avoids a global sort.
    """
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)


def scalar_aggregate(df: DataFrame, agg_expr: str) -> Column:
    """Return a SQL aggregate of ``df`` as a scalar subquery, avoiding a global window."""
    return df.selectExpr(agg_expr).scalar()
