"""Exact arithmetic for reports. Arguments are integer column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_wide_decimal(int_expr: str) -> str:
    """Build SQL that casts an integer to 38 digits so that products of totals cannot overflow."""
    return f"CAST({int_expr} AS DECIMAL(38, 0))"


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Divide two integers to ``places`` decimals, rounding half away from zero; null if undefined.

    A double cannot represent a tie such as 23/40 exactly, so the quotient is truncated to one
    extra digit in decimal arithmetic and then rounded on that digit.
    """
    scale = 10 ** (places + 1)
    scaled = f"({to_wide_decimal(numerator)} * {scale})"
    divisor = f"nullif({to_wide_decimal(denominator)}, 0)"
    truncated = f"({scaled} - {scaled} % {divisor}) / {divisor}"
    return expr(f"CAST(round({truncated}, -1) AS DOUBLE) / {scale}")


def rounded_percent(part: str, total: str, places: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to ``places`` decimals."""
    return rounded_ratio(f"100 * {to_wide_decimal(part)}", total, places)


def tile(rank: str, row_count: str, num_tiles: int) -> Column:
    """Compute the ``ntile`` of a 1-based rank among ``row_count`` rows without a global window.

    The first ``row_count % num_tiles`` tiles each get one extra row.
    """
    size = f"({row_count} div {num_tiles})"
    extra = f"({row_count} % {num_tiles})"
    return expr(
        f"""CAST(1 + CASE WHEN {rank} <= {extra} * ({size} + 1) THEN ({rank} - 1) div ({size} + 1)
                          ELSE ({rank} - 1 - {extra}) div {size} END AS INT)"""
    )
