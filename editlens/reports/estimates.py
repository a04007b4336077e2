"""Estimates from fixed-size sketches, for tables too large to count exactly on every refresh."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, percentile_approx, spark_partition_id

from editlens.frames import union_by_editor_type, aliased_columns
from editlens.functions.times import date_of
from editlens.reports.articles import article_edits

# A theta sketch keeps the 2^14 smallest hashes in at most 128 KB. It is exact up to that
# cardinality, has a 0.8% standard error above it, and is unaffected by row order or duplicates.
SKETCH_BITS = 14

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Frequent-title sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 256


def daily_reach_sketches(edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    """Return edit counts and theta sketches of editors and pages per editor type and day."""
    # Hash the values first because the sketch ignores empty strings.
    sketch_exprs = {
        name: f"theta_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})"
        for name, column in {"editors": "`user`", "pages": "title"}.items()
    }
    return (
        union_by_editor_type(edits, bot_edits)
        .filter("event_timestamp IS NOT NULL")
        .groupBy("editor_type", date_of("event_timestamp").alias("event_date"))
        .agg(*aliased_columns(total_edits="count(*)", **sketch_exprs))
    )


def daily_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct editors and pages for each day in ``sketches``."""
    is_same_day = "days_later = 0"
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy("editor_type", *aliased_columns(event_date="event_date + days_later"))
        .agg(
            *aliased_columns(
                total_edits=f"sum(total_edits) FILTER (WHERE {is_same_day})",
                editors_day=_estimate_distinct("editors", is_same_day),
                pages_day=_estimate_distinct("pages", is_same_day),
                editors_week=_estimate_distinct("editors"),
                pages_week=_estimate_distinct("pages"),
            )
        )
        .filter("total_edits IS NOT NULL")
    )


def reach_between(sketches: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Sum edits and estimate distinct editors and pages per editor type over a date range."""
    return (
        sketches.filter(col("event_date").between(start_date, end_date))
        .groupBy("editor_type")
        .agg(
            *aliased_columns(
                total_edits="sum(total_edits)",
                editors=_estimate_distinct("editors"),
                pages=_estimate_distinct("pages"),
            )
        )
    )


def _estimate_distinct(sketch_column: str, condition: str = "true") -> Column:
    union_expr = (
        f"theta_union_agg({sketch_column}, {SKETCH_BITS}) FILTER (WHERE {condition})"
    )
    return expr(f"theta_sketch_estimate({union_expr})")


def delta_quantiles(
    edits: DataFrame, bot_edits: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate byte delta quantiles per editor type and namespace.

    The relative rank error is at most ``1 / accuracy``.
    """
    percentiles = percentile_approx("byte_delta", list(QUANTILES.values()), accuracy)
    quantile_columns = {
        name: percentiles[index] for index, name in enumerate(QUANTILES)
    }
    return (
        union_by_editor_type(edits, bot_edits)
        .filter("byte_delta IS NOT NULL")
        .groupBy("editor_type", "namespace")
        .agg(*aliased_columns(total_edits="count(*)", **quantile_columns))
    )


def hot_titles(edits: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find articles with at least ``min_share`` of all article edits, shuffling only sketches.

    A frequent-items sketch that tracks ``m`` titles never undercounts, and overcounts by less than
    ``3.5 / m`` of all edits. The result therefore includes every title at or above ``min_share``
    and none below ``min_share / 2``.
    """
    max_items_tracked = math.ceil(8 / min_share)
    top_k_expr = f"""approx_top_k_estimate(
        approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / min_share)})"""
    return (
        article_edits(edits)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            *aliased_columns(
                edits="count(*)",
                sketch=f"approx_top_k_accumulate(title, {max_items_tracked})",
            )
        )
        .groupBy(lit("all"))
        .agg(*aliased_columns(article_edits="sum(edits)", candidates=top_k_expr))
        .selectExpr("inline(candidates) AS (title, estimated_edits)", "article_edits")
        .filter(f"estimated_edits >= article_edits * {min_share:.12f}")
    )
