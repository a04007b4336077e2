"""Registered editors, ranked by activity and segmented into quartiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, element_at, lit, row_number

from editlens.frames import aliased_columns, scalar_aggregate
from editlens.functions.numbers import tile
from editlens.functions.times import week_of
from editlens.operators.joins import broadcast_if_small
from editlens.operators.ordering import with_rank
from editlens.runtime import checkpoint_rows

# Labels for the activity quartiles, most active first, and for editors with no edits in a week.
SEGMENTS = ("Power Editor", "Active Editor", "Casual Editor", "Infrequent Editor")
INACTIVE = "Inactive"

# Edits that add or remove more than this many bytes count as large.
LARGE_EDIT_BYTES = 1000

# Maximum username length that a wiki allows.
MAX_NAME_BYTES = 255


def registered_edits(edits: DataFrame) -> DataFrame:
    """Return the edits known to come from a logged-in account."""
    return edits.filter(edits["user"].isNotNull() & ~edits["user_is_anon"])


def editor_profiles(edits: DataFrame) -> DataFrame:
    """Return each registered editor's rank, statistics and segment, using distributed ranking."""
    editor_stats = _aggregate_editor_stats(registered_edits(edits))
    ranked = with_rank(editor_stats, keys=[], order=_order_by_edit_count())
    return ranked.select(
        "rank", *editor_stats.columns, _assign_segment().alias("editor_segment")
    )


def editor_segments(edits: DataFrame, limit: int | None = 50) -> DataFrame:
    """Return the most active registered editors, with segments assigned before the limit."""
    profiles = (
        editor_profiles(edits) if limit is None else _get_top_profiles(edits, limit)
    )
    return profiles.drop("total_bytes_touched", "first_edit", "last_edit").orderBy(
        "rank"
    )


def editor_segments_brief(edits: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return ``editor_segments`` with shorter column names and without the large-edit counts."""
    return (
        editor_segments(edits, limit)
        .drop("large_deletions", "large_additions")
        .withColumnsRenamed(
            {"net_bytes_contributed": "net_bytes", "editor_segment": "segment"}
        )
    )


def editor_segment_moves(edits: DataFrame) -> DataFrame:
    """Count editors per week-over-week segment transition, including to and from inactive."""
    weekly_counts = (
        registered_edits(edits)
        .filter("event_timestamp IS NOT NULL")
        .groupBy(week_of("event_timestamp").alias("week"), "user")
        .agg(*aliased_columns(total_edits="count(*)"))
    )
    ranked = with_rank(
        checkpoint_rows(weekly_counts), keys=["week"], order=_order_by_edit_count()
    )
    # Also emit each segment as the next week's previous segment to avoid a full outer join.
    stacked_segments = ranked.withColumn("segment", _assign_segment()).selectExpr(
        "`user`",
        "stack(2, week, NULL, segment, week + 7, segment, NULL) AS (week_start, was, now)",
    )
    first_week = scalar_aggregate(ranked, "min(week)")
    last_week = scalar_aggregate(ranked, "max(week)")
    return (
        stacked_segments.filter(col("week_start").between(first_week + 7, last_week))
        .groupBy("week_start", "user")
        .agg(*aliased_columns(previous_segment="max(was)", segment="max(now)"))
        .fillna(INACTIVE, subset=["previous_segment", "segment"])
        .groupBy("week_start", "previous_segment", "segment")
        .agg(*aliased_columns(editors="count(*)"))
    )


def _get_top_profiles(edits: DataFrame, limit: int) -> DataFrame:
    """Return the top ``editor_profiles`` rows, counting distinct articles for only those editors."""
    registered = registered_edits(edits)
    edit_counts = registered.groupBy("user").agg(
        *aliased_columns(total_edits="count(*)")
    )
    top_editors = (
        edit_counts.orderBy(*_order_by_edit_count()).limit(limit).select("user")
    )
    top_editors = broadcast_if_small(top_editors, limit * MAX_NAME_BYTES)
    editor_stats = _aggregate_editor_stats(
        registered.join(top_editors, "user", "left_semi")
    )
    ranked = editor_stats.withColumns(
        {
            "rank": row_number()
            .over(Window.orderBy(*_order_by_edit_count()))
            .cast("long"),
            # Reference total_edits so this count reuses the shuffle from the top-editors query.
            "group_size": scalar_aggregate(edit_counts, "count_if(total_edits > 0)"),
        }
    )
    return ranked.select(
        "rank", *editor_stats.columns, _assign_segment().alias("editor_segment")
    )


def _aggregate_editor_stats(edits: DataFrame) -> DataFrame:
    return edits.groupBy("user").agg(
        *aliased_columns(
            total_edits="count(*)",
            unique_articles="count(DISTINCT title)",
            net_bytes_contributed="sum(byte_delta)",
            total_bytes_touched="sum(abs(byte_delta))",
            minor_edits="count_if(is_minor)",
            large_deletions=f"count_if(byte_delta < -{LARGE_EDIT_BYTES})",
            large_additions=f"count_if(byte_delta > {LARGE_EDIT_BYTES})",
            first_edit="min(event_timestamp)",
            last_edit="max(event_timestamp)",
        )
    )


def _order_by_edit_count() -> list[Column]:
    return [desc("total_edits"), asc("user")]


def _assign_segment() -> Column:
    return element_at(lit(list(SEGMENTS)), tile("rank", "group_size", len(SEGMENTS)))
