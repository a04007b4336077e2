"""Ingestion monitoring: throughput per load window, gaps between windows and ingestion lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lead

from editlens.frames import union_by_table_name, top_n, aliased_columns
from editlens.functions.numbers import rounded_ratio
from editlens.functions.times import date_of, hour_of, to_whole_seconds
from editlens.operators.hours import explode_hours
from editlens.operators.ordering import SUM, with_running_aggregate
from editlens.runtime import checkpoint_rows


def hourly_ingestion(
    edits: DataFrame, limit: int | None = 48, places: int = 2
) -> DataFrame:
    """Return throughput and edit type counts for the latest non-empty load windows."""
    window_stats = (
        edits.filter("window_start IS NOT NULL")
        .groupBy("window_start")
        .agg(
            *aliased_columns(
                events_ingested="count(*)",
                anon_edits="count_if(user_is_anon)",
                registered_edits="count_if(NOT user_is_anon)",
                minor_edits="count_if(is_minor)",
                avg_byte_delta=rounded_ratio(
                    "sum(byte_delta)", "count(byte_delta)", places
                ),
                total_bytes_changed="sum(abs(byte_delta))",
            )
        )
    )
    return top_n(window_stats, limit, desc("window_start"))


def hourly_ingestion_brief(edits: DataFrame, limit: int | None = 24) -> DataFrame:
    """Return ``hourly_ingestion`` for the last day, with a one-decimal mean and no byte total."""
    return hourly_ingestion(edits, limit, places=1).drop("total_bytes_changed")


def ingestion_gaps(edits: DataFrame, runs: DataFrame) -> DataFrame:
    """Find ranges of consecutive empty load windows and count their failed and missing runs.

    The table is first reduced to its distinct hours, at most 8,760 a year regardless of edit volume.
    """
    loaded_hours = (
        edits.select(hour_of("window_start").alias("hour")).dropna().distinct()
    )
    gaps = (
        loaded_hours.select(
            *aliased_columns(
                gap_start="hour + INTERVAL 1 HOUR",
                gap_end=lead("hour").over(Window.orderBy("hour")),
            )
        )
        .filter("gap_start < gap_end")
        .selectExpr("*", "gap_end - INTERVAL 1 HOUR AS last_hour")
    )
    hourly_failures = runs.groupBy(hour_of("execution_time").alias("hour")).agg(
        *aliased_columns(failures="count_if(state = 'failed')")
    )
    return (
        explode_hours(gaps, "gap_start", "last_hour", "hour")
        .join(hourly_failures, "hour", "left")
        .groupBy("gap_start", "gap_end")
        .agg(
            *aliased_columns(
                missing_hours="count(*)",
                failed_runs="coalesce(sum(failures), 0)",
                hours_without_run="count_if(failures IS NULL)",
            )
        )
    )


def run_log_audit(edits: DataFrame, bot_edits: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile the scheduler's run log with the edit tables for each load window.

    A run that is logged as a success but wrote no edits probably swallowed a request error.
    Edits without a successful run come from an interrupted load and may be incomplete.
    """
    row_counts = (
        edits.unionByName(bot_edits)
        .filter("window_start IS NOT NULL")
        .groupBy("window_start")
        .agg(*aliased_columns(stored_rows="count(*)"))
    )
    run_counts = runs.groupBy(hour_of("execution_time").alias("window_start")).agg(
        *aliased_columns(runs="count(*)", successful_runs="count_if(state = 'success')")
    )
    finding = """CASE WHEN successful_runs > 0 AND stored_rows > 0 THEN 'loaded'
                      WHEN successful_runs > 0 THEN 'success without rows'
                      WHEN stored_rows > 0 THEN 'rows without success' ELSE 'not loaded' END"""
    window_stats = run_counts.join(row_counts, "window_start", "full").fillna(0)
    return window_stats.withColumn("finding", expr(finding))


def ingestion_lag(edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    """Compute ingestion lag percentiles and late-arriving row counts per table and event date.

    The percentiles are exact. They come from a histogram with one-second bins, whose size depends
    on the range of lags rather than the number of edits. Days with a large histogram are split.
    """
    group_keys = ["table_name", "event_date"]
    histogram = (
        union_by_table_name(edits, bot_edits)
        .filter("event_timestamp IS NOT NULL")
        .groupBy(
            "table_name",
            date_of("event_timestamp").alias("event_date"),
            (
                to_whole_seconds("ingested_at") - to_whole_seconds("event_timestamp")
            ).alias("seconds"),
        )
        .agg(
            *aliased_columns(
                edits="count(*)", late="count_if(window_start > event_timestamp)"
            )
        )
    )
    cumulative = with_running_aggregate(
        checkpoint_rows(histogram),
        "before",
        SUM,
        "edits",
        keys=group_keys,
        order=["seconds"],
        group_total="in_day",
    ).withColumn("so_far", expr("before + edits"))
    return cumulative.groupBy(*group_keys).agg(
        *aliased_columns(
            total_rows="sum(edits)",
            late_rows="sum(late)",
            median_lag_seconds="min(seconds) FILTER (WHERE 100 * so_far >= 50 * in_day)",
            p95_lag_seconds="min(seconds) FILTER (WHERE 100 * so_far >= 95 * in_day)",
            max_lag_seconds="max(seconds)",
        )
    )
