"""Run each streaming query to completion over a data directory and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from editlens.runtime import new_scratch_path
from editlens.schemas import BOT_TABLE, HUMAN_TABLE
from editlens.sources.datasets import stream_table
from editlens.sources.tables import Table
from editlens.streaming import loading, monitors, sessions


def stream_route_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of human, bot and rejected changes per load window."""
    return _run_stream_to_completion(
        spark, data_dir, monitors.monitor_routes, "raw_changes"
    )


def stream_vandalism_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each risky deletion in the raw changes."""
    return _run_stream_to_completion(
        spark, data_dir, monitors.raise_vandalism_alerts, "raw_changes"
    )


def stream_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each human edit."""
    return _run_stream_to_completion(spark, data_dir, loading.keep_latest, HUMAN_TABLE)


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human and bot edit counts per event hour."""
    return _run_stream_to_completion(
        spark, data_dir, monitors.monitor_hourly_volume, HUMAN_TABLE, BOT_TABLE
    )


def stream_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human edit counts per six-hour sliding window."""
    return _run_stream_to_completion(
        spark, data_dir, monitors.monitor_rolling_volume, HUMAN_TABLE
    )


def stream_edit_war_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently contested articles."""
    return _run_stream_to_completion(
        spark, data_dir, monitors.monitor_edit_wars, HUMAN_TABLE
    )


def stream_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each editor's sessions."""
    return _run_stream_to_completion(
        spark, data_dir, sessions.track_sessions, HUMAN_TABLE
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *inputs: str
) -> DataFrame:
    output = new_scratch_path(spark, start_query.__name__)
    start_query(
        *(stream_table(spark, data_dir, name) for name in inputs), output
    ).awaitTermination()
    return Table.open(spark, output).read()
