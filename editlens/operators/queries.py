"""Standalone queries that run each load step against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from editlens.operators import changes, dedup, hours
from editlens.sources.datasets import read_changes, read_edits, read_table

_DELIVERY_DETAILS = ("payload", "run_id", "window_start", "ingested_at")


def parse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery into the 13 typed fields used by the load."""
    return changes.parse_changes(read_changes(spark, data_dir)).drop(*_DELIVERY_DETAILS)


def validate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing required fields for each delivery."""
    return changes.validate_changes(read_changes(spark, data_dir)).drop(
        *_DELIVERY_DETAILS
    )


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's route and rejection reason, if any."""
    return _read_routed_changes(spark, data_dir).select("delivery_id", "route", "error")


def enrich_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit record for each accepted delivery."""
    return changes.accepted(_read_routed_changes(spark, data_dir), "delivery_id")


def dlq_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries rejected for a missing title, timestamp or user."""
    rejected_df = changes.dead_letters(
        _read_routed_changes(spark, data_dir), "delivery_id"
    )
    return rejected_df.filter(rejected_df["error"] == changes.MISSING_FIELDS)


def dlq_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries rejected for a non-object payload, type mismatch or invalid timestamp."""
    rejected_df = changes.dead_letters(
        _read_routed_changes(spark, data_dir), "delivery_id"
    )
    return rejected_df.filter(rejected_df["error"] != changes.MISSING_FIELDS)


def select_hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries in each run's hourly window."""
    runs = read_table(spark, data_dir, "load_runs")
    return hours.select_hour_window(read_changes(spark, data_dir), runs)


def cap_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 10,000 deliveries per load window."""
    return hours.cap_per_window(read_changes(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each human edit, without rewriting the table."""
    return dedup.latest_per_event(read_edits(spark, data_dir))


def _read_routed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.route_changes(read_changes(spark, data_dir))
