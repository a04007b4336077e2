"""Queries that train each model on a data directory, save it to a scratch path and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from editlens.models import bots, clusters, forecast, vandalism
from editlens.runtime import checkpoint_rows, new_scratch_path
from editlens.sources.datasets import read_edit_tables, read_edits, read_table

# Default time split: models train on data before this time and score data at or after it.
CUTOFF = datetime(2026, 1, 19)


def vandalism_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the vandalism probability of each revision made at or after ``cutoff``."""
    edits = read_edits(spark, data_dir)
    labels = read_table(spark, data_dir, "patrol_labels")
    path = new_scratch_path(spark, "vandalism-model")
    vandalism.train_vandalism_model(edits, labels, cutoff, path)
    return vandalism.score_revisions(edits, labels, cutoff, path)


def bot_behaviour_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the bot probability of each account active at or after ``cutoff``."""
    tables = read_edit_tables(spark, data_dir)
    path = new_scratch_path(spark, "bot-model")
    bots.train_bot_model(*tables, cutoff, path)
    return bots.score_accounts(*tables, cutoff, path)


def editor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered editor's profile and assigned cluster."""
    profiles = checkpoint_rows(clusters.editor_profiles(read_edits(spark, data_dir)))
    path = new_scratch_path(spark, "editor-clusters")
    clusters.train_clusters(profiles, path)
    return clusters.assign_clusters(profiles, path)


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly human edit counts for the week starting at ``cutoff``."""
    return forecast.volume_forecast(read_edits(spark, data_dir), cutoff)
