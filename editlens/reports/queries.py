"""Entry points that run each report against a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from editlens.reports import (
    activity,
    adhoc,
    articles,
    editors,
    estimates,
    feed,
    ingestion,
    quality,
    reverts,
    vandalism,
    volume,
)
from editlens.runtime import new_scratch_path
from editlens.sources.datasets import (
    read_changes,
    read_edit_tables,
    read_edits,
    read_stored_tables,
    read_table,
)
from editlens.sources.tables import save_result


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and freshness of the human, bot and dead-letter tables."""
    return quality.table_health(read_stored_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and empty values in the key fields of human edits."""
    return quality.null_profile(read_edits(spark, data_dir))


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and rate of duplicate rows in each edit table."""
    return quality.duplicate_rate(*read_edit_tables(spark, data_dir))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of duplicate IDs in each edit table."""
    return quality.dedup_audit(*read_edit_tables(spark, data_dir))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are stored more than once."""
    return quality.redelivery_audit(*read_edit_tables(spark, data_dir))


def dlq_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and when each dead-letter error occurred."""
    return quality.dlq_errors(read_table(spark, data_dir, "wiki_dlq"))


def hourly_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput for the latest 48 load windows."""
    return ingestion.hourly_ingestion(read_edits(spark, data_dir))


def hourly_ingestion_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a condensed throughput report for the latest 24 load windows."""
    return ingestion.hourly_ingestion_brief(read_edits(spark, data_dir))


def ingestion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive load windows with no human edits."""
    runs = read_table(spark, data_dir, "load_runs")
    return ingestion.ingestion_gaps(read_edits(spark, data_dir), runs)


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load window's logged outcome with its stored rows."""
    runs = read_table(spark, data_dir, "load_runs")
    return ingestion.run_log_audit(*read_edit_tables(spark, data_dir), runs)


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion latency of edits by day."""
    return ingestion.ingestion_lag(*read_edit_tables(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw changes by route for each run attempt."""
    return feed.route_counts(read_changes(spark, data_dir))


def classify_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each account's raw changes are or are not classified as bot activity."""
    return feed.classify_bots(read_changes(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the feed's payloads."""
    return feed.payload_field_profile(read_changes(spark, data_dir))


def bot_vs_human(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bot and human activity."""
    return activity.bot_vs_human(*read_edit_tables(spark, data_dir))


def bot_vs_human_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bot and human activity, rounded to fewer decimal places."""
    return activity.bot_vs_human_brief(*read_edit_tables(spark, data_dir))


def namespace_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report human activity by namespace."""
    return activity.namespace_breakdown(read_edits(spark, data_dir))


def namespace_breakdown_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a condensed report of human activity by namespace."""
    return activity.namespace_breakdown_brief(read_edits(spark, data_dir))


def headline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for all human edits."""
    return activity.headline_summary(read_edits(spark, data_dir))


def dashboard_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard totals and subtotals to a new table and read them back."""
    totals = activity.activity_totals(*read_edit_tables(spark, data_dir))
    return save_result(totals, new_scratch_path(spark, "activity-totals"))


def editor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most active registered editors."""
    return editors.editor_segments(read_edits(spark, data_dir))


def editor_segments_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a condensed report of the 20 most active registered editors."""
    return editors.editor_segments_brief(read_edits(spark, data_dir))


def editor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, statistics and segment of every registered editor."""
    return editors.editor_profiles(read_edits(spark, data_dir))


def editor_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week transitions between editor segments."""
    return editors.editor_segment_moves(read_edits(spark, data_dir))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 articles with the highest edit-war score."""
    return articles.edit_wars(read_edits(spark, data_dir))


def article_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edit-war score of every article with three or more edits."""
    return articles.article_profiles(read_edits(spark, data_dir))


def top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 articles with the most human edits."""
    return articles.top_articles(read_edits(spark, data_dir))


def trending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 trending articles for each day."""
    return articles.trending_articles(read_edits(spark, data_dir))


def edit_war_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 24-hour window with the most edits for each article."""
    return articles.edit_war_bursts(read_edits(spark, data_dir))


def vandalism_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-risk deletions."""
    return vandalism.vandalism_risk(read_edits(spark, data_dir))


def vandalism_risk_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk deletions, treating null comments as blank."""
    return vandalism.vandalism_risk_brief(read_edits(spark, data_dir))


def vandalism_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every deletion with its signals and the editor's prior edit count."""
    return vandalism.vandalism_signals(read_edits(spark, data_dir))


def vandalism_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against patrol labels at each risk score threshold."""
    labels = read_table(spark, data_dir, "patrol_labels")
    return vandalism.vandalism_rule_accuracy(read_edits(spark, data_dir), labels)


def revert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that revert the previous edit on the same page."""
    return reverts.revert_pairs(*read_edit_tables(spark, data_dir))


def revert_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who reverted others more than three times on one page within 24 hours."""
    return reverts.revert_limit_breaches(revert_pairs(spark, data_dir))


def revert_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of editors connected by mutual reverts."""
    return reverts.revert_conflict_groups(revert_pairs(spark, data_dir))


def editor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each editor's PageRank in the revert graph."""
    return reverts.editor_influence(revert_pairs(spark, data_dir))


def deletion_repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to repair each deletion."""
    return reverts.deletion_repair_times(*read_edit_tables(spark, data_dir))


def rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 48 event hours with a rolling sum and average of edit counts."""
    return volume.rolling_volume(read_edits(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event hour as a surge, a drop or normal."""
    return volume.volume_anomalies(read_edits(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches to a new table and estimate daily and weekly reach from it."""
    sketches = estimates.daily_reach_sketches(*read_edit_tables(spark, data_dir))
    return estimates.daily_reach(
        save_result(sketches, new_scratch_path(spark, "reach-sketches"))
    )


def approx_delta_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of edit size by editor type and namespace."""
    return estimates.delta_quantiles(*read_edit_tables(spark, data_dir))


def approx_hot_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles estimated to account for at least 0.1% of all article edits."""
    return estimates.hot_titles(read_edits(spark, data_dir))


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by table and load date using SQL that references the tables by name."""
    return adhoc.run_sql(read_stored_tables(spark, data_dir), adhoc.DAILY_LOAD_COUNTS)
