"""Streaming aggregates, alerts and watch lists. Each query maintains a table at ``output``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from editlens.frames import union_by_editor_type, aliased_columns
from editlens.functions.times import hour_of
from editlens.operators.changes import BOT, HUMAN, REJECTED, accepted, route_changes
from editlens.reports.articles import (
    CONFLICT_LEVELS,
    MIN_EDITS,
    article_edits,
    with_edit_war_score,
)
from editlens.reports.vandalism import MIN_SCORE, score_deletions
from editlens.reports.volume import ROLLING_HOURS
from editlens.runtime import checkpoint_with_metrics, checkpoint_rows
from editlens.sources.tables import CommitMarkers, Table
from editlens.streaming.sinks import (
    deduplicate_stream,
    for_each_batch,
    write_complete_aggregate,
)


def monitor_routes(
    changes: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Count incoming human, bot and rejected changes per load window."""
    count_exprs = {
        f"{route}_rows": f"count_if(route = '{route}')"
        for route in (HUMAN, BOT, REJECTED)
    }
    agg_exprs = aliased_columns(
        **count_exprs,
        dlq_pct="100D * count_if(error IS NOT NULL) / count(*)",
        last_ingested="max(ingested_at)",
    )
    return write_complete_aggregate(
        route_changes(changes).groupBy("window_start").agg(*agg_exprs), output, every
    )


def monitor_hourly_volume(
    edits: DataFrame, bot_edits: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Count human and bot edits per event hour."""
    hourly_volume = (
        union_by_editor_type(edits, bot_edits)
        .filter("event_timestamp IS NOT NULL")
        .groupBy("editor_type", hour_of("event_timestamp").alias("hour_bucket"))
        .agg(
            *aliased_columns(
                edits_in_hour="count(*)",
                anon_edits="count_if(user_is_anon)",
                minor_edits="count_if(is_minor)",
                total_bytes_changed="sum(abs(byte_delta))",
            )
        )
    )
    return write_complete_aggregate(hourly_volume, output, every)


def monitor_rolling_volume(
    edits: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Count edits over a six-hour window that slides by the hour; empty hours count as 0."""
    rolling_volume = (
        edits.groupBy(window("event_timestamp", f"{ROLLING_HOURS} hours", "1 hour"))
        .count()
        .selectExpr(
            "window.start AS span_start",
            "window.end AS span_end",
            "count AS rolling_6hr_total",
            f"count / {ROLLING_HOURS} AS rolling_6hr_avg",
        )
    )
    return write_complete_aggregate(rolling_volume, output, every)


def raise_vandalism_alerts(
    changes: DataFrame,
    output: str,
    every: timedelta | None = None,
    min_score: int = MIN_SCORE,
) -> StreamingQuery:
    """Append deduplicated alerts for human deletions with a risk score of ``min_score`` or more."""
    alert_columns = ("event_id", "title", "user", "byte_delta", "event_timestamp")
    alerts = (
        score_deletions(accepted(route_changes(changes), route=HUMAN))
        .filter(f"risk_score >= {min_score}")
        .select(*alert_columns, "risk_score", "risk_level")
    )
    table = Table(changes.sparkSession, output, alerts.schema.toNullable())
    table.create()

    def append_alerts(batch: DataFrame, marks: CommitMarkers) -> None:
        # Materializing the batch commits the streaming state, so it is required even on replay.
        new_alerts, metrics = checkpoint_with_metrics(batch, alerts="count(*)")
        if metrics["alerts"]:
            table.append(new_alerts, marks)

    return for_each_batch(deduplicate_stream(alerts), append_alerts, output, every)


def monitor_edit_wars(
    edits: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain a table of contested articles, adding and removing them as their scores change.

    The state store holds each article's distinct editors and running totals, so editor counts are
    exact and each batch rescores only the articles it updates.
    """
    articles = article_edits(edits)
    distinct_editors = deduplicate_stream(articles.select("title", "user").dropna())
    totals = (
        articles.selectExpr("title", "true AS is_edit", "byte_delta")
        .unionByName(
            distinct_editors.selectExpr("title", "false AS is_edit"),
            allowMissingColumns=True,
        )
        .groupBy("title")
        .agg(
            *aliased_columns(
                total_edits="count_if(is_edit)",
                unique_editors="count_if(NOT is_edit)",
                total_churn="sum(abs(byte_delta))",
                net_effect="sum(byte_delta + 1)",
            )
        )
    )
    table = Table(
        edits.sparkSession,
        output,
        _filter_contested_articles(totals).schema.toNullable(),
    )
    table.create()

    def update_contested_articles(batch: DataFrame, _: CommitMarkers) -> None:
        updated_totals = checkpoint_rows(batch)
        unchanged_articles = table.read().join(updated_totals, "title", "anti")
        table.replace(
            unchanged_articles.unionByName(
                _filter_contested_articles(updated_totals)
            ).hint("rebalance")
        )

    return for_each_batch(totals, update_contested_articles, output, every, "update")


def _filter_contested_articles(totals: DataFrame) -> DataFrame:
    return (
        with_edit_war_score(totals.filter(f"total_edits >= {MIN_EDITS}"))
        .filter(col("article_status").isin(*CONFLICT_LEVELS))
        .drop("net_effect", "rounded_score")
    )
