"""Article reports: most edited articles, edit wars, trends and peak activity windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, row_number

from editlens.frames import top_n, aliased_columns
from editlens.functions.numbers import rounded_ratio, to_wide_decimal
from editlens.functions.times import date_of, interval_literal
from editlens.operators.joins import salted_join
from editlens.operators.ordering import busiest_spans
from editlens.runtime import checkpoint_rows

ARTICLE_NAMESPACE = 0

# Minimum number of edits for an article to be scored.
MIN_EDITS = 3

# Threshold for each status, which the edit-war score (rounded to two decimals) must exceed.
CONFLICT_LEVELS = {"High Risk — Edit War": 1000, "Contested": 100}
SINGLE_EDITOR = "Single Editor"
NORMAL = "Normal"

_EDIT_WAR_COLUMNS = (
    "title",
    "total_edits",
    "unique_editors",
    "total_churn",
    "reverts_approx",
)


def article_edits(edits: DataFrame) -> DataFrame:
    """Filter edits to the article namespace, excluding talk pages, templates, etc."""
    return edits.filter(f"namespace = {ARTICLE_NAMESPACE}")


def with_edit_war_score(articles: DataFrame) -> DataFrame:
    """Add ``edit_war_score``, ``rounded_score`` and ``article_status`` to per-article aggregates.

    The score is edits per editor * ``total_churn`` / ``net_effect``, where ``net_effect`` is
    ``sum(byte_delta + 1)``. It is high when few editors make many edits with high churn and little
    net change, negative for an article that shrank, and null when a divisor is zero.
    """
    when_clauses = " ".join(
        f"WHEN rounded_score > {threshold} THEN '{status}'"
        for status, threshold in CONFLICT_LEVELS.items()
    )
    default_status = f"if(unique_editors = 1, '{SINGLE_EDITOR}', '{NORMAL}')"
    edits_per_editor = "try_divide(total_edits, unique_editors)"
    scores = aliased_columns(
        edit_war_score=f"try_divide({edits_per_editor} * total_churn, net_effect)",
        rounded_score=rounded_ratio(
            f"{to_wide_decimal('total_edits')} * total_churn",
            f"{to_wide_decimal('unique_editors')} * net_effect",
            2,
        ),
    )
    status = expr(f"CASE {when_clauses} ELSE {default_status} END")
    return articles.select("*", *scores).withColumn("article_status", status)


def article_profiles(edits: DataFrame, min_edits: int = MIN_EDITS) -> DataFrame:
    """Return active period, unrounded score and status for articles with ``min_edits`` or more."""
    return _score_articles(edits, min_edits).select(
        *_EDIT_WAR_COLUMNS,
        "first_edit",
        "last_edit",
        "edit_war_score",
        "article_status",
    )


def edit_wars(
    edits: DataFrame, min_edits: int = MIN_EDITS, limit: int | None = 25
) -> DataFrame:
    """Return the articles with the highest edit-war scores, rounded to two decimal places."""
    scored = _score_articles(edits, min_edits).selectExpr(
        *_EDIT_WAR_COLUMNS, "rounded_score AS edit_war_score", "article_status"
    )
    return top_n(scored, limit, desc_nulls_last("edit_war_score"), "title")


def top_articles(edits: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return the articles with the most edits."""
    articles = _aggregate_by_title(
        article_edits(edits),
        avg_byte_delta=rounded_ratio("sum(byte_delta)", "count(byte_delta)", 1),
        deletion_edits="count_if(byte_delta < 0)",
        addition_edits="count_if(byte_delta > 0)",
    )
    return top_n(articles, limit, desc("total_edits"), "title")


def trending_articles(edits: DataFrame, limit: int = 20) -> DataFrame:
    """Return each day's articles with the largest day-over-day increase in edits.

    Each edit counts towards its own day's ``total_edits`` and the next day's ``previous_edits``, so
    one aggregation computes both. Spark prunes each task's rows to the top ``limit`` per day before
    ranking.
    """
    daily_counts = (
        article_edits(edits)
        .filter("event_timestamp IS NOT NULL")
        .withColumn("day", date_of("event_timestamp"))
        .selectExpr(
            "title", "stack(2, day, true, day + 1, false) AS (event_date, same_day)"
        )
        .groupBy("event_date", "title")
        .agg(
            *aliased_columns(
                total_edits="count_if(same_day)",
                previous_edits="count_if(NOT same_day)",
            )
        )
        .selectExpr("*", "total_edits - previous_edits AS increase")
        .filter("increase > 0")
    )
    rank_window = Window.partitionBy("event_date").orderBy(desc("increase"), "title")
    ranked = daily_counts.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= limit).selectExpr(
        "event_date",
        "title",
        "CAST(rank AS BIGINT)",
        "total_edits",
        "previous_edits",
        "increase",
    )


def edit_war_bursts(
    edits: DataFrame, span: timedelta = timedelta(hours=24), min_edits: int = MIN_EDITS
) -> DataFrame:
    """Return metrics for each article's sliding window with the most edits.

    Windows have length ``span`` and end at one of the article's edits. Ties go to the earliest.
    """
    edit_counts = checkpoint_rows(
        article_edits(edits)
        .filter("event_timestamp IS NOT NULL")
        .groupBy("title", "event_timestamp", "user")
        .agg(
            *aliased_columns(
                edits="count(*)",
                removals="count_if(byte_delta < 0)",
                churn="sum(abs(byte_delta))",
            )
        )
    )
    event_time = col("event_timestamp")
    span_end = col("span_end")
    return (
        salted_join(
            edit_counts, busiest_spans(edit_counts, ["title"], span, min_edits), "title"
        )
        .filter(
            (event_time > span_end - interval_literal(span)) & (event_time <= span_end)
        )
        .groupBy("title")
        .agg(
            *aliased_columns(
                first_edit="min(event_timestamp)",
                last_edit="max(event_timestamp)",
                total_edits="sum(edits)",
                unique_editors="count(DISTINCT `user`)",
                reverts_approx="sum(removals)",
                total_churn="sum(churn)",
            )
        )
    )


def _score_articles(edits: DataFrame, min_edits: int) -> DataFrame:
    articles = _aggregate_by_title(
        article_edits(edits),
        reverts_approx="count_if(byte_delta < 0)",
        net_effect="sum(byte_delta + 1)",
        first_edit="min(event_timestamp)",
        last_edit="max(event_timestamp)",
    )
    return with_edit_war_score(articles.filter(f"total_edits >= {min_edits}"))


def _aggregate_by_title(
    edits: DataFrame, **extra_aggregates: str | Column
) -> DataFrame:
    return edits.groupBy("title").agg(
        *aliased_columns(
            total_edits="count(*)",
            unique_editors="count(DISTINCT `user`)",
            total_churn="sum(abs(byte_delta))",
            **extra_aggregates,
        )
    )
