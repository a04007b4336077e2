"""Activity reports: human vs. bot edits, namespaces, headline metrics and dashboard totals."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from editlens.frames import union_by_editor_type, aliased_columns, scalar_aggregate
from editlens.functions.numbers import rounded_percent, rounded_ratio
from editlens.functions.text import lookup_label
from editlens.functions.times import date_of

# Display names by namespace ID for the full and brief breakdowns.
NAMESPACE_NAMES = {
    0: "Article",
    1: "Talk",
    2: "User",
    3: "User Talk",
    4: "Wikipedia",
    6: "File",
    10: "Template",
    14: "Category",
    100: "Portal",
}
BRIEF_NAMESPACE_NAMES = {
    ns_id: NAMESPACE_NAMES[ns_id] for ns_id in (0, 1, 2, 3, 4, 10, 14)
}
OTHER_NAMESPACE = "Other"

# Target number of edits per task when computing editor and page subtotals.
EDITS_PER_TASK = 50_000


def _build_aggregates() -> list[Column]:
    """Return the shared aggregate expressions; Spark prunes any that a report does not use."""
    return aliased_columns(
        edits="count(*)",
        editors="count(DISTINCT `user`)",
        pages="count(DISTINCT title)",
        anonymous="count_if(user_is_anon)",
        minor="count_if(is_minor)",
        net_bytes="sum(byte_delta)",
        sized="count(byte_delta)",
        largest="max(abs(byte_delta))",
    )


def bot_vs_human(edits: DataFrame, bot_edits: DataFrame, places: int = 2) -> DataFrame:
    """Return one row of editing metrics for humans and one for bots.

    ``places`` sets the decimal places of ``avg_edits_per_editor`` and ``minor_edit_pct``.
    """
    return union_by_editor_type(
        edits.agg(*_build_aggregates()), bot_edits.agg(*_build_aggregates())
    ).select(
        "editor_type",
        *aliased_columns(
            total_editors="editors",
            total_edits="edits",
            avg_edits_per_editor=rounded_ratio("edits", "editors", places),
            total_articles_touched="pages",
            avg_byte_delta=rounded_ratio("net_bytes", "sized", 2),
            total_minor_edits="minor",
            minor_edit_pct=rounded_percent("minor", "edits", places),
        ),
    )


def bot_vs_human_brief(edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    """Return ``bot_vs_human`` with its count ratios rounded to one decimal place."""
    return bot_vs_human(edits, bot_edits, places=1)


def namespace_breakdown(
    edits: DataFrame, labels: Mapping[int, str] = NAMESPACE_NAMES
) -> DataFrame:
    """Return activity metrics and share of edits per namespace ID, by descending edit count.

    Each ID missing from ``labels`` keeps its own row, so several rows may be labelled Other.
    """
    return (
        edits.groupBy("namespace")
        .agg(*_build_aggregates())
        .withColumn("all_edits", scalar_aggregate(edits, "count(*)"))
        .select(
            "namespace",
            *aliased_columns(
                namespace_name=lookup_label("namespace", labels, OTHER_NAMESPACE),
                total_edits="edits",
                unique_editors="editors",
                unique_pages="pages",
                avg_byte_delta=rounded_ratio("net_bytes", "sized", 2),
                pct_of_total=rounded_percent("edits", "all_edits", 2),
            ),
        )
        .orderBy(desc("total_edits"), asc_nulls_last("namespace"))
    )


def namespace_breakdown_brief(edits: DataFrame) -> DataFrame:
    """Return ``namespace_breakdown`` with fewer labels and no page count or average byte delta."""
    return namespace_breakdown(edits, BRIEF_NAMESPACE_NAMES).drop(
        "unique_pages", "avg_byte_delta"
    )


def headline_summary(edits: DataFrame) -> DataFrame:
    """Return a single row of headline metrics for all human edits."""
    return edits.agg(*_build_aggregates()).select(
        *aliased_columns(
            total_human_edits="edits",
            unique_human_editors="editors",
            unique_articles_touched="pages",
            anonymous_edits="anonymous",
            anon_pct=rounded_percent("anonymous", "edits", 1),
            minor_edits="minor",
            minor_pct=rounded_percent("minor", "edits", 1),
            avg_byte_delta=rounded_ratio("net_bytes", "sized", 1),
            largest_single_edit="largest",
        )
    )


def activity_totals(edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    """Build an activity cube over editor type, date and namespace with exact distinct counts.

    The ``all_`` grouping flags distinguish a rolled-up dimension from a null in the data.
    A native cube with two distinct counts would expand each edit into 24 rows. Instead, edits are
    pre-aggregated per editor and per page at the finest grain, and only those rows are expanded.
    Runs an eager count of the edits to choose the number of partitions for that expansion.
    """
    dimensions = {
        "editor_type": "all_types",
        "event_date": "all_dates",
        "namespace": "all_namespaces",
    }
    all_edits = union_by_editor_type(edits, bot_edits)
    member_totals = (
        all_edits.withColumn("event_date", date_of("event_timestamp"))
        .selectExpr(
            *dimensions,
            """stack(2, true, `user`, 1L, abs(byte_delta), false, title, 0L, NULL)
               AS (is_editor, member, edits, churn)""",
        )
        .groupBy(*dimensions, "is_editor", "member")
        .agg(*aliased_columns(edits="sum(edits)", churn="sum(churn)"))
    )
    # Spark would size these partitions by their input, a small fraction of the exploded data.
    parallelism = edits.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(all_edits.count() / EDITS_PER_TASK), parallelism)
    # Partition by member (editor or page) to deduplicate its subtotals without another shuffle.
    expanded = member_totals.repartition(
        num_partitions, "is_editor", "member"
    ).selectExpr("*", f"explode(sequence(0, {2 ** len(dimensions) - 1})) AS level")
    grouping_flags = {
        flag: f"bit_get(level, {bit}) = 1"
        for bit, flag in enumerate(dimensions.values())
    }
    keys = {
        name: f"if({grouping_flags[flag]}, NULL, {name})"
        for name, flag in dimensions.items()
    }
    return (
        expanded.groupBy(
            *aliased_columns(**keys, **grouping_flags), "is_editor", "member"
        )
        .agg(*aliased_columns(edits="sum(edits)", churn="sum(churn)"))
        .groupBy(*keys, *grouping_flags)
        .agg(
            *aliased_columns(
                total_edits="sum(edits)",
                unique_editors="count(member) FILTER (WHERE is_editor)",
                unique_pages="count(member) FILTER (WHERE NOT is_editor)",
                total_churn="sum(churn)",
            )
        )
    )
