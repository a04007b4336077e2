"""Revert analysis: revert pairs, editor conflicts, influence and deletion repair times.

The feed carries no page content, so an edit counts as reverting another when it has the exact
opposite byte delta.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, explode, expr, spark_partition_id, struct

from editlens.frames import BOT_TYPE, HUMAN_TYPE, union_by_editor_type, aliased_columns
from editlens.functions.times import to_whole_seconds
from editlens.operators.graphs import connected_components, page_rank
from editlens.operators.joins import salted_join
from editlens.operators.ordering import (
    GREATEST,
    LEAST,
    busiest_spans,
    with_running_aggregate,
)
from editlens.reports.vandalism import DELETION_BYTES
from editlens.runtime import checkpoint_rows, park

# Columns that identify an edit within a page's history, in sort order.
_HISTORY_SORT_COLUMNS = ("event_timestamp", "revision_id", "user", "byte_delta")


def revert_pairs(edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    """Find edits that negate the byte delta of the previous edit on the same page.

    No deduplication is needed: a duplicate sorts after an identical row, which it cannot revert.
    """
    history = (
        edits.unionByName(bot_edits).select("title", *_HISTORY_SORT_COLUMNS).dropna()
    )
    # In ascending order, the running max over the preceding rows is the previous edit.
    # The input partition ID breaks ties, so heavily duplicated rows still spread across tasks.
    with_previous = with_running_aggregate(
        history.withColumn("split", spark_partition_id()),
        "undone",
        GREATEST,
        struct(*_HISTORY_SORT_COLUMNS),
        keys=["title"],
        order=[*_HISTORY_SORT_COLUMNS, "split"],
    )
    return with_previous.filter(
        "byte_delta <> 0 AND byte_delta = -undone.byte_delta"
    ).select(
        *history.columns,
        *aliased_columns(
            reverted_revision_id="undone.revision_id",
            reverted_user="undone.`user`",
            reverted_timestamp="undone.event_timestamp",
        ),
    )


def revert_limit_breaches(
    reverts: DataFrame, max_reverts: int = 3, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find users who reverted others on one page more than ``max_reverts`` times in ``window``.

    Takes the output of ``revert_pairs``. The edit-war score identifies contested pages; this
    identifies the users responsible, with their peak revert count in any window and the time of
    the last revert in that window.
    """
    counts = checkpoint_rows(
        reverts.filter("`user` <> reverted_user")
        .groupBy("title", "user", "event_timestamp")
        .agg(*aliased_columns(edits="count(*)"))
    )
    return busiest_spans(
        counts, ["title", "user"], window, max_reverts + 1
    ).withColumnsRenamed({"span_end": "last_revert", "span_edits": "reverts"})


def revert_conflict_groups(reverts: DataFrame) -> DataFrame:
    """Group the users in ``revert_pairs`` into connected components of mutual reverts."""
    mutual_edges = park(
        reverts.filter("`user` <> reverted_user")
        .groupBy(
            *aliased_columns(
                source="least(`user`, reverted_user)",
                target="greatest(`user`, reverted_user)",
            )
        )
        .agg(
            *aliased_columns(
                mutual="bool_or(`user` < reverted_user) AND bool_or(`user` > reverted_user)"
            )
        )
        .filter("mutual"),
        "rivalries",
    )
    endpoints = mutual_edges.select(explode(array("source", "target")).alias("node"))
    components = connected_components(mutual_edges)
    component_sizes = components.groupBy("component").agg(
        *aliased_columns(group_size="count(*)")
    )
    return (
        salted_join(components, component_sizes, "component")
        .join(endpoints.groupBy("node").count(), "node")
        .selectExpr(
            "node AS `user`",
            "component AS group_id",
            "group_size",
            "count AS opponents",
        )
    )


def editor_influence(reverts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over ``revert_pairs``, with edges from the reverted user to the reverter."""
    edges = (
        reverts.filter("`user` <> reverted_user")
        .groupBy(*aliased_columns(source="reverted_user", target="`user`"))
        .agg(*aliased_columns(weight="count(*)"))
    )
    return page_rank(edges, iterations).select(
        *aliased_columns(
            user="node",
            reverts_made="weight_in",
            reverts_received="weight_out",
            influence="rank",
        )
    )


def deletion_repair_times(edits: DataFrame, bot_edits: DataFrame) -> DataFrame:
    """Find when each human deletion was next fully restored, and whether by a human or a bot.

    Deletions and additions are grouped by page and size, then scanned in descending time order.
    The earliest addition seen so far is the repair, which avoids joining deletions to additions.
    """
    is_deletion = f"editor_type = '{HUMAN_TYPE}' AND byte_delta < -{DELETION_BYTES}"
    events = checkpoint_rows(
        union_by_editor_type(edits, bot_edits)
        .filter(
            f"event_timestamp IS NOT NULL AND (byte_delta > {DELETION_BYTES} OR {is_deletion})"
        )
        .groupBy("title", *aliased_columns(size="abs(byte_delta)"), "event_timestamp")
        .agg(
            *aliased_columns(
                deleted="bool_or(byte_delta < 0)",
                by_bot=f"bool_or(editor_type = '{BOT_TYPE}') FILTER (WHERE byte_delta > 0)",
            )
        )
    )
    addition = expr(
        "CASE WHEN by_bot IS NOT NULL THEN struct(event_timestamp, by_bot) END"
    )
    with_repairs = with_running_aggregate(
        events,
        "fix",
        LEAST,
        addition,
        keys=["title", "size"],
        order=[desc("event_timestamp")],
    )
    repairer_sql = f"CASE fix.by_bot WHEN true THEN '{BOT_TYPE}' WHEN false THEN '{HUMAN_TYPE}' END"
    return with_repairs.filter("deleted").select(
        "title",
        *aliased_columns(
            deleted_at="event_timestamp",
            byte_delta="-size",
            repaired_at="fix.event_timestamp",
            repaired_by=repairer_sql,
            repair_seconds=to_whole_seconds("fix.event_timestamp")
            - to_whole_seconds("event_timestamp"),
        ),
    )
