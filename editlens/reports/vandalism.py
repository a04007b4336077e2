"""Rule-based vandalism scoring for deletions, using fixed signal weights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    desc_nulls_last,
    expr,
    zeroifnull,
)

from editlens.frames import top_n, aliased_columns
from editlens.functions.numbers import rounded_percent
from editlens.functions.text import is_blank
from editlens.operators.joins import broadcast_if_small
from editlens.operators.ordering import SUM, with_running_aggregate
from editlens.runtime import checkpoint_with_metrics, checkpoint_rows

# Thresholds in bytes removed, above which an edit is scored, is suspicious if marked as minor, and
# is always suspicious, respectively.
DELETION_BYTES = 500
HIDDEN_DELETION_BYTES = 1000
LARGE_DELETION_BYTES = 5000

# The points that each signal adds to the risk score.
SIGNAL_WEIGHTS = {
    "large_deletion": 3,
    "hidden_deletion": 2,
    "anon_deletion": 2,
    "no_comment": 1,
}

# Minimum score for each risk level, and the minimum score to report.
RISK_LEVELS = {"CRITICAL": 5, "HIGH": 3, "MEDIUM": 2, "LOW": 0}
MIN_SCORE = 2

_RISK_SCORE_SQL = " + ".join(
    f"{weight} * {name}" for name, weight in SIGNAL_WEIGHTS.items()
)


def build_signal_columns(null_comment_is_blank: bool = False) -> dict[str, Column]:
    """Build a 0/1 column for each signal in ``SIGNAL_WEIGHTS``; a null condition yields 0."""
    conditions = {
        "large_deletion": expr(f"byte_delta < -{LARGE_DELETION_BYTES}"),
        "hidden_deletion": expr(f"is_minor AND byte_delta < -{HIDDEN_DELETION_BYTES}"),
        "anon_deletion": expr(f"user_is_anon AND byte_delta < -{DELETION_BYTES}"),
        "no_comment": is_blank(
            "coalesce(comment, '')" if null_comment_is_blank else "comment"
        ),
    }
    return {
        name: zeroifnull(condition.cast("long"))
        for name, condition in conditions.items()
    }


def score_deletions(edits: DataFrame, null_comment_is_blank: bool = False) -> DataFrame:
    """Filter ``edits`` to deletions and add signal columns, ``risk_score`` and ``risk_level``."""
    when_clauses = " ".join(
        f"WHEN risk_score >= {threshold} THEN '{level}'"
        for level, threshold in RISK_LEVELS.items()
    )
    return (
        edits.filter(f"byte_delta < -{DELETION_BYTES}")
        .withColumns(build_signal_columns(null_comment_is_blank))
        .selectExpr("*", f"{_RISK_SCORE_SQL} AS risk_score")
        .selectExpr("*", f"CASE {when_clauses} END AS risk_level")
    )


def vandalism_risk(
    edits: DataFrame,
    min_score: int = MIN_SCORE,
    limit: int | None = 50,
    null_comment_is_blank: bool = False,
) -> DataFrame:
    """Return the highest-risk deletions, with larger deletions first on tied scores."""
    id_cols = ("event_id", "title", "user", "user_is_anon")
    detail_cols = ("comment", "event_timestamp")
    flagged = (
        score_deletions(edits, null_comment_is_blank)
        .filter(f"risk_score >= {min_score}")
        .select(*id_cols, "byte_delta", *detail_cols, "risk_score", "risk_level")
    )
    tiebreakers = [asc_nulls_last(name) for name in id_cols + detail_cols]
    return top_n(flagged, limit, desc("risk_score"), "byte_delta", *tiebreakers)


def vandalism_risk_brief(
    edits: DataFrame, min_score: int = MIN_SCORE, limit: int | None = 20
) -> DataFrame:
    """Return ``vandalism_risk`` without ``event_id``, treating null comments as blank."""
    return vandalism_risk(edits, min_score, limit, null_comment_is_blank=True).drop(
        "event_id"
    )


def vandalism_signals(edits: DataFrame) -> DataFrame:
    """Return every deletion with its signals and ``prior_edits``, the editor's prior edit count.

    Deletions are unioned with edit counts per user and timestamp, and each sorts just before the
    count for its own timestamp. A running sum then gives the number of prior edits. Only editors
    with a deletion are counted, and only up to their last one.
    """
    output_cols = ["event_id", "title", "user", "byte_delta", "event_timestamp"]
    deletions = score_deletions(edits).select(
        *output_cols, *SIGNAL_WEIGHTS, "risk_score", "risk_level"
    )
    has_user_and_time = "`user` IS NOT NULL AND event_timestamp IS NOT NULL"
    user_cutoffs, metrics = checkpoint_with_metrics(
        deletions.filter(has_user_and_time)
        .groupBy("user")
        .agg(*aliased_columns(until="max(event_timestamp)")),
        bytes="coalesce(sum(octet_length(`user`) + 8), 0)",
    )
    user_edits = edits.join(broadcast_if_small(user_cutoffs, metrics["bytes"]), "user")
    counts = (
        user_edits.filter("event_timestamp < until")
        .groupBy("user", "event_timestamp")
        .count()
    )
    # The input partition ID breaks ties, so heavily duplicated deletions still spread across tasks.
    timeline = checkpoint_rows(
        deletions.filter(has_user_and_time)
        .select("*", *aliased_columns(count="0L", split="spark_partition_id()"))
        .unionByName(counts, allowMissingColumns=True)
    )
    sort_cols = ["event_timestamp", "count", "split"]
    with_totals = with_running_aggregate(
        timeline, "prior_edits", SUM, "count", keys=["user"], order=sort_cols
    )
    return (
        with_totals.filter("count = 0")
        .drop("count", "split")
        .unionByName(
            deletions.filter(f"NOT ({has_user_and_time})"), allowMissingColumns=True
        )
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``label`` for each revision, resolving ties as vandalism."""
    return (
        labels.filter("is_vandalism IS NOT NULL")
        .groupBy("revision_id")
        .agg(
            *aliased_columns(
                label="max(reviewed_at) FILTER (WHERE is_vandalism) <=> max(reviewed_at)"
            )
        )
    )


def vandalism_rule_accuracy(edits: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate each ``min_score`` threshold against the patrol labels.

    Returns one row per risk score among labeled revisions, with a null score for non-deletions.
    Each row has the revision and vandalism counts, plus the precision and recall of flagging
    everything at or above that score. A duplicated revision uses its highest score.
    """
    max_score_sql = (
        f"max({_RISK_SCORE_SQL}) FILTER (WHERE byte_delta < -{DELETION_BYTES})"
    )
    score_counts = (
        edits.withColumns(build_signal_columns())
        .groupBy("revision_id")
        .agg(*aliased_columns(risk_score=max_score_sql))
        .join(get_latest_labels(labels), "revision_id")
        .groupBy("risk_score")
        .agg(*aliased_columns(revisions="count(*)", vandalism="count_if(label)"))
    )
    # Unpartitioned windows are safe here: there is only one row per possible score.
    cumulative_window = Window.orderBy(desc_nulls_last("risk_score"))
    return score_counts.withColumns(
        {
            "reported": F.sum("revisions").over(cumulative_window),
            "caught": F.sum("vandalism").over(cumulative_window),
            "all_vandalism": F.sum("vandalism").over(Window.partitionBy()),
        }
    ).select(
        *score_counts.columns,
        *aliased_columns(
            precision_pct=rounded_percent("caught", "reported", 2),
            recall_pct=rounded_percent("caught", "all_vandalism", 2),
        ),
    )
