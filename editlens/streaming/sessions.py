"""Incremental sessionization of edits, with exact results for arbitrarily late data.

Spark's ``session_window`` must either drop late rows or rewrite all sessions in every batch, and it
cannot count distinct pages without collecting them into one row. State is therefore stored in two
tables: the sessions, and each editor's activity per page and time slot. The slot length equals the
session gap, so a slot never spans two sessions of the same editor.
"""

import posixpath
from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, floor, sequence
from pyspark.sql.streaming import StreamingQuery

from editlens import schemas
from editlens.frames import aliased_columns
from editlens.functions.times import interval_literal, to_whole_seconds
from editlens.runtime import checkpoint_rows
from editlens.sources.tables import CommitMarkers, Table
from editlens.streaming.sinks import for_each_batch

SESSION_GAP = timedelta(minutes=30)

SESSION = schemas.record(
    user=schemas.TEXT,
    session_start=schemas.TIMESTAMP,
    session_end=schemas.TIMESTAMP,
    total_edits=schemas.INTEGER,
    unique_pages=schemas.INTEGER,
    net_bytes=schemas.INTEGER,
)

_PARTITION_EXPRS = {
    "first_day": "CAST(session_start AS DATE)",
    "last_day": "CAST(session_end AS DATE)",
}

_ACTIVITY = schemas.record(
    user=schemas.TEXT,
    slot=schemas.INTEGER,
    title=schemas.TEXT,
    first_edit=schemas.TIMESTAMP,
    last_edit=schemas.TIMESTAMP,
    edits=schemas.INTEGER,
    net_bytes=schemas.INTEGER,
)


def track_sessions(
    edits: DataFrame,
    output: str,
    every: timedelta | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain a session table at ``output``; inactivity longer than ``gap`` ends a session."""
    return for_each_batch(
        edits, Sessions(edits.sparkSession, output, gap).absorb, output, every
    )


class Sessions:
    """Session table partitioned by start and end date. ``gap`` must stay fixed for a ``path``."""

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        if gap < timedelta(seconds=1):
            raise ValueError("gap must be at least one second")
        self._gap = gap
        partition_exprs = {"day": "CAST(last_edit AS DATE)"}
        self._activity = Table(
            spark, posixpath.join(path, "_state/activity"), _ACTIVITY, partition_exprs
        )
        self.table = Table(spark, path, SESSION, _PARTITION_EXPRS)
        self.table.create()

    def absorb(self, edits: DataFrame, marks: CommitMarkers) -> None:
        """Process a batch, recomputing only the sessions that it starts, extends or merges.

        Reads only the sessions of the batch's editors, and only from partitions within one gap of
        the batch's event dates, regardless of how late an edit arrives.
        """
        new_activity = checkpoint_rows(self._summarised(edits))
        gap = interval_literal(self._gap)
        candidate_dates = sorted(
            _get_covered_dates(
                new_activity, col("first_edit") - gap, col("last_edit") + gap
            )
        )
        if not candidate_dates:
            return
        self._activity.append(new_activity, marks)

        candidate_partitions = {
            name
            for name in self.table.partitions()
            if _partition_overlaps_dates(name, candidate_dates)
        }
        stored_sessions = self.table.read(candidate_partitions).join(
            new_activity.select("user").distinct(), "user", "semi"
        )
        intervals = checkpoint_rows(
            self._parts_of_changed_sessions(new_activity, stored_sessions)
        )
        changed_sessions = intervals.filter("opens").select(
            "user", "session_start", "session_end"
        )
        affected_dates = _get_covered_dates(
            changed_sessions, col("session_start"), col("session_end")
        )

        superseded = intervals.filter("NOT is_new").selectExpr(
            "`user`", "first_edit AS session_start", "last_edit AS session_end"
        )
        date_ranges = (
            superseded.select(*aliased_columns(**_PARTITION_EXPRS)).distinct().collect()
            if candidate_partitions
            else []
        )
        affected_partitions = {
            f"first_day={first_day}/last_day={last_day}"
            for first_day, last_day in date_ranges
        }
        unchanged_sessions = self.table.read(affected_partitions).join(
            superseded, ["user", "session_start"], "anti"
        )
        self.table.replace(
            unchanged_sessions.unionByName(
                self._recounted(changed_sessions, affected_dates)
            ),
            affected_partitions,
        )

    def _slot(self, timestamp_col: str) -> Column:
        return floor(to_whole_seconds(timestamp_col) / int(self._gap.total_seconds()))

    def _summarised(self, edits: DataFrame) -> DataFrame:
        return (
            edits.dropna(subset=["user", "event_timestamp"])
            .groupBy("user", self._slot("event_timestamp").alias("slot"), "title")
            .agg(
                *aliased_columns(
                    first_edit="min(event_timestamp)",
                    last_edit="max(event_timestamp)",
                    edits="count(*)",
                    net_bytes="sum(byte_delta)",
                )
            )
        )

    def _parts_of_changed_sessions(
        self, new_activity: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Sessionize new slots with stored sessions and return the intervals of changed sessions.

        The window functions process at most two rows per editor and slot, whatever the edit volume.
        """
        new_intervals = new_activity.groupBy("user", "slot").agg(
            *aliased_columns(
                first_edit="min(first_edit)", last_edit="max(last_edit)", is_new="true"
            )
        )
        stored_intervals = stored_sessions.selectExpr(
            "`user`",
            "session_start AS first_edit",
            "session_end AS last_edit",
            "false AS is_new",
        )
        user_window = Window.partitionBy("user").orderBy("first_edit", "is_new")
        max_previous_end = F.max("last_edit").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = col("first_edit") <= max_previous_end + interval_literal(
            self._gap
        )
        session_window = Window.partitionBy("user", "session_no")
        return (
            stored_intervals.unionByName(new_intervals.drop("slot"))
            .withColumn("opens", ~continues_session.eqNullSafe(True))
            .withColumn("session_no", count_if("opens").over(user_window))
            .withColumns(
                {
                    "session_start": F.min("first_edit").over(session_window),
                    "session_end": F.max("last_edit").over(session_window),
                    "has_news": bool_or("is_new").over(session_window),
                }
            )
            .filter("has_news")
            .drop("session_no", "has_news")
        )

    def _recounted(self, changed_sessions: DataFrame, dates: set[str]) -> DataFrame:
        """Aggregate activity per changed session; joining on slot reduces skew by editor."""
        slots = sequence(self._slot("session_start"), self._slot("session_end"))
        return (
            self._activity.read({f"day={day}" for day in dates})
            .join(changed_sessions.withColumn("slot", explode(slots)), ["user", "slot"])
            .groupBy(*changed_sessions.columns)
            .agg(
                *aliased_columns(
                    total_edits="sum(edits)",
                    unique_pages="count(DISTINCT title)",
                    net_bytes="sum(net_bytes)",
                )
            )
        )


def _get_covered_dates(df: DataFrame, start: Column, end: Column) -> set[str]:
    """Return the distinct dates covered by the intervals from ``start`` to ``end``, inclusive."""
    dates = df.select(
        explode(sequence(start.cast("date"), end.cast("date"))).alias("day")
    )
    return {
        day for (day,) in dates.distinct().selectExpr("CAST(day AS STRING)").collect()
    }


def _partition_overlaps_dates(partition: str, sorted_dates: list[str]) -> bool:
    first_day, last_day = (
        segment.partition("=")[2] for segment in partition.split("/")
    )
    return bisect_left(sorted_dates, first_day) < bisect_right(sorted_dates, last_day)
