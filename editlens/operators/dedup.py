"""Deduplicate edits, keeping the latest record for each event."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    when,
    xxhash64,
)

from editlens.frames import aliased_columns
from editlens.operators.joins import MAX_BROADCAST_BYTES, ROWS_PER_SALT
from editlens.runtime import checkpoint_with_metrics, estimate_rows_per_task

# Values stored in event_id when a change arrives with a missing or null id.
PLACEHOLDER_IDS = ("", "None")

# Ordering columns that determine the latest record for an event, in priority order.
NEWEST_FIRST = ("ingested_at", "window_start", "revision_id")


def has_real_id() -> Column:
    """Return a predicate that is true when ``event_id`` is neither null nor a placeholder."""
    return ~coalesce(col("event_id").isin(*PLACEHOLDER_IDS), lit(True))


def precedence_key(
    columns: Sequence[str], precedence: Sequence[str] = NEWEST_FIRST
) -> str:
    """Build SQL for the deduplication sort key, a struct of all columns except ``event_id``.

    The row with the greatest key is kept. The ``precedence`` columns are compared first. The others
    break ties in order, with nulls lowest, so the result is independent of row order and batching.
    """
    tiebreakers = [name for name in columns if name not in (*precedence, "event_id")]
    return "struct({})".format(
        ", ".join(f"`{name}`" for name in (*precedence, *tiebreakers))
    )


def latest_per_event(
    edits: DataFrame, precedence: Sequence[str] = NEWEST_FIRST
) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the row with the greatest ``precedence_key``.

    Null ids form one group. Partial aggregation removes duplicates in each task before the shuffle,
    so even an id shared by a third of all rows does not cause skew.
    """
    return _latest_by(edits, ["event_id"], edits.columns, precedence)


def latest_by_partition(edits: DataFrame, partition_by: Mapping[str, str]) -> DataFrame:
    """Deduplicate like ``latest_per_event``, clustering by the SQL expressions in ``partition_by``.

    A first pass assigns each id a target partition, that of its latest record with an event
    timestamp, and counts the rows per target. All records for the id are sent there, so one shuffle
    both deduplicates and clusters. Targets only affect task assignment: a tie or hash collision may
    produce an extra file but never loses a row.

    Hot ids are deduplicated first. If the hot ids and the ids that span partitions exceed the
    broadcast limit, all ids are deduplicated first.
    """
    if not partition_by:
        return latest_per_event(edits)
    partition_hash = xxhash64(*map(expr, partition_by.values()))
    partition_plan, metrics = checkpoint_with_metrics(
        _plan_target_partitions(edits, partition_hash),
        total="coalesce(sum(rows), 0)",
        hot_ids="count_if(is_hot)",
        bytes="16 * count(_id_hash)",
    )
    join_condition = xxhash64("event_id") == col("_id_hash")
    df = edits
    if metrics["bytes"] > MAX_BROADCAST_BYTES:
        df = latest_per_event(df)
    elif metrics["bytes"]:
        if metrics["hot_ids"]:
            hot_ids = partition_plan.filter("is_hot").select("_id_hash")
            join_hot_ids = partial(df.join, broadcast(hot_ids), join_condition)
            df = latest_per_event(join_hot_ids("semi")).unionByName(
                join_hot_ids("anti")
            )
        id_targets = partition_plan.filter("_id_hash IS NOT NULL").select(
            "_id_hash", "_home"
        )
        df = df.join(broadcast(id_targets), join_condition, "left")
        partition_hash = coalesce("_home", partition_hash)

    rows_per_task = estimate_rows_per_task(
        edits.sparkSession, metrics["total"], row_bytes=8 * len(edits.columns)
    )
    shuffled_df = _shuffle_to_partitions(
        df.withColumn("_home", partition_hash),
        partition_plan,
        max(rows_per_task, ROWS_PER_SALT),
    )
    return _latest_by(shuffled_df, ["_task", "event_id"], edits.columns, NEWEST_FIRST)


def _plan_target_partitions(edits: DataFrame, place: Column) -> DataFrame:
    """Count ``rows`` per target partition (``_home``), given the partition hash ``place``.

    Hot ids and ids that span partitions get their own entries, keyed by ``_id_hash``.
    """
    ingested_at_if_dated = expr("if(event_timestamp IS NULL, NULL, ingested_at)")
    id_stats = edits.groupBy(xxhash64("event_id").alias("_id_hash")).agg(
        *aliased_columns(
            _home=coalesce(max_by(place, ingested_at_if_dated), F.max(place)),
            is_scattered=F.min(place) != F.max(place),
            is_hot=f"count(*) > {ROWS_PER_SALT}",
            copies="count(*)",
        )
    )
    lookup_key_columns = aliased_columns(
        _id_hash="if(is_hot OR is_scattered, _id_hash, NULL)"
    )
    return id_stats.groupBy("_home", "is_hot", *lookup_key_columns).agg(
        *aliased_columns(rows="sum(if(is_hot, 1, copies))")
    )


def _shuffle_to_partitions(
    edits: DataFrame, partition_plan: DataFrame, rows_per_task: int
) -> DataFrame:
    """Repartition edits by a ``_task`` derived from their target partition (``_home``).

    Targets larger than ``rows_per_task`` are split by id. Range partitioning would scan all edits
    again to sample sizes that are already known.
    """
    task_counts = partition_plan.groupBy("_home").agg(
        *aliased_columns(_tasks=f"ceil(sum(rows) / {rows_per_task})")
    )
    task_offset = F.sum("_tasks").over(Window.orderBy("_home")) - col("_tasks")
    task_ranges, metrics = checkpoint_with_metrics(
        task_counts.withColumn("_first", task_offset), tasks="sum(_tasks)"
    )
    num_tasks = metrics["tasks"] or 1
    # A row kept by the earlier deduplication may be in a partition that is missing from the plan.
    task_id_sql = (
        f"coalesce(_first, 0) + pmod(xxhash64(event_id), coalesce(_tasks, {num_tasks}))"
    )
    return (
        edits.join(broadcast(task_ranges), "_home", "left")
        .withColumn("_task", expr(task_id_sql).cast("int"))
        .repartitionById(num_tasks, "_task")
    )


def _latest_by(
    edits: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    sort_key = precedence_key(columns, precedence)
    latest_df = edits.groupBy(*keys).agg(expr(f"max({sort_key}) AS winner"))
    return latest_df.selectExpr(
        *(name if name == "event_id" else f"winner.`{name}`" for name in columns)
    )


class IncomingEdits:
    """A batch of incoming edits to upsert into the stored edits.

    The join key is an 8-byte hash of the id. It is null-safe and has a fixed size, so the keys of a
    small batch can be broadcast. A hash collision adds work but never loses a row.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        valid_id = when(has_real_id(), col("event_id"))
        row_count, *self._id_range = rows.agg(
            count("*"), F.min(valid_id), F.max(valid_id)
        ).first()
        self.are_few = 8 * row_count <= MAX_BROADCAST_BYTES

    def copies_in(self, stored: DataFrame) -> DataFrame:
        """Return ``stored`` rows matching an incoming id; hash collisions may add false positives.

        The incoming id range is pushed down to the scan. Since ids increase over time, Parquet
        statistics let the scan skip nearly all files in a table with a long history.
        """
        event_id = col("event_id")
        is_candidate = event_id.between(*self._id_range) | event_id.isin(
            *PLACEHOLDER_IDS
        )
        return self._matched(stored.filter(is_candidate | event_id.isNull()), "semi")

    def merged_with(self, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the latest record for each incoming event, and the unmatched ``stored`` rows.

        ``stored`` must already be deduplicated. Unmatched rows avoid the shuffle when the incoming
        keys are small enough to broadcast.
        """
        candidates = self._matched(stored, "semi").unionByName(self.rows)
        return latest_per_event(candidates), self._matched(stored, "anti")

    def _matched(self, stored: DataFrame, how: str) -> DataFrame:
        id_hash = xxhash64("event_id")
        incoming_hashes = self.rows.select(id_hash.alias("_id_hash")).distinct()
        if self.are_few:
            incoming_hashes = broadcast(incoming_hashes)
        return stored.join(incoming_hashes, id_hash == col("_id_hash"), how)
