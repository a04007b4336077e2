"""Skew-tolerant window operations: ranks, running totals and previous-row values.

A standard window sends a whole group to one task, which works for all but hot keys. Hot keys are
detected by row count, and only their rows are range-partitioned into slices of similar size. The
window runs over each segment (a group's rows within one slice), and the result is then combined
with the aggregate of the preceding segments. Only the first and last group in a slice can cross a
slice boundary, so at most two partial aggregates per slice are propagated.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from editlens.frames import aliased_columns, scalar_aggregate
from editlens.functions.times import interval_literal
from editlens.runtime import checkpoint_rows, get_shuffle_partitions

# Groups with at most this many rows are too small to benefit from splitting.
SMALL_GROUP = 1_000

_EARLIER_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


class Fold(NamedTuple):
    """An aggregate that can merge its own partial results, and its null-safe binary equivalent."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column | str, Column | str], Column]


SUM = Fold(F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))
GREATEST = Fold(F.max, greatest)
LEAST = Fold(F.min, least)


def with_running_aggregate(
    rows: DataFrame,
    output_column: str,
    fold: Fold,
    value: Column | str,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    group_total: str | None = None,
) -> DataFrame:
    """Add ``output_column``, the aggregate of ``value`` over preceding rows with the same ``keys``.

    For the first row in a group, ``SUM`` returns 0 and the other aggregates return null. Rows that
    tie on ``order`` stay in one task, in nondeterministic order. ``group_total`` names an optional
    column for the aggregate over the whole group. ``rows`` is scanned more than once, so checkpoint
    it first if it is expensive to compute.
    """
    if not keys:
        return _running_aggregate_by_slice(
            rows, output_column, fold, value, keys, order, group_total
        )

    group_window = Window.partitionBy(*keys).orderBy(*order)
    agg_expr = fold.aggregate(value)
    new_columns = {
        output_column: fold.combine(
            agg_expr.over(group_window.rowsBetween(*_EARLIER_ROWS)), lit(None)
        )
    }
    if group_total:
        new_columns[group_total] = agg_expr.over(group_window.rowsBetween(*_ALL_ROWS))
    if not (hot_key_hashes := find_hot_keys(rows, keys)):
        return rows.withColumns(new_columns)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    hot_results = _running_aggregate_by_slice(
        rows.filter(is_hot), output_column, fold, value, keys, order, group_total
    )
    return rows.filter(~is_hot).withColumns(new_columns).unionByName(hot_results)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of keys with more rows than ``SMALL_GROUP`` and the average shuffle partition.

    There are always fewer such keys than shuffle partitions.
    """
    key_counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).count()
    rows_per_task = scalar_aggregate(key_counts, "sum(count)") / get_shuffle_partitions(
        rows.sparkSession
    )
    hot_keys = key_counts.filter(
        col("count") > greatest(rows_per_task, lit(SMALL_GROUP))
    )
    return [row.key_hash for row in hot_keys.collect()]


def _running_aggregate_by_slice(
    rows: DataFrame,
    output_column: str,
    fold: Fold,
    value: Column | str,
    keys: Sequence[str],
    order: Sequence[Column | str],
    group_total: str | None,
) -> DataFrame:
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    # Without this, the window would hash-partition the slices and put several in the same task.
    partitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_slice"
    )
    segment_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    agg_expr = fold.aggregate(value)
    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same slices.
    segments = checkpoint_rows(
        partitioned_df.withColumns(
            {
                "_before": agg_expr.over(segment_window.rowsBetween(*_EARLIER_ROWS)),
                "_piece": agg_expr.over(segment_window.rowsBetween(*_ALL_ROWS)),
            }
        )
    )

    segment_summary = struct(*keys, "_piece")
    boundary_segments = segments.groupBy("_slice").agg(
        inline(array_distinct(array(F.min(segment_summary), F.max(segment_summary))))
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    segment_id = struct("_slice", *keys)
    prefix_aggregates = boundary_segments.select(
        segment_id.alias("_piece_id"),
        fold.aggregate("_piece")
        .over(group_window.rowsBetween(*_EARLIER_ROWS))
        .alias("_carried"),
        fold.aggregate("_piece")
        .over(group_window.rowsBetween(*_ALL_ROWS))
        .alias("_group"),
    )

    new_columns = [fold.combine("_carried", "_before").alias(output_column)]
    if group_total:
        new_columns.append(coalesce("_group", "_piece").alias(group_total))
    joined_df = segments.withColumn("_piece_id", segment_id).join(
        broadcast(prefix_aggregates), "_piece_id", "left"
    )
    return joined_df.select(*rows.columns, *new_columns)


def with_rank(
    rows: DataFrame, *, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each ``keys`` group, and ``group_size``."""
    counted_df = with_running_aggregate(
        rows, "rank", SUM, lit(1), keys=keys, order=order, group_total="group_size"
    )
    return counted_df.withColumn("rank", col("rank") + 1)


def busiest_spans(
    edit_counts: DataFrame, keys: Sequence[str], span: timedelta, at_least: int
) -> DataFrame:
    """Find the sliding window of length ``span`` with the most edits for each key.

    Returns its ``span_end`` and ``span_edits``, choosing the earliest window on a tie. Keys whose
    peak is below ``at_least`` are excluded.

    ``edit_counts`` has the number of ``edits`` at each ``event_timestamp``. Each count is added at
    that time and subtracted one ``span`` later, so the window count is a running total of those
    deltas and needs no self-join.
    """
    deltas = edit_counts.withColumn(
        "leaves_at", col("event_timestamp") + interval_literal(span)
    ).select(
        *keys,
        expr("stack(2, event_timestamp, edits, leaves_at, -edits) AS (span_end, step)"),
        xxhash64(*edit_counts.columns).alias("tie"),
    )
    # At the same timestamp, apply decrements before increments.
    order = ["span_end", "step", "tie"]
    return (
        with_running_aggregate(deltas, "before", SUM, "step", keys=keys, order=order)
        .filter(f"step > 0 AND before + step >= {at_least}")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                span_end="min_by(span_end, struct(-before - step, span_end))",
                span_edits="max(before + step)",
            )
        )
    )
