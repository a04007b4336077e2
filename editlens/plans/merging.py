"""Upsert, deduplicate and compact the edit tables while rewriting as few files as possible."""

import posixpath
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from editlens import schemas
from editlens.frames import aliased_columns, union_with_label
from editlens.functions.times import date_of
from editlens.operators.dedup import IncomingEdits, latest_by_partition, precedence_key
from editlens.runtime import run_concurrently
from editlens.sources.tables import CommitMarkers, Table, Version, get_file_version
from editlens.sources.warehouse import Warehouse

# Compaction merges the files of a partition that are smaller than this.
SMALL_FILE_BYTES = 16 * 2**20

# Commit marker for the version up to which an edit table's files are deduplicated.
_MERGED_MARK = "merged"


def upsert(table: Table, incoming: DataFrame | None = None) -> None:
    """Merge ``incoming`` and any appended edits into the table, keeping the latest record per id.

    Only files that contain an incoming id are rewritten, and their unmatched rows are written
    separately from the upserted ones, so write volume scales with the load rather than with its
    date partitions. The commit is atomic and idempotent, so an interruption loses no data.
    """
    base = table.version()
    appended_files = _appended_files(table, base)
    if incoming is None and not appended_files:
        return
    pending = table.read_files(appended_files)
    if incoming is not None:
        pending = pending.unionByName(
            schemas.enforce_schema(incoming, schemas.EDIT), allowMissingColumns=True
        )
    markers = {_MERGED_MARK: base.number + 1}

    merged_files = {
        posixpath.basename(f): f for f in table.files() if f not in appended_files
    }
    if not merged_files:
        latest = latest_by_partition(pending, table.partition_by)
        new_rows = (
            None
            if incoming is None
            else latest.exceptAll(table.read_files(appended_files))
        )
        table.replace_files(
            base, appended_files, table.filed(latest), markers, new_rows
        )
        return

    updates = IncomingEdits(pending)
    history = (
        table.read_files(merged_files.values()) if appended_files else table.read()
    )
    ids = history.select("event_id", "_metadata.file_name")
    matched_names = updates.copies_in(ids).select("file_name").distinct()
    touched_files = {merged_files[name] for (name,) in matched_names.collect()}
    stored = table.read_files(touched_files)
    latest, unmatched = updates.merged_with(stored)
    existing = updates.copies_in(stored).unionByName(table.read_files(appended_files))
    # Rows that were not shuffled are still clustered by date.
    unchanged = table.filed(unmatched) if updates.are_few else table.gathered(unmatched)
    output = table.gathered(latest).unionByName(unchanged)
    table.replace_files(
        base,
        appended_files | touched_files,
        output,
        markers,
        news=latest.exceptAll(existing),
    )


def deduplicate(warehouse: Warehouse) -> None:
    """Deduplicate both edit tables by id. A no-op if nothing was appended since the last merge."""
    tables = warehouse.edit_tables.values()
    run_concurrently(warehouse.spark, [partial(upsert, table) for table in tables])


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
    """Compact each partition's small files along with any original files, preserving every row."""
    base = table.version()
    small_files = [
        name for name, size in table.file_sizes().items() if size < small_file_bytes
    ]
    file_counts = Counter(map(posixpath.dirname, small_files))
    files = [
        *base.originals,
        *(f for f in small_files if file_counts[posixpath.dirname(f)] > 1),
    ]
    if files:
        output = table.filed(table.read_files(files)).hint(
            "rebalance", *table.partition_by
        )
        table.replace_files(base, files, output, rewrite_marks(table, base))


def compact_warehouse(warehouse: Warehouse) -> list[str]:
    """Compact the tables and the archive, and delete the superseded files that this run wrote.

    Afterwards external readers see only the live rows in each directory. Returns the superseded
    files of earlier runs, which are moved aside and left to the storage retention policy to delete.
    """
    tables = warehouse.outputs.values()
    run_concurrently(warehouse.spark, [partial(compact, table) for table in tables])
    return [path for table in tables for path in table.reclaim()]


def rewrite_marks(table: Table, base: Version) -> CommitMarkers:
    """Return markers that preserve the deduplication state of ``base`` if a write adds no rows."""
    return {} if _appended_files(table, base) else {_MERGED_MARK: base.number + 1}


def _appended_files(table: Table, base: Version) -> set[str]:
    return {
        name
        for name in table.files()
        if get_file_version(name) > base.marks.get(_MERGED_MARK, 0)
    }


def merge_log(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the outcome per id of merging ``incoming`` into the deduplicated ``stored`` edits.

    ``action`` is ``inserted``, ``updated``, or ``unchanged`` for an identical or stale delivery.
    ``ingested_at``, ``title`` and ``comment`` come from the record that the merge retains.
    """
    precedence = precedence_key(schemas.EDIT.names)
    candidates = incoming.groupBy("event_id").agg(
        *aliased_columns(incoming_rows="count(*)", offered=f"max({precedence})")
    )
    matches = IncomingEdits(incoming).copies_in(stored)
    existing = matches.selectExpr("event_id AS held_id", f"{precedence} AS held")
    return (
        candidates.join(existing, expr("held_id <=> event_id"), "left")
        .withColumn("winner", greatest("held", "offered"))
        .selectExpr(
            "event_id",
            """CASE WHEN held IS NULL THEN 'inserted' WHEN offered > held THEN 'updated'
                    ELSE 'unchanged' END AS action""",
            "incoming_rows",
            "held.ingested_at AS previous_ingested_at",
            "winner.ingested_at",
            "winner.title",
            "winner.comment",
        )
    )


def changes_by_date(table: Table, base: Version) -> DataFrame:
    """Diff a deduplicated table against ``base``: rows before, after, added and removed per date.

    An updated row counts as both added and removed. Full rows are compared only in rewritten
    files, so the table must have retained its history since ``base``.
    """
    event_date = date_of("event_timestamp").alias("event_date")
    rewritten = {
        "added": table.read_files(
            f for f in table.files() if get_file_version(f) > base.number
        ),
        "removed": table.read_files(table.retired_since(base.number)),
    }
    changed_rows = (
        union_with_label("state", rewritten)
        .groupBy(*schemas.EDIT.names)
        .agg(*aliased_columns(balance="sum(if(state = 'added', 1, -1))"))
        .filter("balance <> 0")
        .select(
            *aliased_columns(state="if(balance > 0, 'added', 'removed')"), event_date
        )
    )
    counts = {
        f"rows_{state}": f"count_if(state = '{state}')"
        for state in ("after", "added", "removed")
    }
    labeled = (
        table.read()
        .select(*aliased_columns(state="'after'"), event_date)
        .unionByName(changed_rows)
    )
    return (
        labeled.groupBy("event_date")
        .agg(*aliased_columns(**counts))
        .select(
            "event_date",
            *aliased_columns(rows_before="rows_after - rows_added + rows_removed"),
            *counts,
        )
    )
