"""Load pipeline: route changes, archive them, merge them into the tables and log the runs.

To recover from a failure at any point, rerun the load, with or without newly landed data.
Each output is written atomically and idempotently: the edit tables keep one row per id, the
archive overwrites a run's lines, and dead letters are stored with idempotency keys that identify
their attempt. Windows that the run log marks as finished are skipped. A new attempt of a run has
a new ingestion timestamp and is loaded in full.
"""

import logging
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.datasource import DataSource

from editlens import schemas
from editlens.frames import aliased_columns
from editlens.operators.changes import (
    BOT,
    DEFAULT_SITE,
    HUMAN,
    REJECTED,
    Site,
    accepted,
    dead_letters,
    route_changes,
)
from editlens.operators.hours import filter_to_windows
from editlens.operators.joins import broadcast_if_small
from editlens.plans.merging import deduplicate, upsert
from editlens.runtime import checkpoint_with_metrics, checkpoint_rows, run_concurrently
from editlens.sources import service
from editlens.sources.datasets import read_files
from editlens.sources.pages import MAX_PAGES, RUN_COLUMNS, RecentChanges
from editlens.sources.run_log import COUNT_COLUMNS
from editlens.sources.tables import NO_COMMIT_MARKERS, CommitMarkers, Table
from editlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Target edit table for each route.
ROUTE_TABLES = {HUMAN: schemas.HUMAN_TABLE, BOT: schemas.BOT_TABLE}

# Warehouse directories for incomplete fetches and for responses from the live service.
SHORT_FETCHES = "short_fetches"
RESPONSES = "responses"

_ROUTE_COUNTS = {
    route: f"count_if(route = '{route}')" for route in (HUMAN, BOT, REJECTED)
}
_BATCH_COLUMNS = ("run_id", "route", "error", "payload", *schemas.EDIT.names)
_CHECKSUM = (
    f"string(sum(CAST(xxhash64(`{'`, `'.join(_BATCH_COLUMNS)}`) AS DECIMAL(28, 0))))"
)


class ShortFetchError(RuntimeError):
    """Raised when a fetch ends before covering its full hour."""


@dataclass(frozen=True)
class RoutedBatch:
    """A batch of changes, routed once and shared by several outputs.

    A streaming micro-batch is identified by its ``marks``, any other batch by its row ``checksum``.
    """

    rows: DataFrame
    counts: dict[str, int]
    marks: CommitMarkers
    checksum: int

    @classmethod
    def of(
        cls,
        routed: DataFrame,
        marks: CommitMarkers = NO_COMMIT_MARKERS,
        extra_cols: Sequence[str] = (),
    ) -> "RoutedBatch":
        """Build a batch by checkpointing the routed changes, including ``extra_cols``."""
        projected = routed.select(*_BATCH_COLUMNS, *extra_cols)
        df, metrics = checkpoint_with_metrics(
            projected, **_ROUTE_COUNTS, checksum=_CHECKSUM
        )
        counts = {route: metrics[route] for route in _ROUTE_COUNTS}
        log.info("routed changes: %s", counts)
        return cls(df, counts, marks, int(metrics["checksum"] or 0))

    def edits(self, route: str, *extra_cols: str) -> DataFrame | None:
        """Return a route's edit records with ``extra_cols`` first, or ``None`` if it has none."""
        return (
            accepted(self.rows, *extra_cols, route=route)
            if self.counts[route]
            else None
        )

    def tries(self) -> DataFrame:
        """Return the route counts and an order-independent checksum for each run attempt."""
        counts = {
            f"{route}_rows": count_expr for route, count_expr in _ROUTE_COUNTS.items()
        }
        return self.rows.groupBy(*RUN_COLUMNS).agg(
            *aliased_columns(**counts, checksum=_CHECKSUM)
        )


def route_batch(
    changes: DataFrame,
    site: Site = DEFAULT_SITE,
    marks: CommitMarkers = NO_COMMIT_MARKERS,
    integers: Sequence[str] = (),
) -> RoutedBatch:
    """Route and checkpoint ``changes`` so that the JSON is parsed once for all outputs.

    A migration can reuse the batch if ``integers`` includes the JSON keys it needs.
    """
    extra_cols = ("delivery_id", "integers") if integers else ()
    return RoutedBatch.of(_route_for_load(changes, site, integers), marks, extra_cols)


def _route_for_load(
    changes: DataFrame, site: Site, integers: Sequence[str] = ()
) -> DataFrame:
    rejected_payload = expr("CASE WHEN error IS NOT NULL THEN payload END")
    return route_changes(changes, site, integers=integers).withColumn(
        "payload", rejected_payload
    )


def archive_batch(
    warehouse: Warehouse, batch: RoutedBatch, whole_runs: bool = True
) -> None:
    """Archive the accepted records. With ``whole_runs``, overwrite those runs' archived records."""
    if batch.counts[HUMAN] or batch.counts[BOT]:
        records = accepted(batch.rows, "run_id")
        if whole_runs:
            warehouse.archive.replace_runs(records, batch.checksum)
        else:
            warehouse.archive.extend_runs(records, batch.marks)


def quarantine_batch(warehouse: Warehouse, batch: RoutedBatch) -> None:
    """Append rejected changes to the dead-letter table, unless their attempt already wrote them."""
    if batch.counts[REJECTED]:
        rejected = dead_letters(batch.rows, "run_id", "window_start").hint("rebalance")
        warehouse.dead_letters.append(
            rejected.withColumn("payload_hash", xxhash64("raw_payload", "error")),
            batch.marks,
            once_per=() if batch.marks else (*reversed(RUN_COLUMNS), "payload_hash"),
        )


def append_batch(warehouse: Warehouse, batch: RoutedBatch) -> None:
    """Append each non-empty route to its table once per attempt, leaving existing rows as is."""
    writes = [partial(quarantine_batch, warehouse, batch)]
    for route, name in ROUTE_TABLES.items():
        if (edits := batch.edits(route, "run_id")) is not None:
            table = warehouse.tables[name]
            aligned = edits.unionByName(table.read_files([]), allowMissingColumns=True)
            writes.append(partial(table.append, aligned, once_per=RUN_COLUMNS[::-1]))
    run_concurrently(warehouse.spark, writes)


def merge_batch(warehouse: Warehouse, batch: RoutedBatch) -> None:
    """Upsert the accepted edits, with one write per edit table, and quarantine rejected changes."""
    writes = [partial(quarantine_batch, warehouse, batch)]
    tables = warehouse.edit_tables
    for route, name in ROUTE_TABLES.items():
        writes.append(partial(upsert, tables[name], batch.edits(route)))
    run_concurrently(warehouse.spark, writes)


def load_batch(warehouse: Warehouse, batch: RoutedBatch) -> dict[str, int]:
    """Archive and merge a batch of complete runs, log them, and return the row count per route."""
    pending, attempts = _exclude_loaded_windows(warehouse, batch)
    if not any(pending.counts.values()):
        deduplicate(warehouse)
        return batch.counts

    run_log = warehouse.run_log
    steps = [partial(step, warehouse, pending) for step in (archive_batch, merge_batch)]
    steps.append(lambda: checkpoint_rows(run_log.after(attempts, succeeded=True)))
    try:
        *_, updated_log = run_concurrently(warehouse.spark, steps)
    except Exception:
        run_log.record(attempts, succeeded=False)
        raise
    run_log.table.replace(updated_log)
    return batch.counts


def _exclude_loaded_windows(
    warehouse: Warehouse, batch: RoutedBatch
) -> tuple[RoutedBatch, DataFrame]:
    """Drop run windows whose attempts have all been loaded with identical rows.

    Returns the remaining batch and its ``tries``, so the run log need not recompute the counts.
    """
    if not warehouse.run_log.has_loads():
        return batch, batch.tries()
    join_keys = ["run_id", "window_start"]
    attempts = checkpoint_rows(batch.tries())
    unfinished = warehouse.run_log.unfinished(attempts).select(*join_keys).distinct()
    pending_attempts, metrics = checkpoint_with_metrics(
        attempts.join(unfinished, join_keys, "semi"),
        changes=f"sum({' + '.join(COUNT_COLUMNS)})",
        bytes="coalesce(sum(octet_length(run_id) + 8), 0)",
    )
    if metrics["changes"] == sum(batch.counts.values()):
        return batch, pending_attempts
    pending_lookup = broadcast_if_small(pending_attempts, metrics["bytes"])
    return (
        RoutedBatch.of(batch.rows.join(pending_lookup, join_keys, "semi")),
        pending_attempts,
    )


def load_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    hours: Iterable[datetime] | None = None,
    site: Site = DEFAULT_SITE,
    runs: Collection[str] | None = None,
) -> dict[str, int]:
    """Load raw changes, optionally filtered to the given load windows and runs.

    Returns the number of changes per route.
    """
    return load_batch(
        warehouse,
        route_batch(_filter_by_runs(filter_to_windows(changes, hours), runs), site),
    )


def _filter_by_runs(df: DataFrame, runs: Collection[str] | None) -> DataFrame:
    return df if runs is None else df.filter(col("run_id").isin(list(runs)))


def merge_changes(
    warehouse: Warehouse, changes: DataFrame | RoutedBatch, site: Site = DEFAULT_SITE
) -> dict[str, int]:
    """Upsert raw changes without updating the archive, since they may be partial runs.

    ``site`` is ignored if ``changes`` is already routed.
    """
    batch = changes if isinstance(changes, RoutedBatch) else route_batch(changes, site)
    merge_batch(warehouse, batch)
    return batch.counts


def load_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    runs: Collection[str] | None = None,
    max_pages: int | None = MAX_PAGES,
    site: Site = DEFAULT_SITE,
    strict: bool = False,
) -> dict[str, int]:
    """Load the saved responses of ``runs`` (default: all), following their pagination cursors.

    If a fetch failed or hit the page limit, its partial results are loaded and it is recorded in
    the warehouse's ``short_fetches`` table so that its hour can be fetched again. With ``strict``,
    its run is also logged as failed and ``ShortFetchError`` is raised, so that a scheduler retry
    can refetch the hour.
    """
    source = RecentChanges(_filter_by_runs(pages, runs), max_pages=max_pages)
    batch = RoutedBatch.of(source.changes(partial(_route_for_load, site=site)))
    steps = [partial(load_batch, warehouse, batch)]
    if incomplete_fetches := source.report_cut_short():
        steps.append(partial(_record_short_fetches, warehouse, source))
    run_concurrently(warehouse.spark, steps)
    if strict and incomplete_fetches:
        failed = (
            source.audit()
            .filter("outcome <> 'complete'")
            .select(*RUN_COLUMNS)
            .distinct()
        )
        warehouse.run_log.record(
            failed.join(batch.tries(), failed.columns, "left"), succeeded=False
        )
        raise ShortFetchError(
            f"loaded, but some fetches ended early: {incomplete_fetches}"
        )
    return batch.counts


def load_live(
    warehouse: Warehouse,
    hours: Iterable[datetime],
    source: type[DataSource] = service.RecentChangesService,
    site: Site = DEFAULT_SITE,
    strict: bool = True,
    **options: object,
) -> dict[str, int]:
    """Fetch and load all pages of each hour. With ``strict``, an incomplete hour fails the job."""
    pages = fetch_pages(warehouse, hours, source, **options)
    return load_pages(warehouse, pages, max_pages=None, site=site, strict=strict)


def _record_short_fetches(warehouse: Warehouse, source: RecentChanges) -> None:
    incomplete = source.audit().filter("outcome <> 'complete'")
    table = Table(
        warehouse.spark, warehouse.folder(SHORT_FETCHES), incomplete.schema.toNullable()
    )
    table.append(incomplete.subtract(table.read()))


def fetch_pages(
    warehouse: Warehouse,
    hours: Iterable[datetime],
    source: type[DataSource] = service.RecentChangesService,
    **options: object,
) -> DataFrame:
    """Fetch ``hours`` from the live service into a new warehouse directory and read it back.

    See ``editlens.sources.service`` for the supported ``options``; ``endpoint`` is required.
    """
    spark = warehouse.spark
    output_dir = warehouse.folder(f"{RESPONSES}/{uuid.uuid4().hex}")
    reader = spark.read.format(service.register(spark, source)).options(**options)
    responses = reader.load(hours=",".join(hour.isoformat() for hour in hours))
    # Fetching uses few tasks, so cap the records per file to increase parallelism when parsing.
    responses.write.option("maxRecordsPerFile", 100).parquet(output_dir)
    log.info("saved responses in %s", output_dir)
    return read_files(spark, schemas.PAGE, output_dir)
