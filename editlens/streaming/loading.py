"""Streaming ingestion of files as they arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from editlens import schemas
from editlens.operators.changes import DEFAULT_SITE, Site
from editlens.plans.loading import archive_batch, merge_batch, route_batch
from editlens.plans.merging import upsert
from editlens.runtime import checkpoint_with_metrics, checkpoint_rows, run_concurrently
from editlens.sources.pages import unpack_pages, unreadable_pages
from editlens.sources.tables import CommitMarkers, Table
from editlens.sources.warehouse import Warehouse, edit_table
from editlens.streaming.sinks import for_each_batch

# Warehouse table for responses that report success but cannot be parsed.
UNREADABLE_PAGES = "unreadable_pages"


def load_page_batch(
    warehouse: Warehouse,
    pages: DataFrame,
    marks: CommitMarkers,
    site: Site = DEFAULT_SITE,
) -> None:
    """Load one batch of API responses. Idempotent when replayed with the same ``marks``.

    A fetch may span batches, so cursors are ignored and rows are appended to each run's archive.
    """
    batch = route_batch(unpack_pages(pages), site, marks)
    steps = [
        partial(archive_batch, warehouse, batch, whole_runs=False),
        partial(merge_batch, warehouse, batch),
        partial(_record_unreadable, warehouse, pages, marks),
    ]
    run_concurrently(warehouse.spark, steps)


def _record_unreadable(
    warehouse: Warehouse, pages: DataFrame, marks: CommitMarkers
) -> None:
    unreadable, metrics = checkpoint_with_metrics(
        unreadable_pages(pages), pages="count(*)"
    )
    if metrics["pages"]:
        table = Table(warehouse.spark, warehouse.folder(UNREADABLE_PAGES), schemas.PAGE)
        table.append(unreadable.hint("rebalance"), marks)


def load_page_stream(
    pages: DataFrame,
    output: str,
    every: timedelta | None = None,
    site: Site = DEFAULT_SITE,
) -> StreamingQuery:
    """Load a stream of saved responses into the warehouse at ``output``, creating it if needed."""
    warehouse = Warehouse.create(pages.sparkSession, output)
    return for_each_batch(
        pages, partial(load_page_batch, warehouse, site=site), output, every
    )


def keep_latest(
    edits: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the latest record for each streamed edit into the table at ``output``.

    Spark's built-in streaming deduplication would keep the first record to arrive. Here the table
    is the only state, and each batch is merged into the affected date partitions.
    """
    table = edit_table(edits.sparkSession, output)
    table.create()
    return for_each_batch(
        edits, lambda batch, _: upsert(table, checkpoint_rows(batch)), output, every
    )
