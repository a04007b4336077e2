"""Helpers for starting streaming queries and writing their micro-batches to tables.

No stream uses a watermark: edits can arrive days late and must not be dropped.
"""

import posixpath
from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from editlens.sources.tables import CommitMarkers, Table

BatchHandler = Callable[[DataFrame, CommitMarkers], None]


def start(
    writer: DataStreamWriter, output: str, every: timedelta | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint inside ``output``, so the two stay in sync.

    ``every`` is the trigger interval. With ``None``, the query processes all available data and
    stops; restarting it resumes from the checkpoint.
    """
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every // timedelta(milliseconds=1)} milliseconds"}
    )
    checkpoint = posixpath.join(output, "_checkpoint")
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    every: timedelta | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start ``stream``, passing each micro-batch and its commit markers to ``handler``.

    When Spark replays an interrupted batch, the handler receives the same commit markers.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, {f"stream {query_id}": batch_id})

    return start(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch), output, every
    )


def write_complete_aggregate(
    totals: DataFrame, output: str, every: timedelta | None
) -> StreamingQuery:
    """Write a streaming aggregate keyed by hour to the table at ``output`` in complete mode.

    The result grows with the time range, not the data volume, so each batch overwrites all of it.
    """
    table = Table(totals.sparkSession, output, totals.schema.toNullable())
    table.create()

    def overwrite_table(batch: DataFrame, _: CommitMarkers) -> None:
        table.replace(batch.hint("rebalance"))

    return for_each_batch(totals, overwrite_table, output, every, "complete")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    Spark's streaming deduplication shuffles all duplicates of a row to the task holding its state.
    Deduplicating within each Arrow batch first keeps a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()
