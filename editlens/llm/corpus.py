"""The shared document schema, and helpers for passing text to Python in bounded chunks.

A documents table has an integer ``doc_id`` and a ``text``. Null text is treated as empty. Other
columns may have any name: reports ignore them, and filters pass them through unchanged.
"""

import math
import posixpath
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from editlens.llm.arrays import slices_within_budget
from editlens.runtime import get_shuffle_partitions

# Bytes of text a task processes at a time. A larger document is processed whole, as its own chunk.
CHUNK_BYTES = 4 * 2**20

# Cast keys to the type they have when read from Parquet, with all fields nullable. Otherwise a
# join would add an implicit cast and reshuffle rows that are already partitioned by the key.
IDENTITY = "struct<no_id: boolean, doc_id: long, text_hash: long>"

# Minimum shard size when splitting small inputs for parallelism.
_SMALLEST_SHARD_BYTES = 2**17


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(F.col("text").cast("string"), lit("")).alias("text")


def identity() -> Column:
    """Build a compact join key that tolerates duplicate ids and sorts by id, nulls last."""
    key = struct(doc_id().isNull(), doc_id(), xxhash64(text()))
    return key.cast(IDENTITY).alias("identity")


def serial() -> Column:
    """Generate a unique id to spread identical rows across tasks. Materialise it before use."""
    return monotonically_increasing_id().alias("serial")


def count_span_words(spans: str) -> Column:
    """Count the words covered by a column of merged spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def total_bytes(docs: DataFrame) -> int:
    return docs.select(F.sum(octet_length(text()) + 1)).first()[0] or 0


def shard_count(spark: SparkSession, size: int, shard_bytes: int) -> int:
    """Return a shard count for ``size`` bytes of text, averaging at most ``shard_bytes`` each."""
    min_shards = min(get_shuffle_partitions(spark), size // _SMALLEST_SHARD_BYTES)
    return max(math.ceil(size / shard_bytes), min_shards, 1)


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slices_within_budget(
            pc.binary_length(batch["text"]).to_numpy(), size
        ):
            yield batch[row_slice]


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` in chunks of ``size`` bytes of the first column."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = slices_within_budget(pc.binary_length(columns[0]).to_numpy(), size)
        return pa.concat_arrays(
            [func(*(col[row_slice] for col in columns)) for row_slice in slices]
        )

    return arrow_udf(apply, return_type)


def seeded_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``doc_id`` and the seed."""
    return shiftrightunsigned(xxhash64(doc_id(), lit(seed)), 11) / 2.0**53


def training_sample(
    rows: DataFrame, draw: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect ``text`` and ``label`` for the rows with the lowest ``draw``, within both limits.

    Texts larger than a quarter of ``max_bytes`` are excluded. The order of the sample is
    independent of the input partitioning.
    """
    size = octet_length("text")
    sample = rows.select(draw.alias("draw"), text(), "label").filter(
        size <= max_bytes // 4
    )
    head = (
        sample.select("draw", size.alias("size"))
        .orderBy("draw")
        .limit(max_rows + 1)
        .toArrow()
    )
    cumulative_bytes = np.cumsum(head["size"].to_numpy(), dtype=np.int64)
    num_rows = min(max_rows, int(np.searchsorted(cumulative_bytes, max_bytes, "right")))
    if num_rows < len(head):
        sample = sample.filter(F.col("draw") < head["draw"][num_rows].as_py())
    return sample.toArrow().sort_by([(name, "ascending") for name in sample.columns])
