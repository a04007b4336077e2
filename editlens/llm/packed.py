"""Shuffle and aggregate small integer records in Spark, at a scale of about one record per word.

Stored as Spark rows, these records would be several times larger than the source text. Instead,
each task packs its records for a shard into a single compressed row, and Spark groups those rows.
Records are the columns of an int64 array; the first field of a record is its shard key.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from editlens.llm.arrays import splitmix64
from editlens.llm.words import as_bytes

BLOCKS = "shard long, block binary"

# Above this many shards, shuffle in multiple stages, since tiny blocks would save no space.
FAN_OUT = 4096

_BUFFER_BYTES = 16 * 2**20


def make_records(*fields: np.ndarray) -> np.ndarray:
    """Build records from one array per field, preserving the bit patterns of unsigned values."""
    return np.stack(fields, dtype=np.int64, casting="unsafe")


def summed(records: np.ndarray, n_keys: int = 1) -> np.ndarray:
    """Group records by their first ``n_keys`` fields and sum the remaining fields."""
    names = [str(field) for field in range(len(records))]
    groups = pa.table(list(records), names).group_by(names[:n_keys], use_threads=False)
    sums = groups.aggregate([(name, "sum") for name in names[n_keys:]])
    output_columns = [*names[:n_keys], *(f"{name}_sum" for name in names[n_keys:])]
    return make_records(*(sums[name].to_numpy() for name in output_columns))


@dataclass(frozen=True)
class Packing:
    """Partitioning scheme that distributes records of ``width`` fields across ``shards``.

    Records are hash-partitioned on their first field. If ``hashed`` is false, that field is used
    directly as the shard id. The hash also subdivides each shard into ``parts``, so that a task can
    unpack one part at a time.
    """

    shards: int
    width: int
    hashed: bool = True
    fan_out: int = FAN_OUT
    parts: int = 1

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``BLOCKS`` rows for ``grouped`` or ``totals``."""
        return self._pack(records, self._spans()[0])

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Decompress ``BLOCKS`` rows and yield their records in chunks of bounded size."""
        decompress = zstandard.ZstdDecompressor().decompress
        buffer, size = [], 0
        for batch in batches:
            for block in as_bytes(batch["block"]):
                buffer.append(
                    np.frombuffer(decompress(block), np.uint8).reshape(
                        self.width, 8, -1
                    )
                )
                size += buffer[-1].size
                if size >= _BUFFER_BYTES:
                    yield _decode_byte_planes(buffer)
                    buffer, size = [], 0
        if buffer:
            yield _decode_byte_planes(buffer)

    def in_place(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack already shuffled records into ``BLOCKS`` rows keyed by their final shard id."""
        return self._pack(records, 1)

    def grouped(self, blocks: DataFrame) -> GroupedData:
        """Group packed rows by shard."""
        for span in self._spans()[1:]:
            partitioned = blocks.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            blocks = partitioned.mapInArrow(partial(self._repack, span), BLOCKS)
        return blocks.groupBy("shard")

    def totals(
        self,
        blocks: DataFrame,
        finalize: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
        n_keys: int = 1,
    ) -> DataFrame:
        """Sum each shard's records by key and convert them to ``schema`` rows with ``finalize``."""

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield finalize(self.sums(batches, n_keys))

        return self.grouped(blocks).applyInArrow(aggregate_shard, schema)

    def table(
        self,
        blocks: DataFrame,
        n_keys: int = 1,
        transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Sum records by key and return one ``BLOCKS`` row per non-empty ``part`` of each shard."""

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part, part_batches in self._split(batches).items():
                block = self.in_place(transform(self.sums(part_batches, n_keys)))
                yield block.append_column("part", pa.array([part]))

        return self.grouped(blocks).applyInArrow(
            aggregate_shard, f"{BLOCKS}, part long"
        )

    def beside(
        self, blocks: pa.Table, table_packing: "Packing", shard: pa.Table
    ) -> Iterator[tuple[Iterator[np.ndarray], np.ndarray]]:
        """Pair each part's incoming records with its stored records in a shard of a ``table``."""
        for part, part_batches in self._split(blocks.to_batches()).items():
            yield self.unpack(part_batches), table_packing.whole(
                shard.filter(pc.equal(shard["part"], part))
            )

    def sums(self, batches: Iterable[pa.RecordBatch], n_keys: int = 1) -> np.ndarray:
        """Unpack ``BLOCKS`` rows and sum their records by key."""
        sums = np.empty((self.width, 0), np.int64)
        for records in self.unpack(batches):
            sums = summed(np.hstack([sums, records]), n_keys)
        return sums

    def whole(self, shard: pa.Table) -> np.ndarray:
        """Unpack all records of a shard into a single array."""
        return np.hstack(
            [np.empty((self.width, 0), np.int64), *self.unpack(shard.to_batches())]
        )

    def _split(
        self, batches: Iterable[pa.RecordBatch]
    ) -> dict[int, list[pa.RecordBatch]]:
        """Split a shard's records into compressed blocks, keyed by part."""
        part_packing = replace(self, shards=self.shards * self.parts)
        by_part = {}
        for records in self.unpack(batches):
            # Chunk first: packing copies the records, and a large block may exceed the buffer size.
            chunks = np.array_split(
                records, records.nbytes // _BUFFER_BYTES + 1, axis=1
            )
            for blocks in map(part_packing.in_place, chunks):
                for row, subshard_id in enumerate(blocks["shard"].to_pylist()):
                    by_part.setdefault(subshard_id // self.shards, []).append(
                        blocks.slice(row, 1)
                    )
        return by_part

    def _spans(self) -> list[int]:
        """Return the number of shards per block at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _repack(
        self, span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (self._pack(records, span) for records in self.unpack(batches))

    def _pack(self, records: np.ndarray, span: int) -> pa.RecordBatch:
        shard_ids = (
            splitmix64(records[0]) % self.shards if self.hashed else records[0]
        ) // span
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        shard_ids = shard_ids[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        # Store bytes of equal significance together so that unused high bytes compress away.
        planes = (
            records.take(order, axis=1)
            .view(np.uint8)
            .reshape(self.width, -1, 8)
            .swapaxes(1, 2)
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(np.ascontiguousarray(planes[:, :, start:stop]).ravel())
            for start, stop in zip(starts, [*starts[1:], len(shard_ids)])
        ]
        return pa.record_batch(
            {"shard": shard_ids[starts], "block": pa.array(blocks, pa.binary())}
        )


class CompressedBuffer:
    """Task-local buffer that keeps records compressed until they are emitted together."""

    def __init__(self, width: int):
        self._packing = Packing(1, width)
        self._blocks = []

    def __iter__(self) -> Iterator[np.ndarray]:
        return self._packing.unpack(self._blocks)

    def add(self, *records: np.ndarray) -> None:
        self._blocks.append(self._packing.pack(np.hstack(records)))

    def summed(self) -> np.ndarray:
        return self._packing.sums(self._blocks)


def _decode_byte_planes(blocks: list[np.ndarray]) -> np.ndarray:
    """Decode decompressed blocks into records. Clears ``blocks`` to free their memory early."""
    planes = np.concatenate(blocks, axis=2)
    blocks.clear()
    return np.stack(list(planes.swapaxes(0, 1)), axis=2).view(np.int64)[:, :, 0]
