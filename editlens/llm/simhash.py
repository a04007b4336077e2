"""Group near-duplicate documents using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. The index
keeps a posting list per (position, byte) and counts the lists each pair shares. Pairs that reach
that threshold become candidates and are verified by exact Hamming distance.

A single index has only 2,048 posting lists, which would pair every fingerprint with 1/32 of all
others. It is therefore partitioned by anchors: a few sets of three byte positions, chosen so that
any ``8 - d`` positions contain one. Fingerprints that match on an anchor share a bucket (the
``tile`` column), within which the other positions are indexed. A bucket skewed by a large group of
near-duplicates is split on full sets of ``8 - d`` positions. Its sub-buckets vary in only ``d``
bytes, so their size is bounded regardless of corpus size; any that are still oversized are split
into blocks and compared pairwise. No match is lost, and each task emits only a spanning forest of
the edges it finds.

Null and empty texts have fingerprint 0 and are matched normally. Texts are never truncated. Rows
with null ids and duplicate rows are ordinary group members, and empty input gives empty output.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from editlens.llm import corpus
from editlens.llm.arrays import concat_ranges, slices_within_budget
from editlens.llm.words import as_bytes
from editlens.operators.graphs import connected_components
from editlens.operators.joins import salted_join
from editlens.runtime import park

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Buckets with more fingerprints than this are oversized and get split.
BLOCK_SIZE = 4_096

_FINGERPRINT_BYTES = 8
_ANCHOR_BYTES = 3
_COUNT_BATCH_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    """
    rows = _compute_fingerprints(docs, shingle_words)
    grouped = salted_join(
        rows, _find_representatives(rows, max_distance), "fingerprint"
    )
    return grouped.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each near-duplicate group."""
    representatives = _find_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    ids_to_keep = representatives.filter("first = leader").select(
        col("leader").alias("identity")
    )
    rows = docs.select(struct("*").alias("row"), corpus.identity())
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated = rows.withColumn("repetition", row_number).filter("repetition = 1")
    return deduplicated.join(ids_to_keep, "identity").select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``source``, ``target``) between distinct fingerprints.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("count filtering on bytes needs a distance from 0 to 7")
    masks = anchor_masks(max_distance)
    entries = fingerprints.select(
        "fingerprint", explode(_long_array_literal(masks)).alias("anchor")
    )
    bucketed = entries = entries.withColumn("tile", _masked_fingerprint_hash("anchor"))

    if not (oversized := _find_oversized_buckets(entries, block_size)).isEmpty():
        split_masks = coalesce(
            *(when(col("anchor") == a, _long_array_literal(masks[a])) for a in masks)
        )
        sub_buckets = entries.join(oversized, "tile", "semi").withColumn(
            "mask", explode(split_masks)
        )
        sub_buckets = sub_buckets.withColumn(
            "tile", _masked_fingerprint_hash("mask")
        ).drop("mask")
        bucketed = entries.join(oversized, "tile", "anti").unionByName(
            _expand_block_pairs(sub_buckets, block_size)
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, anchors, values in _rebatch_by_bucket(batches):
            nodes, node_indices = np.unique(values, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_close_pairs(
                buckets, anchors, values, max_distance
            ):
                roots = _union_sets(roots, node_indices[left], node_indices[right])
            has_parent = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
            )

    partitioned = bucketed.select("tile", "anchor", "fingerprint").repartition("tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        find_edges, "source long, target long"
    )


def anchor_masks(max_distance: int) -> dict[int, list[int]]:
    """Map each anchor to the sets of matching byte positions it covers, all as bit masks."""

    def to_mask(positions: set[int]) -> int:
        mask_bytes = bytes(
            0xFF * (position in positions) for position in range(_FINGERPRINT_BYTES)
        )
        return int.from_bytes(mask_bytes, "little", signed=True)

    min_matches = _FINGERPRINT_BYTES - max_distance
    candidates = [
        set(c)
        for c in combinations(
            range(_FINGERPRINT_BYTES), min(_ANCHOR_BYTES, min_matches - 1)
        )
    ]
    uncovered = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), min_matches)
    ]
    masks = {}
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(candidate <= other for other in uncovered),
        )
        masks[to_mask(best)] = [
            to_mask(positions) for positions in uncovered if best <= positions
        ]
        uncovered = [positions for positions in uncovered if not best <= positions]
    return masks


def _long_array_literal(values: Iterable[int]) -> Column:
    return lit(list(values)).cast("array<long>")


def _masked_fingerprint_hash(mask_col: str) -> Column:
    return xxhash64(mask_col, col("fingerprint").bitwiseAND(col(mask_col)))


def _find_oversized_buckets(entries: DataFrame, block_size: int) -> DataFrame:
    sizes = entries.groupBy("tile").agg(ceil(count("*") / block_size).alias("blocks"))
    return park(sizes.filter("blocks > 1"), "crowded")


def _expand_block_pairs(entries: DataFrame, block_size: int) -> DataFrame:
    """Split each oversized bucket into blocks and replace it with one bucket per block pair."""
    n_blocks = coalesce("blocks", lit(1))
    block_pairs = entries.join(
        _find_oversized_buckets(entries, block_size), "tile", "left"
    ).select(
        "*",
        pmod(xxhash64("fingerprint"), n_blocks).alias("own"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    bucket_key = xxhash64("tile", least("own", "other"), greatest("own", "other"))
    return block_pairs.withColumn("tile", bucket_key).select(entries.columns)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    fingerprint_col = corpus.chunked_udf(fingerprint_batch, "long")(
        corpus.text()
    ).alias("fingerprint")
    return park(
        docs.select(corpus.identity(), corpus.serial(), fingerprint_col), "fingerprints"
    )


def _find_representatives(rows: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``first`` row and representative (``leader``)."""
    distinct = park(
        rows.groupBy("fingerprint").agg(F.min("identity").alias("first")), "distinct"
    )
    components = connected_components(links(distinct, max_distance))
    members = park(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ),
        "members",
    )
    connected = members.filter("component IS NOT NULL")
    representatives = connected.groupBy("component").agg(F.min("first").alias("leader"))
    singletons = members.filter("component IS NULL").withColumn("leader", col("first"))
    return (
        salted_join(connected, representatives, "component")
        .unionByName(singletons)
        .drop("component")
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by bucket (the first column) so that no bucket spans two batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_bucket_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_bucket_start]
            buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield buffer


def _find_close_pairs(
    buckets: np.ndarray, anchors: np.ndarray, values: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of fingerprints that share a bucket and are within ``max_distance``.

    Indexes the non-anchor bytes, filters pairs by their number of shared posting lists, then
    verifies the Hamming distance.
    """
    size = len(values)
    row_indices, positions = np.nonzero(
        anchors.view(np.uint8).reshape(size, _FINGERPRINT_BYTES) == 0
    )
    terms_per_row = len(row_indices) // size
    bucket_indices = np.unique(buckets, return_inverse=True)[1]
    byte_values = values.view(np.uint8).reshape(size, _FINGERPRINT_BYTES)[
        row_indices, positions
    ]
    terms = (
        bucket_indices[row_indices] * _FINGERPRINT_BYTES + positions
    ) * 256 + byte_values

    order = np.argsort(terms, kind="stable")
    postings = row_indices[order]
    candidate_starts = np.argsort(order) + 1
    candidate_counts = np.searchsorted(terms[order], terms, "right") - candidate_starts

    for batch in slices_within_budget(
        candidate_counts.reshape(size, terms_per_row).sum(axis=1), _COUNT_BATCH_SIZE
    ):
        entries = slice(batch.start * terms_per_row, batch.stop * terms_per_row)
        left = np.repeat(row_indices[entries], candidate_counts[entries])
        right = postings[
            concat_ranges(candidate_starts[entries], candidate_counts[entries])
        ]
        pairs, n_shared = np.unique(left * size + right, return_counts=True)
        left, right = np.divmod(pairs[n_shared >= terms_per_row - max_distance], size)
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_match], right[is_match]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of the given pairs and return each node's root, the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
