"""Detect and remove benchmark contamination in training documents using an FM-index per shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
benchmark item is split into phrases, its n-grams of ``window`` words; a shorter, non-empty item is
a single phrase. Each task indexes its documents one shard at a time, searches the index for every
phrase, locates the matches and merges them into spans. Documents are never shuffled.

Null and empty texts have no words, in both documents and items. A very long document gets its own
shard. Null document ids and duplicate document rows are preserved. Matched items are deduplicated
by ``item_id``; an item with a null id still produces matches but is not listed. An empty benchmark
matches nothing, and empty document input returns no rows.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, size, struct, xxhash64

from editlens.llm import corpus
from editlens.llm.arrays import concat_ranges
from editlens.llm.fm_index import FMIndex
from editlens.llm.words import NOT_ALPHANUMERIC, SPANS, Words, as_bytes
from editlens.runtime import checkpoint_rows

WINDOW = 10

# Approximate benchmark bytes sent to tasks at once. Larger benchmarks take one pass per block.
BLOCK_BYTES = 8 * 2**20

_MATCH_SCHEMA = f"struct<n_words: long, spans: {SPANS}, items: array<string>>"
_END_OF_DOCUMENT = 1
_FIRST_WORD_ID = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    *,
    shard_bytes: int = corpus.CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the overlap between each row of ``docs`` and the ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, the merged ``spans`` of matched words, the sorted
    string ids of the matched ``items``, and ``clean_text``, the text with the spans removed.
    """
    texts = docs.select(corpus.doc_id(), corpus.text())
    annotated = _with_matches(texts, benchmark, window, shard_bytes, block_bytes)
    return annotated.select(
        "doc_id",
        "found.n_words",
        corpus.count_span_words("found.spans").alias("n_hit"),
        "found.spans",
        "found.items",
        corpus.chunked_udf(_remove_spans, "string")("text", "found.spans").alias(
            "clean_text"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark phrase, preserving all columns."""
    texts = docs.select(struct("*").alias("row"), corpus.text())
    annotated = _with_matches(texts, benchmark, window, corpus.CHUNK_BYTES, BLOCK_BYTES)
    return annotated.where(size("found.spans") == 0).select("row.*")


class _Phrases(NamedTuple):
    """Benchmark phrases, stored as slices of the word ids in ``numbers``.

    Phrase ``i`` is the ``lengths[i]`` ids before ``stops[i]`` and belongs to item ``items[i]``.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    stops: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = _words(items["text"])
        word_ids, vocabulary = words.numbered()
        lengths = np.minimum(words.counts, window)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_idx = np.repeat(np.arange(len(items)), counts)
        stops = concat_ranges(words.bounds[:-1] + lengths, counts)
        item_ids = items["item_id"].to_pylist()
        return cls(vocabulary, word_ids, stops, lengths[item_idx], item_idx, item_ids)


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add a ``found`` column with the benchmark matches in each row's ``text``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(col("item_id").cast("string"), corpus.text())
    n_blocks = max(math.ceil(corpus.total_bytes(items) / block_bytes), 1)
    docs = docs.withColumn(
        "found", struct(lit(0), array(), array()).cast(_MATCH_SCHEMA)
    )
    for block in range(n_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).distinct()
        phrases = _Phrases.of(block_items.toArrow(), window)
        search = corpus.chunked_udf(
            partial(_search_shard, phrases), _MATCH_SCHEMA, shard_bytes
        )
        docs = (checkpoint_rows(docs) if block else docs).withColumn(
            "found", search("text", "found")
        )
    return docs


def _words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words(as_bytes(pc.ascii_lower(texts)), NOT_ALPHANUMERIC)


def _search_shard(
    phrases: _Phrases, texts: pa.Array, previous: pa.StructArray
) -> pa.StructArray:
    """Search one shard for ``phrases`` and merge in the matches from ``previous`` blocks."""
    words = _words(texts)
    word_ids, vocabulary = words.numbered()
    index = FMIndex(
        np.insert(word_ids + _FIRST_WORD_ID, words.bounds[1:], _END_OF_DOCUMENT)
    )

    symbol_map = pc.add(
        pc.index_in(phrases.vocabulary, vocabulary), _FIRST_WORD_ID
    ).fill_null(-1)
    symbols = symbol_map.to_numpy()[phrases.numbers]
    first_rows, counts = index.search(symbols, phrases.stops, phrases.lengths)
    # Deduplicate phrases shared by several items so that each is located only once.
    matches = np.stack([first_rows, counts, phrases.lengths])[:, counts > 0]
    items = phrases.items[counts > 0]
    (first_rows, counts, lengths), inverse = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(concat_ranges(first_rows, counts))
    phrase_idx = np.repeat(np.arange(len(counts)), counts)

    doc_idx = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    starts = positions - doc_idx
    prev_starts, prev_stops = words.flat_spans(previous.field("spans"))
    spans = words.merged_spans(
        np.append(starts, prev_starts),
        np.append(starts + lengths[phrase_idx], prev_stops),
    )

    doc_hits = pd.DataFrame({"phrase": phrase_idx, "owner": doc_idx}).drop_duplicates()
    item_hits = pd.DataFrame(
        {"phrase": inverse.ravel(), "item": items}
    ).drop_duplicates()
    matched_ids = [set(ids) for ids in previous.field("items").to_pylist()]
    for doc, item in (
        doc_hits.merge(item_hits)[["owner", "item"]].drop_duplicates().to_numpy()
    ):
        matched_ids[doc].add(phrases.item_ids[item])
    item_ids = pa.array(
        [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
    )
    return pc.make_struct(
        words.counts, spans, item_ids, field_names=["n_words", "spans", "items"]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    return pa.array(
        Words(as_bytes(texts), NOT_ALPHANUMERIC).without(spans), pa.string()
    )
