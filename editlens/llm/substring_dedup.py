"""Remove duplicate word sequences from a corpus using sharded Aho-Corasick automata.

Words are split on ASCII whitespace and compared without normalization. A window of consecutive
words is a duplicate if the same sequence starts at any other position, including in the same
document. Documents are hash-partitioned into shards and processed in three steps:

1. Compute each window's anchor, the minimum hash of its word n-grams (a minimizer). Identical
   windows have the same anchor, so an anchor that is unique in the corpus rules out its windows.
2. Deduplicate the remaining candidate passages within each shard, then count their windows across
   the corpus by 128-bit digest to confirm which are duplicates.
3. Build Aho-Corasick automata from each shard's confirmed phrases, and scan the shard's documents
   to locate every occurrence.

Counts are pre-aggregated before the shuffle and only unique keys are sent back to the shards, so
even a passage shared by a third of all documents causes no skew. Texts are shuffled once; steps 2
and 3 reuse the same shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from editlens.frames import aliased_columns
from editlens.llm import corpus
from editlens.llm.arrays import runs, splitmix64, slices_within_budget
from editlens.llm.corpus import chunks
from editlens.llm.packed import BLOCKS, Packing, make_records, summed
from editlens.llm.words import SPANS, Words, as_bytes
from editlens.runtime import park

WINDOW = 35
SHARD_BYTES = 4 * 2**20

# An automaton uses about 100 bytes of memory per byte of phrase text.
AUTOMATON_BYTES = 2**20

_ANCHOR_WORDS = 8
_DIGEST_BATCH_BYTES = 2 * 2**20


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW,
    *,
    shard_bytes: int = SHARD_BYTES,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove every sequence of at least ``window`` words that occurs more than once in ``docs``.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    and ``kept_text``.

    All occurrences are removed, including the first, and the remaining words are joined by single
    spaces. Null and empty texts have no words, and texts are never truncated. Null ids are
    preserved. Duplicate rows are also preserved, and their texts count as duplicates of each other.
    Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    sharded, shards = _assign_shards(docs, shard_bytes)
    phrases = _confirm_duplicate_phrases(
        _find_candidate_passages(sharded, shards, window), shards, window
    )
    cleaned = (
        sharded.groupBy("shard")
        .cogroup(phrases.groupBy("shard"))
        .applyInArrow(
            lambda shard_docs, shard_phrases: _deduplicate_shard(
                shard_docs, as_bytes(shard_phrases["phrase"]), window, automaton_bytes
            ),
            f"doc_id long, n_words long, spans {SPANS}, kept_text string",
        )
    )
    n_removed = corpus.count_span_words("spans").alias("n_removed")
    return cleaned.select("doc_id", "n_words", n_removed, "spans", "kept_text")


def _assign_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return each row's deterministic ``shard``, ``doc_id`` and ``text``, plus the shard count.

    Rows are hashed on id and text. If the duplicates of a single row would overflow a shard, all
    rows are hashed on a serial number instead, which is materialized to stay stable across task
    retries.
    """
    rows = docs.select(corpus.doc_id(), corpus.text())
    shard_key = xxhash64(corpus.identity())
    key_stats = rows.groupBy(shard_key).agg(
        *aliased_columns(n="count(*)", bytes="max(octet_length(text)) + 1L")
    )
    total_bytes, max_duplicate_bytes = (
        key_stats.selectExpr("sum(n * bytes)", "max((n - 1) * bytes)").fillna(0).first()
    )
    if max_duplicate_bytes > shard_bytes:
        rows = park(rows.select("*", corpus.serial()), "numbered")
        shard_key = xxhash64("serial")
    shards = corpus.shard_count(docs.sparkSession, total_bytes, shard_bytes)
    return rows.select(pmod(shard_key, shards).alias("shard"), "doc_id", "text"), shards


class _UniqueKeyIndex:
    """Finds each shard's keys that occur exactly once in the corpus. A key has ``keys`` fields."""

    def __init__(self, shards: int, keys: int):
        self._keys = keys
        self._counting = Packing(shards, keys + 2)
        self._answering = Packing(shards, keys + 1, hashed=False)

    def report(
        self, keys: np.ndarray, counts: np.ndarray, shards: np.ndarray
    ) -> pa.RecordBatch:
        return self._counting.pack(
            summed(make_records(*keys, counts, shards), self._keys)
        )

    def answers(self, partial_counts: DataFrame) -> GroupedData:
        def pack_unique_keys(totals: np.ndarray) -> pa.RecordBatch:
            # For a key with a count of 1, the sum of shard ids is the id of its source shard.
            *keys, _, shards = totals[:, totals[self._keys] == 1]
            return self._answering.pack(make_records(shards, *keys))

        return self._answering.grouped(
            self._counting.totals(partial_counts, pack_unique_keys, BLOCKS, self._keys)
        )

    def single_keys(self, key_blocks: pa.Table) -> np.ndarray:
        return self._answering.whole(key_blocks)[1:].view(np.uint64)


def _find_candidate_passages(sharded: DataFrame, shards: int, window: int) -> DataFrame:
    """Find distinct runs of windows with repeated anchors, as ``shard``, ``text``, ``copies``."""
    index = _UniqueKeyIndex(shards, keys=1)

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(as_bytes(chunk["text"]))
            ngram_hashes, anchors = _anchors(words, window)
            n_hashes = _grams_per_window(window)
            # An n-gram is an anchor if its hash equals the largest anchor of its enclosing windows.
            is_anchor = (
                _sliding_extreme(
                    np.maximum, np.pad(anchors, (n_hashes - 1, 0)), n_hashes
                )
                == ngram_hashes
            )
            shard_ids = np.repeat(chunk["shard"].to_numpy(), words.counts)[is_anchor]
            yield index.report(
                ngram_hashes[None, is_anchor], np.ones_like(shard_ids), shard_ids
            )

    def extract_passages(
        key: tuple, shard_docs: pa.Table, key_blocks: pa.Table
    ) -> pa.Table:
        excluded_anchors = pa.array(
            np.append(index.single_keys(key_blocks), np.uint64(0))
        )
        passage_counts = Counter()
        for chunk in chunks(shard_docs.to_batches()):
            words = Words(as_bytes(chunk["text"]))
            is_excluded = pc.is_in(_anchors(words, window)[1], excluded_anchors)
            run_starts, run_stops = runs(~is_excluded.to_numpy(zero_copy_only=False))
            for start, stop in zip(
                words.starts[run_starts], words.stops[run_stops + window - 2]
            ):
                passage_counts[b" ".join(words.data[start:stop].split())] += 1
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(passage_counts)),
                "text": pa.array(passage_counts.keys(), pa.binary()),
                "copies": pa.array(passage_counts.values(), pa.int64()),
            }
        )

    unique_keys = index.answers(
        sharded.select("shard", "text").mapInArrow(count_anchors, BLOCKS)
    )
    cogrouped = sharded.groupBy("shard").cogroup(unique_keys)
    return cogrouped.applyInArrow(
        extract_passages, "shard long, text binary, copies long"
    )


def _confirm_duplicate_phrases(
    passages: DataFrame, shards: int, window: int
) -> DataFrame:
    """Return duplicate windows (``phrase``) that cover the duplicate passages of each ``shard``."""
    index = _UniqueKeyIndex(shards, keys=2)

    def count_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _DIGEST_BATCH_BYTES):
            digests = [
                b"".join(_window_digests(text, window))
                for text in as_bytes(chunk["text"])
            ]
            counts = [len(joined) // 16 for joined in digests]
            keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            copies, shard_ids = (
                chunk[name].to_numpy().repeat(counts) for name in ("copies", "shard")
            )
            yield index.report(keys, copies, shard_ids)

    def extract_phrases(
        key: tuple, shard_passages: pa.Table, key_blocks: pa.Table
    ) -> pa.Table:
        unique_digests = set(
            np.frombuffer(index.single_keys(key_blocks).T.tobytes(), "V16").tolist()
        )
        phrases = set()
        for text in as_bytes(shard_passages["text"]):
            words = text.split()
            is_duplicate = ~np.fromiter(
                map(unique_digests.__contains__, _window_digests(text, window)), bool
            )
            for run_start, run_stop in zip(*runs(is_duplicate)):
                for start in (*range(run_start, run_stop, window), run_stop - 1):
                    phrases.add(b" ".join(words[start : start + window]))
        sorted_phrases = pa.array(sorted(phrases), pa.binary())
        return pa.table(
            {"shard": pa.repeat(key[0], len(sorted_phrases)), "phrase": sorted_phrases}
        )

    # Both consumers reuse this shuffle, so the candidate passages are computed only once.
    passages = passages.repartition("shard")
    unique_keys = index.answers(passages.mapInArrow(count_digests, BLOCKS))
    cogrouped = passages.groupBy("shard").cogroup(unique_keys)
    return cogrouped.applyInArrow(extract_phrases, "shard long, phrase binary")


def _deduplicate_shard(
    docs: pa.Table, phrases: Sequence[bytes], window: int, automaton_bytes: int
) -> pa.Table:
    """Remove all occurrences of ``phrases`` from a shard's documents using Aho-Corasick."""
    # Phrases match on space boundaries, and the newline prevents matches across documents.
    words = Words(
        [b" ".join([*text.split(), b"\n"]) for text in as_bytes(docs["text"])]
    )
    shard_text = words.data.decode("latin-1")
    match_ends = []
    for batch in slices_within_budget(
        [len(phrase) for phrase in phrases], automaton_bytes
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases[batch]:
            automaton.add_word(f" {phrase.decode('latin-1')} ")
        automaton.make_automaton()
        match_ends.extend(end for end, _ in automaton.iter(shard_text))

    stops = np.searchsorted(words.stops, match_ends) + 1
    spans = words.merged_spans(stops - window, stops)
    cleaned_texts = [text.replace(b"  ", b" ").strip() for text in words.without(spans)]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "spans": spans,
            "kept_text": pa.array(cleaned_texts, pa.string()),
        }
    )


def _grams_per_window(window: int) -> int:
    return window - min(_ANCHOR_WORDS, window) + 1


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram and the anchor of the window starting at each word.

    Hashes are never 0, so an anchor of 0 marks positions with no full window left in the text.
    """
    n_hashes = _grams_per_window(window)
    word_hashes = np.pad(words.hashes(), (0, window))
    ngram_hashes = np.zeros(len(words) + n_hashes - 1, np.uint64)
    for offset in range(window - n_hashes + 1):
        ngram_hashes *= 0x100000001B3
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    ngram_hashes = splitmix64(ngram_hashes) | 1
    has_full_window = np.arange(len(words)) + window <= np.repeat(
        words.bounds[1:], words.counts
    )
    return (
        ngram_hashes[: len(words)],
        _sliding_extreme(np.minimum, ngram_hashes, n_hashes) * has_full_window,
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def _window_digests(text: bytes, window: int) -> Iterator[bytes]:
    """Yield a 128-bit digest per window. Words in ``text`` must be separated by single spaces."""
    starts = list(accumulate((len(word) + 1 for word in text.split()), initial=0))
    for start, stop in zip(starts, starts[window:]):
        yield xxhash.xxh3_128_digest(text[start : stop - 1])
