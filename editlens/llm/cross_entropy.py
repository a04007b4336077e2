"""Score documents by the cross-entropy difference between a target and a background language model.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both are
word bigram models with a shared vocabulary and the same absolute discount, interpolated with
add-one unigrams. Texts are split on ASCII whitespace, without normalization, and terminated with an
end-of-text token.

All word and bigram counts are stored in sharded tables that grow with the corpora. Only frequent
entries are sent to every task, and a minimum relative frequency bounds their number. Frequent
bigrams are scored map-side and the rest are shuffled to their shard, so no word or bigram is a hot
key. Bigrams are partitioned by their first rare word, so that shard has complete statistics for the
word. Only a bigram of two rare words needs a lookup in a second shard.

Once decompressed and indexed, counts take dozens of times the memory of their source text. Each
task therefore keeps its shard compressed and aggregates or queries one small part at a time.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from editlens.llm import corpus
from editlens.llm.corpus import chunks
from editlens.llm.packed import BLOCKS, Packing, CompressedBuffer, make_records, summed
from editlens.llm.words import Words, as_bytes, hashed
from editlens.runtime import park

# Approximate bytes of source text per shard, and per part (sub-partition) of a shard.
SHARD_BYTES = 12 * 2**20
PART_BYTES = 2**19

_BOUNDARY, _FIRST_WORD = 0, 1
_NO_ID = _SIGN_BIT = -(2**63)

# Flag set on a bigram's first token when the bigram is keyed by its second token.
_LEADING = 2**32

# Losses are summed as fixed-point integers so that scores do not depend on summation order.
_UNITS_PER_BIT = 2**16


class Vocabulary:
    """Maps words to token ids: small integers for frequent words, negative hashes for rare ones.

    ``size`` is the number of distinct words in both corpora plus the end and unknown-word tokens.
    """

    def __init__(self, frequent: np.ndarray, distinct_words: int):
        self.frequent = pd.Index(frequent)
        self.size = distinct_words + 2

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bigrams (see ``_encode_bigrams``) and the token count of each text."""
        words = Words(as_bytes(texts))
        word_ids, distinct = words.numbered()
        hashes = _negative_hashes(distinct)
        indices = self.frequent.get_indexer(hashes)
        token_ids = np.where(indices < 0, hashes, indices + _FIRST_WORD)
        tokens = np.insert(token_ids[word_ids], words.bounds, _BOUNDARY)
        return _encode_bigrams(tokens[:-1], tokens[1:]), words.counts + 1


class _CountLookup:
    """Lookup table of counts keyed by each record's first field. Missing keys return 0."""

    def __init__(self, records: np.ndarray):
        self._keys = pd.Index(records[0], copy=True)
        self._counts = np.pad(records[1:], ((0, 0), (0, 1)))

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._counts.take(self._keys.get_indexer(keys), axis=1)


class _PairCountLookup:
    """Like ``_CountLookup``, but with the first two fields as a composite key."""

    def __init__(self, records: np.ndarray):
        self._values = [pd.Index(pd.unique(field)) for field in records[:2]]
        self._counts = _CountLookup(
            make_records(self._numbered(records[:2]), *records[2:])
        )

    def of(self, pairs: np.ndarray) -> np.ndarray:
        return self._counts.of(self._numbered(pairs))

    def _numbered(self, pairs: np.ndarray) -> np.ndarray:
        """Encode each pair as one integer key, which is negative if either value is unknown."""
        first, second = (
            values.get_indexer(field) for values, field in zip(self._values, pairs)
        )
        return first << 32 | second


class _Smoothing(NamedTuple):
    """Computes smoothed losses from token statistics: per-model counts and distinct successors.

    ``frequent`` holds the statistics of the boundary token and the frequent words. ``totals`` holds
    each model's token count plus the vocabulary size, the denominator for add-one smoothing.
    """

    frequent: np.ndarray
    totals: np.ndarray
    discount: float

    def figures(self, tokens: np.ndarray, rare_stats: _CountLookup) -> np.ndarray:
        stats = self.frequent.take(np.maximum(tokens, 0), axis=1)
        rare = np.flatnonzero(tokens < 0)
        stats[:, rare] = rare_stats.of(tokens[rare])
        return stats

    def losses(
        self, counts: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each model's fixed-point losses from bigram counts and token statistics."""
        losses = []
        for model, total in enumerate(self.totals):
            context_count, n_successors = before[model::2]
            unigram = (after[model] + 1) / total
            backoff_mass = np.where(context_count > 0, self.discount * n_successors, 1)
            mass = np.maximum(counts[model] - self.discount, 0) + backoff_mass * unigram
            losses.append(
                np.rint(-np.log2(mass / np.maximum(context_count, 1)) * _UNITS_PER_BIT)
            )
        return losses


class MatchedModels(NamedTuple):
    """Target and background models. ``words`` and ``bigrams`` are the full sharded count tables."""

    vocabulary: Vocabulary
    smoothing: _Smoothing
    frequent: _CountLookup
    words: DataFrame
    bigrams: DataFrame
    shards: int
    parts: int


def fit(
    target: DataFrame,
    background: DataFrame,
    *,
    frequent_share: float = 1e-6,
    discount: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
) -> MatchedModels:
    """Fit both models on ``text``. Duplicate rows are counted, and either corpus may be empty.

    The vocabulary is the union of the words in both corpora. Words and bigrams that occur more than
    once and make up at least ``frequent_share`` of a corpus are sent to every task, so at most
    ``2 / frequent_share`` of each. This threshold affects the execution plan but not the scores.
    With the default ``discount`` a single occurrence has no weight, so a training document's score
    is not biased by its own singleton bigrams.
    """
    if not 0 < discount <= 1:
        raise ValueError("the discount lies above 0 and is at most 1")
    texts = target.select(corpus.text(), lit(1).alias("is_target")).unionByName(
        background.select(corpus.text(), lit(0).alias("is_target"))
    )
    size = corpus.total_bytes(texts)
    shards = corpus.shard_count(texts.sparkSession, size, shard_bytes)
    parts = max(math.ceil(size / shards / PART_BYTES), 1)
    by_word = Packing(shards, 3, parts=parts)
    by_bigram = Packing(shards, 4, parts=parts)
    words = _count_words(texts, by_word)
    vocabulary, word_totals = _build_vocabulary(words, by_word, frequent_share)
    bigrams = _count_bigrams(texts, by_bigram, vocabulary)
    token_stats = _frequent_token_stats(
        bigrams, by_bigram, len(vocabulary.frequent) + _FIRST_WORD
    )
    token_totals = word_totals + token_stats[:2, _BOUNDARY]
    smoothing = _Smoothing(token_stats, token_totals + vocabulary.size, discount)
    # Both words of a frequent bigram are also frequent, so its key alone identifies it.
    frequent = _CountLookup(
        _frequent_counts(bigrams, by_bigram, frequent_share * token_totals)
    )
    return MatchedModels(vocabulary, smoothing, frequent, words, bigrams, shards, parts)


def score(docs: DataFrame, models: MatchedModels) -> DataFrame:
    """Return ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per ``doc_id``.

    Losses are in bits per token. The score is background loss minus target loss, so higher means
    closer to the target. Texts are never truncated; a null or empty text has only the end token.
    Rows with the same id, including null, are aggregated into one result. Empty input returns no
    rows. Shards are sized for scoring about as much text as the models were fitted on.
    """
    vocabulary, smoothing, frequent, word_table, bigram_table, shards, parts = models
    by_word = Packing(shards, 3, parts=parts)
    by_bigram = Packing(shards, 4, parts=parts)
    # Partial sums (id, token count, both losses) share a shuffle with the lookup requests, which
    # are marked by a token count of 0.
    by_key, by_second_word, by_doc = (
        Packing(shards, width, parts=parts) for width in (4, 9, 4)
    )

    def sum_losses(
        ids: np.ndarray, counts: np.ndarray, *stats: np.ndarray
    ) -> np.ndarray:
        return summed(
            make_records(ids, np.ones_like(ids), *smoothing.losses(counts, *stats))
        )

    def score_frequent(chunk: pa.RecordBatch) -> np.ndarray:
        """Score frequent bigrams and emit (key, 0, id, partner) lookup requests for the rest."""
        bigrams, lengths = vocabulary.bigrams(chunk["text"])
        ids = np.repeat(chunk["doc_id"].fill_null(_NO_ID).to_numpy(), lengths)
        counts = frequent.of(bigrams[0])
        known = np.flatnonzero(counts.any(axis=0))
        rare = np.flatnonzero(~counts.any(axis=0))
        tokens = _decode_bigrams(bigrams.take(known, axis=1))
        stats = (smoothing.frequent.take(side, axis=1) for side in tokens)
        sums = sum_losses(ids[known], counts.take(known, axis=1), *stats)
        rare = rare[np.argsort(_hash_field_flags(bigrams)[rare], kind="stable")]
        requests = make_records(
            bigrams[0, rare], np.zeros_like(rare), ids[rare], bigrams[1, rare]
        )
        return np.hstack([sums, requests])

    def score_rare(requests: pa.Table, shard: pa.Table) -> pa.Table:
        """Score requests, forwarding rare-word pairs with their counts to the second word's shard."""
        sums = CompressedBuffer(by_doc.width)
        forwarded = CompressedBuffer(by_second_word.width)
        for batches, counts in by_key.beside(requests, by_bigram, shard):
            bigram_counts, rare_stats = _build_lookups(counts)
            for records in batches:
                scored, pending = _split_by_mask(records, records[1] > 0)
                ids, bigrams = pending[2], pending[[0, 3]]
                before, after = _decode_bigrams(bigrams)
                stats = *bigram_counts.of(bigrams), *smoothing.figures(
                    before, rare_stats
                )
                both_rare = (before < 0) & (after < 0)
                remote, local = _split_by_mask(
                    make_records(after, pending[1], ids, *stats), both_rare
                )
                losses = sum_losses(
                    local[2],
                    local[3:5],
                    local[5:],
                    smoothing.figures(local[0], rare_stats),
                )
                sums.add(scored, losses)
                forwarded.add(remote)
        blocks = [by_second_word.pack(remote) for remote in forwarded]
        blocks.append(by_second_word.pack(np.pad(sums.summed(), ((0, 5), (0, 0)))))
        return pa.Table.from_batches(blocks)

    def score_forwarded(requests: pa.Table, shard: pa.Table) -> pa.Table:
        sums = CompressedBuffer(by_doc.width)
        for batches, counts in by_second_word.beside(requests, by_word, shard):
            word_counts = _CountLookup(counts)
            for records in batches:
                scored, pending = _split_by_mask(records, records[1] > 0)
                losses = sum_losses(
                    pending[2], pending[3:5], pending[5:], word_counts.of(pending[0])
                )
                sums.add(scored[:4], losses)
        return pa.table(by_doc.pack(sums.summed()))

    texts = docs.select(corpus.doc_id(), corpus.text())
    cogrouped = by_key.grouped(_pack_records(texts, score_frequent, by_key)).cogroup(
        bigram_table.groupBy("shard")
    )
    partials = by_second_word.grouped(cogrouped.applyInArrow(score_rare, BLOCKS))
    totals = by_doc.totals(
        partials.cogroup(word_table.groupBy("shard")).applyInArrow(
            score_forwarded, BLOCKS
        ),
        lambda sums: pa.record_batch(
            list(sums), ["id", "n_tokens", "target", "background"]
        ),
        "id long, n_tokens long, target long, background long",
    )
    denominator = col("n_tokens") * _UNITS_PER_BIT
    return totals.select(
        nullif("id", lit(_NO_ID)).alias("doc_id"),
        "n_tokens",
        (col("target") / denominator).alias("target_loss"),
        (col("background") / denominator).alias("background_loss"),
        ((col("background") - col("target")) / denominator).alias("score"),
    )


def _negative_hashes(words: pa.Array) -> np.ndarray:
    return hashed(words).view(np.int64) | _SIGN_BIT


def _encode_bigrams(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Encode each bigram as (key, partner): its first rare word and its other token.

    Two frequent tokens are both packed into the key, with a partner of 0.
    """
    cases = [before < 0, after < 0]
    keys = np.select(cases, [before, after], before << 32 | after)
    return make_records(keys, np.select(cases, [after, before | _LEADING], 0))


def _decode_bigrams(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second tokens of bigrams encoded by ``_encode_bigrams``."""
    keys, partners = bigrams[:2]
    cases = [keys >= 0, partners >= _LEADING]
    before = np.select(cases, [keys >> 32, partners ^ _LEADING], keys)
    return before, np.select(cases, [keys & 0xFFFFFFFF, keys], partners)


def _hash_field_flags(bigrams: np.ndarray) -> np.ndarray:
    """Classify encoded bigrams by which fields are hashes. Sorting on this improves compression."""
    keys, partners = bigrams[:2]
    return np.select(
        [keys >= 0, partners >= _LEADING, partners >= 0], [0, 1, 2], 3
    ).astype(np.int8)


def _split_by_mask(
    records: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records where ``mask`` is true and those where it is false."""
    return records.compress(mask, axis=1), records.compress(~mask, axis=1)


def _pack_records(
    texts: DataFrame,
    to_records: Callable[[pa.RecordBatch], np.ndarray],
    packing: Packing,
) -> DataFrame:
    """Convert texts to records packed as ``BLOCKS``, holding one chunk in memory at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield packing.pack(to_records(chunk))
            # Arrow's pool would otherwise retain freed memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(pack, BLOCKS)


def _count_words(texts: DataFrame, packing: Packing) -> DataFrame:
    def count(chunk: pa.RecordBatch) -> np.ndarray:
        words = Words(as_bytes(chunk["text"]))
        word_ids, distinct = words.numbered()
        is_target = np.repeat(chunk["is_target"].to_numpy(), words.counts)
        counts = np.bincount(2 * word_ids + is_target, minlength=2 * len(distinct))
        return make_records(_negative_hashes(distinct), counts[1::2], counts[::2])

    return park(packing.table(_pack_records(texts, count, packing)), "word-counts")


def _count_bigrams(
    texts: DataFrame, packing: Packing, vocabulary: Vocabulary
) -> DataFrame:
    def sort_counts(counts: np.ndarray) -> np.ndarray:
        order = np.argsort(counts[0])
        return counts.take(
            order[np.argsort(_hash_field_flags(counts)[order], kind="stable")], axis=1
        )

    def count(chunk: pa.RecordBatch) -> np.ndarray:
        bigrams, lengths = vocabulary.bigrams(chunk["text"])
        is_target = np.repeat(chunk["is_target"].to_numpy(), lengths)
        return sort_counts(summed(make_records(*bigrams, is_target, 1 - is_target), 2))

    return park(
        packing.table(_pack_records(texts, count, packing), 2, sort_counts), "bigrams"
    )


def _build_vocabulary(
    words: DataFrame, stored: Packing, min_share: float
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and the total word count of each corpus."""

    def compute_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in stored.unpack(batches):
            yield _to_record_batch(
                make_records(
                    [records.shape[1]], *records[1:].sum(axis=1, keepdims=True)
                )
            )

    sums = words.mapInArrow(compute_totals, _COUNTED).groupBy().sum().first()
    n_distinct, *totals = (value or 0 for value in sums)
    frequent = _frequent_counts(words, stored, min_share * np.array(totals))
    # Give the most frequent words the smallest ids, which compress best.
    order = np.lexsort([frequent[0], -frequent[1:].sum(axis=0)])
    return Vocabulary(frequent[0, order], n_distinct), np.array(totals)


def _token_stats(bigrams: np.ndarray, rare: bool) -> np.ndarray:
    """Aggregate bigram counts into statistics for either the rare or the frequent tokens.

    Every token occurrence, including the boundary, starts one bigram, so bigram counts suffice.
    """
    before, _ = _decode_bigrams(bigrams)
    selected = np.flatnonzero((before < 0) == rare)
    counts = bigrams[2:].take(selected, axis=1)
    return summed(make_records(before[selected], *counts, *(counts > 0)))


def _build_lookups(part: np.ndarray) -> tuple[_PairCountLookup, _CountLookup]:
    """Build lookup tables of bigram counts and rare-word statistics for one part of a shard."""
    return _PairCountLookup(part), _CountLookup(_token_stats(part, rare=True))


def _frequent_token_stats(bigrams: DataFrame, stored: Packing, size: int) -> np.ndarray:
    by_token = Packing(stored.shards, 5)
    names = [
        "token",
        "target",
        "background",
        "target_followers",
        "background_followers",
    ]

    def aggregate_by_first_token(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in stored.unpack(batches):
            yield by_token.pack(_token_stats(records, rare=False))

    sums = by_token.totals(
        bigrams.mapInArrow(aggregate_by_first_token, BLOCKS),
        lambda totals: pa.record_batch(list(totals), names),
        ", ".join(f"{name} long" for name in names),
    ).toArrow()
    stats = np.zeros((4, size), np.int64)
    stats[:, sums["token"].to_numpy()] = [sums[name].to_numpy() for name in names[1:]]
    return stats


def _frequent_counts(
    table: DataFrame, stored: Packing, least: np.ndarray
) -> np.ndarray:
    """Collect keys and counts where either model's count reaches ``least`` (a minimum of 2)."""
    least = np.maximum(least, 2)[:, None]

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in stored.unpack(batches):
            yield _to_record_batch(
                records.compress((records[-2:] >= least).any(axis=0), axis=1)[
                    [0, -2, -1]
                ]
            )

    frequent = table.mapInArrow(filter_frequent, _COUNTED).toArrow()
    return make_records(*(column.to_numpy() for column in frequent.columns))


_COUNTED = "key long, target long, background long"


def _to_record_batch(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(counts), ["key", "target", "background"])
