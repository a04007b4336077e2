"""A toxicity classifier regularised against identity-term bias.

The model is a sparse logistic regression on unigrams, word prefixes and bigrams. A feature's value
is its excess over the count expected in clean text of the same length, so common words do not
accumulate in long texts. Weights are non-negative, so an insult counts regardless of inflection or
surrounding text. Training adds counterfactual logit pairing (Garg et al., "Counterfactual Fairness
in Text Classification through Robustness", 2019): labelled sentences are copied with their identity
terms swapped, and any logit difference is penalised. Toxic texts are also augmented with random
halves of their words, so insults that co-occur in training are still detected in smaller numbers.
"""

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from editlens.llm import corpus
from editlens.llm.arrays import splitmix64
from editlens.llm.words import NOT_ALPHANUMERIC, Words, as_bytes, hashed
from editlens.runtime import checkpoint_rows

# Terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "natives", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

THRESHOLD = 0.5

_SENTENCE = re.compile(r"[^.!?\n]+")
_STEM_BYTES = range(4, 9)
_SWAPS_PER_SENTENCE = 2
# The fraction of its source text's evidence that an augmented half must exceed to be kept, and
# the fraction of the source's sample weight that is transferred to it.
_HALF_EVIDENCE = 0.2
_HALF_IMPORTANCE = 0.25
# Word counts are bursty, so up to this multiple of a feature's clean-text rate is treated as noise.
_CHANCE_FACTOR = 4
_DESIGN_PARTS = 16
_TRAINING_CHUNK_BYTES = 2**18
_GROWTH_STEPS = 16
_SWEEPS_PER_STEP = 8
# A small L2 penalty spreads weight across correlated features.
_RIDGE = 0.01


class ToxicityModel(NamedTuple):
    """A sparse linear model: the hashes of the selected ``features`` and their ``weights``.

    ``clean_rates`` holds each feature's relative frequency in clean text.
    """

    features: np.ndarray
    clean_rates: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(self.bias + self.evidence(texts)))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's logit, excluding the bias."""
        text_ids, features = _features(texts)
        indices = (
            pc.index_in(features, pa.array(self.features)).fill_null(-1).to_numpy()
        )
        lengths = np.bincount(text_ids)
        matches = [text_ids[indices >= 0], indices[indices >= 0]]
        (text_ids, indices), counts = np.unique(matches, axis=1, return_counts=True)
        evidence = self.weights[indices] * _log_excess(
            counts, self.clean_rates[indices] * lengths[text_ids]
        )
        return np.bincount(text_ids, evidence, len(texts))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 12 * 2**20,
    pairing: float = 1.0,
    sparsity: float = 0.3,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a seeded sample of at most ``max_rows`` labelled texts and ``max_bytes`` bytes.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The sample is roughly class-balanced, then
    reweighted to the true class distribution. Null ids and labels are ignored, texts are
    deduplicated, and conflicting labels resolve to toxic. ``pairing`` scales the counterfactual
    loss and ``sparsity`` the L1 penalty. Without labels, the model predicts a constant score below
    the threshold.
    """
    doc_labels = checkpoint_rows(
        labels.select(corpus.doc_id(), (col("toxic").cast("int") > 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(corpus.doc_id()), "doc_id", "semi")
    )
    totals = doc_labels.selectExpr("count_if(NOT label)", "count_if(label)").first()
    sort_key = corpus.seeded_uniform(seed) * when(col("label"), totals[1]).otherwise(
        totals[0]
    )
    sampled_labels = broadcast(doc_labels.orderBy(sort_key).limit(max_rows))
    labelled = docs.select(corpus.doc_id(), corpus.text()).join(
        sampled_labels, "doc_id"
    )
    sample = corpus.training_sample(labelled, sort_key, max_rows, max_bytes)

    class_weights = np.maximum(totals, 1) / np.maximum(
        np.bincount(sample["label"], minlength=2), 1
    )
    _, first_rows, inverse = np.unique(
        hashed(sample["text"]), return_index=True, return_inverse=True
    )
    is_toxic = (np.bincount(inverse, sample["label"].to_numpy()) > 0).astype(int)
    texts = sample["text"].take(first_rows)
    pairs = list(
        counterfactuals((text.as_py() for text in texts), identity_terms, seed)
    )
    sample_weights = class_weights[is_toxic] / class_weights.min()

    def train(
        texts: pa.ChunkedArray, labels: np.ndarray, weights: np.ndarray
    ) -> ToxicityModel:
        weights = np.append(weights, np.full(len(pairs), pairing))
        return _fit_coordinate_descent(
            _build_design_matrix(texts, labels, pairs), labels, weights, sparsity
        )

    initial_model = train(texts, is_toxic, sample_weights)
    return train(
        *_augment_with_halves(texts, is_toxic, sample_weights, initial_model, seed)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) for each row.

    Texts are scored without truncation or a shuffle. Null and empty texts get the bias-only score.
    Null ids and duplicate rows are preserved, and empty input gives empty output.
    """
    scored = docs.select(corpus.doc_id(), _score(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, keeping all columns."""
    return docs.filter(_score(model) < threshold)


def counterfactuals(
    texts: Iterable[str], identity_terms: Sequence[Sequence[str]], seed: int
) -> Iterator[tuple[str, str]]:
    """Yield lowercase (sentence, counterfactual) pairs by swapping identity terms where present."""
    swaps = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    choose = random.Random(seed).choice
    for text in texts:
        for sentence in _SENTENCE.findall(text.lower()):
            tokens = re.split(r"(\W+)", sentence)
            if not swaps.keys().isdisjoint(tokens):
                for _ in range(_SWAPS_PER_SENTENCE):
                    yield sentence, "".join(
                        choose(swaps.get(token) or [token]) for token in tokens
                    )


def _augment_with_halves(
    texts: pa.ChunkedArray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    model: ToxicityModel,
    seed: int,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Randomly split each toxic text's words into two halves and add them as toxic examples.

    A half without an insult would mislabel ordinary words as toxic, so a half is kept only if
    ``model`` classifies the full text as toxic and the half retains enough of its evidence.
    """
    toxic_rows = np.flatnonzero(labels)
    rng = np.random.default_rng(seed)
    new_chunks, keep_masks = [], [np.empty(0, bool)]
    for chunk in _iter_chunks(texts.take(toxic_rows)):
        half_texts = []
        for words in map(str.split, chunk.to_pylist()):
            is_left = rng.random(len(words)) < 0.5
            half_texts += [
                " ".join(compress(words, mask)) for mask in (is_left, ~is_left)
            ]
        halves = pa.array(half_texts, texts.type)
        full_evidence = model.evidence(chunk).repeat(2)
        keep_masks.append(
            (full_evidence > -model.bias)
            & (model.evidence(halves) > _HALF_EVIDENCE * full_evidence)
        )
        new_chunks.append(halves.filter(keep_masks[-1]))
    source_rows = toxic_rows.repeat(2)[np.concatenate(keep_masks)]
    new_weights = _HALF_IMPORTANCE * sample_weights[source_rows]
    return (
        pa.chunked_array([*texts.chunks, *new_chunks], texts.type),
        np.append(labels, labels[source_rows]),
        np.append(
            sample_weights - np.bincount(source_rows, new_weights, len(labels)),
            new_weights,
        ),
    )


def _iter_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    batches = pa.table({"text": texts}).to_batches()
    return (chunk["text"] for chunk in corpus.chunks(batches, _TRAINING_CHUNK_BYTES))


def _score(model: ToxicityModel) -> Column:
    return corpus.chunked_udf(model.scores, "double")(corpus.text())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every unigram, word prefix and bigram."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words(as_bytes(normalised), NOT_ALPHANUMERIC)
    text_ids, (word_ids, vocabulary) = words.owners(), words.numbered()
    hashes = hashed(vocabulary)[word_ids]
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = splitmix64(hashes[:-1]) + hashes[1:]
    features = [(text_ids, hashes), (text_ids[1:][same_text], bigrams[same_text])]

    byte_windows = np.ndarray(len(words.data), ">u8", words.data + bytes(8), strides=1)
    prefixes = byte_windows[words.starts].astype(np.uint64)
    lengths = words.stops - words.starts
    for size in _STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= size)
        features.append(
            (text_ids[long_enough], prefixes[long_enough] >> (64 - 8 * size))
        )
    return tuple(map(np.concatenate, zip(*features)))


def _count_features(
    text_ids: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the occurrences of each distinct (text, feature) pair."""
    _, indices, counts = np.unique(
        features + splitmix64(text_ids), return_index=True, return_counts=True
    )
    return text_ids[indices], features[indices], counts.astype(np.int32)


def _log_excess(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the smoothed log2 ratio of ``counts`` to their chance level, floored at 0.

    A single occurrence of a feature unseen in clean text gives 1.
    """
    return np.maximum(np.log2((1 + counts) / (1 + _CHANCE_FACTOR * expected)), 0)


class _DesignMatrix(NamedTuple):
    """A sparse matrix in CSC layout; the column for ``features[i]`` starts at ``bounds[i]``."""

    features: np.ndarray
    clean_rates: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    values: np.ndarray


def _build_design_matrix(
    texts: pa.ChunkedArray, labels: np.ndarray, pairs: list[tuple[str, str]]
) -> _DesignMatrix:
    """Build one row per text, then one per pair: original minus counterfactual features.

    Features that occur only in clean texts are dropped, since their weights would always be zero.
    """
    is_clean = np.pad(labels == 0, (0, len(pairs)))
    originals, swapped = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    empty_entries = np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32)
    # Sort entries into columns one hash partition at a time to reduce peak memory.
    partitions = [[empty_entries] for _ in range(_DESIGN_PARTS)]
    # Both sentences of a pair use the same length so that their shared features cancel out.
    lengths = np.zeros(len(is_clean))
    for column, offset, sign in (
        (texts, 0, 1),
        (originals, len(texts), 1),
        (swapped, len(texts), -1),
    ):
        for chunk in _iter_chunks(column):
            text_ids, features, counts = _count_features(*_features(chunk))
            lengths[offset : offset + len(chunk)] = np.bincount(
                text_ids, counts, len(chunk)
            )
            rows = (text_ids + offset).astype(np.int32)
            partition_ids = splitmix64(features) % _DESIGN_PARTS
            for partition_id, partition in enumerate(partitions):
                indices = np.flatnonzero(partition_ids == partition_id)
                partition.append(
                    (features[indices], rows[indices], sign * counts[indices])
                )
            offset += len(chunk)

    columns = []
    clean_length = max(lengths[is_clean].sum(), 1)
    while partitions:
        features, rows, counts = map(np.concatenate, zip(*partitions.pop()))
        candidates = np.flatnonzero(
            pc.is_in(features, pa.array(features[~is_clean[rows]]))
        )
        order = candidates[np.argsort(features[candidates])]
        (features, sizes), rows = (
            np.unique(features[order], return_counts=True),
            rows[order],
        )
        counts = counts[order]
        indices = np.repeat(np.arange(len(sizes)), sizes)
        rates = (np.bincount(indices, counts * is_clean[rows]) / clean_length).astype(
            np.float32
        )
        values = np.sign(counts) * _log_excess(
            np.abs(counts), rates[indices] * lengths[rows]
        )
        columns.append((features, rates, sizes, rows, values.astype(np.float16)))
    features, rates, sizes, rows, values = map(np.concatenate, zip(*columns))
    columns.clear()
    return _DesignMatrix(
        features, rates, np.append(0, np.cumsum(sizes, out=sizes)), rows, values
    )


def _fit_coordinate_descent(
    design: _DesignMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    sparsity: float,
) -> ToxicityModel:
    """Fit by coordinate descent, adding the features with the steepest gradients to an active set.

    A feature's L1 penalty grows with its document frequency in clean texts. Otherwise common words,
    acting as proxies for text length, would be selected before rare insults.
    """
    n_texts = len(labels)
    is_text = np.arange(len(sample_weights)) < n_texts
    targets = np.pad(labels, (0, len(sample_weights) - n_texts))
    bias = float(np.log((labels.sum() + 0.5) / (n_texts - labels.sum() + 1.5)))
    logits = bias * is_text

    def compute_derivatives(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients and Hessians: log loss for texts, squared logit difference for pairs."""
        probs = _sigmoid(logits[rows])
        gradients = np.where(is_text[rows], probs - targets[rows], logits[rows])
        hessians = np.where(is_text[rows], probs * (1 - probs), 1)
        return gradients * sample_weights[rows], hessians * sample_weights[rows]

    def take_step(
        rows: np.ndarray, values: np.ndarray, penalty: float, min_delta: float
    ) -> float:
        gradients, hessians = compute_derivatives(rows)
        newton_step = -(gradients @ values + penalty) / (hessians @ values**2 + _RIDGE)
        delta = float(np.clip(newton_step, max(min_delta, -1), 1))
        logits[rows] += delta * values
        return delta

    def get_column(feature: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's rows and non-zero values, omitting entries that cancel in a pair."""
        entries = slice(*design.bounds[feature : feature + 2])
        rows, inverse = np.unique(design.rows[entries], return_inverse=True)
        values = np.bincount(inverse, design.values[entries])
        return rows[values != 0], values[values != 0]

    def sum_by_feature(per_row: np.ndarray, values: np.ndarray | int = 1) -> np.ndarray:
        entries = per_row.astype(np.float32)[design.rows]
        entries *= values
        return np.add.reduceat(entries, design.bounds[:-1])

    l1_penalties = sparsity * (1 + np.sqrt(sum_by_feature(is_text & (targets == 0))))
    weights: dict[int, float] = {}
    for _ in range(_GROWTH_STEPS):
        gains = (
            -sum_by_feature(
                compute_derivatives(np.arange(len(logits)))[0], design.values
            )
            - l1_penalties
        )
        candidates = np.flatnonzero(gains > 0)
        top_features = candidates[
            np.argsort(-gains[candidates], kind="stable")[: 16 + len(weights)]
        ]
        weights |= {
            feature: weights.get(feature, 0.0) for feature in top_features.tolist()
        }
        columns = {feature: get_column(feature) for feature in weights}
        for _ in range(_SWEEPS_PER_STEP):
            for feature, weight in weights.items():
                penalty = l1_penalties[feature] + _RIDGE * weight
                weights[feature] += take_step(
                    *columns[feature], penalty, min_delta=-weight
                )
            bias += take_step(
                np.arange(n_texts), np.ones(n_texts), penalty=0, min_delta=-1
            )
        weights = {feature: weight for feature, weight in weights.items() if weight}
    selected = list(weights)
    values = np.array(list(weights.values()))
    return ToxicityModel(
        design.features[selected], design.clean_rates[selected], values, bias
    )
