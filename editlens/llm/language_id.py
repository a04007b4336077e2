"""Language identification with a small convolutional network over UTF-8 bytes.

The network embeds a fixed-length window of bytes, applies convolution filters of several widths,
max-pools each filter, and predicts the language with a softmax (Kim, "Convolutional Neural Networks
for Sentence Classification", 2014). Each text is split into as many windows as needed to cover it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from editlens.llm import corpus
from editlens.llm.arrays import concat_ranges
from editlens.llm.words import as_bytes
from editlens.operators.joins import broadcast_if_small
from editlens.runtime import checkpoint_with_metrics

UNDETERMINED = "und"

WINDOW = 64
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_WIDEST = max(FILTER_WIDTHS)
# Each window overlaps the next so that a filter can start at any of its WINDOW positions.
_WINDOW_BYTES = WINDOW + _WIDEST - 1
# This byte never occurs in UTF-8.
_PADDING = b"\xff" * _WINDOW_BYTES
_WINDOWS_PER_BATCH = 64
_LEARNING_RATE = 0.02


class Network(NamedTuple):
    """CNN weights. ``filters`` has shape (offset, embedding, filter), zero-padded to full width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Compute the convolution feature maps, with shape (position, window, filter)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, _WIDEST * EMBEDDING_SIZE, axis=1)
        filters = self.filters.reshape(_WIDEST * EMBEDDING_SIZE, -1)
        return patches[:, ::EMBEDDING_SIZE].swapaxes(0, 1) @ filters

    def pooled(self, feature_maps: np.ndarray) -> np.ndarray:
        return np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return pooled @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradients of the mean cross-entropy loss over labelled windows."""
        feature_maps = self.responses(windows)
        pooled = self.pooled(feature_maps)
        grad_logits = _softmax(self.logits(pooled))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)

        # Max pooling backpropagates only to the bytes at each filter's maximum activation.
        grad_by_byte = np.zeros((_WIDEST, 256, grad_pooled.shape[1]), grad_pooled.dtype)
        max_positions = feature_maps.argmax(axis=0)
        for offset, grad_at_offset in enumerate(grad_by_byte):
            input_bytes = np.take_along_axis(windows, max_positions + offset, axis=1)
            np.add.at(
                grad_at_offset,
                (input_bytes, np.arange(grad_pooled.shape[1])),
                grad_pooled,
            )
        return Network(
            embedding=(grad_by_byte @ self.filters.swapaxes(1, 2)).sum(axis=0),
            filters=(self.embedding.T @ grad_by_byte) * _filter_width_mask(),
            filter_bias=grad_pooled.sum(axis=0),
            output=pooled.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )


class LanguageModel(NamedTuple):
    """A language classifier: a network and the language label of each of its outputs."""

    languages: list[str]
    network: Network

    def predictions(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probs = self._chances(texts.filter(has_letter))
            labels[has_letter] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[has_letter] = probs.max(axis=1)
        fields = [pa.array(labels, pa.string()), scores]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    def _chances(self, texts: pa.Array) -> np.ndarray:
        """Return the softmax of each text's mean logits, weighting windows by unpadded length."""
        windows, starts, lengths = _build_byte_windows(texts)
        counts = -(-lengths // WINDOW)
        positions = concat_ranges(starts, counts, WINDOW)
        batches = np.array_split(positions, -(-len(positions) // _WINDOWS_PER_BATCH))
        network = self.network
        logits = np.concatenate(
            [
                network.logits(network.pooled(network.responses(windows[batch])))
                for batch in batches
            ]
        )
        weights = np.minimum(np.repeat(starts + lengths, counts) - positions, WINDOW)
        totals = np.add.reduceat(logits * weights[:, None], np.cumsum(counts) - counts)
        return _softmax(totals / lengths[:, None])


def fit(
    docs: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 16 * 2**20,
    steps: int = 1_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a ``lang`` classifier on a seeded sample capped at ``max_rows`` and ``max_bytes``.

    The sample is roughly balanced across languages, however rare they are. Rows with a null
    ``lang`` or no letters are ignored; a model with no training rows always predicts ``und``.
    """
    labelled = docs.select(
        corpus.doc_id(), corpus.text(), col("lang").cast("string").alias("label")
    ).filter("label IS NOT NULL")
    label_counts, metrics = checkpoint_with_metrics(
        labelled.groupBy("label").count(),
        bytes="coalesce(sum(octet_length(label) + 8), 0)",
    )
    candidates = labelled.filter(col("text").rlike(r"\p{L}")).join(
        broadcast_if_small(label_counts, metrics["bytes"]), "label"
    )
    sampling_key = corpus.seeded_uniform(seed) * col("count")
    sample = corpus.training_sample(candidates, sampling_key, max_rows, max_bytes)

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = init_network(len(languages), rng)
    if len(languages) > 1:
        _train(network, sample["text"], labels, steps, rng)
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each input row.

    Texts are read in full, without a shuffle. A text that is null, empty or has no letters is
    labelled ``und`` with score 0. Ties go to the first language in code point order. Null ids and
    duplicate rows are preserved, and empty input returns no rows.
    """
    predict = corpus.chunked_udf(model.predictions, "lang_pred string, score double")
    predictions = docs.select(
        corpus.doc_id(), predict(corpus.text()).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def init_network(n_languages: int, rng: np.random.Generator) -> Network:
    """Create a network with random weights and zero biases."""
    n_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH

    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    return Network(
        embedding=sample_normal(0.3, 256, EMBEDDING_SIZE),
        filters=sample_normal(0.3, _WIDEST, EMBEDDING_SIZE, n_filters)
        * _filter_width_mask(),
        filter_bias=sample_normal(0, n_filters),
        output=sample_normal(0.1, n_filters, n_languages),
        output_bias=sample_normal(0, n_languages),
    )


def _train(
    network: Network,
    texts: pa.ChunkedArray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place on randomly sampled windows, using Adam with linear learning rate decay."""
    windows, starts, lengths = _build_byte_windows(texts)
    first_moments = [np.zeros_like(parameter) for parameter in network]
    second_moments = [np.zeros_like(parameter) for parameter in network]
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_WINDOWS_PER_BATCH)
        offsets = rng.integers(np.maximum(lengths[batch] - _WIDEST, 1))
        gradients = network.gradients(windows[starts[batch] + offsets], labels[batch])
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= lr * m / (np.sqrt(v) + 1e-8)


def _build_byte_windows(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sliding byte windows over the lowercased, padded texts, plus text starts and lengths."""
    lowered = as_bytes(pc.utf8_lower(texts))
    lengths = np.fromiter(map(len, lowered), np.int64)
    data = np.frombuffer(_PADDING.join([*lowered, b""]), np.uint8)
    padded = lengths + len(_PADDING)
    return sliding_window_view(data, _WINDOW_BYTES), np.cumsum(padded) - padded, lengths


def _filter_width_mask() -> np.ndarray:
    return np.arange(_WIDEST)[:, None, None] < np.repeat(
        FILTER_WIDTHS, FILTERS_PER_WIDTH
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
