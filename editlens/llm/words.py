"""Vectorised word splitting for batches of texts, using offsets into one UTF-8 buffer."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from editlens.llm.arrays import runs

# Word separator sets: ASCII whitespace, and all non-alphanumeric ASCII bytes.
SPACES = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Zero-based, half-open ranges of word indices within a text.
SPANS = "array<struct<start: long, stop: long>>"


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> Sequence[bytes]:
    """Return the UTF-8 bytes of each text. Texts must not be null."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hashed(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words)), np.uint64, len(words)
    )


class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` starts at word ``bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = SPACES):
        self.data = b" ".join([b"", *texts, b""])
        is_word_byte = bytes(byte not in separators for byte in range(256))
        self.starts, self.stops = runs(
            np.frombuffer(self.data.translate(is_word_byte), bool)
        )
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary."""
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(),
            2 * len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.data)],
        )
        encoded = words_and_gaps.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_ids, vocabulary = self.numbered()
        return hashed(vocabulary)[word_ids]

    def merged_spans(self, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
        """Merge overlapping or adjacent word ranges within each text into per-text ``SPANS``."""
        # Pad each text with one empty slot so that spans never merge across texts.
        bounds = self.bounds + np.arange(len(self.bounds))
        shift = np.searchsorted(self.bounds, starts, "right") - 1
        opened, closed = (
            np.bincount(pos + shift, minlength=bounds[-1]) for pos in (starts, stops)
        )
        starts, stops = runs(np.cumsum(opened - closed) > 0)
        offsets = np.searchsorted(starts, bounds)
        base = np.repeat(bounds[:-1], np.diff(offsets))
        spans = pa.StructArray.from_arrays(
            [starts - base, stops - base], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)

    def flat_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text ``SPANS`` to batch-wide start and stop word indices."""
        base = np.repeat(self.bounds[:-1], spans.value_lengths())
        flat = spans.flatten()
        return (
            base + flat.field("start").to_numpy(),
            base + flat.field("stop").to_numpy(),
        )

    def without(self, spans: pa.ListArray) -> list[bytes]:
        """Return the texts with their merged ``SPANS`` removed, each from first word to last."""
        starts, stops = self.flat_spans(spans)
        keep_starts = np.sort(
            np.concatenate([self.text_starts[:-1], self.stops[stops - 1]])
        )
        keep_stops = np.sort(
            np.concatenate([self.text_starts[1:] - 1, self.starts[starts]])
        )
        segments = (
            self.data[start:stop]
            for start, stop in zip(keep_starts.tolist(), keep_stops.tolist())
        )
        return [
            b"".join([next(segments) for _ in range(n_spans + 1)])
            for n_spans in spans.value_lengths().to_pylist()
        ]
