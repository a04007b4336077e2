"""Small numpy idioms that the operators use inside their tasks."""

from collections.abc import Iterator, Sequence

import numpy as np


def slices_within_budget(sizes: Sequence[int], budget: int) -> Iterator[slice]:
    """Cut items into consecutive slices within ``budget``; a larger item is a slice of its own."""
    before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(before, before[start] + budget, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """``counts[i]`` numbers from ``starts[i]`` on, for each ``i`` in turn."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before * step, counts) + np.arange(counts.sum()) * step


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true ``flags`` starts, and the position after its end."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits mixed, one to one, by the SplitMix64 finaliser."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
