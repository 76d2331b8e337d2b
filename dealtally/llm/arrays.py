"""NumPy utilities for use within a task: runs, ranges, hashes and minimizers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position. N-grams are truncated at the end of the array."""
    ngram_hashes = hashes.copy()
    for step in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[:-step] += hashes[step:]
    return mix(ngram_hashes)


def read_uint64_windows(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def iter_byte_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total size."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:], dtype=np.int64)
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of every position, given the segment :func:`offsets`."""
    return np.arange(len(bounds) - 1).repeat(np.diff(bounds))


def locate_positions(
    bounds: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and the offset within that segment for each position."""
    segment_indices = np.searchsorted(bounds, positions, "right") - 1
    return segment_indices, positions - bounds[segment_indices]


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of positions."""
    shifts = (starts - (sizes.cumsum() - sizes)).repeat(sizes)
    return shifts + np.arange(len(shifts))


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    (bounds,) = is_boundary.nonzero()
    return bounds[:-1], bounds[1:] - bounds[:-1]


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them in sorted order."""
    starts = np.sort(row_indices << 32 | starts)
    ends = np.sort(row_indices << 32 | ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    row_indices, starts = np.divmod(starts[is_gap[:-1]], 1 << 32)
    return row_indices, starts, ends[is_gap[1:]] % (1 << 32)


def remove_spans(
    texts: list[bytes], row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return the texts with the given byte spans removed. Spans must be sorted and disjoint."""
    result = list(texts)
    for run_start, run_length in zip(*runs(row_indices)):
        spans = slice(run_start, run_start + run_length)
        text = texts[row_indices[run_start]]
        fragments = iter_byte_slices(
            text, np.append(0, ends[spans]), np.append(starts[spans], len(text))
        )
        result[row_indices[run_start]] = b"".join(fragments)
    return result


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values in each segment, given the segment :func:`offsets`."""
    sums = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = bounds[1:] > bounds[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][is_nonempty], dtype=dtype
    )
    return sums


def window_starts(bounds: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start of every sliding window that fits within a single segment."""
    return expand_ranges(bounds[:-1], np.maximum(np.diff(bounds) - window_size + 1, 0))


class Minimizers(NamedTuple):
    """Minimizer positions, each selected by ``count`` consecutive windows starting at ``first``."""

    position: np.ndarray
    first: np.ndarray
    count: np.ndarray


def winnow(hashes: np.ndarray, starts: np.ndarray, window_size: int) -> Minimizers:
    """Select the minimum hash in each window of ``window_size`` hashes beginning at ``starts``.

    Ties go to the leftmost hash, so identical windows always select the same relative offset.
    See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    min_positions = minima[starts].astype(np.uint32)
    run_starts, run_lengths = runs(min_positions)
    return Minimizers(
        min_positions[run_starts].astype(np.int64), starts[run_starts], run_lengths
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
