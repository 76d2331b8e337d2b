"""Vectorized XXH64 over many short slices of a buffer, avoiding a library call per slice."""

from __future__ import annotations

import numpy as np
import xxhash

from dealtally.llm.arrays import iter_byte_slices, read_uint64_windows

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def xxh64(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the XXH64 hash of ``data[start:start + length]`` for each start and length."""
    lanes = read_uint64_windows(data)
    hashes = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    (indices,) = (lengths >= 32).nonzero()
    hashes[indices] = _process_stripe(lanes, starts[indices], seed)
    hashes += lengths.astype(np.uint64)

    # Consume the input remaining after the stripe in 8-byte, 4-byte, then 1-byte chunks.
    ends = starts + lengths
    remaining = (lengths & 31).astype(np.uint8)
    for offset in (0, 8, 16):
        (indices,) = (remaining >= offset + 8).nonzero()
        lane = _round(0, lanes[ends[indices] - remaining[indices] + offset])
        hashes[indices] = _rotate_left(hashes[indices] ^ lane, 27) * _P1 + _P4
    (indices,) = (remaining & 4 > 0).nonzero()
    lane = lanes[ends[indices] - (remaining[indices] & 7)] & 0xFFFFFFFF
    hashes[indices] = _rotate_left(hashes[indices] ^ lane * _P1, 23) * _P2 + _P3
    for offset_from_end in (3, 2, 1):
        (indices,) = (remaining & 3 >= offset_from_end).nonzero()
        byte = lanes[ends[indices] - offset_from_end] & 0xFF
        hashes[indices] = _rotate_left(hashes[indices] ^ byte * _P5, 11) * _P1

    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    hashes ^= hashes >> 32

    # Fall back to the xxhash library for multi-stripe slices, where it is faster.
    (indices,) = (lengths >= 64).nonzero()
    fallback_hashes = (
        xxhash.xxh64_intdigest(chunk, seed)
        for chunk in iter_byte_slices(data, starts[indices], ends[indices])
    )
    hashes[indices] = np.fromiter(fallback_hashes, np.uint64)
    return hashes


def _process_stripe(lanes: np.ndarray, starts: np.ndarray, seed: int) -> np.ndarray:
    """Return the hash state after processing one 32-byte stripe."""
    initial_states = [(seed + offset) % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)]
    accumulators = [
        _round(state, lanes[starts + 8 * i]) for i, state in enumerate(initial_states)
    ]
    hashes = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
    for acc in accumulators:
        hashes = (hashes ^ _round(0, acc)) * _P1 + _P4
    return hashes


def _round(state: int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(lane * _P2 + state, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
