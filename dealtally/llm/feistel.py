"""A keyed permutation of an arbitrary integer range, computed without a lookup table.

A Feistel network permutes integers of an even bit width. Cycle-walking, i.e. reapplying the network
until the result is back in range, restricts the permutation to that range. See Black and Rogaway,
"Ciphers with Arbitrary Finite Domains" (2002). Intended for shuffling, not for cryptographic use.
"""

from __future__ import annotations

import hashlib

import numpy as np

from dealtally.llm.arrays import mix


class Permutation:
    """A deterministic permutation of ``range(size)``, seeded by ``key``."""

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half_bits = (max(size - 1, 1).bit_length() + 1) // 2
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys)

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be from 0 up to {self.size}")
        mask = (1 << self._half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ mix(right ^ round_key) & mask
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
