"""Vectorized word tokenization for batches of UTF-8 texts."""

from __future__ import annotations

import numpy as np
import xxhash

from dealtally.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_byte_slices,
    read_uint64_windows,
    mix,
    offsets,
)

_SPACE = ord(" ")
# Maximum word length in bytes for vectorized hashing. Longer words are hashed individually.
_SHORT_WORD = 24

# Tokenization modes, defined as byte translation tables that map each delimiter to a space.
# Split on ASCII whitespace and leave words unchanged:
VERBATIM = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Also lowercase A-Z:
LOWER_CASE = VERBATIM.lower()
# Also split on ASCII punctuation and control characters:
ALPHANUMERIC = bytes(b if b > 127 or chr(b).isalnum() else _SPACE for b in LOWER_CASE)


class Words:
    """A tokenized batch in which text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` hold each word's byte offsets in ``data``. Text ``i`` begins at
    ``text_starts[i]`` and retains its original length.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes = VERBATIM) -> None:
        self.data = b" ".join([*texts, b""]).translate(translation_table)
        self.text_starts = offsets([len(text) + 1 for text in texts])
        self._in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def start_of(self, text_index: np.ndarray, word_index: np.ndarray) -> np.ndarray:
        """Return a word's start byte offset within its text.

        If ``word_index`` equals the text's word count, the offset is past the end of the text.
        """
        starts = np.append(self.starts, len(self.data))
        return (
            starts[self.bounds[text_index] + word_index] - self.text_starts[text_index]
        )

    def end_of(self, text_index: np.ndarray, word_index: np.ndarray) -> np.ndarray:
        """Return a word's exclusive end byte offset within its text."""
        return (
            self.ends[self.bounds[text_index] + word_index]
            - self.text_starts[text_index]
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes if specified."""
        lengths = (self.ends - self.starts).clip(max=max_bytes)
        lanes = read_uint64_windows(self.data)
        hashes = lengths.view(np.uint64) * GOLDEN_RATIO_64
        indices = slice(None)
        for offset in range(0, _SHORT_WORD, 8):
            excess_bits = 8 * (offset + 8 - lengths[indices]).clip(0).view(np.uint64)
            hashes[indices] = mix(
                hashes[indices] ^ lanes[self.starts[indices] + offset] << excess_bits
            )
            (indices,) = (lengths > offset + 8).nonzero()
        long_words = iter_byte_slices(
            self.data, self.starts[indices], self.starts[indices] + lengths[indices]
        )
        hashes[indices] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes

    def preceding(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word within each text, using 0 for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets in it."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        normalized = np.frombuffer(self.data, np.uint8)[keep_mask].tobytes()
        return normalized, offsets(self.ends - self.starts + 1)
