"""Byte-level BPE encoding and decoding with tiktoken, using a local rank file.

The split pattern starts a new match at certain *safe split points* regardless of the preceding
text, so splitting there does not change the tokenization. This keeps each tiktoken call small even
for long texts, and allows each distinct word to be encoded only once per batch.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from dealtally.llm.arrays import iter_byte_slices, offsets
from dealtally.llm.frames import add_batch_columns, text_bytes

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Limit the rank file size because the vocabulary is broadcast to every executor.
MAX_RANK_FILE_BYTES = 64 << 20

# Pre-tokenization pattern for the rank files. The "\s++$" branch does not change any match; it
# prevents backtracking on long whitespace runs, which would overflow the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# Positions where SPLIT_PATTERN always starts a new match: the last whitespace character before
# non-whitespace, and punctuation after a Latin letter, a digit or a common CJK ideograph.
_SAFE_SPLIT_PATTERN = r"\p{White_Space}\P{White_Space}|(?<=[0-9A-Za-z一-龥])\p{P}"
_CHUNK_CHARS = 1 << 15
# Translation table that maps each possible UTF-8 lead byte of a whitespace character to 1.
_WHITESPACE_LEAD_BYTE_MASK = bytes(
    byte in b" \t\n\v\f\r\xc2\xe1\xe2\xe3" for byte in range(256)
)
# Encoding batch size, large enough that most words in a batch are duplicates.
BATCH_BYTES = 4 << 20


def load_encoding(rank_file: str | Path | None = None) -> tiktoken.Encoding:
    """Load an encoding from a rank file, without special tokens.

    Defaults to :data:`DEFAULT_RANK_FILE` in the ``TOKENIZER_DIR`` directory. The file is read only
    on the driver, so executors do not need a copy.
    """
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_RANK_FILE_BYTES} bytes")
    fields = path.read_bytes().split()
    ranks = dict(
        zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True)
    )
    return tiktoken.Encoding(
        path.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(documents: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Tokenize each document's full text into a ``token_ids`` column.

    Null and empty texts produce no tokens. Special token strings are treated as ordinary text, and
    invalid UTF-8 is replaced with U+FFFD. Duplicate rows get the same token IDs, an existing
    ``token_ids`` column is overwritten, and empty input produces no rows.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, encoding)
    return add_batch_columns(
        documents,
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
        text_bytes(),
        slice_bytes=BATCH_BYTES,
    )


def decode_tokens(df: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column of raw bytes. Null decodes to empty bytes.

    The output is binary because a token sequence can start or end inside a multibyte character.
    """
    tokenizer = BroadcastTokenizer(df.sparkSession, encoding)

    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    non_null_ids = coalesce(array_compact("token_ids"), array())
    return df.withColumn("decoded", arrow_udf(decode, "binary")(non_null_ids))


def encode_and_decode(documents: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in one JVM-to-Python round trip."""
    tokenizer = BroadcastTokenizer(documents.sparkSession, encoding)

    def round_trip(texts: list[bytes]) -> list:
        token_ids = tokenizer.encode(texts)
        return [token_ids, tokenizer.decode(token_ids)]

    schema = "token_ids array<int>, decoded binary"
    return add_batch_columns(
        documents, round_trip, schema, text_bytes(), slice_bytes=BATCH_BYTES
    )


class BroadcastTokenizer:
    """A tokenizer that broadcasts its encoding, so each Python worker builds it only once."""

    def __init__(self, spark: SparkSession, encoding: tiktoken.Encoding) -> None:
        tokens = encoding.token_byte_values()
        token_sizes = np.zeros(encoding.n_vocab, np.int32)
        token_sizes[list(map(encoding.encode_single_token, tokens))] = list(
            map(len, tokens)
        )
        self._shared = spark.sparkContext.broadcast((encoding, token_sizes))

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token IDs for each text, encoding each distinct word in the batch once."""
        encoding, token_sizes = self._shared.value
        words, text_offsets = _split_words(
            [text.decode(errors="replace").encode() for text in texts]
        )
        distinct_words = words.dictionary
        word_offsets = offsets(pc.binary_length(words.dictionary).to_numpy())

        # Concatenation preserves word boundaries, except before a text's first word, so split there.
        first_word_ids = words.indices.to_numpy()[
            text_offsets[text_offsets < len(words)]
        ]
        split_points = word_offsets[np.union1d(first_word_ids, len(distinct_words))]
        segments = iter_byte_slices(
            distinct_words.buffers()[2].to_pybytes(),
            split_points[:-1],
            split_points[1:],
        )
        chunks = (
            chunk
            for segment in segments
            for chunk in split_at_token_boundaries(segment.decode())
        )
        token_ids = np.fromiter(
            chain.from_iterable(map(encoding.encode_ordinary, chunks)), np.int32
        )

        first_token_indices = np.searchsorted(
            offsets(token_sizes[token_ids]), word_offsets
        )
        word_tokens = pa.ListArray.from_arrays(first_token_indices, token_ids).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(text_offsets), word_tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        encoding, _ = self._shared.value
        decoded = [
            encoding.decode_bytes(row.values.to_numpy().tolist()) for row in token_ids
        ]
        return pa.array(decoded, pa.binary())


def _split_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words before each space that is a safe split point.

    Returns the dictionary-encoded words and the offsets of the texts within that array.
    """
    data = b"".join(texts)
    bounds = offsets([len(text) for text in texts])
    space_positions = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    is_unsafe = np.frombuffer(
        (data + b" ").translate(_WHITESPACE_LEAD_BYTE_MASK), bool
    ).copy()
    is_unsafe[bounds] = True
    split_points = np.sort(
        np.append(np.unique(bounds), space_positions[~is_unsafe[space_positions + 1]])
    )
    buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(split_points) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(split_points, bounds)


def split_at_token_boundaries(
    text: str, chunk_chars: int = _CHUNK_CHARS
) -> Iterator[str]:
    """Split text into chunks of about ``chunk_chars`` characters without changing tokenization."""
    start = 0
    while len(text) - start > chunk_chars and (
        match := regex.search(_SAFE_SPLIT_PATTERN, text, pos=start + chunk_chars)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
