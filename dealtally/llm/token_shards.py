"""Binary token ID shards, pre-shuffled into training order.

Documents are concatenated in ID order, each followed by a separator token, and split into
fixed-length sequences. A keyed permutation assigns each sequence a *slot*, its position in the
training order. Each shard stores a contiguous range of slots as raw little-endian integers, so a
slot's file and offset can be computed directly and a reader can resume from any slot.

The output directory contains ``shard-NNNNNNNN.bin`` files, a ``documents`` Parquet table with each
document's pre-shuffle token range, and ``manifest.json``, which is written last.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from dealtally.llm.arrays import iter_byte_slices, expand_ranges, offsets
from dealtally.llm.bpe import BATCH_BYTES, BroadcastTokenizer
from dealtally.llm.feistel import Permutation
from dealtally.llm.frames import (
    KEY_COLUMNS,
    flat_map_batches,
    shuffle_cleanup,
    add_document_key,
    stage,
    text_bytes,
    iter_text_slices,
)
from dealtally.runtime import release_snapshots
from dealtally.sources.filesystem import Folder


class TokenShards(NamedTuple):
    """A shard directory and its manifest metadata."""

    uri: str
    dtype: str
    separator: int
    sequence_tokens: int
    shard_sequences: int
    token_count: int
    key: str

    @classmethod
    def open(cls, uri: str) -> TokenShards:
        """Open a completed shard directory by URI or absolute path, without a Spark session."""
        fs, base_path = _resolve_uri(uri)
        with fs.open_input_stream(f"{base_path}/manifest.json") as manifest:
            return cls(uri, **json.loads(manifest.read()))

    @property
    def sequence_count(self) -> int:
        return -(-self.token_count // self.sequence_tokens)

    @property
    def shard_count(self) -> int:
        return -(-self.sequence_count // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> Permutation:
        """Permutation that maps a sequence's index in document order to its slot."""
        return Permutation(self.sequence_count, self.key)

    def read(
        self, first_slot: int = 0, end_slot: int | None = None, batch_size: int = 1024
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(first slot, tokens)`` batches in training order, with one array row per slot."""
        fs, base_path = _resolve_uri(self.uri)
        slot = first_slot
        end_slot = (
            self.sequence_count
            if end_slot is None
            else min(end_slot, self.sequence_count)
        )
        while slot < end_slot:
            shard_id, slot_offset = divmod(slot, self.shard_sequences)
            shard_end = min((shard_id + 1) * self.shard_sequences, end_slot)
            with fs.open_input_file(f"{base_path}/{_shard_name(shard_id)}") as source:
                source.seek(slot_offset * self.stride)
                while slot < shard_end:
                    count = min(batch_size, shard_end - slot)
                    tokens = np.frombuffer(source.read(count * self.stride), self.dtype)
                    yield slot, tokens.reshape(count, self.sequence_tokens)
                    slot += count

    def sequences(self, spark: SparkSession) -> DataFrame:
        """Read all shards as rows of ``slot``, ``shard``, ``sequence`` and binary ``tokens``."""

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id in (
                value for batch in batches for value in batch["id"].to_pylist()
            ):
                start = shard_id * self.shard_sequences
                for slot, tokens in self.read(start, start + self.shard_sequences):
                    slots = slot + np.arange(len(tokens))
                    position_cols = {
                        "slot": slots,
                        "shard": slots // self.shard_sequences,
                    }
                    token_cols = {"tokens": [row.tobytes() for row in tokens]}
                    yield pa.record_batch(
                        {
                            **position_cols,
                            "sequence": self.permutation.inverse(slots),
                            **token_cols,
                        }
                    )

        shard_ids_df = spark.range(
            0, self.shard_count, numPartitions=max(self.shard_count, 1)
        )
        schema = "slot long, shard long, sequence long, tokens binary"
        return shard_ids_df.mapInArrow(read_shards, schema)


def write_token_shards(
    documents: DataFrame,
    encoding: tiktoken.Encoding,
    output_dir: str,
    key: str,
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    passes: int = 3,
) -> TokenShards:
    """Tokenize documents and write shards, shuffled by ``key``, to a new or empty ``output_dir``.

    The output depends only on the rows and arguments, not on partitioning. The separator is the
    first ID after the vocabulary and also pads the last sequence. Null or empty texts contribute
    only a separator, and long texts span multiple sequences. Duplicate rows are preserved and null
    IDs sort last. Extra columns are ignored. Empty input produces a manifest with no shards.

    Shards are written in ``passes`` ranges, so shuffle files hold only that fraction of the tokens
    at a time. Writes tolerate executor loss: files are renamed into place once complete, and
    retried tasks write identical bytes.
    """
    if min(sequence_tokens, shard_sequences, passes) < 1:
        raise ValueError("sequence_tokens, shard_sequences and passes must be positive")
    target = Folder(documents.sparkSession, output_dir)
    if target.names():
        raise ValueError(f"{output_dir} is not empty")
    dtype = "<u2" if encoding.n_vocab < 1 << 16 else "<u4"
    encoded_df = stage(_encode_with_offsets(documents, encoding, dtype), codec="zstd")

    # Collects only one row per shuffle partition, regardless of corpus size.
    token_counts = dict(encoded_df.groupBy("range").agg(F.sum("n_tokens")).collect())
    partition_offsets = offsets(
        [token_counts.get(i, 0) for i in range(max(token_counts, default=0) + 1)]
    )
    indexed_df = encoded_df.withColumn(
        "first_token", lit(partition_offsets)[col("range")] + col("offset")
    )
    layout = dtype, encoding.n_vocab, sequence_tokens, shard_sequences
    shards = TokenShards(target.uri, *layout, int(partition_offsets[-1]), key)

    indexed_df.select("doc_id", "first_token", "n_tokens").write.parquet(
        f"{target.uri}/documents"
    )
    shards_per_pass = max(math.ceil(shards.shard_count / passes), 1)
    for first_shard in range(0, shards.shard_count, shards_per_pass):
        shard_ids = range(
            first_shard, min(first_shard + shards_per_pass, shards.shard_count)
        )
        _write_shards(
            _build_shard_fragments(indexed_df, shards, shard_ids), shards, shard_ids
        )
    release_snapshots(encoded_df)

    manifest = {
        name: value for name, value in shards._asdict().items() if name != "uri"
    }
    _write_file(shards.uri, "manifest.json", [json.dumps(manifest, indent=2).encode()])
    return shards


def _encode_with_offsets(
    documents: DataFrame, encoding: tiktoken.Encoding, dtype: str
) -> DataFrame:
    """Tokenize each document, recording its partition (``range``) and token ``offset`` in it."""
    tokenizer = BroadcastTokenizer(documents.sparkSession, encoding)
    separator = encoding.n_vocab

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        slices = (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch.columns, BATCH_BYTES)
        )
        for texts, doc_ids in slices:
            token_ids = tokenizer.encode(texts)
            doc_ends = token_ids.offsets.to_numpy()[1:]
            tokens = np.insert(
                token_ids.values.to_numpy().astype(dtype), doc_ends, separator
            )
            token_offsets = offsets(token_ids.value_lengths().to_numpy() + 1)
            byte_offsets = token_offsets * tokens.itemsize
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "range": np.full(
                        len(texts), TaskContext.get().partitionId(), np.int32
                    ),
                    "offset": batch_offset + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "tokens": list(
                        iter_byte_slices(
                            tokens.tobytes(), byte_offsets[:-1], byte_offsets[1:]
                        )
                    ),
                }
            )
            batch_offset += len(tokens)

    partitioned_df = add_document_key(
        documents.select("doc_id", "text")
    ).repartitionByRange(*KEY_COLUMNS)
    texts_df = partitioned_df.sortWithinPartitions(*KEY_COLUMNS, "row").select(
        text_bytes("row.text"), col("row.doc_id").cast("long").alias("doc_id")
    )
    return texts_df.mapInArrow(
        encode_partition,
        "doc_id long, range int, offset long, n_tokens long, tokens binary",
    )


def _build_shard_fragments(
    indexed_df: DataFrame, shards: TokenShards, shard_ids: range
) -> DataFrame:
    """Return the document fragments for ``shard_ids``, each with its ``slot`` and offset ``at``."""
    seq_len = shards.sequence_tokens
    itemsize = np.dtype(shards.dtype).itemsize
    first_slot, end_slot = (
        n * shards.shard_sequences for n in (shard_ids.start, shard_ids.stop)
    )
    padding = np.full(
        -shards.token_count % seq_len, shards.separator, shards.dtype
    ).tobytes()
    is_last_doc = col("first_token") + col("n_tokens") == shards.token_count
    padded_tokens = when(is_last_doc, concat("tokens", lit(padding))).otherwise(
        col("tokens")
    )

    def split_into_fragments(tokens: list[bytes], first_token: pa.Array) -> list:
        token_offsets = offsets([len(ids) // itemsize for ids in tokens])
        doc_starts = first_token.to_numpy()
        doc_ends = doc_starts + np.diff(token_offsets)
        seq_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        rows = np.arange(len(tokens)).repeat(seq_counts)
        seq_ids = expand_ranges(doc_starts // seq_len, seq_counts)
        slots = shards.permutation.forward(seq_ids)
        in_range = (slots >= first_slot) & (slots < end_slot)
        rows = rows[in_range]
        seq_ids = seq_ids[in_range]
        slots = slots[in_range]
        starts = np.maximum(seq_ids * seq_len, doc_starts[rows])
        ends = np.minimum((seq_ids + 1) * seq_len, doc_ends[rows])
        shift = token_offsets[rows] - doc_starts[rows]
        fragments = iter_byte_slices(
            b"".join(tokens), (starts + shift) * itemsize, (ends + shift) * itemsize
        )
        return [
            slots // shards.shard_sequences,
            slots,
            starts % seq_len,
            list(fragments),
        ]

    schema = "shard int, slot long, at int, tokens binary"
    return flat_map_batches(
        indexed_df,
        split_into_fragments,
        schema,
        padded_tokens.alias("tokens"),
        "first_token",
    )


def _write_shards(
    fragments_df: DataFrame, shards: TokenShards, shard_ids: range
) -> None:
    """Write a range of shards, one per sorted partition, and validate the total bytes written."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            size = _write_file(
                shards.uri, _shard_name(shard_id), map(itemgetter(1), shard_rows)
            )
            yield pa.record_batch({"size": [size]})

    sizes_df = (
        fragments_df.repartitionById(len(shard_ids), col("shard") - shard_ids[0])
        .sortWithinPartitions("slot", "at")
        .select("shard", "tokens")
        .mapInArrow(write_partition, "size long")
    )
    with shuffle_cleanup(fragments_df.sparkSession):
        [(bytes_written,)] = sizes_df.agg(F.sum("size")).collect()
    end_slot = min(shard_ids.stop * shards.shard_sequences, shards.sequence_count)
    if (
        bytes_written
        != (end_slot - shard_ids.start * shards.shard_sequences) * shards.stride
    ):
        raise RuntimeError(
            f"shards {shard_ids[0]} to {shard_ids[-1]} have the wrong size"
        )


def _write_file(uri: str, name: str, chunks: Iterable[bytes]) -> int:
    fs, base_path = _resolve_uri(uri)
    temp_path = f"{base_path}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        stream.writelines(chunks)
        size = stream.tell()
    fs.move(temp_path, f"{base_path}/{name}")
    return size


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path, percent-encoding Spark's unescaped URI as Arrow expects."""
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:08d}.bin"
