"""Split a corpus into pieces so that identical substrings fall in pieces with the same anchor.

Each fixed-length substring contains a content-defined *anchor*, and consecutive substrings with the
same anchor form a *piece*. Most pieces have a unique anchor and cannot contain a duplicate. Since
there is one piece per few dozen bytes, pieces are deduplicated as packed arrays of positions and
hashes: first map-side, then again after a shuffle by anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from dealtally.llm import arrays
from dealtally.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    repartition_if_small,
    text_bytes,
    iter_text_slices,
)

# A run of ``strings`` substrings at consecutive byte offsets, beginning at ``start``.
RUN_COLUMNS = [*KEY_COLUMNS, "start", "strings"]
PIECE_SCHEMA = f"{KEY_SCHEMA}, start int, strings int, anchor long, digest long"

# Piece states: no match found yet, anchor shared with different text, or exact duplicate.
_ALONE, _CONTESTED, _COPY = range(3)
_PIECE_DTYPE = np.dtype(
    {
        "names": [*RUN_COLUMNS, "anchor", "digest", "state"],
        "formats": "<i8 <i8 <i4 <i4 <i8 <i8 i1".split(),
    }
)


def find_candidate_pieces(
    keyed_df: DataFrame, min_bytes: int, batch_pieces: int
) -> DataFrame:
    """Return the pieces of ``keyed_df`` that may contain a duplicate ``min_bytes``-byte substring.

    Pieces with a null ``digest`` are duplicates of an earlier piece. The rest share an anchor with
    a different piece and still need comparing. Each task deduplicates ``batch_pieces`` at a time
    and sends only one piece per anchor and batch to that anchor's bucket, even for hot anchors.
    """
    texts_df = keyed_df.select(text_bytes("row.text"), *KEY_COLUMNS)
    corpus_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    # At about three pieces per substring length, each bucket receives an eighth of a batch.
    bucket_count = 24 * corpus_bytes // (min_bytes * batch_pieces) + 1

    def split_and_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_arrays = (
            _split_into_pieces(*columns, min_bytes)
            for batch in batches
            for columns in iter_text_slices(batch.columns)
        )
        for pieces in _batch_pieces(piece_arrays, batch_pieces):
            yield _bucket_pieces(_mark_duplicate_pieces(pieces), bucket_count)

    def select_candidates(bucket: pa.Table) -> pa.Table:
        pieces = _mark_duplicate_pieces(
            np.frombuffer(b"".join(bucket["pieces"].to_pylist()), _PIECE_DTYPE)
        )
        pieces = pieces.compress(pieces["state"] != _ALONE)
        is_duplicate = pieces["state"] == _COPY
        hashes = {
            name: pa.array(pieces[name].copy(), mask=is_duplicate)
            for name in ("anchor", "digest")
        }
        return pa.table({name: pieces[name].copy() for name in RUN_COLUMNS} | hashes)

    bucketed_df = repartition_if_small(texts_df).mapInArrow(
        split_and_bucket, "bucket long, pieces binary"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(select_candidates, PIECE_SCHEMA)


def compute_digests(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    hashes = map(
        xxhash.xxh3_64_intdigest,
        arrays.iter_byte_slices(data, starts, starts + lengths),
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _split_into_pieces(
    texts: list[bytes], doc_ids: pa.Array, versions: pa.Array, min_bytes: int
) -> np.ndarray:
    anchor_bytes = max(8, min_bytes // 24 * 8)
    data = b"".join(texts)
    text_offsets = arrays.offsets([len(text) for text in texts])
    ngram_hashes = arrays.read_uint64_windows(data) * arrays.GOLDEN_RATIO_64
    substring_starts = arrays.window_starts(text_offsets, min_bytes)
    anchor_starts, piece_starts, substring_counts = arrays.winnow(
        ngram_hashes, substring_starts, min_bytes - anchor_bytes + 1
    )
    anchor_hashes = np.zeros(len(anchor_starts), np.uint64)
    for offset in range(0, anchor_bytes, 8):
        anchor_hashes = arrays.mix(anchor_hashes ^ ngram_hashes[anchor_starts + offset])

    pieces = np.zeros(len(anchor_starts), _PIECE_DTYPE)
    row_indices, pieces["start"] = arrays.locate_positions(text_offsets, piece_starts)
    pieces["doc"], pieces["version"] = (
        doc_ids.to_numpy()[row_indices],
        versions.to_numpy()[row_indices],
    )
    pieces["strings"], pieces["anchor"] = substring_counts, anchor_hashes.view(np.int64)
    pieces["digest"] = compute_digests(
        data, piece_starts, substring_counts + min_bytes - 1
    )
    return pieces


def _batch_pieces(
    piece_arrays: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least ``batch_size`` pieces; the last may be smaller."""
    buffer = bytearray()
    for pieces in piece_arrays:
        buffer += pieces.tobytes()
        if len(buffer) >= batch_size * _PIECE_DTYPE.itemsize:
            yield np.frombuffer(buffer, _PIECE_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, _PIECE_DTYPE)


def _mark_duplicate_pieces(pieces: np.ndarray) -> np.ndarray:
    """Sort pieces by anchor and mark duplicates and shared anchors. Duplicate rows count once."""
    pieces = pieces.take(pieces["anchor"].argsort())
    state = pieces["state"]
    _, anchor_counts = arrays.runs(pieces["anchor"])
    candidates = np.flatnonzero(
        (anchor_counts > 1).repeat(anchor_counts) & (state != _COPY)
    )
    sort_keys = "anchor", "digest", *KEY_COLUMNS, "start"
    candidates = candidates[
        np.lexsort([pieces[name][candidates] for name in reversed(sort_keys)])
    ]

    group_starts, group_sizes = arrays.runs(pieces["digest"][candidates])
    first_indices = candidates[group_starts]
    _, variant_counts = arrays.runs(pieces["anchor"][first_indices])
    previous_state = np.maximum.reduceat(state[candidates], group_starts)
    state[candidates] = _COPY
    state[first_indices] = np.where(
        (variant_counts > 1).repeat(variant_counts), _CONTESTED, previous_state
    )

    canonical_indices = first_indices.repeat(group_sizes)
    same_version, same_start = (
        pieces[name][candidates] == pieces[name][canonical_indices]
        for name in ("version", "start")
    )
    keep_mask = np.ones(len(pieces), bool)
    keep_mask[
        candidates[same_version & same_start & (candidates != canonical_indices)]
    ] = False
    return pieces.compress(keep_mask)


def _bucket_pieces(pieces: np.ndarray, bucket_count: int) -> pa.RecordBatch:
    """Bucket marked pieces: one per anchor is routed by anchor, the rest are spread to avoid skew."""
    is_duplicate = pieces["state"] == _COPY
    partition_keys = np.where(
        is_duplicate, pieces["version"] + np.arange(len(pieces)), pieces["digest"]
    )
    originals = np.flatnonzero(~is_duplicate)
    representatives = originals[arrays.runs(pieces["anchor"][originals])[0]]
    partition_keys[representatives] = pieces["anchor"][representatives]

    bucket_ids = partition_keys % bucket_count
    order = bucket_ids.argsort()
    bucket_starts, bucket_sizes = arrays.runs(bucket_ids[order])
    byte_offsets = arrays.offsets(bucket_sizes) * _PIECE_DTYPE.itemsize
    packed = arrays.iter_byte_slices(
        pieces.take(order).tobytes(), byte_offsets[:-1], byte_offsets[1:]
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]], "pieces": list(packed)}
    )
