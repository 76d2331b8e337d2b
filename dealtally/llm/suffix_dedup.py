"""Byte-level substring deduplication with sharded suffix arrays, keeping the first occurrence.

Texts are split into :mod:`~dealtally.llm.pieces` so that identical substrings fall in pieces with
the same anchor.

1. Drop pieces with a unique anchor, since they cannot contain a duplicate.
2. Pass on only the first of any identical pieces, which cuts the cost of heavily duplicated text.
3. Concatenate each anchor's distinct pieces and build a suffix array. Identical substrings are
   adjacent in it, and all but the earliest are duplicates.
4. Split anchors with many pieces into several blocks, then compare each block's first occurrences
   across blocks.

Only offsets and hashes are shuffled before step 3.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    lit,
    pmod,
    size,
    sort_array,
    struct,
)

from dealtally.llm import arrays
from dealtally.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    add_batch_columns,
    flat_map_batches,
    add_document_key,
    nest,
    stage,
    text_bytes,
    unnest,
)
from dealtally.llm.pieces import (
    PIECE_SCHEMA,
    RUN_COLUMNS,
    compute_digests,
    find_candidate_pieces,
)
from dealtally.llm.suffix_array import suffix_arrays
from dealtally.operators.skew import lookup_join
from dealtally.runtime import release_snapshots, releasing_snapshots

MIN_BYTES = 100
_SORT_BYTES = 1 << 20
# Block id for anchors that fit in a single block.
_UNSPLIT = -1


@releasing_snapshots
def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_pieces: int = 64,
    batch_pieces: int = 1 << 20,
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed_spans`` and the deduplicated ``kept_bytes``.

    A byte of the UTF-8 encoded text is removed if it is in a substring of ``min_bytes`` bytes that
    also occurs earlier: in a document with a lower id, or at a lower offset in the same document.
    Substrings never cross document boundaries. Spans are the maximal removed ranges. A span may
    split a multi-byte character, so ``kept_bytes`` is binary.

    Null text is treated as empty. Texts shorter than ``min_bytes`` are unchanged, and long texts
    are searched in full. Null ids sort last. Rows with the same id and text are treated as one
    document and get the same result. Existing columns with the output names are overwritten, and
    empty input returns no rows.

    ``block_pieces`` is the target number of pieces per suffix array, and ``batch_pieces`` is the
    number of pieces a task filters per batch. Both affect performance only.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    keyed_df = add_document_key(documents)
    piece_repeats_df, candidates_df = _split_repeats_and_candidates(
        stage(find_candidate_pieces(keyed_df, min_bytes, batch_pieces))
    )
    blocks_df = _build_blocks(keyed_df, candidates_df, min_bytes, block_pieces)
    block_repeats_df, block_candidates_df = _split_repeats_and_candidates(
        stage(_compare_in_blocks(blocks_df, min_bytes))
    )

    repeats_df = (
        piece_repeats_df.union(block_repeats_df)
        .union(_find_repeats_across_blocks(block_candidates_df))
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set(struct("start", "strings")).alias("repeats"))
    )
    return add_batch_columns(
        keyed_df.join(stage(repeats_df), KEY_COLUMNS, "left"),
        lambda texts, runs: _remove_repeated_runs(texts, runs, min_bytes),
        "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, "
        "kept_bytes binary",
        text_bytes("row.text"),
        "repeats",
        within="row",
    )


def _split_repeats_and_candidates(runs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split runs into confirmed repeats (null digest) and candidates that still need comparing."""
    return runs_df.where("digest IS NULL").select(*RUN_COLUMNS), runs_df.where(
        "digest IS NOT NULL"
    )


def _build_blocks(
    keyed_df: DataFrame, pieces_df: DataFrame, min_bytes: int, block_pieces: int
) -> DataFrame:
    """Extract each piece's text and group it by anchor into bounded blocks, in corpus order."""
    block_counts_df = pieces_df.groupBy("anchor").agg(
        ceil(F.count("*") / block_pieces).alias("blocks")
    )
    hot_anchors_df = stage(block_counts_df.where("blocks > 1"))
    pieces_with_counts_df = lookup_join(
        pieces_df, hot_anchors_df, ["anchor"], "left", salt="digest"
    )
    block_id = coalesce(pmod("digest", "blocks"), lit(_UNSPLIT)).alias("block")
    doc_pieces_df = pieces_with_counts_df.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct("start", "strings", "anchor", block_id)).alias("pieces")
    )

    def extract_pieces(
        texts: list[bytes], doc: pa.Array, version: pa.Array, pieces: pa.Array
    ) -> list:
        row, start, n_substrings, *block_key = unnest(pieces)
        positions = arrays.offsets([len(text) for text in texts])[row] + start
        piece_texts = arrays.iter_byte_slices(
            b"".join(texts), positions, positions + n_substrings + min_bytes - 1
        )
        return [
            doc.take(row),
            version.take(row),
            start,
            n_substrings,
            *block_key,
            list(piece_texts),
        ]

    schema = (
        f"{KEY_SCHEMA}, start int, strings int, anchor long, block long, text binary"
    )
    source_df = keyed_df.select(*KEY_COLUMNS, text_bytes("row.text")).join(
        doc_pieces_df, KEY_COLUMNS
    )
    piece_texts_df = flat_map_batches(
        source_df, extract_pieces, schema, "text", *KEY_COLUMNS, "pieces"
    )
    blocks_df = piece_texts_df.groupBy("anchor", "block").agg(
        sort_array(
            collect_set(struct(struct(*RUN_COLUMNS).alias("run"), "text"))
        ).alias("pieces")
    )
    # Suffix sorting is vectorized across blocks and is fastest when they are similar in size.
    return blocks_df.sortWithinPartitions(size("pieces")).select(
        concat_ws("", col("pieces.text").cast("array<string>"))
        .cast("binary")
        .alias("text"),
        col("pieces.run").alias("runs"),
        "anchor",
        (col("block") != _UNSPLIT).alias("is_split"),
    )


def _compare_in_blocks(blocks_df: DataFrame, min_bytes: int) -> DataFrame:
    """Find runs of repeated substrings within each block and return them with a null digest.

    For split anchors, also return the remaining substrings with a digest for cross-block comparison.
    """

    def find_repeats(
        texts: list[bytes], runs: pa.Array, anchor: pa.Array, is_split: pa.Array
    ) -> list:
        block_idx, doc, version, start, n_substrings = unnest(runs)
        data = b"".join(texts)
        piece_idx = np.arange(len(start)).repeat(n_substrings)
        positions = arrays.expand_ranges(
            arrays.offsets(n_substrings + min_bytes - 1)[:-1], n_substrings
        )
        is_repeat = _flag_repeated_strings(
            data, arrays.offsets([len(text) for text in texts]), positions, min_bytes
        )

        repeat_idx = np.flatnonzero(is_repeat)
        run_starts, run_lengths = arrays.runs(
            positions[repeat_idx] - np.arange(len(repeat_idx))
        )
        candidate_idx = np.flatnonzero(
            ~is_repeat & np.array(is_split.to_pylist())[block_idx[piece_idx]]
        )
        output_idx = np.concatenate([repeat_idx[run_starts], candidate_idx])
        return [
            doc[piece_idx[output_idx]],
            version[piece_idx[output_idx]],
            arrays.expand_ranges(start, n_substrings)[output_idx],
            np.concatenate([run_lengths, np.ones_like(candidate_idx)]),
            anchor.take(block_idx[piece_idx[output_idx]]),
            _prepend_nulls(
                len(run_starts),
                compute_digests(data, positions[candidate_idx], min_bytes),
            ),
        ]

    return flat_map_batches(
        blocks_df,
        find_repeats,
        PIECE_SCHEMA,
        *blocks_df.columns,
        slice_bytes=_SORT_BYTES,
    )


def _flag_repeated_strings(
    data: bytes, bounds: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag each substring at ``starts`` that also occurs at an earlier start in the same block."""
    offset_to_idx = np.full(len(data), -1, np.int32)
    offset_to_idx[starts] = np.arange(len(starts))
    order = offset_to_idx[suffix_arrays(data, bounds)]
    order = order[order >= 0]

    substrings = sliding_window_view(np.frombuffer(data, np.uint8), length)[
        starts[order]
    ]
    is_run_start = np.append(True, (substrings[1:] != substrings[:-1]).any(axis=1))
    is_run_start[np.searchsorted(starts, bounds[:-1])] = True
    is_repeat = np.ones(len(starts), bool)
    is_repeat[np.minimum.reduceat(order, np.flatnonzero(is_run_start))] = False
    return is_repeat


def _find_repeats_across_blocks(candidates_df: DataFrame) -> DataFrame:
    """Find substrings that are the first occurrence in their block but occur earlier in another."""
    join_keys = ["anchor", "digest"]
    duplicate_keys_df = stage(
        candidates_df.groupBy(*join_keys).count().where("count > 1").drop("count")
    )
    duplicates_df = stage(
        lookup_join(candidates_df, duplicate_keys_df, join_keys, salt="version")
    )
    release_snapshots(duplicate_keys_df)
    earliest_df = stage(
        duplicates_df.groupBy(*join_keys).agg(
            F.min(struct(*RUN_COLUMNS)).alias("first")
        )
    )
    joined_df = lookup_join(duplicates_df, earliest_df, join_keys, salt="version")
    return joined_df.where(struct(*RUN_COLUMNS) > col("first")).select(*RUN_COLUMNS)


def _remove_repeated_runs(texts: list[bytes], runs: pa.Array, min_bytes: int) -> list:
    row, start, n_substrings = unnest(runs)
    row, start, end = arrays.merge_spans(
        row, start, start + n_substrings + min_bytes - 1
    )
    return [
        [len(text) for text in texts],
        np.bincount(row, end - start, len(texts)).astype(np.int64),
        nest(len(texts), row, start=start, end=end),
        arrays.remove_spans(texts, row, start, end),
    ]


def _prepend_nulls(count: int, hashes: np.ndarray) -> pa.Array:
    return pa.concat_arrays(
        [pa.nulls(count, pa.int64()), pa.array(hashes.view(np.int64))]
    )
