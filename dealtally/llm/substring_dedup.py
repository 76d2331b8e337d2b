"""Word-level passage deduplication using a compacted de Bruijn graph of the corpus.

Graph edges are word k-mers about half a window long. Each text is a walk over the minimizer k-mers
of its windows. Consecutive minimizers overlap or are adjacent, so a walk determines its text.
See Ye et al., "Exploiting Sparseness in de novo Genome Assembly" (2012).

1. Count the edges and drop those that occur only once.
2. Use a self-join to merge consecutive edges where no walk enters or leaves between them. Keep
   only the two endpoints of each such nonbranching path, and join them back to the documents.
3. Every walk through a path covers the same text, so a window contained in a path is a duplicate.
   Windows that extend beyond their path are read from the source text and counted.

Counts are partially aggregated before the shuffle, so a passage that appears in a third of all
documents costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    every,
    greatest,
    least,
    length,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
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
from dealtally.llm.words import Words
from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join
from dealtally.runtime import release_snapshots

WINDOW_WORDS = 35


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and the deduplicated ``kept_text``.

    Words are split on ASCII whitespace. A word is removed if it is in a window of ``window_words``
    words that also occurs at another position, in the same or another document. All occurrences
    are removed, including the first. Spans are the maximal runs of removed words. Each is removed
    along with its trailing whitespace, and the rest of the text is unchanged.

    Null text is treated as empty. Texts shorter than a window are unchanged, and long texts are
    searched in full. Each row is a separate document regardless of its id, so duplicate rows count
    as repeats of each other. Existing columns with the output names are overwritten, and empty
    input returns no rows.
    """
    return _add_removal_columns(add_document_key(documents), window_words, col("row"))


def deduplicate_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` computed by :func:`remove_repeated_passages`.

    Documents with all words removed are dropped, and those with none removed are unchanged. If
    ``length_column`` exists, it is updated to the character count of each modified text.
    """
    deduped_df = _add_removal_columns(
        add_document_key(documents), window_words, struct("row")
    )
    is_unchanged = col("n_removed") == 0
    updates = {"text": col("kept_text"), length_column: length("kept_text")}
    row = col("row")
    for name in updates.keys() & set(documents.columns):
        row = row.withField(
            name, when(is_unchanged, col("row")[name]).otherwise(updates[name])
        )
    should_keep = is_unchanged | (col("n_removed") < col("n_words"))
    return deduped_df.where(should_keep).select(row.alias("row")).select("row.*")


def _add_removal_columns(
    keyed_df: DataFrame, window_words: int, passthrough: Column
) -> DataFrame:
    """Return the ``passthrough`` fields plus the output columns of :func:`remove_repeated_passages`."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    edge_words = window_words // 2 + 1
    steps_df = stage(_build_edge_walks(keyed_df, window_words, edge_words))
    endpoints_df = _find_path_endpoints(steps_df)
    paths_df = stage(
        _collect_document_paths(steps_df, endpoints_df, window_words - edge_words)
    )
    release_snapshots(steps_df, endpoints_df)
    texts_df = keyed_df.select(*KEY_COLUMNS, text_bytes("row.text"))
    unique_df = stage(
        _find_unique_windows(texts_df.join(paths_df, KEY_COLUMNS), window_words)
    )
    return add_batch_columns(
        keyed_df.join(paths_df, KEY_COLUMNS, "left")
        .join(unique_df, KEY_COLUMNS, "left")
        .withColumn("passing", passthrough),
        lambda *columns: _remove_repeated_windows(*columns, window_words),
        "n_words long, n_removed long, "
        "removed_spans array<struct<first_word: long, n_words: long>>, kept_text binary",
        text_bytes("row.text"),
        "paths",
        "unique",
        within="passing",
    ).withColumn("kept_text", col("kept_text").cast("string"))


def _build_edge_walks(
    keyed_df: DataFrame, window_words: int, edge_words: int
) -> DataFrame:
    """Return one row per step in each document's walk through the graph.

    ``edge`` starts at word offset ``at``, and the ``next`` edge starts ``gap`` words later. The
    edge is the minimizer of ``windows`` windows, the first of which starts ``lead`` words before
    it. ``gap`` is 0 for the last step of a walk.
    """

    def build_steps(texts: list[bytes], doc: pa.Array, version: pa.Array) -> list:
        words = Words(texts)
        kmers = arrays.hash_ngrams(words.hashes(), edge_words)
        starts = arrays.window_starts(words.bounds, window_words)
        positions, first_window, n_windows = arrays.winnow(
            kmers, starts, window_words - edge_words + 1
        )
        row, word_idx = arrays.locate_positions(words.bounds, positions)
        edge = kmers[positions].view(np.int64)
        gap = np.where(
            np.diff(row, append=-1) == 0, np.roll(positions, -1) - positions, 0
        )
        location_columns = [
            doc.take(row),
            version.take(row),
            word_idx,
            positions - first_window,
            n_windows,
        ]
        return [*location_columns, edge, np.roll(edge, -1), gap]

    schema = (
        f"{KEY_SCHEMA}, at int, lead int, windows int, edge long, next long, gap int"
    )
    return flat_map_batches(
        keyed_df, build_steps, schema, text_bytes("row.text"), *KEY_COLUMNS
    )


def _find_path_endpoints(steps_df: DataFrame) -> DataFrame:
    """Find repeated edges that start (``opens``) and/or end (``closes``) a nonbranching path."""
    has_single_successor = (F.min("next") == F.max("next")) & (
        F.min("gap") == F.max("gap")
    )
    edge_counts_df = steps_df.groupBy("edge").agg(
        count("*").alias("walks"),
        when(has_single_successor & (F.min("gap") > 0), F.min("next")).alias("next"),
    )
    edges_df = stage(edge_counts_df.where("walks > 1"))

    # If an edge has a single successor with the same walk count, there is no branch between them.
    successors_df = edges_df.select(col("edge").alias("next"), "walks")
    merged_df = lookup_join(
        edges_df.dropna(), successors_df, ["next", "walks"], salt="edge"
    )
    flag_dfs = [
        edges_df.select("edge", lit(True).alias("opens"), lit(True).alias("closes")),
        merged_df.selectExpr(
            "stack(2, edge, true, false, next, false, true) AS (edge, opens, closes)"
        ),
    ]
    edge_flags_df = (
        union_by_name(flag_dfs)
        .groupBy("edge")
        .agg(*(every(c).alias(c) for c in ("opens", "closes")))
    )
    endpoints_df = stage(edge_flags_df.where("opens OR closes"))
    release_snapshots(edges_df)
    return endpoints_df


def _collect_document_paths(
    steps_df: DataFrame, endpoints_df: DataFrame, max_edge_offset: int
) -> DataFrame:
    """Collect each document's ``paths`` as ranges of window start offsets.

    Windows in ``[first, end)`` have their minimizer on the path, and windows in
    ``[inside, outside)`` are fully contained in it.
    """

    def collect_sorted(flag_column: str, window: Column) -> Column:
        step = struct("at", window.alias("window"))
        return sort_array(collect_set(when(col(flag_column), step)))

    def build_path(first_step: Column, last_step: Column) -> Column:
        contained_start = least(first_step.at, last_step.window)
        return struct(
            first_step.window.alias("first"),
            contained_start.alias("inside"),
            greatest(contained_start, last_step.at - max_edge_offset + 1).alias(
                "outside"
            ),
            last_step.window.alias("end"),
        )

    start = col("at") - col("lead")
    paths = zip_with(
        collect_sorted("opens", start),
        collect_sorted("closes", start + col("windows")),
        build_path,
    )
    return (
        lookup_join(steps_df, endpoints_df, ["edge"], salt="version")
        .groupBy(*KEY_COLUMNS)
        .agg(paths.alias("paths"))
    )


def _find_unique_windows(df: DataFrame, window_words: int) -> DataFrame:
    """Find each document's windows that extend beyond a path and occur only once in the corpus.

    All occurrences of a window have the same position relative to the same path, so counting only
    these boundary windows is exact. A unique window has a single location, which avoids joining
    the counts back.
    """

    def hash_boundary_windows(
        texts: list[bytes], doc: pa.Array, version: pa.Array, paths: pa.Array
    ) -> list:
        row, start, contained_start, contained_end, end = unnest(paths)
        counts = np.concatenate([contained_start - start, end - contained_end])
        row = np.tile(row, 2).repeat(counts)
        word_idx = arrays.expand_ranges(np.append(start, contained_end), counts)
        words = Words(texts)
        normalized, word_offsets = words.single_spaced()
        positions = words.bounds[row] + word_idx
        windows = arrays.iter_byte_slices(
            normalized, word_offsets[positions], word_offsets[positions + window_words]
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, windows)), np.int64
        )
        return [
            doc.take(row),
            version.take(row),
            word_idx,
            digests[0::2],
            digests[1::2],
        ]

    schema = f"{KEY_SCHEMA}, at int, high long, low long"
    return (
        flat_map_batches(
            df, hash_boundary_windows, schema, "text", *KEY_COLUMNS, "paths"
        )
        .groupBy("high", "low")
        .agg(
            count("*").alias("uses"),
            *(F.max(name).alias(name) for name in (*KEY_COLUMNS, "at")),
        )
        .where("uses = 1")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list(struct("at")).alias("unique"))
    )


def _remove_repeated_windows(
    texts: list[bytes], paths: pa.Array, unique_windows: pa.Array, window_words: int
) -> list:
    words = Words(texts)
    is_repeated = np.zeros(words.bounds[-1], bool)
    row, start, _, _, end = unnest(paths)
    is_repeated[arrays.expand_ranges(words.bounds[row] + start, end - start)] = True
    row, word_idx = unnest(unique_windows)
    is_repeated[words.bounds[row] + word_idx] = False

    row, start = arrays.locate_positions(words.bounds, np.flatnonzero(is_repeated))
    row, start, end = arrays.merge_spans(row, start, start + window_words)
    return [
        words.counts,
        np.bincount(row, end - start, len(texts)).astype(np.int64),
        nest(len(texts), row, first_word=start, n_words=end - start),
        arrays.remove_spans(
            texts, row, words.start_of(row, start), words.start_of(row, end)
        ),
    ]
