"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents get the same normalisation: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes a single space. The automaton indexes *seeds* of half a
window, spaced so that every window contains one; short items are indexed whole. This needs about
one state per benchmark byte, versus ten for indexing all overlapping windows. A single scan of the
normalised text finds the seeds, and the windows around each seed are then verified by exact match.
The documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, struct

from dealtally.llm.arrays import iter_byte_slices, locate_positions, merge_spans
from dealtally.llm.frames import add_batch_columns, nest, stage, text_bytes, unnest
from dealtally.llm.words import ALPHANUMERIC, Words
from dealtally.operators.ranking import add_running_totals
from dealtally.runtime import release_snapshots, releasing_snapshots

WINDOW_WORDS = 10
_SPANS_TYPE = "array<struct<first_word: long, n_words: long, start: long, end: long>>"


@releasing_snapshots
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = 3_000_000,
) -> DataFrame:
    """Find benchmark matches and add ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans``.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, e.g. question and answer.
    A window is ``window_words`` consecutive words of one field, or the whole field if shorter. A
    document word is a hit if it falls inside a matched window. ``hit_spans`` holds the maximal
    runs of hits, with ``start`` and ``end`` as UTF-8 byte offsets into the original text.
    ``item_ids`` holds the distinct ids of the matched items as sorted strings.

    Null and empty texts have no words and match nothing; long texts are never truncated. Items
    with a null id produce hits but are omitted from ``item_ids``. Duplicate documents get identical
    results, existing output columns are overwritten, and either input may be empty.

    Each automaton indexes ``automaton_bytes`` of benchmark text, give or take one item, and uses up
    to about 100 times that much memory per Python worker. Larger benchmarks need one extra scan per
    ``automaton_bytes``, which does not change the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    empty_matches = {
        "item_ids": array().cast("array<string>"),
        "hit_spans": array().cast(_SPANS_TYPE),
    }
    result_df = input_df = documents.withColumns(empty_matches)
    for batch_idx, items in enumerate(
        _batch_benchmark_items(benchmark, fields, automaton_bytes)
    ):
        if batch_idx:
            previous_df, input_df = input_df, stage(result_df)
            release_snapshots(previous_df)
        result_df = _scan(input_df, items, window_words)
    return result_df


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the documents with no :func:`find_contamination` hits, with columns unchanged."""
    packed_df = documents.select("text", struct("*").alias("row"))
    return (
        find_contamination(packed_df, benchmark, **options)
        .where("n_hit = 0")
        .select("row.*")
    )


def _batch_benchmark_items(
    benchmark: DataFrame, fields: Sequence[str], batch_bytes: int
) -> Iterator[list[Row]]:
    """Yield ``item_id`` and ``text`` rows in one or more batches of about ``batch_bytes``."""
    text_col = explode(array(*map(text_bytes, fields))).alias("text")
    items_df = benchmark.select(col("item_id").cast("string"), text_col).distinct()
    item_bytes = length("text") + 1
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= batch_bytes:
        yield items_df.collect()
        return
    cumulative_df = stage(
        add_running_totals(items_df, ["item_id", "text"], through=item_bytes)
    )
    for start in range(0, total_bytes, batch_bytes):
        yield cumulative_df.where(
            col("through").between(start + 1, start + batch_bytes)
        ).collect()


def _scan(documents: DataFrame, items: list[Row], window_words: int) -> DataFrame:
    """Merge the matches for ``items`` into the existing ``item_ids`` and ``hit_spans``."""
    broadcast_matcher = documents.sparkSession.sparkContext.broadcast(
        _WindowMatcher(items, window_words)
    )

    def scan_batch(texts: list[bytes], item_ids: pa.Array, spans: pa.Array) -> list:
        matcher = broadcast_matcher.value
        words = Words(texts, ALPHANUMERIC)
        row_indices, starts, lengths, window_ids = matcher.matches(words)

        ids_by_row = [set(previous_ids) for previous_ids in item_ids.to_pylist()]
        for row_idx, window_id in set(zip(row_indices.tolist(), window_ids.tolist())):
            ids_by_row[row_idx].update(matcher.windows.item_ids[window_id])
        row_indices, starts, lengths = map(
            np.concatenate, zip((row_indices, starts, lengths), unnest(spans))
        )
        row_indices, starts, ends = merge_spans(row_indices, starts, starts + lengths)
        byte_offsets = {
            "start": words.start_of(row_indices, starts),
            "end": words.end_of(row_indices, ends - 1),
        }
        return [
            words.counts,
            np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64),
            [sorted(ids - {None}) for ids in ids_by_row],
            nest(
                len(texts),
                row_indices,
                first_word=starts,
                n_words=ends - starts,
                **byte_offsets,
            ),
        ]

    schema = (
        f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_TYPE}"
    )
    return add_batch_columns(
        documents, scan_batch, schema, text_bytes(), "item_ids", "hit_spans"
    )


class _WindowIndex(NamedTuple):
    """Maps each distinct window to an id, and each window id to the items that contain it."""

    numbers: dict[bytes, int]
    item_ids: list[list[str | None]]


class _WindowMatcher:
    """Matches benchmark windows. Only the items are broadcast; workers build the indexes lazily."""

    def __init__(self, items: list[Row], window_words: int) -> None:
        self._items = items
        self._window_words = window_words
        self._seed_words = (window_words + 1) // 2
        # A seed can start at this many positions in a window, so this stride covers every window.
        self._stride = window_words - self._seed_words + 1

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """The seed automaton, which reports the word count of each matched seed."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for _, seed in self._phrases(self._seed_words, self._stride):
            automaton.add_word(" " + seed.decode("latin-1"), seed.count(b" "))
        automaton.make_automaton()
        return automaton

    @cached_property
    def windows(self) -> _WindowIndex:
        ids_by_window = defaultdict(list)
        for item_id, window in self._phrases(self._window_words, 1):
            ids_by_window[window].append(item_id)
        return _WindowIndex(
            {window: i for i, window in enumerate(ids_by_window)},
            list(ids_by_window.values()),
        )

    def matches(self, words: Words) -> list[np.ndarray]:
        """Return the row index, first word index, word count and window id of every match."""
        normalised, word_offsets = words.single_spaced()
        seed_hits = (
            self.automaton.iter(" " + normalised.decode("latin-1"))
            if len(self.automaton)
            else ()
        )
        end_offsets, lengths = (
            np.fromiter(chain.from_iterable(seed_hits), np.int64).reshape(-1, 2).T
        )
        starts = np.searchsorted(word_offsets, end_offsets) - lengths

        # A seed hit is either a whole short item or part of one of the surrounding windows.
        window_starts = np.unique(
            (starts[lengths == self._seed_words, None] - range(self._stride)).clip(0)
        )
        starts, ends = np.append(starts, window_starts), np.append(
            starts + lengths, window_starts + self._window_words
        )
        in_bounds = ends <= words.bounds[locate_positions(words.bounds, starts)[0] + 1]
        starts, ends = starts[in_bounds], ends[in_bounds]

        id_by_window = self.windows.numbers
        ngrams = iter_byte_slices(normalised, word_offsets[starts], word_offsets[ends])
        window_ids = np.fromiter(
            (id_by_window.get(ngram, -1) for ngram in ngrams), np.int64
        )
        columns = *locate_positions(words.bounds, starts), ends - starts, window_ids
        return [column[window_ids >= 0] for column in columns]

    def _phrases(
        self, ngram_size: int, stride: int
    ) -> Iterator[tuple[str | None, bytes]]:
        """Yield ``(item_id, ngram)`` every ``stride`` words. Short items are yielded whole."""
        for item in self._items:
            words = bytes(item.text).translate(ALPHANUMERIC).split()
            width = (
                ngram_size if len(words) >= self._window_words else max(len(words), 1)
            )
            for start in range(0, len(words) - width + 1, stride):
                yield item.item_id, b" ".join(words[start : start + width]) + b" "
