import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealtally.llm import queries
from dealtally.llm.arrays import offsets
from dealtally.llm.suffix_array import suffix_arrays
from dealtally.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_overlapping_texts,
    prose,
    table,
)
from tests.support import assert_same_rows, collect_tuples


def reference_dedup(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def assert_matches_reference_dedup(spark, texts, length, **options):
    rows = collect_by_doc_id(
        remove_repeated_bytes(documents(spark, texts), length, **options)
    )
    assert len(rows) == len(texts)
    for doc_id, (spans, kept_bytes) in enumerate(reference_dedup(texts, length)):
        row = rows[doc_id]
        assert ([tuple(span) for span in row.removed_spans], row.kept_bytes) == (
            spans,
            kept_bytes,
        )
        assert row.n_bytes - row.n_removed == len(kept_bytes)


def small_alphabet_bytes(alphabet):
    return st.lists(st.sampled_from(alphabet), max_size=80).map(bytes)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        small_alphabet_bytes(b"ab") | small_alphabet_bytes(b"\x00a\xff") | st.binary(),
        max_size=5,
    )
)
def test_suffix_arrays_sort_the_suffixes_of_each_text(texts):
    bounds = offsets([len(text) for text in texts])
    expected = [
        start + offset
        for text, start in zip(texts, bounds)
        for _, offset in sorted((text[offset:], offset) for offset in range(len(text)))
    ]
    assert suffix_arrays(b"".join(texts), bounds).tolist() == expected


def test_query_matches_brute_force(spark, small_corpus):
    rows = sorted(
        support.read_rows(small_corpus, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, reference_dedup([row["text"] for row in rows], 100)
        )
        for n_bytes in [len(row["text"].encode())]
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, small_corpus), expected)


@pytest.mark.parametrize(
    ("length", "block_pieces", "batch_pieces"),
    [(100, 64, 1 << 20), (100, 2, 500), (13, 5, 4000)],
)
def test_overlapping_periodic_and_edge_case_texts(
    spark, length, block_pieces, batch_pieces
):
    min_match = "".join(random.Random(1).choices("abcdefgh", k=length))
    texts = [
        *generate_overlapping_texts(length, 150),
        *EDGE_CASE_TEXTS,
        "a" * 500,
        "é" * 300,
        min_match,
        min_match[1:],
        f"<{min_match}>",
    ]
    options = {"block_pieces": block_pieces, "batch_pieces": batch_pieces}
    assert_matches_reference_dedup(spark, texts, length, **options)


def test_high_frequency_passage_and_very_long_text(spark, no_broadcasts):
    passage = prose("shared", 25)
    long_text = prose("long", 100_000)
    texts = [f"{prose(n, 12)} {passage} {prose(-n, 12)}" for n in range(1, 1500)]
    assert_matches_reference_dedup(
        spark, [*texts, long_text + long_text[5000:5300]], 100
    )


def test_large_periodic_text_is_reduced_to_one_period(spark):
    result = remove_repeated_bytes(documents(spark, ["ab" * 2_000_000]))
    assert collect_tuples(result, "kept_bytes") == [(b"ab",)]


def test_matches_do_not_cross_document_boundaries(spark):
    text = prose(5, 40)[:150]
    assert_matches_reference_dedup(spark, [text[:75], text[75:], text], 100)


def test_null_ids_sort_last_and_duplicate_rows_count_once(spark):
    text = prose(6, 60)
    df = table(spark, [(None, text), (9, text), (-3, text), (-3, text)])
    result = remove_repeated_bytes(support.with_clashing_columns(df, "n_removed"))
    n_bytes = len(text.encode())
    expected = [
        (None, n_bytes, "mine"),
        (9, n_bytes, "mine"),
        (-3, 0, "mine"),
        (-3, 0, "mine"),
    ]
    assert_same_rows(collect_tuples(result, "doc_id", "n_removed", "repeats"), expected)
    assert set(support.CLASHING_NAMES) <= set(result.columns)


def test_duplicate_rows_with_shared_passages_match_single_row_result(spark):
    texts = generate_overlapping_texts(8, 40)
    rows = list(enumerate(texts))
    df = table(spark, sorted(rows * 2) + rows)
    expected = [
        (n, kept_bytes) for n, (_, kept_bytes) in enumerate(reference_dedup(texts, 100))
    ]
    result = remove_repeated_bytes(df, batch_pieces=500)
    assert_same_rows(collect_tuples(result, "doc_id", "kept_bytes"), expected * 3)


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
