"""Benchmark decontamination tests. All questions and answers are synthetic."""

import re

import pytest

from dealtally.llm import queries
from dealtally.llm.decontamination import drop_contaminated, find_contamination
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

ITEMS_SCHEMA = "item_id long, text string"


def normalize_and_tokenize(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", support.ascii_lower(text))


def reference_contamination_search(text, items, window_words=10):
    words = normalize_and_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = normalize_and_tokenize(item)
        n = min(len(item), window_words)
        ngrams = {
            tuple(item[start : start + n]) for start in range(len(item) - n + 1) if item
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def test_query_matches_reference_sql(spark, corpus):
    result = queries.benchmark_contamination(spark, corpus)
    assert result.where("contaminated").count() > 0
    support.assert_matches_reference_sql(result, corpus, "benchmark_contamination")


@pytest.mark.parametrize("automaton_bytes", [100_000, 700])
def test_edge_cases_match_reference_with_single_or_multiple_scans(
    spark, automaton_bytes
):
    texts = generate_overlapping_texts(4, 60)
    items = [(i * 7, text[:200].upper()) for i, text in enumerate(texts[:8])]
    items += [
        (100, "two, WORDS"),
        (100, "one"),
        (9, "one"),
        (None, "12 34"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "😀😀"), (6, "la la"), items[0]]
    texts += [
        *EDGE_CASE_TEXTS,
        "someone",
        "two",
        "words",
        f"{prose(0, 30_000)} two-words",
    ]
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    result = find_contamination(
        documents(spark, texts), benchmark_df, automaton_bytes=automaton_bytes
    )
    expected = [
        (doc_id, *reference_contamination_search(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_tuples(result, "doc_id", "n_words", "n_hit", "item_ids"), expected
    )


@pytest.mark.parametrize("window_words", [1, 2, 5, 10])
def test_item_excerpts_match_reference_at_every_offset_and_length(spark, window_words):
    words = [f"w{i}" for i in range(23)]
    items = [(1, " ".join(words)), (2, " ".join(words[6:11]))]
    texts = [
        " ".join(words[start:end]) for start in range(23) for end in range(start, 24)
    ]
    texts += [" ".join(words[:7]), " ".join(words[7:14])]
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    result = find_contamination(
        documents(spark, texts), benchmark_df, window_words=window_words
    )
    expected = [
        (doc_id, *reference_contamination_search(text, items, window_words))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_tuples(result, "doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_megabyte_scale_benchmark_uses_single_scan(spark):
    items = [(item_id, prose(item_id, 100)) for item_id in range(3_000)]
    assert sum(len(text) for _, text in items) > 1_900_000
    df = documents(spark, [items[2_999][1], prose("clean", 100)]).coalesce(1)
    result = find_contamination(df, table(spark, items, ITEMS_SCHEMA))
    assert result.inputFiles() == []
    assert_same_rows(
        collect_tuples(result, "n_hit", "item_ids"), [(100, ["2999"]), (0, [])]
    )


def test_spans_are_byte_offsets_into_original_text(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = table(
        spark, [("q1", "Which café lies on Mount Zorp?", "The Blue Newt")], schema
    )
    text = "Ünïcödé first… Quiz:  WHICH café\nlies on   mount-Zorp?! Well, (the blue newt)."
    row = find_contamination(
        documents(spark, [text]), benchmark_df, ["question", "answer"]
    ).first()
    matches = [text.encode()[span.start : span.end].decode() for span in row.hit_spans]
    assert matches == ["WHICH café\nlies on   mount-Zorp", "the blue newt"]
    assert row.item_ids == ["q1"]


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [(1, "a blue newt"), (2, "blue"), (2, "blue"), (None, "newt"), (3, None)]
    df = support.with_clashing_columns(table(spark, rows), "n_hit", "item_ids")
    clean_df = drop_contaminated(df, table(spark, [(1, "Blue newt")], ITEMS_SCHEMA))
    assert clean_df.dtypes == df.dtypes
    assert_same_rows(collect_tuples(clean_df, "doc_id", "text"), rows[1:])


def test_preserves_extra_columns(spark):
    benchmark_df = table(spark, [(1, "one")], ITEMS_SCHEMA)
    support.assert_columns_pass_through(
        lambda df: find_contamination(df, benchmark_df),
        documents(spark, EDGE_CASE_TEXTS),
        "item_ids",
    )


def test_empty_tables(spark):
    benchmark_df = table(spark, [(1, "one")], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
    row = collect_by_doc_id(
        find_contamination(documents(spark, ["one"]), table(spark, [], ITEMS_SCHEMA))
    )[0]
    assert (row.n_words, row.n_hit, row.item_ids, row.hit_spans) == (1, 0, [], [])
