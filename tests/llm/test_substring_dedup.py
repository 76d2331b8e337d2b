from collections import Counter

import pytest

from dealtally.llm import queries
from dealtally.llm.substring_dedup import deduplicate_passages, remove_repeated_passages
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_overlapping_texts,
    prose,
    table,
    words_of,
)
from tests.support import assert_same_rows, collect_tuples


def assert_matches_reference_dedup(spark, texts, length):
    def get_ngrams(words):
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    counts = Counter(ngram for text in texts for ngram in get_ngrams(words_of(text)))
    rows = collect_by_doc_id(remove_repeated_passages(documents(spark, texts), length))
    assert len(rows) == len(texts)
    for doc_id, words in enumerate(map(words_of, texts)):
        starts = (
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        )
        removed = {start + offset for start in starts for offset in range(length)}
        row = rows[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {
            start + offset for start, n in row.removed_spans for offset in range(n)
        } == removed
        assert words_of(row.kept_text) == [
            word for i, word in enumerate(words) if i not in removed
        ]


def test_query_matches_reference_sql(spark, corpus):
    support.assert_matches_reference_sql(
        queries.substring_dedup(spark, corpus), corpus, "substring_dedup"
    )


@pytest.mark.parametrize("length", [35, 6, 1])
def test_overlapping_periodic_and_edge_case_texts(spark, length):
    min_match = prose("edge", length)
    near_miss = " ".join(min_match.split()[1:])
    texts = [
        *generate_overlapping_texts(length, 200),
        *EDGE_CASE_TEXTS,
        min_match,
        f"x {min_match} y",
        f"z {near_miss} w",
    ]
    assert_matches_reference_dedup(spark, texts, length)


def test_two_word_vocabulary_with_frequent_branching(spark):
    texts = [" ".join(prose(seed, 40, "ab").replace(" ", "")) for seed in range(150)]
    assert_matches_reference_dedup(spark, texts, 17)


def test_high_frequency_passage_and_very_long_text(spark, no_broadcasts):
    passage = prose("shared", 50)
    long_text = prose("long", 100_000)
    texts = [f"{prose(n, 12)} {passage} {prose(-n, 12)}" for n in range(1, 1500)]
    assert_matches_reference_dedup(
        spark, [*texts, f"{long_text} {long_text[5000:5600]}"], 35
    )


def test_deduplication_preserves_whitespace_and_schema(spark):
    passage = prose(1, 40)
    duplicate_text = prose(2, 40)
    rows = [
        (1, f"Title\n\n{passage}\n  end\n", 0),
        (None, f"{passage} tail", 0),
        (2, " untouched\ttext ", 0),
        (3, None, None),
        (4, duplicate_text, 0),
        (4, duplicate_text, 0),
    ]
    df = table(spark, rows, "doc_id long, text string, n_chars long")
    df = support.with_clashing_columns(df, "n_words", "kept_text")
    deduped_df = deduplicate_passages(df, length_column="n_chars")
    assert deduped_df.dtypes == df.dtypes
    expected = [(1, "Title\n\nend\n", 11), (None, "tail", 4), *rows[2:4]]
    actual = collect_tuples(deduped_df, "doc_id", "text", "n_chars", "n_words")
    assert_same_rows(actual, [(*row, "mine") for row in expected])


def test_preserves_extra_columns(spark):
    df = documents(spark, generate_overlapping_texts(2, 20))
    support.assert_columns_pass_through(remove_repeated_passages, df, "n_removed")


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
