import pytest
from pyspark.sql.functions import count, count_distinct, every

import corpus_pipeline
from dealtally.llm.frames import stage
from tests.llm import support
from tests.llm.support import collect_by_doc_id, prose, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = table(spark, [(1, prose("item", 20))], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_stages_drop_expected_rows_and_preserve_clean_documents(spark, folder):
    original = prose("original", 3000)
    passage = prose("passage", 60)
    texts = {
        1: "Kept  as\nit is. " + prose(1, 80),
        2: prose(2, 100_000),
        None: prose(3, 80),
        10: None,
        11: "",
        12: "404 :-(",
        20: original,
        21: original,
        22: original + " kalo",
        30: f"{prose(30, 90)} {passage}",
        31: f"{passage}\n{prose(31, 90)}",
        32: passage,
        40: f"{prose(40, 50)} {prose('item', 12)}",
    }
    rows = [
        (n, text, "xx" if n != 1 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    df = table(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    df = support.with_clashing_columns(
        df, "lang_score", "n_removed", "n_hit", "n_tokens"
    )

    *filters, (_, tokenize) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    input_dtypes = df.dtypes
    for (_, run_stage), dropped_ids in zip(
        filters, [{10, 11, 12}, {21, 22}, {32}, {40}], strict=True
    ):
        df = stage(run_stage(spark, df, folder))
        remaining_ids = remaining_ids - dropped_ids
        assert collect_by_doc_id(df).keys() == remaining_ids
        assert df.dtypes == input_dtypes

    result = tokenize(spark, df, folder).collect()
    expected = {n: texts[n] for n in (1, 2, None, 20)}
    expected |= {30: prose(30, 90) + " ", 31: prose(31, 90)}
    assert len(result) == len(expected)
    for row in result:
        assert (row.text, row.n_chars) == (
            expected[row.doc_id],
            len(expected[row.doc_id]),
        )
        assert row.round_trips and row.n_tokens == len(row.token_ids) > 0


@pytest.mark.parametrize(("number", "kept"), [(0, 0), (1, 1), (2, 3), (3, 3), (4, 3)])
def test_each_stage_handles_null_rows(spark, folder, number, kept):
    rows = [(None,) * 5, (None,) * 5, (1, "", None, None, None)]
    _, run_stage = corpus_pipeline.STAGES[number]
    assert (
        len(run_stage(spark, table(spark, rows, DOCUMENTS_SCHEMA), folder).collect())
        == kept
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_deduplicates_sample_corpus(spark, small_corpus):
    summary_df = corpus_pipeline.run(spark, small_corpus).agg(
        count("*"), count_distinct("text"), every("round_trips")
    )
    row_count, distinct_count, round_trips = summary_df.first()
    assert 150 < row_count == distinct_count < 200 and round_trips
