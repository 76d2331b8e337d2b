"""Language, toxicity and quality classifier tests. The languages, insults and spam are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from dealtally.llm import language_id, queries, toxicity
from dealtally.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from dealtally.llm.quality import judge_quality, train_quality
from dealtally.llm.toxicity import ClassModels, score_toxicity, train_toxicity
from dealtally.llm.training import draw_training_sample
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

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu"),
    "bb": ("ak", "ol", "im", "ut"),
    "cc": ("жа", "ло", "ю"),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def insulting(seed, word_count):
    words = prose(seed, word_count).split()
    rng = random.Random(seed)
    words[::20] = rng.choices(["gronk", "blerg", "snurf"], k=len(words[::20]))
    return " ".join(words)


def junk(seed, word_count):
    return prose(seed, word_count).replace(" ", "$$$ | ")


def make_binary_dataset(spark, make_negative, make_positive, label_column):
    rows = [
        (n, (make_negative, make_positive)[n % 2](n, 100), n % 2) for n in range(80)
    ]
    rows += [
        (80, None, 1),
        (81, "", 0),
        (82, make_positive(0, 9), None),
        (None, make_negative(0, 9), 1),
        rows[0],
    ]
    df = table(spark, rows, f"doc_id long, text string, {label_column} int")
    return support.with_clashing_columns(df.drop(label_column)), df.drop("text")


def held_out(spark, predictions_df, data_dir, table_name):
    labels_df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return predictions_df.where("held_out").join(labels_df, "doc_id").toPandas()


@pytest.fixture(scope="module")
def language_model(spark):
    languages = list(SYLLABLES)
    rows = [
        (n, prose(n, 60, SYLLABLES[languages[n % 3]]), languages[n % 3])
        for n in range(60)
    ]
    rows += [(60, None, "dd"), (61, "unlabelled", None), (None, "no id", "ee"), rows[0]]
    labelled_df = support.with_clashing_columns(table(spark, rows, LABELLED_SCHEMA))
    return train_language_model(labelled_df, steps=150)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return train_toxicity(*make_binary_dataset(spark, prose, insulting, "toxic"))


@pytest.fixture(scope="module")
def quality_model(spark):
    return train_quality(*make_binary_dataset(spark, junk, prose, "quality"))


def test_training_sample_is_bounded_and_ignores_ids_partitioning_and_duplicates(spark):
    rows = [
        (n, prose(n % 700, 30), "common" if n % 700 > 20 else "rare")
        for n in range(1400)
    ]
    df = table(spark, [*rows, (-1, prose(0, 50_000), "rare")], LABELLED_SCHEMA)
    sample = draw_training_sample(df, df, "lang", 40_000)
    assert 20_000 < sum(map(len, sample.texts)) <= 40_000
    assert len(set(sample.texts)) == len(sample.texts)
    assert sample.classes == ["common", "rare"] and sample.labels.sum() == 22
    assert sample.weights.sum() == pytest.approx(701)
    shuffled_df = df.repartition(3).withColumn("doc_id", -col("doc_id"))
    assert (
        draw_training_sample(shuffled_df, shuffled_df, "lang", 40_000).texts
        == sample.texts
    )


@pytest.mark.parametrize(
    "query",
    [queries.language_predictions, queries.toxicity_scores, queries.quality_verdicts],
)
def test_held_out_labels_do_not_leak_into_scores(spark, small_corpus, tmp_path, query):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    for name, overrides in {
        "documents": {"lang": "xx"},
        "labels": {"toxic": 1, "quality": 0},
    }.items():
        updates = {
            c: when(is_held_out, value).otherwise(col(c))
            for c, value in overrides.items()
        }
        relabelled_df = spark.read.parquet(
            f"{small_corpus}/{name}.parquet"
        ).withColumns(updates)
        relabelled_df.write.parquet(f"{tmp_path}/{name}.parquet")
    data_dirs = small_corpus, str(tmp_path)
    baseline, relabelled = (
        query(spark, path).orderBy("doc_id").toPandas() for path in data_dirs
    )
    assert np.allclose(baseline.score, relabelled.score, atol=1e-5)


def test_language_accuracy_on_held_out_documents(spark, corpus):
    rows = held_out(
        spark, queries.language_predictions(spark, corpus), corpus, "documents"
    )
    assert (rows.lang_pred == rows.lang).mean() >= 0.97
    assert rows.score.between(0, 1).all()


def test_language_id_on_edge_case_mixed_and_very_long_texts(spark, language_model):
    mostly_bb = prose(1, 2_000, SYLLABLES["aa"]) + prose(2, 100_000, SYLLABLES["bb"])
    texts = [None, "", "12 34 !!", "😀", prose(99, 8, SYLLABLES["cc"]), mostly_bb, "x"]
    rows = collect_by_doc_id(identify_language(documents(spark, texts), language_model))
    assert [(rows[n].lang_pred, rows[n].lang_score) for n in range(4)] == [
        ("und", 0)
    ] * 4
    assert [rows[n].lang_pred for n in (4, 5)] == ["cc", "bb"]
    assert rows[6].lang_pred in language_model.languages == list(SYLLABLES)


def test_language_filter_rejects_mixed_and_non_alphabetic_texts(spark, language_model):
    clean = prose(99, 50, SYLLABLES["bb"])
    mixed = " ".join(
        prose(7, 500, syllables)[:1200] for syllables in SYLLABLES.values()
    )
    rows = [(None, clean), (1, clean), (1, clean), (2, mixed), (3, "123"), (4, None)]
    assert_same_rows(
        filter_by_language_score(table(spark, rows), language_model, 0.6), rows[:3]
    )


def test_language_without_labels_is_undetermined(spark):
    df = table(spark, [(1, "text", None), (2, "123", None)], LABELLED_SCHEMA)
    result = identify_language(df, train_language_model(df))
    assert_same_rows(
        collect_tuples(result, "doc_id", "lang_pred"), [(1, "und"), (2, "und")]
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial = language_id._Network.initial(3, rng)
    network = language_id._Network(*(weights.astype(float) for weights in initial))
    windows = rng.integers(0, 256, (4, 132))
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        max_idx = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_idx] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_idx], rel=1e-3
        )


def test_toxicity_on_held_out_documents(spark, large_corpus):
    rows = held_out(
        spark, queries.toxicity_scores(spark, large_corpus), large_corpus, "labels"
    )
    assert rows.predicted[rows.toxic == 1].mean() >= 0.9
    assert rows.predicted[rows.toxic == 0].mean() <= 0.01
    assert (rows.predicted == (rows.score >= 0.7)).all()


def test_toxicity_on_edge_case_and_very_long_texts(spark, toxicity_model):
    toxic_with_clean_prefix = f"{prose(500, 2_000)} {insulting(501, 100_000)}"
    texts = [
        insulting(200, 60).upper(),
        toxic_with_clean_prefix,
        prose(200, 60),
        prose(201, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_doc_id(score_toxicity(documents(spark, texts), toxicity_model))
    assert {doc_id for doc_id, row in rows.items() if row.is_toxic} == {0, 1}
    assert all(0 <= row.toxicity <= 1 for row in rows.values())
    assert rows[4].toxicity == rows[5].toxicity


def test_probabilities_sum_to_one_for_each_ngram_order():
    texts = [(insulting if n % 4 == 0 else prose)(n, 200).encode() for n in range(40)]
    models = ClassModels.fit(texts, np.arange(40) % 4 == 0)
    tokens = toxicity._hash_tokens(texts)
    context = tokens.context[1:2]
    context_bigrams = np.unique(tokens.pair[tokens.context == context])
    totals = [
        models.stems[np.unique(tokens.stem)].sum(axis=0) + models.stem_backoff,
        models.words[np.unique(tokens.word)].sum(axis=0) + models.word_backoff,
        models.pairs[context_bigrams].sum(axis=0) + models.pair_backoff[context],
    ]
    assert np.allclose(totals, 1, atol=1e-3)


def reference_quality_metrics(text):
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_on_edge_case_and_very_long_texts(spark, quality_model):
    ngram = "v w x y z"
    borderline = [f"{ngram} {prose(1, count)} {ngram}" for count in (39, 40)]
    multiline = "a b\n\n \n \na b\r\na b\na b\n#*$%&|<>"
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(3, 80),
        *borderline,
        multiline,
        ngram,
        ngram,
        prose(2, 100_000),
    ]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    result = judge_quality(documents(spark, texts), quality_model)
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(collect_tuples(result, *columns), expected)


def test_quality_keeps_only_documents_passing_rules_and_model(spark, quality_model):
    texts = [prose(300, 80), junk(300, 80), prose(301, 9), None]
    rows = collect_by_doc_id(judge_quality(documents(spark, texts), quality_model))
    flags = [(rows[doc_id].base_failed, rows[doc_id].kept) for doc_id in range(4)]
    assert flags == [(False, True), (False, False), (True, False), (True, False)]


def test_quality_on_held_out_documents_is_accurate_and_calibrated(spark, large_corpus):
    rows = held_out(
        spark, queries.quality_verdicts(spark, large_corpus), large_corpus, "labels"
    )
    passed_rules = rows[~rows.base_failed]
    assert passed_rules.kept[passed_rules.quality == 1].mean() >= 0.99
    assert passed_rules.kept[passed_rules.quality == 0].mean() <= 0.05
    assert passed_rules.score.mean() == pytest.approx(
        passed_rules.quality.mean(), abs=0.01
    )


@pytest.mark.parametrize(
    ("operator", "model", "result"),
    [
        (identify_language, "language_model", "lang_pred"),
        (score_toxicity, "toxicity_model", "toxicity"),
        (judge_quality, "quality_model", "kept"),
    ],
)
def test_handles_extra_columns_duplicates_and_empty_input(
    request, spark, operator, model, result
):
    model = request.getfixturevalue(model)
    input_df = table(spark, [(None, prose(1, 20)), (1, None), (2, "one"), (2, "one")])
    support.assert_columns_pass_through(
        lambda df: operator(df, model), input_df, result
    )
    assert operator(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 0), (1, 0), (2, None)], 0.25)]
)
def test_insufficient_labels_give_constant_score(spark, labels, score):
    df = documents(spark, ["one", "two", "three"])
    model = train_toxicity(df, table(spark, labels, "doc_id long, toxic int"))
    assert model.probabilities([b"", b"one"]) == pytest.approx([score, score])


def test_training_on_texts_without_words(spark):
    df = documents(spark, ["!", "?", " ", "\n"])
    labels_df = table(spark, [(n, n % 2) for n in range(4)], "doc_id long, label int")
    for train in (train_toxicity, train_quality):
        assert np.isfinite(
            train(df, labels_df, "label").probabilities([b"", b"word"])
        ).all()
