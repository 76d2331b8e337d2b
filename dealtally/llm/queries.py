"""Queries that run each operator with production settings on a directory of named Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from dealtally.llm.bpe import encode_and_decode, load_encoding
from dealtally.llm.decontamination import find_contamination
from dealtally.llm.frames import read_table
from dealtally.llm.language_id import identify_language, train_language_model
from dealtally.llm.quality import judge_quality, train_quality
from dealtally.llm.simhash import find_near_duplicate_groups
from dealtally.llm.substring_dedup import remove_repeated_passages
from dealtally.llm.suffix_dedup import remove_repeated_bytes
from dealtally.llm.token_shards import write_token_shards
from dealtally.llm.toxicity import score_toxicity, train_toxicity
from dealtally.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from dealtally.runtime import create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    documents = _read_texts(spark, data_dir)
    model = train_toxicity(documents, _read_training_rows(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    hits_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and summarize each document's result."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language with a model fitted on the training split."""
    model = train_language_model(_read_training_rows(spark, data_dir, "documents"))
    return identify_language(_read_texts(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict, with the matching rule and matched term counts."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages_df, URL_RULES).select(
        *("page_id", "host", "path", "rule", "verdict"),
        size("strict_terms").alias("n_strict"),
        size("soft_terms").alias("n_soft"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that occur more than once and summarize each document's result."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def training_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled token shards and read back one row per sequence."""
    output_dir = create_scratch_folder(spark, "token-shards")
    shards = write_token_shards(
        _read_texts(spark, data_dir), load_encoding(), output_dir, key="epoch-0"
    )
    return shards.sequences(spark).select(
        "slot",
        "shard",
        (col("slot") % shards.shard_sequences * shards.stride).alias("byte_offset"),
        "sequence",
        sha2("tokens", 256).alias("tokens_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode_and_decode(_read_texts(spark, data_dir), load_encoding()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and verdicts from a model fitted on the training split."""
    documents = _read_texts(spark, data_dir)
    model = train_quality(documents, _read_training_rows(spark, data_dir, "labels"))
    return judge_quality(documents, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", col("quality").alias("score")),
        _is_held_out().alias("held_out"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).where(~_is_held_out())


def _is_held_out() -> Column:
    """Flag the holdout split: a deterministic third of the ids, excluded from all training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1
