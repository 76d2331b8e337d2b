"""From raw documents to token ids: language filter, deduplication, decontamination and encoding.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or call :func:`run`. The data directory
must contain ``documents.parquet`` and ``benchmark.parquet``.

Each stage consumes the full output of the previous stage. All stages except the last preserve
their input columns, regardless of column names. Every stage handles texts of any length without
truncation and accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from dealtally.llm.bpe import encode_and_decode, load_encoding
from dealtally.llm.decontamination import drop_contaminated
from dealtally.llm.frames import read_table, stage, text_bytes
from dealtally.llm.language_id import filter_by_language_score, train_language_model
from dealtally.llm.simhash import drop_near_duplicates
from dealtally.llm.substring_dedup import deduplicate_passages
from dealtally.runtime import release_snapshots


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents confidently classified by a language model trained on their ``lang`` labels.

    Null, empty and letterless texts are dropped. Rows with a null id or label are scored normally,
    and duplicate rows get the same result. If no row has a label, all texts with a letter are kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each group.

    Null and empty texts form one group. Identical rows are deduplicated, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents left empty as a result.

    Identical rows count as duplicates of each other. Other texts, including null and empty ones,
    are unchanged. ``n_chars`` is updated for modified texts.
    """
    return deduplicate_passages(docs, length_column="n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop benchmark-contaminated documents, including duplicates. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    All rows are kept, and null and empty texts have no tokens. Existing columns with these names
    are overwritten, and any ``decoded`` column is dropped.
    """
    new_cols = {
        "n_tokens": size("token_ids"),
        "round_trips": col("decoded") == text_bytes(),
    }
    return (
        encode_and_decode(docs, load_encoding()).withColumns(new_cols).drop("decoded")
    )


STAGES = [
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all :data:`STAGES` on the documents in ``data_dir``.

    Intermediate results are checkpointed as Parquet in the shared scratch directory, so losing an
    executor only reruns tasks of the current stage. At most two checkpoints exist at a time.
    """
    *filter_stages, (_, final_transform) = STAGES
    docs = read_table(spark, data_dir, "documents")
    for _, transform in filter_stages:
        previous_docs = docs
        docs = stage(transform(spark, docs, data_dir))
        release_snapshots(previous_docs)
    return final_transform(spark, docs, data_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the tokenized documents, as Parquet"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
