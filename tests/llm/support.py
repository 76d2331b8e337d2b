"""Helpers for building small test corpora and checking results. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from dealtally.definitions import get_sql_definition
from tests.support import assert_same_rows

# Column names that collide with the operators' intermediate columns or require quoting.
CLASHING_NAMES = [
    "row",
    "doc",
    "version",
    "group",
    "paths",
    "unique",
    "repeats",
    "passing",
    "anchor",
    "draw",
    "label",
    "size",
    "range",
    "tokens",
    "_piece",
    "a.b",
    "c`d e",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\v\f",
    "one",
    " Two  words\n",
    "ÀÉÎ ÕÜ ß İ",
    "a\u00a0b\u2003c\x1cd\x85e",
    "\x00\x01 \x7f",
    "😀 😀😀 漢字かな",
    "12 34 !!",
    "<|endoftext|>",
]


def prose(
    seed, word_count, syllables=("ka", "lo", "mi", "ren", "tu", "sé", "or", "wy", "pha")
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(words)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def table(spark, rows, schema="doc_id long, text string"):
    spark_schema = spark.createDataFrame([], schema).schema
    columns = list(zip(*rows)) or [[] for _ in spark_schema]
    return spark.createDataFrame(pa.table(columns, spark_schema.names), spark_schema)


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential doc_ids starting at 0."""
    return table(spark, list(enumerate(texts)))


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def with_clashing_columns(df, *extra_names):
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*CLASHING_NAMES, *extra_names])
    )


def assert_columns_pass_through(operator, df, result_column):
    """Assert that extra columns do not affect results and all but result_column are preserved."""
    baseline_df = operator(df)
    extended_df = operator(with_clashing_columns(df, result_column))
    assert sorted(extended_df.columns) == sorted(baseline_df.columns + CLASHING_NAMES)
    rows = extended_df.collect()
    assert {row[name] for row in rows for name in CLASHING_NAMES} == {"mine"}
    assert_same_rows(
        [tuple(row[name] for name in baseline_df.columns) for row in rows], baseline_df
    )


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_reference_sql(result, data_dir, query_name):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(get_sql_definition(query_name))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def generate_overlapping_texts(seed, num_texts, num_passages=12, segment_words=30):
    """Generate texts by concatenating overlapping excerpts, random words and periodic sequences."""
    rng = random.Random(seed)
    passages = [
        prose(f"{seed}-{i}", 3 * segment_words).split() for i in range(num_passages)
    ]
    passages += [["la"] * 3 * segment_words, ["la", "lo", "li"] * segment_words]

    def sample_segment():
        start = rng.randrange(segment_words)
        words = rng.choice(passages)[start : start + rng.randint(1, 2 * segment_words)]
        return (
            " ".join(words) if rng.random() < 0.7 else prose(rng.random(), len(words))
        )

    separators = [" ", " ", "\n", "  ", "\t"]
    return [
        "".join(
            sample_segment() + rng.choice(separators) for _ in range(rng.randint(1, 5))
        )
        for _ in range(num_texts)
    ]
