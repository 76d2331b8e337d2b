"""Test that distinct texts with a shared or null doc_id remain separate documents at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from dealtally.llm.frames import add_document_key
from dealtally.llm.simhash import drop_near_duplicates
from dealtally.llm.substring_dedup import remove_repeated_passages
from dealtally.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import prose, table
from tests.support import assert_same_rows, collect_tuples

PASSAGE = prose("passage", 50)
OTHER = prose("other", 50)


@pytest.fixture(scope="module")
def lookalikes(spark):
    """Return two texts whose 32-bit hashes collide: one containing PASSAGE and one unrelated."""

    def generate_hashed_variants(text):
        df = spark.range(200_000).select(concat_ws(" ", lit(text), "id").alias("text"))
        return df.withColumn("hash", F.hash("text"))

    return min(
        generate_hashed_variants(PASSAGE)
        .join(generate_hashed_variants(OTHER), "hash")
        .collect()
    )[1:]


@pytest.mark.parametrize(
    ("doc_id", "text"), [("NULL", "id"), ("7", "id"), ("id", "'copy'")]
)
def test_version_is_unique_per_id_and_text(spark, doc_id, text):
    df = spark.range(400_000).selectExpr(
        f"{doc_id} AS doc_id", f"md5(string({text})) AS text"
    )
    assert add_document_key(df).select("version").distinct().count() == 400_000


def test_unrelated_texts_with_null_ids_are_not_duplicates(spark, lookalikes):
    rows = [(None, text) for text in lookalikes]
    assert_same_rows(drop_near_duplicates(table(spark, rows)), rows)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_span_removal_does_not_affect_other_text_with_same_id(
    spark, lookalikes, remove
):
    overlapping, unrelated = lookalikes
    result = remove(table(spark, [(1, PASSAGE), (2, overlapping), (2, unrelated)]))
    removed_counts = dict(collect_tuples(result, "text", "n_removed"))
    assert removed_counts[overlapping] > 0 and removed_counts[unrelated] == 0
