"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before the similarity search. :mod:`dealtally.llm.pigeonhole` finds
edges between the distinct fingerprints, and each connected component is a near-duplicate group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from dealtally.llm.arrays import expand_ranges
from dealtally.llm.frames import (
    KEY_COLUMNS,
    add_batch_columns,
    add_document_key,
    stage,
    text_bytes,
)
from dealtally.llm.pigeonhole import find_hamming_edges
from dealtally.llm.words import LOWER_CASE, Words
from dealtally.llm.xxh64 import xxh64
from dealtally.operators.components import connected_components
from dealtally.operators.skew import lookup_join
from dealtally.runtime import releasing_snapshots

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, with no false
    negatives. ``component_id`` is the lowest id in the connected component, and is null only if
    all its ids are null. Null, empty and blank texts have fingerprint 0 and so share a group.
    Duplicate rows also share a group. Every shingle contributes regardless of text length, and
    tied bits are set to 0. Other columns are ignored, and empty input returns no rows.
    """
    groups_df = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return groups_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the lowest id, per group from :func:`find_near_duplicate_groups`."""
    groups_df = _assign_duplicate_groups(documents, shingle_words, max_distance)
    min_keys_df = (
        groups_df.groupBy("group")
        .agg(F.min(struct(*KEY_COLUMNS)).alias("key"))
        .select("key.*")
    )
    return (
        add_document_key(documents)
        .join(min_keys_df, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )


def compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's word shingles.
    Words are lowercased (ASCII only) and joined by a single space. A text with fewer than
    ``shingle_words`` words is treated as one shingle.
    """
    words = Words(texts, LOWER_CASE)
    normalized, word_offsets = words.single_spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = expand_ranges(words.bounds[:-1], shingle_counts)
    ends = starts + np.minimum(words.counts, shingle_words).repeat(shingle_counts)
    hashes = xxh64(
        normalized,
        word_offsets[starts],
        word_offsets[ends] - word_offsets[starts] - 1,
        _SEED,
    )

    # Building a histogram per hash byte takes 8 passes, versus 64 to count each bit separately.
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    bin_offsets = np.arange(0, 256 * len(texts), 256).repeat(shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


@releasing_snapshots
def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key columns, ``doc_id``, ``fingerprint``, ``group`` and ``component_id``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints_df = add_batch_columns(
        add_document_key(documents.select("doc_id", "text")),
        lambda texts: [compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
        text_bytes("row.text"),
    )
    fingerprints_df = stage(
        fingerprints_df.select(*KEY_COLUMNS, "row.doc_id", "fingerprint")
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    edges_df = find_hamming_edges(distinct_df, max_distance)
    roots_df = connected_components(edges_df, "one", "other").toDF(
        "fingerprint", "root"
    )
    group_key = coalesce("root", "fingerprint")
    members_df = stage(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn("group", group_key)
    )
    component_ids_df = members_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    group_lookup_df = lookup_join(
        members_df, component_ids_df, ["group"], salt="fingerprint"
    )
    group_lookup_df = stage(
        group_lookup_df.select("fingerprint", "group", "component_id")
    )
    return lookup_join(
        fingerprints_df, group_lookup_df, ["fingerprint"], salt="version"
    )
