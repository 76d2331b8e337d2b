import random
from itertools import product

import numpy as np
import pytest
import xxhash

from dealtally.llm import queries
from dealtally.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from dealtally.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from dealtally.llm.xxh64 import xxh64
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, table
from tests.support import assert_same_rows, collect_tuples


def reference_simhash(text, shingle_size=4):
    words = support.words_of(support.ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(num_nodes, edges):
    labels = np.arange(num_nodes)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels.tolist()


def brute_force_components(values, max_distance):
    values = np.array(values, np.uint64)
    edges = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )
    return reference_connected_components(len(values), edges.tolist())


def test_query_matches_brute_force(spark, corpus):
    rows = sorted(support.read_rows(corpus, "documents"), key=lambda row: row["doc_id"])
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", rows[root]["doc_id"])
        for row, fingerprint, root in zip(
            rows, fingerprints, brute_force_components(fingerprints, 4)
        )
    ]
    assert len({component for _, _, component in expected}) < len(set(fingerprints))
    assert_same_rows(queries.simhash_groups(spark, corpus), expected)


def test_batched_hashes_match_xxhash_at_every_length():
    data = random.Random(0).randbytes(200)
    lengths = np.arange(100)
    expected = [
        xxhash.xxh64_intdigest(data[length : 2 * length], 42) for length in lengths
    ]
    assert xxh64(data, lengths, lengths, 42).tolist() == expected


@pytest.mark.parametrize("length", [1, 4, 5])
def test_fingerprints_match_reference_on_edge_case_and_long_texts(length):
    texts = [*EDGE_CASE_TEXTS, "a b c d e", "A b\tC  d", "x " * 50, prose(1, 30_000)]
    result = compute_fingerprints([(text or "").encode() for text in texts], length)
    assert result.view(np.uint64).tolist() == [
        reference_simhash(text, length) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "part_count", "cell_rows", "task_rows"),
    [
        (4, None, 10_000, 10_000),
        (4, 3, 100, 150),
        (3, 2, 200, 10_000),
        (6, 4, 400, 300),
    ],
)
def test_components_match_brute_force_regardless_of_partitioning(
    spark, max_distance, part_count, cell_rows, task_rows
):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(300)]
    # Add a dense cluster that differs only in its low bits, and chains with hops near max_distance.
    values += [rng.getrandbits(22) | 1 << 63 for _ in range(500)]
    for _ in range(700):
        flipped_bits = rng.sample(
            range(64), rng.choice([max_distance, max_distance + 1, 2])
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = np.array(sorted(set(values)), np.uint64)
    signed_values = values.view(np.int64).tolist()

    df = table(spark, [(value,) for value in signed_values], "fingerprint long")
    edges = collect_tuples(
        find_hamming_edges(df, max_distance, part_count, cell_rows, task_rows)
    )
    index_by_value = {value: i for i, value in enumerate(signed_values)}
    index_pairs = [(index_by_value[src], index_by_value[dst]) for src, dst in edges]
    assert reference_connected_components(
        len(values), index_pairs
    ) == brute_force_components(values, max_distance)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    cluster_df = spark.range(2048).toDF("fingerprint")
    assert find_hamming_edges(cluster_df, 4).count() < 10 * 2048


def test_thresholds_are_valid_and_minimize_cost():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1) ** 3
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()
    assert len({tuple(allocation) for allocation in thresholds.T}) > 1
    for query, allocation in enumerate(thresholds.T):
        candidates = [c for c in product(range(-1, 5), repeat=3) if sum(c) == 2]
        total_costs = {
            c: sum(costs[p, t, query] for p, t in enumerate(c) if t >= 0)
            for c in candidates
        }
        assert total_costs[tuple(allocation)] == pytest.approx(
            min(total_costs.values())
        )


def test_correlated_bits_are_grouped_together():
    signs = np.random.default_rng(0).choice([-1, 1], (500, 64))
    signs[:, [9, 30, 51]] = signs[:, [2]] * [1, -1, 1]
    bit_groups = group_correlated_bits(signs.T @ signs, 4)
    assert sorted(sum(bit_groups, [])) == list(range(64))
    assert any({2, 9, 30, 51} <= set(group) for group in bit_groups)


def test_handles_nulls_and_duplicate_rows(spark, no_broadcasts):
    text_a, text_b, text_c = (prose(seed, 60) for seed in range(3))
    rows = [
        (7, text_a),
        (7, text_a),
        (None, text_a),
        (None, text_b),
        (7, text_c),
        (5, None),
        (4, ""),
        (6, " "),
    ]
    df = support.with_clashing_columns(
        table(spark, rows), "fingerprint", "component_id"
    )
    groups = collect_tuples(find_near_duplicate_groups(df), "doc_id", "component_id")
    assert_same_rows(
        groups, [(7, 7)] * 3 + [(None, 7), (None, None), (4, 4), (5, 4), (6, 4)]
    )

    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        collect_tuples(deduped_df, "doc_id", "text"),
        [(7, text_a), (None, text_b), (7, text_c), (4, "")],
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
