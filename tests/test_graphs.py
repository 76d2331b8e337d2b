"""Test hierarchies, connected components and fuzzy joins against brute-force references."""

import random
from collections import Counter

import pytest

from dealtally.audits.queries import match_manager_names
from dealtally.operators.components import connected_components
from dealtally.operators.fuzzy import find_candidate_pairs, find_similar_pairs
from dealtally.operators.hierarchy import build_hierarchy, find_roots, sum_subtrees
from tests.support import assert_same_rows, sql_rows, collect_tuples


def generate_cyclic_hierarchy(seed):
    """Map random IDs to parents: a deep chain, a cycle with a tail, a fan-out and random edges."""
    rng = random.Random(seed)
    ids = rng.sample(range(-5000, 5000), 1700)
    chain = ids[:140]
    tailed_cycle = ids[140:240]
    fan_out = ids[240:1500]
    rest = ids[1500:]
    return {
        **dict(zip(chain, [None, *chain])),
        **dict(zip(tailed_cycle, [*tailed_cycle[1:], tailed_cycle[36]])),
        **dict.fromkeys(fan_out, chain[20]),
        **{node: rng.choice([*rest, *[node, None, 9999] * 3]) for node in rest},
    }


def get_ancestor_path(node, parents):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def hierarchy(spark, parents):
    rows = [(node, parent, 1, node) for node, parent in parents.items()]
    df = spark.createDataFrame(rows, "id long, boss long, size long, weight long")
    return build_hierarchy(df, "id", "boss")


def test_roots_and_depths(spark, no_broadcasts):
    parents = generate_cyclic_hierarchy(1)
    expected = []
    for node in parents:
        path = get_ancestor_path(node, parents)
        next_parent = parents[path[-1]]
        root = min(path[path.index(next_parent) :]) if next_parent in path else path[-1]
        expected.append((node, root, path.index(root)))
    assert_same_rows(find_roots(hierarchy(spark, parents)), expected)


def test_subtree_sums_count_each_node_once(spark, no_broadcasts):
    parents = generate_cyclic_hierarchy(2)
    sizes = Counter()
    weights = Counter()
    for node in parents:
        path = get_ancestor_path(node, parents)
        sizes.update(path)
        weights.update(dict.fromkeys(path, node))
    sums = sum_subtrees(hierarchy(spark, parents), ["size", "weight"])
    assert_same_rows(sums, [(node, sizes[node], weights[node]) for node in parents])


def test_connected_components(spark, no_broadcasts):
    edges = [
        edge for edge in generate_cyclic_hierarchy(3).items() if edge[1] is not None
    ]
    edges += [(n, n + 1) for n in range(6000, 6100)] + [
        (9000, n) for n in range(7000, 8200)
    ]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert_same_rows(
        components, [pair for pair in labels.items() if pair[0] != pair[1]]
    )


def edit_distance(left, right):
    row = range(len(right) + 1)
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2])
def test_finds_all_similar_pairs_at_any_string_length(spark, limit):
    rng, alphabet = random.Random(limit), "abé🙂 "

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", "", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=size))
        for size in (0, 2, 5, 16, 63, 65, 67, 130)
    ]
    probes, targets = (
        {apply_random_edits(original) for original in originals * 14} for _ in range(2)
    )
    pairs = [(p, t) for p in probes for t in targets if abs(len(p) - len(t)) <= limit]
    expected = [
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair)) <= limit
    ]

    matches = find_similar_pairs(
        spark.createDataFrame(zip(probes), "probe string"),
        spark.createDataFrame(zip(targets), "target string"),
        limit,
    )
    assert_same_rows(matches.distinct(), expected)


@pytest.mark.parametrize("frame", ["{shared}{own}", "{shared}{own}{shared}"])
def test_blocking_limits_candidates_for_long_names_with_common_affixes(spark, frame):
    rng = random.Random(0)
    shared = "regional vice president of enterprise sales, north-east: "
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(1000)
    ]
    targets = [frame.format(shared=shared, own=name) for name in names]
    probes = [
        text[:pos] + text[pos + 1 :] for text in targets for pos in [rng.randrange(60)]
    ]
    input_dfs = (
        spark.createDataFrame(zip(probes), "probe string"),
        spark.createDataFrame(zip(targets), "target string"),
    )
    candidates = collect_tuples(find_candidate_pairs(*input_dfs, 2))
    assert set(zip(probes, targets)) <= set(candidates) and len(candidates) < 2000


def test_manager_names_match_closest_roster_entry(data):
    roster = collect_tuples(
        data.managers.dropna(subset="manager"), "manager_id", "manager"
    )
    unmatched_names = sql_rows(
        data,
        """SELECT manager, count(*)
        FROM (SELECT manager FROM booked_deals
            UNION ALL SELECT reporting_manager FROM clean_open_deals
            UNION ALL SELECT manager FROM forecast_with_subtotals)
        ANTI JOIN managers USING (manager)
        WHERE manager IS NOT NULL GROUP BY manager""",
    )
    expected = []
    for name, count in unmatched_names:
        distance, *entry = min(
            (
                edit_distance(name.strip(" ").lower(), known.strip(" ").lower()),
                manager_id,
                known,
            )
            for manager_id, known in roster
        )
        expected.append(
            (name, count, *entry, distance)
            if distance <= 2
            else (name, count, None, None, None)
        )
    assert_same_rows(match_manager_names(data.spark, data.path), expected)
