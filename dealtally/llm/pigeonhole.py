"""Exact Hamming-distance search over 64-bit fingerprints using the general pigeonhole principle.

Split the bits into ``m`` parts and assign each a threshold of at least -1, such that the thresholds
sum to ``max_distance - m + 1``. Any two fingerprints within ``max_distance`` are then within the
threshold in at least one part. For each fingerprint, the search chooses the thresholds with the
fewest estimated candidates, probes the parts, and verifies the candidates. See Qin et al.,
"GPH: Similarity Search in Hamming Space" (2018).

Each part's index is partitioned into cells by the leading bits of its key, and probes are routed
only to cells within their threshold. Tasks return a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dealtally.llm.arrays import expand_ranges, offsets, runs
from dealtally.llm.frames import stage
from dealtally.operators.skew import lookup_join
from dealtally.runtime import release_snapshots

_FINGERPRINT_BITS = 64
# Histograms are exact within chunks of this many bits; a part's chunks are assumed independent.
_CHUNK_BITS = 11
# One index lookup costs about as much as verifying this many candidates.
_PROBE_COST = 4
# Number of lookups or candidates that a task holds in memory at once.
_BLOCK_SIZE = 1 << 19
# Sentinel ``slack`` value that marks a row as an index entry rather than a probe.
_ENTRY_MARKER = -1


def find_hamming_edges(
    distinct_df: DataFrame,
    max_distance: int,
    part_count: int | None = None,
    cell_rows: int = 1 << 13,
    task_rows: int = 1 << 18,
) -> DataFrame:
    """Return a snapshot of edges (``one``, ``other``) between ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance``. The other
    arguments only affect performance. ``part_count`` defaults to the cheapest choice for the input
    size. Cells index ``cell_rows`` fingerprints on average, and any cell with more than
    ``task_rows`` entries or probes is split.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS // 4 - 1}")
    distinct_df = distinct_df.select("fingerprint")
    agreement = _sum_over_fingerprints(
        distinct_df, _compute_bit_agreement, (_FINGERPRINT_BITS, _FINGERPRINT_BITS)
    )
    fingerprint_count = max(int(agreement[0, 0]), 1)
    parts = group_correlated_bits(
        agreement, part_count or _choose_part_count(fingerprint_count, max_distance)
    )

    shape = len(parts), math.ceil(len(parts[0]) / _CHUNK_BITS), 1 << _CHUNK_BITS
    histograms = _sum_over_fingerprints(
        distinct_df,
        lambda fingerprints: _compute_chunk_histograms(fingerprints, parts, shape),
        shape,
    )
    route_bits = min(
        ((fingerprint_count - 1) // cell_rows).bit_length(), len(parts[-1])
    )
    index = _HammingIndex(
        parts,
        _compute_distance_shares(histograms / fingerprint_count, max_distance),
        fingerprint_count,
        route_bits,
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from index.route(_values(batch))

    def search_block(block: pa.Table) -> pa.Table:
        return index.search(block, max_distance)

    routed_df = stage(
        distinct_df.mapInArrow(route_batches, "cell long, fingerprint long, slack byte")
    )
    blocks = _split_skewed_cells(routed_df, task_rows).groupBy("cell", "block")
    edges_df = stage(blocks.applyInArrow(search_block, "one long, other long"))
    release_snapshots(routed_df)
    return edges_df


def group_correlated_bits(agreement: np.ndarray, part_count: int) -> list[list[int]]:
    """Partition the bits into evenly sized parts, greedily grouping the most correlated bits.

    This concentrates skew in a few parts, which fingerprints with hot keys can then skip.
    """
    affinity = np.abs(agreement).astype(float)
    np.fill_diagonal(affinity, 0)
    unassigned = list(range(_FINGERPRINT_BITS))
    parts = []
    for slots in np.array_split(unassigned, part_count):
        part = []
        for _ in slots:
            scores = affinity[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(scores.argmax()))
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest valid ``[part, query]`` thresholds for ``costs[part, threshold, query]``.

    Each part uses ``threshold + 1`` units of budget, so a skipped part uses none and has zero cost.
    The allocations must sum to the maximum distance plus one.
    """
    part_count, budget, query_count = costs.shape
    costs = np.pad(costs, [(0, 0), (1, 0), (0, 0)])
    min_costs = np.full((budget + 1, query_count), np.inf)
    min_costs[0] = 0
    choices = np.zeros(costs.shape, np.int64)
    for part in range(part_count):
        for used_budget in range(budget, -1, -1):
            option_costs = min_costs[used_budget::-1] + costs[part, : used_budget + 1]
            choices[part, used_budget], min_costs[used_budget] = option_costs.argmin(
                axis=0
            ), option_costs.min(axis=0)

    allocations = np.zeros((part_count, query_count), np.int64)
    for part in reversed(range(part_count)):
        allocations[part] = choices[
            part, budget - allocations.sum(axis=0), np.arange(query_count)
        ]
    return allocations - 1


class _HammingIndex(NamedTuple):
    """The index layout and the statistics used to estimate candidate counts.

    ``shares[part, chunk, d, value]`` is the fraction of fingerprints whose chunk is at Hamming
    distance ``d`` from ``value``.
    """

    parts: list[list[int]]
    shares: np.ndarray
    size: int
    route_bits: int

    def costs(self, part: int, keys: np.ndarray) -> np.ndarray:
        """Estimate the lookup and verification cost of probing a part, as ``[threshold, query]``."""
        pmf, *other_pmfs = (
            s[:, _extract_chunk(keys, chunk_idx)]
            for chunk_idx, s in enumerate(self.shares[part])
        )
        distances = range(len(pmf))
        for chunk_pmf in other_pmfs:
            pmf = np.stack(
                [(pmf[: d + 1] * chunk_pmf[d::-1]).sum(axis=0) for d in distances]
            )
        lookups = np.array(
            [_hamming_ball_size(len(self.parts[part]), d) for d in distances], float
        )
        return _PROBE_COST * lookups[:, None] + self.size * pmf.cumsum(axis=0)

    def route(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield index entries and probes. A probe's ``slack`` is its remaining threshold in a cell."""
        keys = [_key(fingerprints, bits) for bits in self.parts]
        thresholds = allocate_thresholds(
            np.stack([self.costs(*pair) for pair in enumerate(keys)])
        )
        for part, bits in enumerate(self.parts):
            entry_cells = part << self.route_bits | keys[part] >> (
                len(bits) - self.route_bits
            )
            yield _build_routing_batch(
                entry_cells, fingerprints, np.full(len(fingerprints), _ENTRY_MARKER)
            )
            for distance in range(min(thresholds[part].max(), self.route_bits) + 1):
                in_range = thresholds[part] >= distance
                flip_masks = _build_flip_masks(self.route_bits, distance)
                yield _build_routing_batch(
                    (entry_cells[in_range, None] ^ flip_masks).ravel(),
                    fingerprints[in_range].repeat(len(flip_masks)),
                    (thresholds[part, in_range] - distance).repeat(len(flip_masks)),
                )

    def search(self, block: pa.Table, max_distance: int) -> pa.Table:
        """Verify one cell's candidate pairs and link each match to its component's root."""
        bits = self.parts[block["cell"][0].as_py() >> self.route_bits]
        local_bits = bits[: len(bits) - self.route_bits]
        fingerprints, node_ids = np.unique(_values(block), return_inverse=True)
        keys = _key(fingerprints, local_bits)
        slack = block["slack"].to_numpy()
        entries = node_ids[slack == _ENTRY_MARKER]
        entries = entries[np.argsort(keys[entries])]

        roots = np.arange(len(fingerprints))
        for distance in range(min(slack.max(), len(local_bits)) + 1):
            flip_masks = _build_flip_masks(len(local_bits), distance)
            for src, dst in _iter_candidate_pairs(
                keys, node_ids[slack >= distance], entries, flip_masks
            ):
                is_match = (
                    np.bitwise_count(fingerprints[src] ^ fingerprints[dst])
                    <= max_distance
                )
                _union_components(roots, src[is_match], dst[is_match])
        has_parent = roots != np.arange(len(fingerprints))
        signed = fingerprints.view(np.int64)
        return pa.table({"one": signed[has_parent], "other": signed[roots[has_parent]]})


def _iter_candidate_pairs(
    keys: np.ndarray, probes: np.ndarray, entries: np.ndarray, flip_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, entry) pairs whose keys differ by one of ``flip_masks``.

    ``entries`` must be sorted by key.
    """
    entry_keys = keys[entries]
    for probe_batch in np.array_split(
        probes, math.ceil(len(probes) * len(flip_masks) / _BLOCK_SIZE)
    ):
        lookup_keys = (keys[probe_batch, None] ^ flip_masks).ravel()
        starts = np.searchsorted(entry_keys, lookup_keys, "left")
        match_counts = np.searchsorted(entry_keys, lookup_keys, "right") - starts
        probe_ids = probe_batch.repeat(len(flip_masks))
        for block_start, count in zip(*runs(offsets(match_counts)[:-1] // _BLOCK_SIZE)):
            block = slice(block_start, block_start + count)
            yield probe_ids[block].repeat(match_counts[block]), entries[
                expand_ranges(starts[block], match_counts[block])
            ]


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge each pair's components in place, in a fully path-compressed union-find forest."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _split_skewed_cells(routed_df: DataFrame, task_rows: int) -> DataFrame:
    """Add a ``block`` column so that each probe-entry pair in a cell shares exactly one block."""
    is_entry = col("slack") == _ENTRY_MARKER

    def count_splits(condition):
        return greatest(ceil(count_if(condition) / task_rows), lit(1))

    grids_df = routed_df.groupBy("cell").agg(
        count_splits(is_entry).alias("x"), count_splits(~is_entry).alias("y")
    )
    skewed_df = stage(grids_df.where("x * y > 1"))
    grid_width = coalesce("x", lit(1))
    grid_height = coalesce("y", lit(1))
    grid_column, grid_row = (
        pmod(xxhash64("fingerprint"), size) for size in (grid_width, grid_height)
    )
    column_blocks = sequence(grid_column, grid_width * grid_height - 1, grid_width)
    row_blocks = sequence(grid_row * grid_width, (grid_row + 1) * grid_width - 1)
    block = explode(when(is_entry, column_blocks).otherwise(row_blocks))
    joined_df = lookup_join(routed_df, skewed_df, ["cell"], "left", salt="fingerprint")
    return joined_df.select(*routed_df.columns, block.alias("block"))


def _sum_over_fingerprints(
    distinct_df: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``count_fn`` over all fingerprints. It must return counts of the given ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count_fn(_values(batch)) for batch in batches), np.zeros(shape, np.int64)
        )
        slots = np.flatnonzero(total)
        yield pa.record_batch({"slot": slots, "total": total.flat[slots]})

    partial_sums_df = distinct_df.mapInArrow(sum_partition, "slot long, total long")
    sums = partial_sums_df.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(shape, np.int64)
    total.flat[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    return total


def _compute_bit_agreement(fingerprints: np.ndarray) -> np.ndarray:
    """Count agreements minus disagreements for each pair of bit positions."""
    signs = (
        fingerprints[:, None] >> np.arange(_FINGERPRINT_BITS, dtype=np.uint64) & 1
    ) * 2.0 - 1
    return (signs.T @ signs).astype(np.int64)


def _compute_chunk_histograms(
    fingerprints: np.ndarray, parts: list[list[int]], shape: tuple[int, ...]
) -> np.ndarray:
    keys = [_key(fingerprints, bits) for bits in parts]
    chunks = (
        _extract_chunk(key, chunk_idx) for key in keys for chunk_idx in range(shape[1])
    )
    return np.reshape(
        [np.bincount(chunk, minlength=shape[2]) for chunk in chunks], shape
    )


def _compute_distance_shares(histograms: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the fraction of fingerprints at each Hamming distance from each chunk value."""
    part_count, chunk_count, value_count = histograms.shape
    shares = np.zeros((part_count, chunk_count, max_distance + 1, value_count))
    shares[:, :, 0] = histograms
    for bit in range(_CHUNK_BITS):
        shares[:, :, 1:] += shares[:, :, :-1, np.arange(value_count) ^ (1 << bit)]
    return shares


def _choose_part_count(fingerprint_count: int, max_distance: int) -> int:
    """Return the cheapest number of parts, assuming uniformly distributed fingerprints."""

    def estimate_cost(part_count: int) -> float:
        width = _FINGERPRINT_BITS // part_count
        allocations = map(len, np.array_split(range(max_distance + 1), part_count))
        lookups = sum(
            _hamming_ball_size(width, allocation - 1) for allocation in allocations
        )
        return lookups * (_PROBE_COST + fingerprint_count / 2**width)

    return min(range(2, max_distance + 3), key=estimate_cost)


def _hamming_ball_size(width: int, distance: int) -> int:
    return sum(math.comb(width, flip_count) for flip_count in range(distance + 1))


def _build_flip_masks(width: int, distance: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``distance`` bits set."""
    masks = (
        sum(1 << bit for bit in bits) for bits in combinations(range(width), distance)
    )
    return np.fromiter(masks, np.int64)


def _key(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Pack the given bits of each fingerprint into a key, least significant bit first."""
    keys = np.zeros(len(fingerprints), np.uint64)
    for position, bit in enumerate(bits):
        keys |= (fingerprints >> bit & 1) << position
    return keys.view(np.int64)


def _extract_chunk(keys: np.ndarray, chunk_idx: int) -> np.ndarray:
    return keys >> (chunk_idx * _CHUNK_BITS) & ((1 << _CHUNK_BITS) - 1)


def _values(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _build_routing_batch(
    cells: np.ndarray, fingerprints: np.ndarray, slack: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "cell": cells,
        "fingerprint": fingerprints.view(np.int64),
        "slack": slack.astype(np.int8),
    }
    return pa.record_batch(columns)
