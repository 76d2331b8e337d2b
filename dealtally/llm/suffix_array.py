"""Non-recursive suffix array construction by grouping on Lyndon prefixes.

See Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016), and
for the second phase Bertram, Ellert and Fischer, "Lyndon Words Accelerate Suffix Sorting" (2021).

Suffixes are initially grouped by their first byte. Phase 1 processes the groups in descending
order. Each member's prefix is appended to that of its previous smaller suffix, which moves into a
new group just above its old one. After this phase, each group holds the suffixes that share the
same longest Lyndon prefix. Phase 2 processes the groups in ascending order and sorts each by the
suffixes following that prefix, whose ranks are already known. Each suffix is processed once per
phase.

Sorting is vectorized across texts: each step processes the next group of every text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dealtally.llm.arrays import expand_ranges, offsets, owners, runs


def suffix_arrays(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text ``data[bounds[i]:bounds[i + 1]]``.

    Each suffix array occupies the same range in the result as its text does in ``data``. Suffixes
    stop at the end of their text and are represented by their offset in ``data``.
    """
    # Prepend a sentinel to each text that sorts before all of its suffixes.
    sentinels = bounds + np.arange(len(bounds))
    symbols = np.insert(
        np.frombuffer(data, np.uint8).astype(np.int16) + 1, bounds[:-1], 0
    )
    groups = _SuffixGroups(owners(sentinels) * 257 + symbols)
    steps = _group_by_lyndon_prefix(groups, sentinels)

    # A suffix in a singleton group already has its final rank.
    ranks = np.append(groups.of, -1)
    ranks[sentinels] = -1
    for step in reversed(steps):
        group_ids = ranks[step.members]
        order = np.lexsort((ranks[step.followers], step.repeats, group_ids))
        run_starts, sizes = runs(group_ids)
        ranks[step.members[order]] = expand_ranges(group_ids[run_starts], sizes)

    suffixes = np.empty(len(data), np.int64)
    suffixes[np.delete(ranks, sentinels) - owners(bounds) - 1] = np.arange(len(data))
    return suffixes


class _Step(NamedTuple):
    """The non-singleton groups from one step of phase 1.

    Each member consists of ``repeats`` copies of its Lyndon prefix, then its ``followers`` suffix.
    """

    members: np.ndarray
    repeats: np.ndarray
    followers: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes. A group's id is the first suffix array slot it will occupy."""

    def __init__(self, first_symbols: np.ndarray) -> None:
        count = len(first_symbols)
        self.of, self.size, self.ending_at = np.empty((3, count), np.int32)
        # Member lists are written once, in text order; stale entries are filtered out on read.
        self._list_at, self._list_size = np.empty((2, count), np.int32)
        self._lists = np.empty(2 * count, np.int32)
        self._used = 0
        sorted_keys = np.sort(first_symbols << 32 | np.arange(count))
        self._create(sorted_keys.astype(np.int32), *runs(sorted_keys >> 32))

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        sizes = self._list_size[group_ids]
        candidates = self._lists[expand_ranges(self._list_at[group_ids], sizes)].astype(
            np.intp
        )
        return candidates[self.of[candidates] == group_ids.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to the highest slots of their groups, in ascending order of ``repeats``."""
        group_ids = self.of[suffixes].astype(np.intp)
        can_split = self.size[group_ids] > 1
        keys = group_ids[can_split] << 32 | repeats[can_split]
        if not len(keys):
            return
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, n_promoted = runs(keys >> 32)
        group_ids = keys[run_starts] >> 32
        self.size[group_ids] -= n_promoted
        split_points = group_ids + self.size[group_ids]
        self.ending_at[np.maximum(split_points - 1, group_ids)] = group_ids
        run_starts, sizes = runs(keys)
        self._create(
            suffixes[can_split][order],
            expand_ranges(split_points, n_promoted)[run_starts],
            sizes,
        )

    def _create(
        self, members: np.ndarray, group_ids: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.of[members] = group_ids.repeat(sizes)
        self.size[group_ids] = self._list_size[group_ids] = sizes
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._list_at[group_ids] = self._used + offsets(sizes)[:-1]
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> list[_Step]:
    """Process all groups in descending order and return those that still need sorting."""
    # Unprocessed suffixes form a doubly linked list in text order. None of them is in a higher
    # group than the current one, so the left link points to the previous smaller suffix.
    left = np.arange(-1, sentinels[-1], dtype=np.int32)
    right = left + 2
    low_slots = sentinels[:-1]
    high_slots = sentinels[1:] - 1
    steps = []
    while (is_active := high_slots > low_slots).any():
        low_slots = low_slots[is_active]
        high_slots = high_slots[is_active]
        group_ids = groups.ending_at[high_slots].astype(np.intp)
        members = groups.members(group_ids)

        # Members that are adjacent in the linked list share the first one's previous smaller suffix.
        is_run_start = np.ones(len(members) + 1, bool)
        is_run_start[1:-1] = left[members[1:]] != members[:-1]
        (run_bounds,) = is_run_start.nonzero()
        repeats = run_bounds[1:] - run_bounds[:-1]
        previous_smaller = left[members[run_bounds[:-1]]].astype(np.intp)
        successors = right[members[run_bounds[1:] - 1]]
        right[previous_smaller], left[successors] = successors, previous_smaller
        groups.promote(previous_smaller, repeats)

        if len(members) > len(group_ids):
            is_tied = (high_slots > group_ids).repeat(high_slots - group_ids + 1)
            remaining_repeats = run_bounds[1:].repeat(repeats) - np.arange(len(members))
            steps.append(
                _Step(
                    members[is_tied],
                    remaining_repeats[is_tied],
                    successors.repeat(repeats)[is_tied],
                )
            )
        high_slots = group_ids - 1
    return steps
