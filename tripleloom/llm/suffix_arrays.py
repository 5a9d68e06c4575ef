"""Non-recursive suffix array construction by group refinement.

Implements Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction"
(2016). The algorithm first groups suffixes by their longest Lyndon prefix, then sorts each group.
Both phases are sequential within a text, so the work is vectorized across texts: each NumPy call
advances every text in the batch.
"""

from __future__ import annotations

import numpy as np

from tripleloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
)

_ALPHABET_SIZE = 257


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as byte positions in ``data``."""
    # Prepend a sentinel to each text. It sorts before any byte and terminates the previous text.
    sentinels = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[:-1], 0)
    groups = _SuffixGroups(symbols, sentinels)
    prefix_ends = _group_by_lyndon_prefix(groups, sentinels)
    order = _order_groups(groups.of, prefix_ends, sentinels)
    return np.delete(order, sentinels[:-1]) - offsets_to_row_indices(offsets) - 1


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's ID is its first slot in the suffix array.

    Member lists are written once, at group creation. Members that have moved are skipped on read.
    """

    def __init__(self, symbols: np.ndarray, sentinels: np.ndarray):
        n = len(symbols)
        self.of, self.ending_at, self._size, self._list_start, self._list_size = (
            np.zeros(n, np.int32) for _ in range(5)
        )
        self._listed = np.zeros(2 * n, np.int32)
        self._n_listed = 0
        initial_keys = offsets_to_row_indices(sentinels) * _ALPHABET_SIZE + symbols
        members = np.argsort(symbols, kind="stable")
        starts, sizes = find_runs(initial_keys[members])
        group_ids = lengths_to_offsets(np.bincount(initial_keys))[
            initial_keys[members[starts]]
        ]
        self._found(group_ids, members, starts, sizes)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffix positions in the given groups, in ascending order within each group."""
        sizes = self._list_size[group_ids]
        candidates = self._listed[
            concat_ranges(self._list_start[group_ids], sizes)
        ].astype(np.int64)
        return candidates[self.of[candidates] == np.repeat(group_ids, sizes)]

    def promote(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Move ascending ``positions`` to new groups just above their current one, one per rank."""
        keys = (self.of[positions].astype(np.int64) << 32) + ranks
        order = np.argsort(keys, kind="stable")
        keys, positions = keys[order], positions[order]
        starts, n_moved = find_runs(keys >> 32)
        old_ids = keys[starts] >> 32
        self._size[old_ids] -= n_moved
        old_ends = old_ids + self._size[old_ids]
        self.ending_at[np.maximum(old_ends - 1, old_ids)] = old_ids
        starts, sizes = find_runs(keys)
        self._found(concat_ranges(old_ends, n_moved)[starts], positions, starts, sizes)

    def _found(
        self,
        group_ids: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[members] = np.repeat(group_ids, sizes)
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._size[group_ids] = self._list_size[group_ids] = sizes
        self._list_start[group_ids] = self._n_listed + starts
        self._listed[self._n_listed : self._n_listed + len(members)] = members
        self._n_listed += len(members)


def _group_by_lyndon_prefix(groups: _SuffixGroups, sentinels: np.ndarray) -> np.ndarray:
    """Refine ``groups`` in descending order and return the end position of each Lyndon prefix.

    The prefix of the highest unprocessed group is final. It is appended to the prefix of each
    member's previous smaller suffix, which moves that suffix above the rest of its group.
    """
    positions = np.arange(sentinels[-1] + 1)
    previous, ends = positions - 1, positions + 1
    top, bottom = sentinels[1:], sentinels[:-1] + 1
    while (is_active := top > bottom).any():
        top = groups.ending_at[top[is_active] - 1].astype(np.int64)
        bottom = bottom[is_active]
        members = groups.members(top)
        # Consecutive members form a chain and share the first member's previous smaller suffix.
        is_chain_start = np.ones(len(members) + 1, bool)
        is_chain_start[1:-1] = previous[members[1:]] != members[:-1]
        chain_offsets = np.flatnonzero(is_chain_start)
        prev_smaller = previous[members[chain_offsets[:-1]]]
        chain_ends = ends[members[chain_offsets[1:] - 1]]
        ends[prev_smaller], previous[chain_ends] = chain_ends, prev_smaller
        groups.promote(prev_smaller, chain_offsets[1:] - chain_offsets[:-1])
    return ends[:-1]


def _order_groups(
    suffix_groups: np.ndarray, prefix_ends: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Fill the suffix array left to right, sorting each group by the text after its shared prefix.

    When a suffix is visited, every suffix whose prefix ends there takes its group's next free slot.
    """
    n = len(suffix_groups)
    suffixes = np.delete(np.arange(n), sentinels[:-1])
    suffixes_by_end = suffixes[np.argsort(prefix_ends[suffixes], kind="stable")]
    end_counts = np.bincount(prefix_ends[suffixes], minlength=n + 1)
    end_offsets = lengths_to_offsets(end_counts)
    order = np.zeros(n, np.int64)
    next_slot = np.arange(n, dtype=np.int32)
    slot = sentinels[:-1]
    last_slot = sentinels[1:] - 1
    order[slot] = sentinels[1:]
    while (is_active := slot < last_slot).any():
        slot = slot[is_active]
        last_slot = last_slot[is_active]
        current = order[slot]
        induced = suffixes_by_end[
            concat_ranges(end_offsets[current], end_counts[current])
        ]
        group_ids = suffix_groups[induced].astype(np.int64)
        order[next_slot[group_ids]] = induced
        next_slot[group_ids] += 1
        slot = slot + 1
    return order
