"""Non-recursive suffix sorting by Lyndon-prefix groups (Baier, "Linear-time Suffix Sorting", CPM 2016).

Each task sorts the suffixes of many small texts, called lanes. A lane processes its groups sequentially, but all
lanes advance in lockstep, so each step takes only a few vectorized array operations.
"""

from typing import NamedTuple

import numpy as np

from stockloom.llm.arrays import lengths_to_offsets, concat_ranges, runs

END = 0
SYMBOL_BITS = 9


class _Step(NamedTuple):
    """The groups, one per lane, finalized in a single iteration of the first phase.

    Each member's suffix is its group's Lyndon word repeated `copies` times, followed by the smaller suffix at `rest`.
    """

    members: np.ndarray
    copies: np.ndarray
    rest: np.ndarray


def build_suffix_array(data: np.ndarray, lane_lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all lanes, as byte positions in `data`."""
    symbols = np.insert(
        data.astype(np.uint16) + 1, lengths_to_offsets(lane_lengths), END
    )
    lane_sizes = np.append(1, lane_lengths + 1)
    suffix_group, steps = _group_by_lyndon_prefix(symbols, lane_sizes)
    suffix_array = _order_groups(suffix_group, steps, int(lane_sizes.max()))
    is_byte = symbols != END
    return (np.cumsum(is_byte) - 1)[suffix_array[is_byte[suffix_array]]]


def _group_by_lyndon_prefix(
    symbols: np.ndarray, lane_sizes: np.ndarray
) -> tuple[np.ndarray, list[_Step]]:
    """Group suffixes by first symbol, then refine until each group's suffixes share their longest Lyndon prefix.

    A group's id is its first index in the suffix array. Groups are finalized in descending order. The previous smaller
    suffix of a finalized member then appends that member's prefix to its own, which moves it to a new group at the
    upper end of its old one. The more copies it appends, the higher the new group ranks.
    """
    n = len(symbols)
    initial_keys = (
        np.arange(len(lane_sizes)).repeat(lane_sizes) << SYMBOL_BITS | symbols
    )
    initial_order = np.argsort(initial_keys, kind="stable")
    initial_starts, initial_sizes = runs(initial_keys[initial_order])

    # Each group's member list holds its original members in text order. Stale entries are filtered out on read.
    member_buffer = np.resize(initial_order, 2 * n)
    n_buffered = n
    suffix_group, list_start, list_size, group_end, group_by_end = (
        np.zeros(n + 1, np.int64) for _ in range(5)
    )

    def create_groups(
        group_ids: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        suffix_group[members] = group_ids.repeat(lengths)
        list_start[group_ids], list_size[group_ids] = starts, lengths
        group_end[group_ids] = group_ids + lengths
        group_by_end[group_ids + lengths] = group_ids

    create_groups(initial_starts, initial_order, initial_starts, initial_sizes)

    # Unprocessed suffixes form a doubly linked list, so a member's predecessor is its previous smaller suffix.
    prev_link = np.arange(-1, n - 1)
    next_link = np.arange(1, n + 1)
    cursors = np.cumsum(lane_sizes)
    lower_bounds = lengths_to_offsets(lane_sizes)[:-1] + 1
    steps = []
    while (is_active := cursors > lower_bounds).any():
        cursors = group_by_end[cursors[is_active]]
        lower_bounds = lower_bounds[is_active]
        lengths = list_size[cursors]
        members = member_buffer[concat_ranges(list_start[cursors], lengths)]
        members = members[suffix_group[members] == cursors.repeat(lengths)]

        predecessors = prev_link[members]
        run_starts, copies = runs(
            np.cumsum(predecessors != np.concatenate([members[:1], members[:-1]]))
        )
        prev_smaller = predecessors[run_starts]
        next_smaller = next_link[members[run_starts + copies - 1]]
        next_link[prev_smaller], prev_link[next_smaller] = next_smaller, prev_smaller
        steps.append(
            _Step(
                members,
                (run_starts + copies).repeat(copies) - np.arange(len(members)),
                next_smaller.repeat(copies),
            )
        )

        should_move = symbols[prev_smaller] != END
        prev_smaller = prev_smaller[should_move]
        target_keys = suffix_group[prev_smaller] << 32 | copies[should_move]
        order = target_keys.argsort(kind="stable")
        prev_smaller = prev_smaller[order]
        target_keys = target_keys[order]
        moved_starts, moved_counts = runs(target_keys >> 32)
        old_groups = target_keys[moved_starts] >> 32
        old_ends = group_end[old_groups] - moved_counts
        group_end[old_groups] = old_ends
        is_nonempty = old_ends > old_groups
        group_by_end[old_ends[is_nonempty]] = old_groups[is_nonempty]
        new_starts, lengths = runs(target_keys)
        create_groups(
            concat_ranges(old_ends, moved_counts)[new_starts],
            prev_smaller,
            n_buffered + new_starts,
            lengths,
        )
        member_buffer[n_buffered : n_buffered + len(prev_smaller)] = prev_smaller
        n_buffered += len(prev_smaller)
    return suffix_group[:n], steps


def _order_groups(
    suffix_group: np.ndarray, steps: list[_Step], max_lane_size: int
) -> np.ndarray:
    """Sort the groups in ascending order. The suffix after a member's Lyndon words is smaller, so its rank is known."""
    ranks = suffix_group.copy()
    for members, copies, next_smaller in reversed(steps):
        group_ids = suffix_group[members]
        run_starts, lengths = runs(group_ids)
        lane = np.arange(len(run_starts)).repeat(lengths)
        sort_key = (
            (lane * max_lane_size + copies) * max_lane_size
            + ranks[next_smaller]
            - group_ids
        )
        ranks[members[sort_key.argsort(kind="stable")]] = concat_ranges(
            group_ids[run_starts], lengths
        )
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(ranks))
    return suffix_array
