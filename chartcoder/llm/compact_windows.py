"""Compact windows: all subsequences of a text that share a min-hash, as one interval (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, each node is the minimum of the range that its subtree covers.
Every subsequence within that range that contains the node has the node's hash as its min-hash. Only subtrees at
least as wide as a passage are needed, and a text of n tokens has about 2n / width of them.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from chartcoder.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)


class CompactWindows(NamedTuple):
    """Windows in which passages starting from ``first`` to ``last`` get their min-hash from the token at ``anchor``.

    Windows are sorted, and every possible passage start falls in exactly one window.
    """

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def _find_minimum_candidates(values: np.ndarray, width: int) -> np.ndarray:
    """Return the indices that could hold the minimum of a range of at least ``width`` values.

    Such a range extends at least half a width to one side of its minimum, which rules out most indices.
    """
    span, rolling_min = 1, values
    while 4 * span <= width + 1:
        span, rolling_min = 2 * span, np.minimum(
            rolling_min[:-span], rolling_min[span:]
        )
    is_candidate = np.zeros(len(values), bool)
    is_candidate[: len(rolling_min)] = values[: len(rolling_min)] == rolling_min
    is_candidate[span - 1 :] |= values[span - 1 :] == rolling_min
    return np.flatnonzero(is_candidate)


def build_compact_windows(hashes: Ragged, width: int) -> CompactWindows:
    """Build the Cartesian trees of a batch of texts, level by level, down to subtrees of ``width`` tokens.

    Ties between equal hashes go to the leftmost. A range is split at all tied minima in a single level, so
    repetitive text does not produce a deep tree.
    """
    candidates = _find_minimum_candidates(hashes.values, width)
    values = hashes.values[candidates]
    starts = hashes.offsets[:-1]
    ends = hashes.offsets[1:]
    nodes = [(candidates[:0],) * 3]
    while (is_wide := ends - starts >= width).any():
        starts, ends = starts[is_wide], ends[is_wide]
        candidate_starts = np.searchsorted(candidates, starts)
        sizes = np.searchsorted(candidates, ends) - candidate_starts
        offsets = sizes_to_offsets(sizes)[:-1]
        range_values = values[concat_ranges(candidate_starts, sizes)]
        min_indices = np.flatnonzero(
            range_values == np.repeat(np.minimum.reduceat(range_values, offsets), sizes)
        )
        range_ids = np.repeat(np.arange(len(sizes)), sizes)[min_indices]
        anchors = candidates[min_indices + (candidate_starts - offsets)[range_ids]]
        is_first = run_start_mask(range_ids)
        subtree_starts = starts[range_ids]
        tie_indices = np.flatnonzero(~is_first)
        subtree_starts[tie_indices] = anchors[tie_indices - 1] + 1
        nodes.append((subtree_starts, anchors, ends[range_ids]))
        tail_starts = np.maximum.reduceat(anchors, np.flatnonzero(is_first)) + 1
        starts = np.concatenate([subtree_starts, tail_starts])
        ends = np.concatenate([anchors, ends])
    subtrees = np.array([np.concatenate(levels) for levels in zip(*nodes)])
    subtrees = subtrees[:, subtrees[2] - subtrees[0] >= width]
    starts, anchors, ends = subtrees[:, np.argsort(subtrees[1])]
    return CompactWindows(
        np.maximum(starts, anchors - width + 1),
        np.minimum(anchors, ends - width),
        anchors,
    )


def intersect_windows(
    tokens: np.ndarray, windows_by_hash: Sequence[CompactWindows]
) -> tuple[CompactWindows, np.ndarray]:
    """Intersect the windows of several hash functions.

    Returns the intervals of start positions over which all min-hashes are constant, anchored by the first hash
    function, and for each interval a signature of the tokens that produce those min-hashes.
    """
    interval_starts = np.sort(
        np.concatenate([windows.first for windows in windows_by_hash])
    )
    interval_starts = interval_starts[run_start_mask(interval_starts)]
    window_indices = [
        np.searchsorted(windows.first, interval_starts, "right") - 1
        for windows in windows_by_hash
    ]
    interval_ends = np.minimum.reduce(
        [windows.last[index] for windows, index in zip(windows_by_hash, window_indices)]
    )
    signatures = np.zeros(len(interval_starts), np.uint64)
    for windows, index in zip(windows_by_hash, window_indices):
        signatures = mix64(signatures + tokens[windows.anchor[index]])
    return (
        CompactWindows(
            interval_starts, interval_ends, windows_by_hash[0].anchor[window_indices[0]]
        ),
        signatures,
    )
