"""NumPy utilities for tasks that process batches of variable-length lists."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Ragged(NamedTuple):
    """A ragged array stored as flat values and offsets: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def lists(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list. Values may be vectors."""
        non_empty = self.sizes > 0
        totals = np.zeros(
            (len(non_empty), *self.values.shape[1:]), dtype or self.values.dtype
        )
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the sorted distinct values of each list and their counts within that list."""
        sorted_lists = Ragged(self.values.copy(), self.offsets)
        for values in sorted_lists.lists():
            values.sort()
        is_run_start = run_start_mask(sorted_lists.values)
        is_run_start[self.offsets[:-1][self.sizes > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=len(is_run_start))
        return (
            Ragged(
                sorted_lists.values[run_starts],
                np.searchsorted(run_starts, self.offsets),
            ),
            counts,
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * run_start_mask(values))


def split_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices that each cost at most ``limit``, excluding their first item."""
    boundaries = np.flatnonzero(
        run_start_mask(np.cumsum(costs, dtype=np.int64) // limit)
    )
    return (
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(costs)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers that each define a pseudorandom permutation of well-mixed 32-bit values."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * _HASH_BASE + seed).astype(
            np.uint32
        )
        | 1
    )


def _hash_base_powers(count: int) -> np.ndarray:
    """Return powers 1 to ``count`` of the hash base. ``cumprod`` cannot be vectorised, so it only seeds the table."""
    powers = np.empty(count, np.uint64)
    n_computed = min(count, 2048)
    powers[:n_computed] = np.cumprod(np.full(n_computed, _HASH_BASE, np.uint64))
    while n_computed < count:
        step = min(n_computed, count - n_computed)
        np.multiply(
            powers[:step],
            powers[n_computed - 1],
            out=powers[n_computed : n_computed + step],
        )
        n_computed += step
    return powers


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``values[start:end]``."""
    count = len(values)
    powers = _hash_base_powers(count + 1)
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    # Each range sum is scaled by base**start. Align all sums to the same power so one modular inverse cancels it.
    aligned = (prefix_sums[ends] - prefix_sums[starts]) * powers[count - starts]
    return mix64(
        aligned * pow(_HASH_BASE_INVERSE, count, 2**64)
        + (ends - starts).astype(np.uint64)
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the given pairs in place. ``roots`` maps each element to the smallest member of its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
