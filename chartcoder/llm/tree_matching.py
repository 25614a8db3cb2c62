"""Simple tree matching (Yang, 1991) over sibling lists of any length, without truncation.

Comparisons of structurally identical subtrees are memoized, common prefixes are matched directly, and the remaining
siblings are aligned by dynamic programming (DP), one table row at a time.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate
from typing import Protocol, Self

import numpy as np

_MAX_TABLE_CELLS = 2**20
_PAIR_CACHE_SIZE = 2**16


class Tree(Protocol):
    label: tuple
    children: list[Self]

    def walk(self) -> Iterator[Self]: ...


@dataclass(eq=False)
class _Shape:
    """Canonical form of structurally identical subtrees. ``size`` is the number of nodes matched between any two."""

    label: tuple | None
    children: tuple["_Shape", ...]
    size: int


# Sentinel shape for subtrees whose root label does not occur in the other tree.
_UNMATCHABLE_SHAPE = _Shape(None, (), 0)


def _build_shapes(left: Tree, right: Tree) -> tuple[_Shape, _Shape]:
    common_labels = {node.label for node in left.walk()} & {
        node.label for node in right.walk()
    }
    cache: dict[tuple, _Shape] = {}

    def intern_shape(tree: Tree) -> _Shape:
        if tree.label not in common_labels:
            return _UNMATCHABLE_SHAPE
        key = tree.label, tuple(map(intern_shape, tree.children))
        if key not in cache:
            cache[key] = _Shape(*key, 1 + sum(child.size for child in key[1]))
        return cache[key]

    return intern_shape(left), intern_shape(right)


def _common_prefix_length(left: _Shape, right: _Shape) -> int:
    """Count the leading children with identical shapes. There is always a maximum matching that pairs them all."""
    for index, (left_child, right_child) in enumerate(
        zip(left.children, right.children)
    ):
        if left_child is not right_child or left_child is _UNMATCHABLE_SHAPE:
            return index
    return min(len(left.children), len(right.children))


class _AlignmentTable:
    """DP table in which entry ``j`` of a row is the maximum matching size of a sibling suffix and ``columns[j:]``."""

    def __init__(self, matcher: "_Matcher", columns: Sequence[_Shape]):
        indices_by_shape = defaultdict(list)
        for index, shape in enumerate(columns):
            indices_by_shape[shape].append(index)
        self._matcher = matcher
        self._by_label = defaultdict(list)
        for shape, indices in indices_by_shape.items():
            self._by_label[shape.label].append((shape, np.array(indices)))
        self.bottom = np.zeros(len(columns) + 1, np.int32)

    def row_above(self, row_below: np.ndarray, shape: _Shape) -> np.ndarray:
        row = row_below.copy()
        for column_shape, indices in self._by_label[shape.label]:
            row[indices] = np.maximum(
                row_below[indices],
                row_below[indices + 1] + self._matcher.size(shape, column_shape),
            )
        return np.maximum.accumulate(row[::-1])[::-1]

    def rows(
        self, shapes: Sequence[_Shape], bottom: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each shape's row and the row below it, top to bottom. Large tables are recomputed to bound memory."""
        if len(shapes) < 2 or len(shapes) * len(bottom) <= _MAX_TABLE_CELLS:
            rows = list(accumulate(reversed(shapes), self.row_above, initial=bottom))[
                ::-1
            ]
            yield from zip(rows, rows[1:])
        else:
            upper = shapes[: len(shapes) // 2]
            lower = shapes[len(shapes) // 2 :]
            yield from self.rows(upper, reduce(self.row_above, reversed(lower), bottom))
            yield from self.rows(lower, bottom)


class _Matcher:
    def __init__(self) -> None:
        self.size = lru_cache(_PAIR_CACHE_SIZE)(self._size)

    def _size(self, left: _Shape, right: _Shape) -> int:
        """Return the size of the maximum matching of two shapes with the same label."""
        if left is right:
            return left.size
        start = _common_prefix_length(left, right)
        size = 1 + sum(child.size for child in left.children[:start])
        if start < min(len(left.children), len(right.children)):
            table = _AlignmentTable(self, right.children[start:])
            size += int(
                reduce(table.row_above, reversed(left.children[start:]), table.bottom)[
                    0
                ]
            )
        return size

    def _align_children(self, left: _Shape, right: _Shape) -> Iterator[tuple[int, int]]:
        start = _common_prefix_length(left, right)
        yield from zip(range(start), range(start))
        left_suffix = left.children[start:]
        right_suffix = right.children[start:]
        if not (left_suffix and right_suffix):
            return
        table, j = _AlignmentTable(self, right_suffix), 0
        for i, (row, row_below) in enumerate(table.rows(left_suffix, table.bottom)):
            while row[j]:
                match_size = (
                    self.size(left_suffix[i], right_suffix[j])
                    if left_suffix[i].label == right_suffix[j].label
                    else 0
                )
                if match_size and row[j] == row_below[j + 1] + match_size:
                    yield start + i, start + j
                    j += 1
                    break
                if row[j] == row_below[j]:
                    break
                j += 1

    def pairs(
        self, left: Tree, right: Tree, left_shape: _Shape, right_shape: _Shape
    ) -> list[tuple[Tree, Tree]]:
        pairs = [(left, right)]
        for i, j in self._align_children(left_shape, right_shape):
            pairs += self.pairs(
                left.children[i],
                right.children[j],
                left_shape.children[i],
                right_shape.children[j],
            )
        return pairs


def simple_tree_matching(left: Tree, right: Tree) -> list[tuple[Tree, Tree]]:
    """Return a maximum matching of nodes with equal labels that preserves ancestry and sibling order."""
    if left.label != right.label:
        return []
    return _Matcher().pairs(left, right, *_build_shapes(left, right))
