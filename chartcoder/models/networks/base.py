"""Definitions shared by all networks: the input batch, parameter specs and the sigmoid function."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Tensors = dict[str, np.ndarray]


class ParameterSpec(NamedTuple):
    """A tensor's shape and initialization range: values are drawn uniformly from ``[-bound, bound]``."""

    shape: tuple[int, ...]
    bound: float


Layout = dict[str, ParameterSpec]


@dataclass(frozen=True)
class Batch:
    """Concatenated non-empty sequences, optionally with one multi-hot row of ``targets`` per sequence.

    ``tokens`` index into ``vectors``, which holds one row per distinct word in the batch. Words repeat often, so
    applying a layer to the deduplicated vectors first takes far fewer multiplications.
    """

    vectors: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    targets: np.ndarray | None = None

    def sequences(self) -> list[np.ndarray]:
        return np.split(self.tokens, np.cumsum(self.lengths)[:-1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
