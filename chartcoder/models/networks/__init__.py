"""NumPy forward and backward passes of the three classifiers, run per batch inside a Spark task.

Every network maps the word vectors of a batch of sequences to one logit per label. Given targets, it also
returns the gradient of the binary cross-entropy summed over the batch. A sequence's scores are independent of
the other sequences in its batch. Outputs have the same dtype as the input vectors and weights.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from chartcoder.models.networks import convolutional, recurrent
from chartcoder.models.networks.base import Batch, Layout, Tensors


@dataclass(frozen=True)
class NetworkSpec:
    """A model architecture: its parameter layout and its forward/backward function.

    The layout depends on the embedding size, the number of labels and the settings named in ``layout_settings``.
    """

    layout: Callable[..., Layout]
    run: Callable[[Tensors, Batch], tuple[np.ndarray, Tensors]]
    encoder: recurrent.Encoder | None = None
    layout_settings: tuple[str, ...] = ()


CNN, GRU, LSTM = "CNN_Attn", "GRU", "LSTM"
NETWORKS = {
    CNN: NetworkSpec(
        convolutional.layout,
        convolutional.run,
        layout_settings=("filters", "kernel_width"),
    ),
    GRU: NetworkSpec(
        recurrent.bigru_layout,
        partial(recurrent.run, recurrent.encode_bigru),
        recurrent.encode_bigru,
    ),
    LSTM: NetworkSpec(
        recurrent.lstm_layout,
        partial(recurrent.run, recurrent.encode_lstm),
        recurrent.encode_lstm,
    ),
}
MODEL_NAMES = tuple(NETWORKS)


def get_network(name: str) -> NetworkSpec:
    if name not in NETWORKS:
        raise ValueError(f"unknown model {name!r}; choose one of {', '.join(NETWORKS)}")
    return NETWORKS[name]
