"""Recurrent models: an encoder reduces each sequence to its final state, and a linear layer scores the labels.

The sequences in a batch are right-aligned and processed together, one block of time steps at a time. Within a
block, every array has shape steps x features x sequences. In the backward passes, a ``deriv_`` prefix denotes a
local derivative, precomputed for the whole block, and ``d_`` denotes a gradient of the loss.

Call overhead dominates the cost of a time step, so the per-step loops avoid allocating arrays: the last argument
of each NumPy call is its ``out`` array.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy import add, multiply, subtract, tanh

from chartcoder.models.networks.base import (
    Batch,
    Layout,
    ParameterSpec,
    Tensors,
    sigmoid,
)

# Hidden size per direction.
GRU_UNITS = 16
LSTM_UNITS = 32

STEPS_PER_BLOCK = 32

# Batches with many sequences use fewer steps per block, so that a block's arrays fit in the CPU cache.
TOKENS_PER_BLOCK = 1024

# Token index for the left padding before a sequence starts.
_PADDING_INDEX = -1

BackwardFn = Callable[[np.ndarray], Tensors]
Encoder = Callable[[Tensors, Batch], tuple[np.ndarray, BackwardFn]]

# Takes the gradient of a block's last state and the transpose of weight_hh. Returns the gradients of the block's
# first state, its ``gates`` and its ``hidden_proj``.
BlockBackwardFn = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def _build_layout(
    dimensions: int, n_labels: int, units: int, n_gates: int, suffixes: tuple[str, ...]
) -> Layout:
    n_rows = n_gates * units
    n_states = len(suffixes) * units
    cell_shapes = {
        "weight_ih": (n_rows, dimensions),
        "weight_hh": (n_rows, units),
        "bias_ih": (n_rows,),
        "bias_hh": (n_rows,),
    }
    return {
        name + suffix: ParameterSpec(shape, units**-0.5)
        for suffix in suffixes
        for name, shape in cell_shapes.items()
    } | {
        "output_weight": ParameterSpec((n_labels, n_states), n_states**-0.5),
        "output_bias": ParameterSpec((n_labels,), n_states**-0.5),
    }


def bigru_layout(dimensions: int, n_labels: int) -> Layout:
    return _build_layout(
        dimensions, n_labels, GRU_UNITS, n_gates=3, suffixes=("", "_reverse")
    )


def lstm_layout(dimensions: int, n_labels: int) -> Layout:
    return _build_layout(dimensions, n_labels, LSTM_UNITS, n_gates=4, suffixes=("",))


def _split_gates(block: np.ndarray, units: int) -> list[np.ndarray]:
    return [
        block[:, start : start + units] for start in range(0, block.shape[1], units)
    ]


def _to_feature_matrix(block: np.ndarray) -> np.ndarray:
    """Reshape a block into a matrix with one row per feature."""
    return block.transpose(1, 0, 2).reshape(block.shape[1], -1)


def _gru_forward_block(
    recurrent: np.ndarray, gates: np.ndarray, states: np.ndarray
) -> BlockBackwardFn:
    """Run the GRU over one block in place and return the block's backward function.

    With ``gates`` split into a1 to a3, and ``hidden_proj`` into b1 to b3:

    r, z  = sigmoid(a1 + b1), sigmoid(a2 + b2)     (reset and update gates)
    n     = tanh(a3 + r * b3)                      (candidate state)
    new h = (1 - z) * n + z * h
    """
    hidden = states[:, 1:]
    hidden_proj = np.empty_like(gates[0])
    reset_gate, update_gate, candidate = _split_gates(gates, GRU_UNITS)
    hidden_proj_rz = hidden_proj[: 2 * GRU_UNITS]
    scratch = hidden_proj[2 * GRU_UNITS :]
    half = np.full_like(hidden_proj_rz, 0.5)
    h_prev = hidden[0]
    steps = zip(
        states,
        gates[:, : 2 * GRU_UNITS],
        reset_gate,
        update_gate,
        candidate,
        hidden[1:],
    )
    for state, rz_t, r_t, z_t, n_t, h_t in steps:
        recurrent.dot(state, hidden_proj)
        tanh(add(rz_t, hidden_proj_rz, rz_t), rz_t)
        add(multiply(rz_t, half, rz_t), half, rz_t)
        tanh(add(n_t, multiply(r_t, scratch, scratch), n_t), n_t)
        h_prev = add(n_t, multiply(z_t, subtract(h_prev, n_t, scratch), scratch), h_t)

    def backward(
        d_last: np.ndarray, weight_hh_transposed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_proj_n = recurrent[2 * GRU_UNITS :] @ states[:-1]
        deriv_candidate = (1 - update_gate) * (1 - candidate**2)
        deriv_reset = deriv_candidate * hidden_proj_n * reset_gate * (1 - reset_gate)
        deriv_gates = np.stack(
            [
                deriv_reset,
                (hidden[:-1] - candidate) * update_gate * (1 - update_gate),
                deriv_candidate * reset_gate,
            ],
            axis=1,
        )
        d_hidden_proj = deriv_gates.reshape(gates.shape)
        d_hidden = np.empty_like(hidden)
        d_hidden[-1] = d_last
        d_h_t = d_hidden[-1]
        for deriv_gates_t, d_proj_t, z_t, d_h_prev in zip(
            deriv_gates[::-1], d_hidden_proj[::-1], update_gate[::-1], d_hidden[-2::-1]
        ):
            deriv_gates_t *= d_h_t
            d_h_t = add(
                weight_hh_transposed.dot(d_proj_t, d_h_prev),
                multiply(d_h_t, z_t, scratch),
                d_h_prev,
            )
        return (
            d_hidden[0],
            np.hstack(
                [d_hidden_proj[:, : 2 * GRU_UNITS], deriv_candidate * d_hidden[1:]]
            ),
            d_hidden_proj,
        )

    return backward


def _lstm_forward_block(
    recurrent: np.ndarray, gates: np.ndarray, states: np.ndarray
) -> BlockBackwardFn:
    """Run the LSTM over one block in place and return the block's backward function.

    With the sum of ``gates`` and ``hidden_proj`` split into q1 to q4:

    i, f, o = sigmoid(q1), sigmoid(q2), sigmoid(q4)     (input, forget and output gates)
    g       = tanh(q3)                                  (candidate cell state)
    new c   = f * c + i * g
    new h   = o * tanh(new c)
    """
    hidden_with_bias, (hidden, cell) = states[:, : 1 + LSTM_UNITS], _split_gates(
        states[:, 1:], LSTM_UNITS
    )
    input_gate, forget_gate, candidate, output_gate = _split_gates(gates, LSTM_UNITS)
    scale = (
        np.array(_LSTM.scales, gates.dtype)
        .repeat(input_gate[0].size)
        .reshape(gates[0].shape)
    )
    shift = 1 - scale
    hidden_proj = np.empty_like(scale)
    scratch = np.empty_like(cell[0])
    cell_state = cell[0]
    steps = zip(
        hidden_with_bias,
        gates,
        input_gate,
        forget_gate,
        candidate,
        output_gate,
        cell[1:],
        hidden[1:],
    )
    for state, gates_t, i_t, f_t, g_t, o_t, c_t, h_t in steps:
        tanh(add(gates_t, recurrent.dot(state, hidden_proj), gates_t), gates_t)
        add(multiply(gates_t, scale, gates_t), shift, gates_t)
        cell_state = add(
            multiply(f_t, cell_state, c_t), multiply(i_t, g_t, scratch), c_t
        )
        multiply(o_t, tanh(cell_state, scratch), h_t)

    def backward(
        d_last: np.ndarray, weight_hh_transposed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tanh_cell = np.tanh(cell[1:])
        deriv_cell = output_gate * (1 - tanh_cell**2)
        # The derivative of each gate's activation, times the value that the gate multiplies.
        d_gates = gates - shift
        subtract(scale**2, np.square(d_gates, d_gates), d_gates)
        for d_gate, factor in zip(
            _split_gates(d_gates, LSTM_UNITS),
            (candidate, cell[:-1], input_gate, tanh_cell),
        ):
            d_gate *= factor
        # The first three gates feed the cell and the last feeds h. Reuse ``hidden_proj`` for those gradients, in order.
        upstream_grads = hidden_proj.reshape(4, *scratch.shape)
        d_cell = upstream_grads[0]
        d_cell_copies = upstream_grads[1:3]
        d_hidden = upstream_grads[3]
        d_hidden[:], d_cell[:] = d_last[:LSTM_UNITS], d_last[LSTM_UNITS:]
        for d_gates_t, deriv_cell_t, f_t in zip(
            d_gates[::-1], deriv_cell[::-1], forget_gate[::-1]
        ):
            d_cell_copies[:] = add(
                d_cell, multiply(d_hidden, deriv_cell_t, scratch), d_cell
            )
            weight_hh_transposed.dot(
                multiply(d_gates_t, hidden_proj, d_gates_t), d_hidden
            )
            d_cell *= f_t
        return np.concatenate([d_hidden, d_cell]), d_gates, d_gates

    return backward


class _CellSpec(NamedTuple):
    """The specification of a recurrent cell type.

    ``advance`` fills in all of a block's ``states`` after the first. A state starts with a constant 1 followed by h,
    so ``hidden_proj`` = bias_hh + weight_hh h is a single multiplication with ``recurrent``. ``gates`` is passed as
    weight_ih x + bias_ih or, at padding steps, as the ``idle_gates`` values that keep the state at zero.

    sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one tanh call covers all gates. ``gates`` and ``recurrent`` are
    premultiplied by ``scales`` to halve x; gradients are with respect to the unscaled values.
    """

    advance: Callable[[np.ndarray, np.ndarray, np.ndarray], BlockBackwardFn]
    units: int
    state_size: int
    idle_gates: tuple[float, ...]
    scales: tuple[float, ...]


_GRU = _CellSpec(
    _gru_forward_block, GRU_UNITS, GRU_UNITS, (0, np.inf, 0), (0.5, 0.5, 1)
)
_LSTM = _CellSpec(
    _lstm_forward_block,
    LSTM_UNITS,
    2 * LSTM_UNITS,
    (-np.inf, 0, 0, 0),
    (0.5, 0.5, 1, 0.5),
)


def _iter_token_blocks(batch: Batch, longest_first: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each block's tokens as steps x sequences, excluding sequences that start in a later block."""
    lengths = batch.lengths[longest_first]
    ends = np.cumsum(batch.lengths)[longest_first]
    bounds = [0]
    while n_active := np.count_nonzero(lengths > bounds[-1]):
        n_steps = min(max(TOKENS_PER_BLOCK // n_active, 1), STEPS_PER_BLOCK)
        bounds.append(min(bounds[-1] + n_steps, lengths[0]))
    for upper, lower in pairwise(reversed(bounds)):
        remaining_steps = np.arange(upper, lower, -1)[:, None]
        is_active = lengths > lower
        yield np.where(
            remaining_steps <= lengths[is_active],
            batch.tokens[ends[is_active] - remaining_steps],
            _PADDING_INDEX,
        )


def _encode(
    cell: _CellSpec, weights: Tensors, batch: Batch, suffix: str = ""
) -> tuple[np.ndarray, BackwardFn]:
    """Return each sequence's final hidden state and a backward function.

    The backward function maps the gradient of those states to the weight gradients. It requires a batch with targets.
    """
    dtype = batch.vectors.dtype
    longest_first = np.argsort(-batch.lengths, kind="stable")
    scales = np.array(cell.scales, dtype).repeat(cell.units)
    input_proj = np.empty((len(batch.vectors) + 1, len(scales)), dtype)
    np.matmul(
        batch.vectors,
        weights["weight_ih" + suffix].T * scales,
        out=input_proj[:_PADDING_INDEX],
    )
    input_proj[:_PADDING_INDEX] += weights["bias_ih" + suffix] * scales
    input_proj[_PADDING_INDEX] = np.repeat(cell.idle_gates, cell.units)
    recurrent = np.column_stack(
        [weights["bias_hh" + suffix], weights["weight_hh" + suffix]]
    ).astype(dtype)
    weight_hh_transposed, recurrent = (
        recurrent[:, 1:].T.copy(),
        recurrent * scales[:, None],
    )
    state, saved_blocks = np.zeros((cell.state_size, 0)), []
    for tokens in _iter_token_blocks(batch, longest_first):
        states = np.zeros(
            (len(tokens) + 1, 1 + cell.state_size, tokens.shape[1]), dtype
        )
        states[:, 0] = 1
        states[0, 1:, : state.shape[1]] = state
        block_backward = cell.advance(
            recurrent, input_proj.take(tokens, axis=0).mT.copy(), states
        )
        state = states[-1, 1:]
        if batch.targets is not None:
            saved_blocks.append((tokens, states[:-1, : 1 + cell.units], block_backward))

    def backward(d_final: np.ndarray) -> Tensors:
        d_state = np.zeros_like(state)
        d_recurrent = np.zeros_like(recurrent)
        d_bias = np.zeros_like(scales)
        d_weight_ih = np.zeros(weights["weight_ih" + suffix].shape, dtype)
        d_state[: cell.units] = d_final[longest_first].T
        # Flush vanishing gradients to zero: this far below rounding error they add nothing but are very slow to multiply.
        flush_threshold = np.abs(d_final).max() * np.finfo(dtype).eps ** 2
        for tokens, prev_states, block_backward in reversed(saved_blocks):
            d_state, d_gates, d_hidden_proj = block_backward(
                d_state[:, : tokens.shape[1]], weight_hh_transposed
            )
            d_gates_flat = _to_feature_matrix(d_gates)
            d_weight_ih += d_gates_flat @ batch.vectors.take(tokens.ravel(), axis=0)
            d_bias += d_gates_flat @ np.ones(tokens.size, dtype)
            d_recurrent += (
                d_gates_flat
                if d_hidden_proj is d_gates
                else _to_feature_matrix(d_hidden_proj)
            ) @ _to_feature_matrix(prev_states).T
            d_state[np.abs(d_state) < flush_threshold] = 0
            if not d_state.any():
                break
        gradients = {
            "weight_ih": d_weight_ih,
            "bias_ih": d_bias,
            "weight_hh": d_recurrent[:, 1:],
            "bias_hh": d_recurrent[:, 0],
        }
        return {name + suffix: values for name, values in gradients.items()}

    return state[: cell.units].T[np.argsort(longest_first)], backward


def encode_bigru(weights: Tensors, batch: Batch) -> tuple[np.ndarray, BackwardFn]:
    """Encode each sequence as the bidirectional GRU output at its last token.

    At that position, the reverse direction has processed only the last token.
    """
    last_vectors = batch.vectors[batch.tokens[np.cumsum(batch.lengths) - 1]]
    last_token_batch = Batch(
        last_vectors,
        np.arange(len(last_vectors)),
        np.ones_like(batch.lengths),
        batch.targets,
    )
    fwd_states, fwd_backward = _encode(_GRU, weights, batch)
    rev_states, rev_backward = _encode(_GRU, weights, last_token_batch, "_reverse")
    return np.hstack([fwd_states, rev_states]), lambda grad: fwd_backward(
        grad[:, :GRU_UNITS]
    ) | rev_backward(grad[:, GRU_UNITS:])


def encode_lstm(weights: Tensors, batch: Batch) -> tuple[np.ndarray, BackwardFn]:
    """Encode each sequence as the LSTM hidden state at its last token."""
    return _encode(_LSTM, weights, batch)


def run_output_layer(
    weights: Tensors, states: np.ndarray, targets: np.ndarray | None
) -> tuple[np.ndarray, Tensors]:
    """Apply the linear output layer to the final states. Return the logits and, given targets, the layer's gradients."""
    logits = states @ weights["output_weight"].T + weights["output_bias"]
    if targets is None:
        return logits, {}
    error = sigmoid(logits) - targets
    return logits, {"output_weight": error.T @ states, "output_bias": error.sum(axis=0)}


def run(encoder: Encoder, weights: Tensors, batch: Batch) -> tuple[np.ndarray, Tensors]:
    """Return the batch's logits and, if it has targets, the gradients."""
    states, backward = encoder(weights, batch)
    logits, gradients = run_output_layer(weights, states, batch.targets)
    if batch.targets is not None:
        gradients |= backward(
            (sigmoid(logits) - batch.targets) @ weights["output_weight"]
        )
    return logits, gradients
