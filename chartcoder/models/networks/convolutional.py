"""A 1D convolutional text classifier with per-label attention.

    h[t]     = tanh(conv_bias + conv_weight applied to the zero-padded vectors starting at t - width // 2)
    a[l, t]  = softmax over t of attention_weight[l] . h[t]
    logit[l] = output_weight[l] . (sum over t of a[l, t] h[t])

An even kernel width yields one more position than there are tokens. Positions are split into equal-sized tiles and
labels into blocks, because BLAS multiplies such small matrices in cache without repacking them.
A ``d_`` prefix denotes the gradient of the loss with respect to the named value.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chartcoder.models.networks.base import (
    Batch,
    Layout,
    ParameterSpec,
    Tensors,
    sigmoid,
)

LABEL_BLOCK_SIZE = 256
POSITIONS_PER_TILE = 72

# Matrix multiplication is faster when every row is aligned to a cache line.
_CACHE_LINE_BYTES = 64

# Token index for the padding before and after a sequence.
_PADDING_INDEX = -1

# Up to this magnitude, exp2 of an attention score neither overflows nor underflows.
_MAX_SAFE_SCORE = 60


def layout(dimensions: int, n_labels: int, filters: int, width: int) -> Layout:
    """Return the parameter layout. The three weight tensors use Xavier initialization (Glorot and Bengio, 2010)."""
    per_label_spec = ParameterSpec(
        (n_labels, filters), (6 / (n_labels + filters)) ** 0.5
    )
    return {
        "conv_weight": ParameterSpec(
            (filters, dimensions, width), (6 / (width * (dimensions + filters))) ** 0.5
        ),
        "conv_bias": ParameterSpec((filters,), (width * dimensions) ** -0.5),
        "attention_weight": per_label_spec,
        "output_weight": per_label_spec,
        # Part of the saved format, but this model never adds it to its logits.
        "output_bias": ParameterSpec((n_labels,), filters**-0.5),
    }


class Attention(NamedTuple):
    """Unnormalized attention of one label block over one sequence: a[l, t] = strengths[l, t] / totals[l]."""

    labels: slice
    strengths: np.ndarray  # labels x tokens
    totals: np.ndarray
    pooled: np.ndarray  # labels x filters: the sum over t of strengths[l, t] h[t]
    logits: np.ndarray


class FeatureMap(NamedTuple):
    """The convolution output h for one sequence.

    A trailing column of ones lets the same matrix multiplication also sum over positions.
    """

    tiles: np.ndarray  # tiles x positions x (filters + 1), padded with zero rows
    n_positions: int
    window: (
        np.ndarray
    )  # at position t, tap k of the kernel reads the token window[t + k]


class _LabelBlock(NamedTuple):
    """The weights of one label block, in the memory layout that each matrix multiplication needs.

    Weights are zero-padded for the feature map's column of ones, and along the label axis to a whole cache line.
    """

    labels: slice
    size: int
    attention: np.ndarray  # labels x (filters + 1)
    output: np.ndarray
    exponents: (
        np.ndarray
    )  # (filters + 1) x labels: the attention weights rescaled for exp2
    output_by_filter: np.ndarray
    may_overflow: bool


class _AlignedBuffer:
    """A reusable scratch buffer, aligned to a cache line, that holds one array at a time."""

    def __init__(self, dtype: np.dtype):
        self._values = np.empty(0, dtype)

    def array(self, *shape: int) -> np.ndarray:
        if (size := math.prod(shape)) > len(self._values):
            values = np.empty(size + _CACHE_LINE_BYTES, self._values.dtype)
            self._values = values[
                -values.ctypes.data % _CACHE_LINE_BYTES // values.itemsize :
            ]
        return self._values[:size].reshape(shape)

    def product(self, tiles: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return np.matmul(
            tiles, matrix, out=self.array(*tiles.shape[:2], matrix.shape[1])
        )


def _iter_label_blocks(weights: Tensors) -> Iterator[_LabelBlock]:
    for start in range(0, len(weights["attention_weight"]), LABEL_BLOCK_SIZE):
        labels = slice(start, start + LABEL_BLOCK_SIZE)
        block_weights = np.stack(
            [weights["attention_weight"][labels], weights["output_weight"][labels]]
        )
        size = block_weights.shape[1]
        attention, output = np.pad(
            block_weights,
            [
                (0, 0),
                (0, -size % (_CACHE_LINE_BYTES // block_weights.itemsize)),
                (0, 1),
            ],
        )
        # Rescale to base 2, because exp2 is twice as fast as exp.
        exponents = np.divide(
            attention.T,
            math.log(2),
            out=_AlignedBuffer(block_weights.dtype).array(*attention.T.shape),
        )
        # Every h is in [-1, 1], so a score is bounded by the L1 norm of its label's weights.
        may_overflow = np.abs(exponents).sum(axis=0).max() > _MAX_SAFE_SCORE
        yield _LabelBlock(
            labels, size, attention, output, exponents, output.T.copy(), may_overflow
        )


def _append_padding_row(vectors: np.ndarray) -> np.ndarray:
    return np.vstack([vectors, np.zeros_like(vectors[:1])])


def convolve(weights: Tensors, batch: Batch) -> Iterator[FeatureMap]:
    """Yield the feature map h of each sequence."""
    taps = (
        _append_padding_row(batch.vectors)
        @ np.pad(weights["conv_weight"], [(0, 1), (0, 0), (0, 0)]).T.copy()
    )
    # Fold the bias into the first tap, which every position reads once. tanh(inf) = 1 produces the column of ones.
    taps[0] += np.append(weights["conv_bias"], np.inf).astype(taps.dtype)
    width = len(taps)
    for tokens in batch.sequences():
        n_positions = len(tokens) + 1 - width % 2
        n_tiles = math.ceil(n_positions / POSITIONS_PER_TILE)
        n_rows = n_positions + -n_positions % n_tiles
        window = np.full(n_rows + width - 1, _PADDING_INDEX)
        window[width // 2 : width // 2 + len(tokens)] = tokens
        sums = taps[0].take(window[:n_rows], axis=0)
        for tap in range(1, width):
            sums += taps[tap].take(window[tap : tap + n_rows], axis=0)
        sums[n_positions:] = 0
        yield FeatureMap(
            np.tanh(sums, out=sums).reshape(n_tiles, -1, sums.shape[1]),
            n_positions,
            window,
        )


def _weighted_sum_over_positions(
    tiles: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the sum over t of h[t] coefficients[t, l], with shape filters x labels."""
    total = tiles[0].T @ coefficients[0]
    for tile in range(1, len(tiles)):
        total += tiles[tile].T @ coefficients[tile]
    return total


def _attention_pool(
    features: FeatureMap, block: _LabelBlock, buffer: _AlignedBuffer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tiled unnormalized attention weights, the weighted sums of h, and the logits.

    The last row of the sums holds the softmax denominators.
    """
    scores = buffer.product(features.tiles, block.exponents)
    if block.may_overflow:
        unpadded_scores = scores.reshape(-1, scores.shape[2])[: features.n_positions]
        unpadded_scores -= unpadded_scores.max(axis=0)
        # Clip to avoid subnormal numbers, which appear as attention sharpens in training and are much slower to multiply.
        # Relative to the maximum of 1, a weight of epsilon squared is lost to rounding just like any smaller one.
        np.clip(
            unpadded_scores, 2 * np.finfo(scores.dtype).machep, 0, out=unpadded_scores
        )
    exp_scores = np.exp2(scores, out=scores)
    sums = _weighted_sum_over_positions(features.tiles, exp_scores)
    return (
        exp_scores,
        sums,
        np.einsum("fl,fl->l", sums, block.output_by_filter) / sums[-1],
    )


def compute_attention(
    weights: Tensors, batch: Batch
) -> Iterator[tuple[FeatureMap, Iterator[Attention]]]:
    """Yield each sequence's feature map and its attention, one label block at a time to bound memory use.

    Blocks share a buffer, so each block's ``strengths`` overwrite those of the previous block.
    """
    blocks = list(_iter_label_blocks(weights))
    buffer = _AlignedBuffer(batch.vectors.dtype)

    def iter_attention(features: FeatureMap) -> Iterator[Attention]:
        for block in blocks:
            exp_scores, sums, logits = (
                values[..., : block.size]
                for values in _attention_pool(features, block, buffer)
            )
            unpadded_exp_scores = exp_scores.reshape(-1, block.size)[
                : features.n_positions
            ]
            yield Attention(
                block.labels, unpadded_exp_scores.T, sums[-1], sums[:-1].T, logits
            )

    return (
        (features, iter_attention(features)) for features in convolve(weights, batch)
    )


def run(weights: Tensors, batch: Batch) -> tuple[np.ndarray, Tensors]:
    """Return the batch's logits and, if it has targets, the gradients."""
    logits = np.empty(
        (len(batch.lengths), len(weights["output_weight"])), batch.vectors.dtype
    )
    if batch.targets is None:
        for row, (_, blocks) in enumerate(compute_attention(weights, batch)):
            logits[row] = np.concatenate([block.logits for block in blocks])
        return logits, {}
    blocks, vectors = list(_iter_label_blocks(weights)), _append_padding_row(
        batch.vectors
    )
    d_attentions, d_outputs = (
        [np.zeros_like(block.exponents) for block in blocks] for _ in range(2)
    )
    d_taps = np.zeros(np.roll(weights["conv_weight"].shape, 1), logits.dtype)
    d_bias = np.zeros_like(weights["conv_bias"])
    scores_buffer, d_sums_buffer, d_scores_buffer = (
        _AlignedBuffer(logits.dtype) for _ in range(3)
    )
    for row, features in enumerate(convolve(weights, batch)):
        tiles, n_positions, window = features
        d_tiles = np.zeros_like(tiles)
        for block, d_attention, d_output in zip(blocks, d_attentions, d_outputs):
            exp_scores, sums, block_logits = _attention_pool(
                features, block, scores_buffer
            )
            logits[row, block.labels], error = block_logits[: block.size], sigmoid(
                block_logits
            )
            error[: block.size] -= batch.targets[row, block.labels]
            error /= sums[-1]
            d_sums = np.multiply(
                error, block.output_by_filter, out=d_sums_buffer.array(*sums.shape)
            )
            d_sums[-1] = -error * block_logits
            d_scores = d_scores_buffer.product(tiles, d_sums)
            d_scores *= exp_scores
            d_tiles += exp_scores @ (error[:, None] * block.output)
            d_tiles += d_scores @ block.attention
            d_output += error * sums
            d_attention += _weighted_sum_over_positions(tiles, d_scores)
        d_tiles *= 1 - tiles**2
        d_conv = d_tiles.reshape(-1, tiles.shape[2])[:n_positions, :-1]
        inputs = vectors.take(window, axis=0)
        for tap, d_tap in enumerate(d_taps):
            d_tap += d_conv.T @ inputs[tap : tap + n_positions]
        d_bias += np.ones(n_positions, d_conv.dtype) @ d_conv
    return logits, {
        "conv_weight": np.stack(d_taps, axis=2),
        "conv_bias": d_bias,
        "attention_weight": np.hstack(d_attentions)[:-1, : logits.shape[1]].T.copy(),
        "output_weight": np.hstack(d_outputs)[:-1, : logits.shape[1]].T.copy(),
    }
