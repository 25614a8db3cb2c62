"""Conversion between Arrow batches and NumPy arrays within a task, and aggregation of results across partitions."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.models.networks import Tensors
from chartcoder.session import materialize

# Bound memory usage: recurrent models store a few kilobytes per token, and all models one logit per sequence and label.
TOKENS_PER_CHUNK = 2**15
ROWS_PER_CHUNK = 2**9

LOG_ROW_KEY = "line"

_VALUES_PER_BLOCK = 2**12

PartitionTask = Callable[[Iterator[pa.RecordBatch]], Iterator[Tensors]]
Shapes = dict[str, tuple[int, ...]]


def list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().to_numpy()


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def multi_hot_targets(label_ids: pa.Array, n_labels: int) -> np.ndarray:
    targets = np.zeros((len(label_ids), n_labels), np.float32)
    targets[
        np.repeat(np.arange(len(label_ids)), list_lengths(label_ids)),
        label_ids.flatten().to_numpy(),
    ] = 1
    return targets


def total_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the binary cross-entropy summed over all examples and labels in a batch."""
    return float((np.logaddexp(0, logits) - logits * targets).sum(dtype=np.float64))


def chunk_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into bounded chunks of similar sequence length to minimize wasted time steps."""
    for batch in batches:
        lengths = list_lengths(batch["token_ids"])
        sorted_indices = np.argsort(lengths, kind="stable")
        costs = np.maximum(lengths[sorted_indices], TOKENS_PER_CHUNK // ROWS_PER_CHUNK)
        chunk_ids = np.cumsum(costs) // TOKENS_PER_CHUNK
        for chunk_id in np.unique(chunk_ids):
            yield batch.take(sorted_indices[chunk_ids == chunk_id])


def score_batches(
    batches: Sequence[pa.RecordBatch],
    compute_logits: Callable[[pa.RecordBatch], np.ndarray],
) -> list[np.ndarray]:
    """Return each batch's logits under fixed weights, computed in chunks of similar length across all batches."""
    combined = pa.concat_batches(batches)
    chunks = list(
        chunk_by_length(
            [combined.append_column("_row", pa.array(np.arange(len(combined))))]
        )
    )
    inverse_permutation = np.argsort(
        np.concatenate([chunk["_row"].to_numpy() for chunk in chunks])
    )
    logits = np.concatenate([compute_logits(chunk) for chunk in chunks])[
        inverse_permutation
    ]
    return np.split(logits, np.cumsum([len(batch) for batch in batches])[:-1])


def _allocate_blocks(shapes: Shapes) -> tuple[np.ndarray, Tensors]:
    """Allocate a zeroed matrix of fixed-size blocks and return it with tensor views of the given shapes."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])
    blocks = np.zeros(
        (math.ceil(end_offsets[-1] / _VALUES_PER_BLOCK), _VALUES_PER_BLOCK)
    )
    return blocks, {
        name: view.reshape(shapes[name])
        for name, view in zip(shapes, np.split(blocks.ravel(), end_offsets))
    }


def _sum_blocks(df: DataFrame, task: PartitionTask, shapes: Shapes) -> DataFrame:
    """Sum each block across partitions. Log rows get unique negative block ids, so they pass through unaggregated."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, totals = _allocate_blocks(shapes)
        log_block_ids = count(-1 - (TaskContext.get().partitionId() << 32), -1)
        for tensors in task(batches):
            for name, values in tensors.items():
                if name == LOG_ROW_KEY:
                    yield pa.record_batch(
                        {
                            "block": [next(log_block_ids)],
                            "values": matrix_to_lists(values[None]),
                        }
                    )
                else:
                    totals[name] += values
        nonzero_block_ids = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            {
                "block": nonzero_block_ids,
                "values": matrix_to_lists(blocks[nonzero_block_ids]),
            }
        )

    partial_sums_df = df.mapInArrow(sum_partition, "block bigint, values array<double>")
    return partial_sums_df.groupBy("block").agg(
        vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values")
    )


def _collect_block_sums(block_sums_df: DataFrame, shapes: Shapes) -> Tensors:
    sums = block_sums_df.toArrow()
    blocks, totals = _allocate_blocks(shapes)
    for block_id, values in zip(sums["block"].to_pylist(), sums["values"]):
        blocks[block_id] = values.values.to_numpy()
    return totals


def sum_over_partitions(df: DataFrame, task: PartitionTask, shapes: Shapes) -> Tensors:
    """Run ``task`` on every partition and sum the named tensors it yields. ``shapes`` must list all of them.

    Each partition emits one vector, and the vectors are summed block by block in a shuffle. The driver collects
    only one copy of the result, regardless of the number of partitions.
    """
    return _collect_block_sums(_sum_blocks(df, task, shapes), shapes)


def sum_and_log(
    df: DataFrame, task: PartitionTask, shapes: Shapes
) -> tuple[Tensors, DataFrame]:
    """Like ``sum_over_partitions``, but the executors write each ``LOG_ROW_KEY`` vector as a separate log row."""
    output_df = materialize(_sum_blocks(df, task, shapes))
    is_log_row = F.col("block") < 0
    return _collect_block_sums(output_df.filter(~is_log_row), shapes), output_df.filter(
        is_log_row
    ).select(F.col("values").alias(LOG_ROW_KEY))


def add_prefix(prefix: str, tensors: dict) -> dict:
    """Namespace the keys with ``prefix`` so that several groups of tensors can share one dictionary."""
    return {f"{prefix}/{name}": values for name, values in tensors.items()}


def select_by_prefix(prefix: str, tensors: Tensors) -> Tensors:
    """Select the entries namespaced by ``add_prefix`` and strip the prefix from their keys."""
    key_prefix = f"{prefix}/"
    return {
        name.removeprefix(key_prefix): values
        for name, values in tensors.items()
        if name.startswith(key_prefix)
    }


def get_shapes(tensors: Tensors) -> Shapes:
    return {name: np.shape(values) for name, values in tensors.items()}
