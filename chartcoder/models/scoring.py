"""Batch inference over a DataFrame of sequences, in a single pass with broadcast double-precision weights."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartcoder.models.batches import matrix_to_lists, chunk_by_length
from chartcoder.models.embedding import RARE_VECTORS, WordVectors
from chartcoder.models.networks import Batch, Tensors, get_network
from chartcoder.models.networks.convolutional import compute_attention
from chartcoder.models.weights import UNKNOWN_VECTOR, Model

# Attention weights within this relative tolerance of the maximum are treated as tied with it.
ATTENTION_TIE_TOLERANCE = 1e-9

# A kernel takes a model's name, its weights and a batch, and returns named matrices with one row per sequence.
Kernel = Callable[[str, Tensors, Batch], dict[str, np.ndarray]]

# A sequence of models, or the broadcast variable returned by ``broadcast_models``.
Models = Sequence[Model] | Broadcast


def broadcast_models(spark: SparkSession, models: Sequence[Model]) -> Broadcast:
    """Broadcast the model weights once so that they can be reused to score multiple DataFrames."""
    return spark.sparkContext.broadcast(
        {model.name: model.in_double_precision() for model in models}
    )


def _apply_kernel(
    sequences: DataFrame,
    models: Models,
    vectors: WordVectors,
    keep_cols: Sequence[str],
    kernel: Kernel,
    output_ddl: str,
) -> DataFrame:
    reader = vectors.reader
    broadcast_weights = (
        models
        if isinstance(models, Broadcast)
        else broadcast_models(sequences.sparkSession, models)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_length(batches):
            for name, weights in broadcast_weights.value.items():
                matrices = kernel(
                    name, weights, reader.batch(chunk, weights[UNKNOWN_VECTOR])
                )
                columns = {column: chunk[column] for column in keep_cols} | {
                    "model": pa.repeat(name, len(chunk))
                }
                yield pa.record_batch(
                    columns
                    | {
                        column: matrix_to_lists(matrix)
                        for column, matrix in matrices.items()
                    }
                )

    input_cols = [
        name
        for name in sequences.columns
        if name in {*keep_cols, "token_ids", RARE_VECTORS}
    ]
    output_fields = StructType.fromDDL(f"model string, {output_ddl}")
    return sequences.select(*input_cols).mapInArrow(
        process_partition,
        StructType([*(sequences.schema[name] for name in keep_cols), *output_fields]),
    )


def score(
    sequences: DataFrame, models: Models, vectors: WordVectors, keep_cols: Sequence[str]
) -> DataFrame:
    """Score rows prepared by ``vectors.attach``, returning ``keep_cols``, ``model`` and ``logits`` per row and model."""

    def compute_logits(
        name: str, weights: Tensors, batch: Batch
    ) -> dict[str, np.ndarray]:
        return {"logits": get_network(name).run(weights, batch)[0]}

    return _apply_kernel(
        sequences, models, vectors, keep_cols, compute_logits, "logits array<double>"
    )


def compute_final_states(
    sequences: DataFrame,
    models: Sequence[Model],
    vectors: WordVectors,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Like ``score``, but return the final hidden ``state`` that a recurrent model passes to its output layer."""
    for model in models:
        if get_network(model.name).encoder is None:
            raise ValueError(
                f"model {model.name} does not reduce a sequence to one state"
            )

    def compute_states(
        name: str, weights: Tensors, batch: Batch
    ) -> dict[str, np.ndarray]:
        return {"state": get_network(name).encoder(weights, batch)[0]}

    return _apply_kernel(
        sequences, models, vectors, keep_cols, compute_states, "state array<double>"
    )


def score_with_attention(
    sequences: DataFrame, model: Model, vectors: WordVectors, keep_cols: Sequence[str]
) -> DataFrame:
    """Like ``score`` for the convolutional model, adding the position and weight of each label's attention peak."""

    def compute_peaks(_: str, weights: Tensors, batch: Batch) -> dict[str, np.ndarray]:
        shape = len(batch.lengths), len(weights["output_weight"])
        logits = np.empty(shape)
        peak_positions = np.empty(shape, np.int32)
        peak_weights = np.empty(shape)
        for row, (_, blocks) in enumerate(compute_attention(weights, batch)):
            for labels, exp_scores, totals, _, block_logits in blocks:
                first_peak = (
                    exp_scores
                    >= exp_scores.max(axis=1, keepdims=True)
                    * (1 - ATTENTION_TIE_TOLERANCE)
                ).argmax(axis=1)
                logits[row, labels], peak_positions[row, labels] = (
                    block_logits,
                    first_peak,
                )
                peak_weights[row, labels] = (
                    exp_scores[np.arange(len(exp_scores)), first_peak] / totals
                )
        return {
            "logits": logits,
            "peak_positions": peak_positions,
            "peak_weights": peak_weights,
        }

    output_ddl = (
        "logits array<double>, peak_positions array<int>, peak_weights array<double>"
    )
    return _apply_kernel(
        sequences, [model], vectors, keep_cols, compute_peaks, output_ddl
    )
