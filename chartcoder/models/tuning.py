"""Fine-tune saved models with full-batch Adam on the training split.

Each step is a single Spark pass over all models and both the training and validation splits. The gradient is a
plain sum over examples, so the result does not depend on row order or partitioning.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.models.batches import (
    ROWS_PER_CHUNK,
    lists_to_matrix,
    chunk_by_length,
    select_by_prefix,
    multi_hot_targets,
    add_prefix,
    sum_over_partitions,
    total_loss,
)
from chartcoder.models.embedding import WordVectors
from chartcoder.models.networks import Tensors, get_network
from chartcoder.models.networks.recurrent import run_output_layer
from chartcoder.models.optimiser import Adam, TrainingError
from chartcoder.models.scoring import compute_final_states
from chartcoder.models.weights import UNKNOWN_VECTOR, Model
from chartcoder.operators.sequences import EXAMPLE_KEY
from chartcoder.session import materialize

FINE_TUNING_STEPS = 3
REFIT_STEPS = 10

_LOSS_SPLITS = ("train", "valid")
_LOSS_SCHEMA = "model string, step int, train_loss double, valid_loss double"

# A forward pass takes one split's rows, the weights of each model and whether to compute gradients. It yields
# (model, logits, targets, gradients) for each chunk of rows.
ForwardFn = Callable[
    [pa.RecordBatch, dict[str, Tensors], bool],
    Iterator[tuple[str, np.ndarray, np.ndarray, Tensors]],
]


def fine_tune(
    sequences: DataFrame,
    models: Sequence[Model],
    vectors: WordVectors,
    steps: int = FINE_TUNING_STEPS,
) -> tuple[list[Model], DataFrame]:
    """Train all parameters except the word vectors. Return the models and their losses before and after each step."""
    reader = vectors.reader

    def forward(record_batch: pa.RecordBatch, weights: dict[str, Tensors], learn: bool):
        for chunk in chunk_by_length([record_batch]):
            for name, tensors in weights.items():
                batch = reader.batch(
                    chunk, tensors[UNKNOWN_VECTOR], len(tensors["output_bias"])
                )
                logits, gradients = get_network(name).run(
                    tensors, batch if learn else replace(batch, targets=None)
                )
                yield name, logits, batch.targets, gradients

    examples_df = materialize(_prepare_tuning_sequences(sequences, vectors))
    return _run_gradient_descent(
        examples_df, models, forward, steps, lambda tensor: tensor != UNKNOWN_VECTOR
    )


def refit_output_layer(
    sequences: DataFrame,
    models: Sequence[Model],
    vectors: WordVectors,
    steps: int = REFIT_STEPS,
) -> tuple[list[Model], DataFrame]:
    """Like ``fine_tune`` for recurrent models, updating only the output layer.

    The frozen encoder runs once per sequence, and every step reuses the materialized final states.
    """

    def forward(record_batch: pa.RecordBatch, weights: dict[str, Tensors], learn: bool):
        for name, tensors in weights.items():
            model_rows = record_batch.filter(pc.equal(record_batch["model"], name))
            for offset in range(0, len(model_rows), ROWS_PER_CHUNK):
                chunk = model_rows.slice(offset, ROWS_PER_CHUNK)
                targets = multi_hot_targets(
                    chunk["label_ids"], len(tensors["output_bias"])
                )
                logits, gradients = run_output_layer(
                    tensors, lists_to_matrix(chunk["state"]), targets if learn else None
                )
                yield name, logits, targets, gradients

    states_df = materialize(
        compute_final_states(
            _prepare_tuning_sequences(sequences, vectors),
            models,
            vectors,
            ["split", "label_ids"],
        )
    )
    return _run_gradient_descent(
        states_df, models, forward, steps, lambda tensor: tensor.startswith("output_")
    )


def _prepare_tuning_sequences(sequences: DataFrame, vectors: WordVectors) -> DataFrame:
    return vectors.attach(
        sequences.filter(F.col("split").isin(*_LOSS_SPLITS)), EXAMPLE_KEY
    )


def _run_gradient_descent(
    df: DataFrame,
    models: Sequence[Model],
    forward: ForwardFn,
    steps: int,
    is_trainable: Callable[[str], bool],
) -> tuple[list[Model], DataFrame]:
    optimisers = {
        model.name: Adam.starting_from(model.in_double_precision()) for model in models
    }
    loss_history = []
    for step in range(steps + 1):
        weights = {name: optimiser.weights for name, optimiser in optimisers.items()}
        sums = _aggregate_loss_and_gradients(
            df, weights, forward, is_trainable, learn=step < steps
        )
        for name in optimisers:
            loss_sums, logit_counts = select_by_prefix(
                f"{name}/loss", sums
            ), select_by_prefix(f"{name}/cells", sums)
            if any(math.isnan(total) for total in loss_sums.values()):
                raise TrainingError(
                    f"the loss of model {name} is NaN after {step} steps"
                )
            mean_losses = {
                f"{split}_loss": (
                    float(loss_sums[split] / logit_counts[split])
                    if logit_counts[split]
                    else None
                )
                for split in loss_sums
            }
            loss_history.append({"model": name, "step": step, **mean_losses})
            if step < steps and logit_counts["train"]:
                optimisers[name] = optimisers[name].step(
                    select_by_prefix(f"{name}/gradient", sums),
                    logit_counts["train"].item(),
                )
    tuned_models = [
        Model(name, optimiser.weights) for name, optimiser in optimisers.items()
    ]
    return tuned_models, df.sparkSession.createDataFrame(
        pa.Table.from_pylist(loss_history), _LOSS_SCHEMA
    )


def _aggregate_loss_and_gradients(
    df: DataFrame,
    weights: dict[str, Tensors],
    forward: ForwardFn,
    is_trainable: Callable[[str], bool],
    learn: bool,
) -> Tensors:
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Tensors]:
        for batch in batches:
            for split in _LOSS_SPLITS:
                split_rows = batch.filter(pc.equal(batch["split"], split))
                for name, logits, targets, gradients in forward(
                    split_rows, broadcast_weights.value, learn and split == "train"
                ):
                    totals = {
                        f"loss/{split}": total_loss(logits, targets),
                        f"cells/{split}": logits.size,
                    }
                    yield add_prefix(name, totals | add_prefix("gradient", gradients))

    shapes = {}
    for name, tensors in weights.items():
        shapes |= {
            f"{name}/{metric}/{split}": ()
            for metric in ("loss", "cells")
            for split in _LOSS_SPLITS
        }
        shapes |= {
            f"{name}/gradient/{tensor}": tensors[tensor].shape
            for tensor in filter(is_trainable, tensors)
        }
    sums = sum_over_partitions(df, compute_partial_sums, shapes)
    broadcast_weights.destroy()
    return sums
