"""Tests for training, resuming and fine-tuning models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcoder.models import tuning
from chartcoder.models.embedding import WordVectors
from chartcoder.models.networks import GRU
from chartcoder.queries.inputs import Inputs
from chartcoder.sources.artifacts import (
    PREDICTIONS,
    load_model_table,
    load_weights,
    get_model_store,
)
from tests import brute_force
from tests.compare import assert_rows_equal


def load_saved_tensors(store, model_names):
    return brute_force.group_tensors_by_model(
        load_weights(store, model_names).toArrow().to_pylist()
    )


def flatten_history_metrics(history):
    return [
        value
        for epoch in history
        for value in (epoch.train_loss, epoch.valid_loss, epoch.valid_auc)
    ]


def compute_losses_per_step(saved_artifacts, model, weights_per_step):
    return [
        (
            model,
            step,
            *(
                brute_force.bce_loss(
                    *saved_artifacts.score_split(split, model, weights)
                )
                for split in ("train", "valid")
            ),
        )
        for step, weights in enumerate(weights_per_step)
    ]


@pytest.mark.parametrize("adapt", [tuning.fine_tune, tuning.refit_output_layer])
def test_tuning_with_empty_train_split_leaves_weights_unchanged(
    spark, awkward_dir, adapt
):
    inputs = Inputs(spark, awkward_dir)
    [base_model] = inputs.models([GRU])
    [tuned_model], losses = adapt(
        inputs.sequences.filter(F.col("split") != "train"),
        [base_model],
        inputs.vectors,
        steps=1,
    )
    valid_loss = brute_force.bce_loss(
        *brute_force.SavedArtifacts(awkward_dir).score_split(
            "valid", GRU, base_model.tensors
        )
    )
    assert_rows_equal(losses, [(GRU, 0, None, valid_loss), (GRU, 1, None, valid_loss)])
    assert all(
        np.array_equal(tuned_model.tensors[name], values)
        for name, values in base_model.tensors.items()
    )
