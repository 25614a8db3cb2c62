"""Test inference with saved models against brute-force implementations of the same formulas."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcoder.models.embedding import WordVectors
from chartcoder.models.networks import CNN, GRU, LSTM, MODEL_NAMES
from chartcoder.models.weights import load_models
from chartcoder.queries import cohort_sql, scoring, streams
from chartcoder.queries.inputs import Inputs
from chartcoder.sources.artifacts import PREDICTIONS, load_model_table
from tests import brute_force
from tests.compare import assert_rows_equal, run_duckdb
from tests.tables import SUMMARY_CATEGORY

SCORE_QUERIES = {
    CNN: scoring.score_cnn_attention,
    GRU: scoring.score_bigru,
    LSTM: scoring.score_lstm,
}


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "nothing_fits"])
def data_dir(request):
    return request.getfixturevalue(request.param) or request.getfixturevalue(
        "awkward_dir"
    )


def get_scored_summaries(data_dir):
    """Yield ``(note, rank, code, probability, tokens, attention weights)`` for each suggested code."""
    artifacts = brute_force.SavedArtifacts(data_dir)
    notes = {
        note["row_id"]: note
        for note in brute_force.read(data_dir, "note_events")
        if note["category"] == SUMMARY_CATEGORY
    }
    for note in notes.values():
        tokens = brute_force.tokenize(note["text"])[:1000]
        x = artifacts.embed_words(tokens)
        logits = brute_force.logits(CNN, artifacts.weights[CNN], x)
        _, attention = brute_force.cnn_attention(artifacts.weights[CNN], x)
        for rank, label in enumerate(np.argsort(-logits, kind="stable")[:5], 1):
            yield note, rank, artifacts.codes[label], float(
                brute_force.sigmoid(logits[label])
            ), tokens, attention[label]


@pytest.mark.parametrize("model", MODEL_NAMES)
def test_stored_example_probabilities_match_reference(spark, data_dir, model):
    artifacts = brute_force.SavedArtifacts(data_dir)
    expected = [
        (example_id, label, float(brute_force.sigmoid(logit)))
        for example_id, _, tokens, _ in artifacts.examples
        for label, logit in enumerate(
            brute_force.logits(model, artifacts.weights[model], artifacts.embed(tokens))
        )
    ]
    assert_rows_equal(SCORE_QUERIES[model](spark, data_dir), expected)


def test_metrics_on_test_split_match_reference(spark, data_dir):
    artifacts = brute_force.SavedArtifacts(data_dir)
    scores_by_model = {
        model: artifacts.score_split("test", model, artifacts.weights[model])
        for model in MODEL_NAMES
    }
    expected = [
        (model, len(y), *brute_force.compute_metrics(z, y))
        for model, (z, y) in scores_by_model.items()
        if len(y)
    ]
    assert_rows_equal(scoring.evaluate_saved_models(spark, data_dir), expected)


def test_frequency_baseline_uses_training_label_frequencies(spark, data_dir):
    artifacts = brute_force.SavedArtifacts(data_dir)
    expected = []
    _, train_targets = artifacts.split("train")
    label_priors = (train_targets.sum(axis=0) + 1) / (len(train_targets) + 2)
    for split in ("valid", "test"):
        if len(y := artifacts.split(split)[1]):
            z = np.tile(np.log(label_priors / (1 - label_priors)), (len(y), 1))
            expected.append((split, len(y), *brute_force.compute_metrics(z, y)))
    assert_rows_equal(scoring.frequency_baseline(spark, data_dir), expected)


def test_metrics_by_length_match_reference(spark, data_dir):
    artifacts = brute_force.SavedArtifacts(data_dir)
    expected = []
    lengths = np.array(
        [len(tokens) for _, split, tokens, _ in artifacts.examples if split == "test"]
    )
    for model in MODEL_NAMES:
        z, y = artifacts.score_split("test", model, artifacts.weights[model])
        for lower_bound, upper_bound in pairwise([0, 100, 250, 500, 1000, np.inf]):
            if (mask := (lengths >= lower_bound) & (lengths < upper_bound)).any():
                expected.append(
                    (
                        model,
                        lower_bound,
                        int(mask.sum()),
                        *brute_force.compute_metrics(z[mask], y[mask]),
                    )
                )
    assert_rows_equal(scoring.metrics_by_length(spark, data_dir), expected)


@pytest.mark.parametrize("query", [scoring.code_new_notes, streams.stream_code_notes])
def test_suggested_codes_match_reference(spark, data_dir, query):
    suggestions = get_scored_summaries(data_dir)
    expected = [
        (note["row_id"], rank, note["hadm_id"], code, p)
        for note, rank, code, p, *_ in suggestions
    ]
    assert_rows_equal(query(spark, data_dir), expected)


def test_attention_evidence_matches_reference(spark, data_dir):
    expected = []
    for note, rank, code, _, tokens, attention in get_scored_summaries(data_dir):
        if tokens:
            pos = int(np.flatnonzero(attention >= attention.max() * (1 - 1e-9))[0])
            phrase = " ".join(tokens[max(pos - 1, 0) : pos + 2])
            expected.append(
                (note["row_id"], rank, code, pos, float(attention[pos]), phrase)
            )
    assert_rows_equal(scoring.attention_evidence(spark, data_dir), expected)


def test_assigned_code_audit_matches_reference(spark, data_dir):
    artifacts = brute_force.SavedArtifacts(data_dir)
    expected = []
    statuses = {
        (True, True): "agreed",
        (False, True): "suggested",
        (True, False): "unsupported",
    }
    for example in run_duckdb(cohort_sql.LABELLED_EXAMPLES, data_dir).to_pylist():
        logits = brute_force.logits(
            CNN, artifacts.weights[CNN], artifacts.embed_words(example["tokens"])
        )
        for label, p in enumerate(brute_force.sigmoid(logits).tolist()):
            if status := statuses.get(
                (artifacts.codes[label] in example["codes"], p >= 0.2)
            ):
                expected.append((example["hadm_id"], artifacts.codes[label], status, p))
        unknown_codes = set(example["codes"]) - set(artifacts.codes.values())
        expected += [
            (example["hadm_id"], code, "unknown_code", None) for code in unknown_codes
        ]
    assert_rows_equal(scoring.audit_assigned_codes(spark, data_dir), expected)


def test_rejects_incompatible_weights(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    weights_df = inputs.table("saved_weights")
    n_labels = inputs.labels.size
    with pytest.raises(ValueError, match="vocabulary and labels need"):
        load_models(weights_df, [GRU], 100, n_labels + 1)
    with pytest.raises(ValueError, match="vocabulary and labels need"):
        load_models(weights_df, [CNN], 50, n_labels)
    with pytest.raises(ValueError, match="no saved tensor bias_hh"):
        load_models(weights_df.filter("tensor <> 'bias_hh'"), [LSTM], 100, n_labels)
    with pytest.raises(ValueError, match="does not match its shape"):
        load_models(
            weights_df.withColumn("weights", F.concat("weights", "weights")),
            [LSTM],
            100,
            n_labels,
        )


def test_rejects_word_vectors_with_non_contiguous_token_ids(spark, awkward_dir):
    with pytest.raises(ValueError, match="without gaps"):
        WordVectors.measured(
            Inputs(spark, awkward_dir).vocabulary.table.filter("token_id <> 3")
        )
