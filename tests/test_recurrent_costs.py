"""Tests for the memory usage of the recurrent encoders."""

import numpy as np

from chartcoder.models.networks import Batch, recurrent
from chartcoder.models.weights import init_random_model
from tests.memory import measure_peak_memory


def make_weights_and_batch(name, lengths):
    rng = np.random.default_rng(0)
    lengths = np.array(lengths)
    tokens = rng.integers(0, 9, lengths.sum())
    targets = np.ones((len(lengths), 3))
    weights = init_random_model(name, np.zeros(6), 3).in_double_precision()
    return weights, Batch(rng.normal(size=(9, 6)), tokens, lengths, targets)


def test_gru_stores_only_three_gates_and_hidden_state_per_token():
    weights, batch = make_weights_and_batch("GRU", [2500] * 4)
    assert measure_peak_memory(
        lambda: recurrent.encode_bigru(weights, batch)
    ) < 5 * recurrent.GRU_UNITS * 8 * len(batch.tokens)


def test_lstm_backward_pass_limits_gate_copies():
    weights, batch = make_weights_and_batch("LSTM", [32] * 32)
    states, backward = recurrent.encode_lstm(weights, batch)
    gate_bytes = 4 * recurrent.LSTM_UNITS * 8 * len(batch.tokens)
    assert measure_peak_memory(lambda: backward(np.ones_like(states))) < 3 * gate_bytes


def test_large_batch_uses_bounded_memory_and_sums_per_sequence_gradients():
    weights, batch = make_weights_and_batch("LSTM", np.arange(300) % 60 + 1)
    states, backward = recurrent.encode_lstm(weights, batch)
    assert measure_peak_memory(lambda: backward(np.ones_like(states))) < 8 * 2**20
    single_batches = [
        Batch(batch.vectors, tokens, np.array([len(tokens)]), batch.targets[:1])
        for tokens in batch.sequences()
    ]
    logits, gradients = zip(
        *(
            recurrent.run(recurrent.encode_lstm, weights, single_batch)
            for single_batch in single_batches
        )
    )
    batch_logits, batch_gradient = recurrent.run(recurrent.encode_lstm, weights, batch)
    np.testing.assert_allclose(batch_logits, np.vstack(logits), atol=1e-12)
    for name, values in batch_gradient.items():
        np.testing.assert_allclose(
            values, sum(gradient[name] for gradient in gradients), atol=1e-10
        )
