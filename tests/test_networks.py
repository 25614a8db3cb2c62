import numpy as np
import pytest

from chartcoder.models.batches import total_loss
from chartcoder.models.networks import CNN, GRU, LSTM, MODEL_NAMES, Batch, get_network
from chartcoder.models.networks.convolutional import LABEL_BLOCK_SIZE
from chartcoder.models.networks.recurrent import STEPS_PER_BLOCK
from chartcoder.models.weights import init_random_model
from chartcoder.settings import Settings
from tests import brute_force

SEQUENCE_LENGTHS = {
    "short": np.array([3, 7, 1, 7, 2]),
    "across_blocks": np.array(
        [STEPS_PER_BLOCK + 1, 1, 9 * STEPS_PER_BLOCK + 5, STEPS_PER_BLOCK]
    ),
}
DIMENSIONS, N_LABELS = 6, LABEL_BLOCK_SIZE + 3
MODEL_VARIANTS = [(name, Settings()) for name in MODEL_NAMES]
MODEL_VARIANTS += [
    (CNN, Settings(filters=7, kernel_width=width)) for width in (1, 2, 10)
]


@pytest.fixture(params=SEQUENCE_LENGTHS)
def batch(request):
    rng = np.random.default_rng(0)
    lengths = SEQUENCE_LENGTHS[request.param]
    targets = rng.integers(0, 2, (len(lengths), N_LABELS)).astype(float)
    return Batch(
        rng.normal(size=(9, DIMENSIONS)),
        rng.integers(0, 9, lengths.sum()),
        lengths,
        targets,
    )


def make_weights(name, settings=Settings()):
    return init_random_model(
        name, np.zeros(DIMENSIONS), N_LABELS, settings=settings
    ).in_double_precision()


@pytest.mark.parametrize(("name", "settings"), MODEL_VARIANTS)
def test_batched_logits_match_per_sequence_logits(name, settings, batch):
    weights = make_weights(name, settings)
    expected = [
        brute_force.logits(name, weights, batch.vectors[tokens])
        for tokens in batch.sequences()
    ]
    np.testing.assert_allclose(
        get_network(name).run(weights, batch)[0], expected, atol=1e-12
    )


@pytest.mark.parametrize(("name", "settings"), MODEL_VARIANTS)
def test_gradients_match_finite_differences(name, settings, batch):
    weights = make_weights(name, settings)
    rng = np.random.default_rng(1)
    gradient = get_network(name).run(weights, batch)[1]

    def perturbed_loss(tensor, delta):
        return total_loss(
            get_network(name).run(weights | {tensor: weights[tensor] + delta}, batch)[
                0
            ],
            batch.targets,
        )

    for tensor, values in weights.items():
        for direction in rng.normal(size=(3, *values.shape)):
            numerical_grad = (
                perturbed_loss(tensor, 1e-6 * direction)
                - perturbed_loss(tensor, -1e-6 * direction)
            ) / 2e-6
            assert np.sum(gradient.get(tensor, 0) * direction) == pytest.approx(
                numerical_grad, abs=1e-6
            ), tensor


@pytest.mark.parametrize("name", [GRU, LSTM])
def test_gradient_propagates_to_first_token_of_long_sequence(name):
    weights = make_weights(name)
    units = weights["weight_hh"].shape[1]
    weights["bias_ih"][units : 2 * units] = 7
    weights["weight_hh"] *= 0.001
    weights["bias_ih"][2 * units : 3 * units] = weights["bias_hh"][
        2 * units : 3 * units
    ] = 0
    # Only the first of the 1,000 tokens has a nonzero embedding, so it alone contributes to the weight_ih gradient.
    tokens = np.array([1] + [0] * 999)
    batch = Batch(
        np.outer([0, 1], np.ones(DIMENSIONS)),
        tokens,
        np.array([1000]),
        np.ones((1, N_LABELS)),
    )

    def perturbed_loss(delta):
        perturbed_weights = weights | {"weight_ih": weights["weight_ih"] + delta}
        return total_loss(
            get_network(name).run(perturbed_weights, batch)[0], batch.targets
        )

    numerical_grad = (perturbed_loss(1e-4) - perturbed_loss(-1e-4)) / 2e-4
    assert abs(numerical_grad) > 1e-4
    assert get_network(name).run(weights, batch)[1]["weight_ih"].sum() == pytest.approx(
        numerical_grad, rel=1e-5
    )


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_preserves_float32_dtype(name, batch):
    float32_batch = Batch(
        batch.vectors.astype(np.float32),
        batch.tokens,
        batch.lengths,
        batch.targets.astype(np.float32),
    )
    logits, gradient = get_network(name).run(
        init_random_model(name, np.zeros(DIMENSIONS), N_LABELS).tensors, float32_batch
    )
    assert {values.dtype for values in (logits, *gradient.values())} == {
        np.dtype(np.float32)
    }


def test_attention_is_numerically_stable_for_large_scores(batch):
    weights = make_weights(CNN)
    weights["attention_weight"] *= 1e5
    logits, gradient = get_network(CNN).run(weights, batch)
    assert all(np.isfinite(values).all() for values in (logits, *gradient.values()))


def test_rejects_unknown_model_name():
    with pytest.raises(ValueError, match="unknown model 'Transformer'"):
        get_network("Transformer")


def test_rejects_model_too_large_for_a_task():
    with pytest.raises(ValueError, match="too many"):
        init_random_model(CNN, np.zeros(DIMENSIONS), 1_000_000)
