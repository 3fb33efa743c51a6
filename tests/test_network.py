"""Numerical tests for the neural network that predicts residuals."""

import copy
import random

import numpy as np
import pytest

from loadloom.models.network import (
    TRAINABLE_PARAMS,
    layers_to_arrays,
    count_batches,
    init_layers,
    compute_loss_and_gradients,
    predict,
    train,
)
from tests.world import random_network


def make_examples(n_samples: int, seed: int = 0):
    inputs = np.random.default_rng(seed).normal(size=(3, n_samples))
    return inputs, np.abs(inputs[0]) + inputs[1] * inputs[2]


def test_init_layers_has_expected_parameter_count_and_initial_values():
    layers = init_layers(14, (512, 256, 128, 64), np.random.default_rng(0))
    n_trainable = sum(
        layer[param].size
        for layer in layers
        for param in TRAINABLE_PARAMS
        if param in layer
    )
    assert n_trainable == 174_977 + 512 * 14
    assert np.abs(layers[1]["weight"]).max() == pytest.approx(
        np.sqrt(6 / 512), rel=1e-3
    )
    assert all(np.all(layer["bias"] == np.float32(0.01)) for layer in layers)


def test_predictions_match_reference_forward_pass():
    layers, (inputs, _) = random_network(random.Random(1), [3, 4, 2, 1]), make_examples(
        5000
    )
    inputs[1, 7] = np.nan

    def reference_forward(activations):
        for layer in layers:
            weights = np.reshape(layer["weight"], (-1, len(activations)))
            activations = [
                sum(row * activations) + bias
                for row, bias in zip(weights, layer["bias"])
            ]
            if "gamma" in layer:
                stats = zip(
                    activations,
                    layer["run_mean"],
                    layer["run_var"],
                    layer["gamma"],
                    layer["beta"],
                )
                activations = [
                    (z - mean) / (var + 1e-5) ** 0.5 * gamma + beta
                    for z, mean, var, gamma, beta in stats
                ]
                activations = [z * 0.01 if z < 0 else z for z in activations]
        return activations[0]

    np.testing.assert_allclose(
        predict(layers, inputs),
        [reference_forward(sample) for sample in inputs.T],
        atol=1e-12,
    )


@pytest.mark.parametrize("widths", [[3, 1], [3, 5, 4, 3, 1]])
def test_gradients_match_finite_differences_with_dropout_on(widths):
    net, (inputs, labels) = layers_to_arrays(
        random_network(random.Random(2), widths), np.float64
    ), make_examples(16)

    def evaluate(layer_idx=0, param="bias", index=0, delta=0.0):
        perturbed_net = copy.deepcopy(net)
        perturbed_net[layer_idx][param][index] += delta
        return compute_loss_and_gradients(
            perturbed_net, inputs, labels, 0.2, np.random.default_rng(3)
        )

    for layer_idx, gradients in enumerate(evaluate()[1]):
        for param, gradient in {
            "bias": np.zeros(widths[layer_idx + 1]),
            **gradients,
        }.items():
            for index in np.ndindex(gradient.shape):
                numerical_grad = (
                    evaluate(layer_idx, param, index, 1e-6)[0]
                    - evaluate(layer_idx, param, index, -1e-6)[0]
                ) / 2e-6
                assert gradient[index] == pytest.approx(numerical_grad, abs=1e-6)


@pytest.mark.parametrize(("hidden", "drops"), [([6], False), ([6, 6], True)])
def test_first_hidden_layer_has_no_dropout(hidden, drops):
    net = layers_to_arrays(init_layers(3, hidden, np.random.default_rng(0)), np.float64)
    losses = {
        compute_loss_and_gradients(
            net, *make_examples(32), dropout, np.random.default_rng(0)
        )[0]
        for dropout in (0.0, 0.5)
    }
    assert len(losses) == 1 + drops


def test_first_adam_step_updates_every_weight_by_learning_rate():
    rng = np.random.default_rng(0)
    initial_layers = init_layers(3, [4], rng)
    updated_layers, _ = train(
        initial_layers,
        *make_examples(64),
        rng,
        epochs=1,
        rate=0.01,
        batch_size=64,
        dropout=0.0,
    )
    np.testing.assert_allclose(
        np.abs(updated_layers[0]["weight"] - initial_layers[0]["weight"]),
        0.01,
        rtol=1e-3,
    )


def test_single_row_final_batch_is_skipped():
    assert [count_batches(n_rows, 512) for n_rows in (2, 512, 513, 514, 1025)] == [
        1,
        1,
        1,
        2,
        2,
    ]


def test_training_learns_a_nonlinear_function():
    rng = np.random.default_rng(0)
    layers, losses = train(
        init_layers(3, [32, 16], rng),
        *make_examples(2049),
        rng,
        epochs=60,
        rate=0.01,
        batch_size=512,
        dropout=0.2,
    )
    inputs, labels = make_examples(500, seed=1)
    assert len(losses) == 60 and losses[-1] < losses[0] / 4
    assert np.mean((predict(layers, inputs) - labels) ** 2) < 0.1 * labels.var()
