"""NumPy training and inference for the residual network of a single series.

A network is a list of layers in their storage format (see `LAYERS_TYPE`). Every layer except the last applies
a linear transform, batch normalization and leaky ReLU. Matrices have one row per unit and one column per example,
so that per-unit statistics are computed over contiguous memory.
"""

import json
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from loadloom.models.progress import Progress
from loadloom.models.team import Team

LEAKY_RELU_SLOPE = 0.01
INITIAL_BIAS = 0.01
BATCH_NORM_EPSILON = 1e-5
BATCH_NORM_MOMENTUM = 0.1
ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8

TRAINABLE_PARAMS = ("weight", "bias", "gamma", "beta")
_BATCH_NORM_INIT = {"gamma": 1, "beta": 0, "run_mean": 0, "run_var": 1}
_PREDICT_BATCH_ROWS = 4096


def init_layers(
    n_inputs: int, hidden_sizes: Sequence[int], rng: np.random.Generator
) -> list[dict]:
    """Create a single-output network with He weight initialization (He et al., 2015)."""
    layers = []
    for fan_in, width in pairwise([n_inputs, *hidden_sizes, 1]):
        bound = np.sqrt(6 / fan_in)
        initial_values = {
            "bias": INITIAL_BIAS,
            **(_BATCH_NORM_INIT if len(layers) < len(hidden_sizes) else {}),
        }
        layer = {
            name: np.full(width, value, np.float32)
            for name, value in initial_values.items()
        }
        layers.append(
            {
                "weight": rng.uniform(-bound, bound, width * fan_in).astype(np.float32),
                **layer,
            }
        )
    return layers


def layers_to_arrays(layers: Sequence[dict], dtype: type) -> list[dict]:
    """Copy stored layers into arrays, reshaping each `weight` to a matrix with one row per output."""
    net = [
        {
            name: np.array(param, dtype)
            for name, param in layer.items()
            if param is not None
        }
        for layer in layers
    ]
    for layer in net:
        width = layer["bias"].size
        layer["weight"] = layer["weight"].reshape(width, layer["weight"].size // width)
    return net


def predict(layers: Sequence[dict], inputs: np.ndarray) -> np.ndarray:
    """Predict one value per example using the running statistics and no dropout. A NaN input yields NaN."""
    *hidden_layers, output_layer = layers_to_arrays(layers, np.float64)
    fused_layers = []
    for layer in hidden_layers:
        scale = layer["gamma"] / np.sqrt(layer["run_var"] + BATCH_NORM_EPSILON)
        shift = (layer["bias"] - layer["run_mean"]) * scale + layer["beta"]
        fused_layers.append((layer["weight"] * scale[:, None], shift[:, None]))
    outputs = np.empty(inputs.shape[1])
    for start in range(0, outputs.size, _PREDICT_BATCH_ROWS):
        activations = inputs[:, start : start + _PREDICT_BATCH_ROWS]
        for weight, shift in fused_layers:
            activations = weight @ activations + shift
            np.maximum(activations, activations * LEAKY_RELU_SLOPE, out=activations)
        outputs[start : start + _PREDICT_BATCH_ROWS] = (
            output_layer["weight"][0] @ activations + output_layer["bias"][0]
        )
    outputs[np.isnan(inputs).any(axis=0)] = np.nan
    return outputs


def compute_loss_and_gradients(
    net: list[dict],
    inputs: np.ndarray,
    labels: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
    team: Team = Team(),
    local_mask: np.ndarray | None = None,
) -> tuple[float, list[dict]]:
    """Return a batch's mean squared error and per-layer gradients, updating the running statistics in place.

    Hidden biases have no gradient because batch normalization cancels them. If the batch is sharded across a `team`,
    `local_mask` marks this worker's examples. Normalization uses the full batch, and the workers' results sum to the
    full-batch loss and gradients.
    """
    batch_size = labels.size if local_mask is None else local_mask.size
    scalar_type = inputs.dtype.type
    ones = np.ones(labels.size, inputs.dtype)
    activations, tape = inputs, []
    for depth, layer in enumerate(net[:-1]):
        centered = layer["weight"] @ activations
        mean = team.total(centered @ ones) / batch_size
        centered -= mean[:, None]
        variance = team.total(np.vecdot(centered, centered)) / batch_size
        layer["run_mean"] += BATCH_NORM_MOMENTUM * (
            mean + layer["bias"] - layer["run_mean"]
        )
        layer["run_var"] += BATCH_NORM_MOMENTUM * (
            variance * (batch_size / (batch_size - 1)) - layer["run_var"]
        )
        inv_std = 1 / np.sqrt(variance + BATCH_NORM_EPSILON)
        output = centered * (layer["gamma"] * inv_std)[:, None]
        output += layer["beta"][:, None]
        # Fuse leaky ReLU and dropout into one elementwise multiplier, which the backward pass reuses.
        dropout_scale = 1 / (1 - dropout) if depth else 1
        multiplier = (output > 0).astype(inputs.dtype)
        multiplier *= scalar_type(dropout_scale * (1 - LEAKY_RELU_SLOPE))
        multiplier += scalar_type(dropout_scale * LEAKY_RELU_SLOPE)
        if depth and dropout:
            n_draws = len(multiplier) * batch_size
            draws = (
                rng.bit_generator.random_raw(n_draws // 4 + 1)
                .view(np.uint16)[:n_draws]
                .reshape(-1, batch_size)
            )
            multiplier *= (
                draws if local_mask is None else draws[:, local_mask]
            ) >= round(dropout * 2**16)
        output *= multiplier
        tape.append((layer, activations, centered, inv_std, multiplier))
        activations = output

    error = net[-1]["weight"][0] @ activations + net[-1]["bias"][0] - labels
    grad_output = error * scalar_type(2 / batch_size)
    gradients = [
        {
            "weight": (activations @ grad_output)[None],
            "bias": grad_output.sum(keepdims=True),
        }
    ]
    grad = net[-1]["weight"].T * grad_output
    for layer, activations, centered, inv_std, multiplier in reversed(tape):
        grad *= multiplier
        grad_beta = grad @ ones
        grad_gamma = np.vecdot(grad, centered) * inv_std
        global_grad_beta, global_grad_gamma = team.total(
            np.array([grad_beta, grad_gamma])
        )
        centered *= (global_grad_gamma * inv_std / batch_size)[:, None]
        grad -= centered
        grad -= (global_grad_beta / batch_size)[:, None]
        grad *= (layer["gamma"] * inv_std)[:, None]
        gradients.append(
            {"weight": grad @ activations.T, "gamma": grad_gamma, "beta": grad_beta}
        )
        if activations is not inputs:
            grad = layer["weight"].T @ grad
    return float(error @ error) / batch_size, gradients[::-1]


def count_batches(n_rows: int, batch_size: int) -> int:
    """Return the number of batches per epoch. A final single-row batch is skipped because it cannot be normalized."""
    return n_rows // batch_size + (n_rows % batch_size > 1)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that holds a network and all the state needed to resume training."""

    def __init__(self, layers: Sequence[dict], rate: float, rng: np.random.Generator):
        self.net = layers_to_arrays(layers, np.float32)
        self.rate = rate
        self.rng = rng
        self.losses = []
        n_hidden = len(self.net) - 1
        self.moving = [
            (depth, name)
            for depth in range(n_hidden)
            for name in ("weight", "gamma", "beta")
        ]
        self.moving += [(n_hidden, "weight"), (n_hidden, "bias")]
        running_stats = [
            (depth, name)
            for depth in range(n_hidden)
            for name in ("run_mean", "run_var")
        ]
        # Back these arrays with one flat buffer, so that a step takes a few array operations and saving takes one.
        arrays = [
            self.net[depth][name].ravel() for depth, name in self.moving + running_stats
        ]
        n_params = sum(array.size for array in arrays[: len(self.moving)])
        self.numbers = np.concatenate([np.zeros(2 * n_params, np.float32), *arrays])
        self.velocity, self.energy, self.values = self.numbers[: 3 * n_params].reshape(
            3, n_params
        )
        views = np.split(
            self.numbers[2 * n_params :],
            np.cumsum([array.size for array in arrays[:-1]]),
        )
        for (depth, name), view in zip(self.moving + running_stats, views, strict=True):
            self.net[depth][name] = view.reshape(self.net[depth][name].shape)

    def step(self, loss: float, gradients: list[dict], team: Team) -> None:
        """Apply one update using the gradients summed across all workers."""
        flat_gradients = [gradients[depth][name].ravel() for depth, name in self.moving]
        summed = team.total(np.concatenate([*flat_gradients, np.float32([loss])]))
        self.losses.append(float(summed[-1]))
        (beta1, beta2), step, gradient = ADAM_BETAS, len(self.losses), summed[:-1]
        self.velocity += (1 - beta1) * (gradient - self.velocity)
        self.energy += (1 - beta2) * (gradient * gradient - self.energy)
        denominator = np.sqrt(self.energy / (1 - beta2**step)) + ADAM_EPSILON
        self.values -= self.rate / (1 - beta1**step) * self.velocity / denominator

    def state(self) -> dict[str, np.ndarray]:
        rng_state = json.dumps(self.rng.bit_generator.state, default=np.ndarray.tolist)
        return {
            "numbers": self.numbers,
            "losses": np.array(self.losses),
            "generator": np.array(rng_state),
        }

    def restore(self, state: dict[str, np.ndarray]) -> None:
        self.numbers[:], self.losses = state["numbers"], state["losses"].tolist()
        self.rng.bit_generator.state = json.loads(state["generator"].item())


def train(
    layers: Sequence[dict],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    *,
    epochs: int,
    rate: float,
    batch_size: int,
    dropout: float,
    team: Team = Team(),
    progress: Progress | None = None,
) -> tuple[list[dict], list[float]]:
    """Train the network to minimize squared error, reshuffling the mini-batches every epoch.

    Args:
        team: Data-parallel workers. Each passes its own contiguous shard of the examples and an identical `rng`. All
            draw the same batches as a single task would, process their part of each, and end up with the same network.
        progress: Checkpoint to save every few epochs and to resume from if present. A checkpoint that is
            already past the last epoch is neither used nor overwritten.

    Returns:
        The trained layers, and the unweighted mean batch loss of each epoch.
    """
    examples = np.ascontiguousarray(inputs.T, np.float32)
    labels = labels.astype(np.float32)
    shard_sizes = team.gather(np.array(labels.size))
    n_rows = int(shard_sizes.sum())
    offset = int(shard_sizes[: team.rank].sum())
    adam = Adam(layers, rate, rng)
    n_batches = count_batches(n_rows, batch_size)
    if progress and (state := progress.load()):
        if len(state["losses"]) <= epochs * n_batches:
            adam.restore(state)
        else:
            progress = None
    for epoch in range(len(adam.losses) // max(n_batches, 1) + 1, epochs + 1):
        order = rng.permutation(n_rows) - offset
        for batch in range(n_batches):
            rows = order[batch * batch_size : (batch + 1) * batch_size]
            local_mask = None
            if team.size > 1:
                local_mask = (rows >= 0) & (rows < labels.size)
                rows = rows[local_mask]
            batch_inputs = examples.take(rows, 0).T
            adam.step(
                *compute_loss_and_gradients(
                    adam.net, batch_inputs, labels[rows], dropout, rng, team, local_mask
                ),
                team,
            )
        if (
            progress
            and team.rank == 0
            and (epoch % progress.every == 0 or epoch == epochs)
        ):
            progress.save(adam.state())
    trained_layers = [
        {name: param.ravel() for name, param in layer.items()} for layer in adam.net
    ]
    return (
        trained_layers,
        np.reshape(adam.losses, (epochs, n_batches)).mean(axis=1).tolist(),
    )
