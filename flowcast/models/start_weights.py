"""Random weight initialization."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from flowcast.models.network import ACTIVATIONS, Network

# Scale for standardized inputs at which tanh is nonlinear but not yet saturated. With a much
# lower gain, the network starts out linear and training stalls on nonlinear targets.
_INPUT_GAIN = 0.8


def _zero_network(activation: str, sizes: Sequence[int]) -> Network:
    hidden = list(sizes[1:-1])
    if activation not in ACTIVATIONS or min(sizes) < 1:
        raise ValueError(
            f"Cannot build a {activation!r} network with hidden layers {hidden}"
        )
    shape = (
        f"{len(hidden)}x{hidden[0]}"
        if len(set(hidden)) == 1
        else "-".join(map(str, sizes))
    )
    n_weights = sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes))
    return Network(
        f"{activation}_{shape}", activation, tuple(sizes), np.zeros(n_weights)
    )


def uniform_network(activation: str, sizes: Sequence[int], seed: int) -> Network:
    """Initialize all weights uniformly between 0 and 1. This saturates deep networks."""
    network = _zero_network(activation, sizes)
    return network.with_weights(
        np.random.default_rng(seed).random(len(network.weights))
    )


def orthogonal_network(
    activation: str,
    sizes: Sequence[int],
    seed: int,
    label_mean: float,
    label_std: float,
) -> Network:
    """Initialize a network for standardized inputs so that it is trainable at any depth.

    Each layer is a random orthogonal matrix, which preserves the scale of activations and gradients
    across layers (Saxe, McClelland and Ganguli, 2014). The output starts near the mean label.
    """
    network = _zero_network(activation, sizes)
    rng = np.random.default_rng(seed)
    for layer in network.layers:
        u, _, vh = np.linalg.svd(
            rng.normal(size=layer[:, 1:].shape), full_matrices=False
        )
        layer[:, 1:] = u @ vh
    network.layers[0][:, 1:] *= _INPUT_GAIN

    # Initialize the weights for tanh, then convert using logistic(2x) = (tanh(x) + 1) / 2.
    if activation == "logistic":
        label_mean = 2 * label_mean - 1
        label_std = 2 * label_std
    clipped_mean = np.clip(label_mean, -0.999, 0.999)
    network.layers[-1][:, 0] = np.arctanh(clipped_mean)
    network.layers[-1][:, 1:] *= min(label_std / (1 - clipped_mean**2), 1) / _INPUT_GAIN
    if activation == "logistic":
        network.layers[0][:] *= 2
        for layer in network.layers[1:]:
            layer[:, 0] = 2 * (layer[:, 0] - layer[:, 1:].sum(axis=1))
            layer[:, 1:] *= 4
    return network


def fold_standardization(
    network: Network, means: np.ndarray, stds: np.ndarray
) -> Network:
    """Fold input standardization into the first layer so that the network accepts raw inputs."""
    folded = network.with_weights(network.weights.copy())
    first_layer = folded.layers[0]
    first_layer[:, 1:] /= stds
    first_layer[:, 0] -= first_layer[:, 1:] @ means
    return folded


def unfold_standardization(
    network: Network, means: np.ndarray, stds: np.ndarray
) -> Network:
    """Invert ``fold_standardization``, returning an equivalent network for standardized inputs."""
    return fold_standardization(network, -means / stds, 1 / stds)
