"""A small feed-forward network, with the forward and backward passes that tasks run on blocks.

A block is a matrix with one example per column, so each layer is a single matrix product.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np


class Activation(NamedTuple):
    """An activation's vectorized and scalar forms, and its derivative in terms of its output."""

    of_block: Callable[[np.ndarray], np.ndarray]
    of_number: Callable[[float], float]
    slope: Callable


def _logistic(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


ACTIVATIONS = {
    "logistic": Activation(
        _logistic, lambda x: (1 + math.tanh(x / 2)) / 2, lambda y: y * (1 - y)
    ),
    "tanh": Activation(np.tanh, math.tanh, lambda y: 1 - y * y),
}


@dataclass(frozen=True, eq=False)
class Network:
    """A fully connected network with one output and the same activation on every layer.

    ``sizes`` holds the number of inputs followed by the width of each layer. ``weights`` is flat,
    ordered by layer and then neuron, with the bias first. With a leading batch axis it holds a
    stack of networks, each of which is applied to its own block.
    """

    name: str
    activation: str
    sizes: tuple[int, ...]
    weights: np.ndarray

    @classmethod
    def from_layers(
        cls, name: str, activation: str, layers: Sequence, n_inputs: int
    ) -> Self:
        """Build a network from nested weight lists. Raises ValueError if it is invalid."""
        if activation not in ACTIVATIONS:
            raise ValueError(f"its activation {activation!r} is unknown")
        sizes, flat_weights = [n_inputs], []
        for layer_idx, layer in enumerate(layers or ()):
            if not layer or any(len(neuron or ()) != sizes[-1] + 1 for neuron in layer):
                raise ValueError(
                    f"layer {layer_idx} does not take {sizes[-1]} inputs and a bias"
                )
            sizes.append(len(layer))
            flat_weights.extend(weight for neuron in layer for weight in neuron)
        if len(sizes) == 1 or sizes[-1] != 1:
            raise ValueError("it does not end in one output")
        if not all(
            weight is not None and math.isfinite(weight) for weight in flat_weights
        ):
            raise ValueError("not all of its weights are finite")
        return cls(name, activation, tuple(sizes), np.array(flat_weights, dtype=float))

    def with_weights(self, weights: np.ndarray) -> Self:
        return replace(self, weights=weights)

    def moved(self, update: np.ndarray) -> Self:
        return self.with_weights(self.weights + update)

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """Views of the weights, one matrix per layer with one row per neuron."""
        batch_shape = self.weights.shape[:-1]
        layers = []
        start = 0
        for fan_in, width in pairwise(self.sizes):
            end = start + width * (fan_in + 1)
            layers.append(
                self.weights[..., start:end].reshape(*batch_shape, width, fan_in + 1)
            )
            start = end
        return layers

    def to_lists(self) -> list[list[list[float]]]:
        """Return the weights as nested lists, in the format that ``from_layers`` accepts."""
        return [layer.tolist() for layer in self.layers]

    def neurons(self) -> Iterator[tuple[int, int]]:
        """Yield the zero-based (layer, neuron) index of every neuron."""
        for layer, width in enumerate(self.sizes[1:]):
            for neuron in range(width):
                yield layer, neuron

    def weight_places(self) -> Iterator[tuple[int, int, int]]:
        """Yield the (layer, neuron, input) index of every weight in order. Input 0 is the bias."""
        for layer, neuron in self.neurons():
            for input_no in range(self.sizes[layer] + 1):
                yield layer, neuron, input_no

    def outputs(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass on a block and return each layer's activations."""
        activate = ACTIVATIONS[self.activation].of_block
        outputs = []
        for layer in self.layers:
            inputs = activate(layer[..., 1:] @ inputs + layer[..., :1])
            outputs.append(inputs)
        return outputs

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the prediction for each example, independent of its position in the block.

        A matrix product rounds differently at the edge of a block, so this sums term by term.
        """
        activate = ACTIVATIONS[self.activation].of_block
        for layer in self.layers:
            total = layer[..., :1]
            for idx in range(inputs.shape[-2]):
                total = total + layer[..., idx + 1, None] * inputs[..., None, idx, :]
            inputs = activate(total)
        return inputs[..., 0, :]

    def loss(self, inputs: np.ndarray, labels: np.ndarray) -> float:
        """Return half the sum of squared errors over a block."""
        return float(np.square(self.outputs(inputs)[-1] - labels).sum()) / 2

    def backpropagate(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's error and the gradient of ``loss`` with respect to the weights."""
        derivative = ACTIVATIONS[self.activation].slope
        activations = [inputs, *self.outputs(inputs)]
        errors = activations[-1] - labels[..., None, :]
        upstream_grad, gradients = errors, []
        for idx in reversed(range(len(self.layers))):
            delta = upstream_grad * derivative(activations[idx + 1])
            layer_grad = np.concatenate(
                [delta.sum(-1, keepdims=True), delta @ activations[idx].mT], -1
            )
            gradients.insert(0, layer_grad.reshape(*self.weights.shape[:-1], -1))
            if idx:
                upstream_grad = self.layers[idx][..., 1:].mT @ delta
        return errors[..., 0, :], np.concatenate(gradients, -1)

    def sensitivities(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a single network's output per example and its Jacobian, one row per weight."""
        derivative = ACTIVATIONS[self.activation].slope
        activations = [inputs, *self.outputs(inputs)]
        jacobian = np.empty((len(self.weights), inputs.shape[1]), activations[-1].dtype)
        upstream_grad, end = 1.0, len(self.weights)
        for idx, layer in reversed(list(enumerate(self.layers))):
            layer_jacobian = jacobian[end - layer.size : end].reshape(*layer.shape, -1)
            layer_jacobian[:, 0] = upstream_grad * derivative(activations[idx + 1])
            np.multiply(
                layer_jacobian[:, :1], activations[idx], out=layer_jacobian[:, 1:]
            )
            upstream_grad = layer[:, 1:].T @ layer_jacobian[:, 0]
            end = end - layer.size
        return activations[-1][0], jacobian
