"""Naive reference implementations of networks and least squares, independent of the library."""

import numpy as np

from flowcast.schemas import EXAMPLE_COLUMNS
from tests.support import as_arrow, run_sql


def extract_examples(table):
    """Return the feature matrix and label vector for the rows whose values are all finite."""
    values = (
        as_arrow(table).select(list(EXAMPLE_COLUMNS)).to_pandas().to_numpy(dtype=float)
    )
    values = values[np.isfinite(values).all(axis=1)]
    return values[:, :-1], values[:, -1]


def feature_rows(data_dir):
    return extract_examples(run_sql(data_dir, "FROM feature_rows"))


def predict(layers, activation, inputs):
    outputs = list(inputs.T)
    for neurons in layers:
        weighted_sums = [
            bias + sum(w * x for w, x in zip(weights, outputs))
            for bias, *weights in neurons
        ]
        outputs = [
            np.tanh(x) if activation == "tanh" else (np.tanh(x / 2) + 1) / 2
            for x in weighted_sums
        ]
    return outputs[0]


def half_mse(layers, activation, inputs, labels):
    return np.mean((labels - predict(layers, activation, inputs)) ** 2) / 2


def flatten_weights(layers):
    return {
        (layer, neuron, input_no): weight
        for layer, neurons in enumerate(layers)
        for neuron, weights in enumerate(neurons)
        for input_no, weight in enumerate(weights)
    }


def moved(layers, deltas):
    return [
        [
            [
                weight + deltas.get((layer, neuron, input_no), 0)
                for input_no, weight in enumerate(weights)
            ]
            for neuron, weights in enumerate(neurons)
        ]
        for layer, neurons in enumerate(layers)
    ]


def gradient(layers, activation, inputs, labels):
    """Compute the loss gradient to machine precision using complex-step differentiation."""
    step = 1e-30
    return {
        index: half_mse(
            moved(layers, {index: step * 1j}), activation, inputs, labels
        ).imag
        / step
        for index in flatten_weights(layers)
    }


def gradient_descent_step(layers, activation, inputs, labels, learning_rate=0.1):
    grads = gradient(layers, activation, inputs, labels)
    return moved(
        layers, {index: -learning_rate * grad for index, grad in grads.items()}
    )


def fit_least_squares(inputs, labels):
    """Fit a linear model by ordinary least squares and return its prediction function."""

    def add_intercept(features):
        return np.column_stack([np.ones(len(features)), features])

    coefficients, *_ = np.linalg.lstsq(add_intercept(inputs), labels)
    return lambda features: add_intercept(features) @ coefficients
