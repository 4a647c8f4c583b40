"""How weights move. Every move rests on sums over examples, never on where those examples lie."""

from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from flowcast.models.network import Network
from flowcast.models.shards import Block, Shards


class LossEvaluation(NamedTuple):
    """Half the mean squared error, and as far as asked for its gradient and curvature.

    The curvature is the Gauss-Newton matrix: the mean product of the output's derivatives.
    """

    error: float
    gradient: np.ndarray
    curvature: np.ndarray


def _compute_partial_sums(
    network: Network, inputs: np.ndarray, labels: np.ndarray, derivatives: int
) -> list:
    if derivatives == 0:
        return [network.loss(inputs, labels)]
    if derivatives == 1:
        errors, gradient = network.backpropagate(inputs, labels)
        return [errors @ errors / 2, gradient]
    outputs, slopes = network.sensitivities(inputs)
    errors = outputs - labels
    return [
        errors @ errors / 2,
        slopes @ errors.astype(slopes.dtype),
        (slopes @ slopes.T).ravel(),
    ]


def read_errors(
    shards: Shards,
    networks: Sequence[Network],
    derivatives: int,
    step: int | None = None,
    precision: type = np.float64,
) -> list[LossEvaluation]:
    """One pass over all examples, or over those of one step, for all the networks.

    ``derivatives`` is 0, 1 or 2. The networks are applied to a block in ``precision``. Labels,
    residuals and the totals over blocks are always doubles.
    """
    networks = [
        network.with_weights(network.weights.astype(precision)) for network in networks
    ]
    widths = [len(network.weights) for network in networks]
    lengths = [sum(width**n for n in range(derivatives + 1)) for width in widths]
    ends = np.cumsum([1, *lengths])

    def add_up(blocks: Iterable[Block]) -> np.ndarray:
        total = np.zeros(ends[-1])
        parts = [
            np.split(own, [1, 1 + width])[: derivatives + 1]
            for own, width in zip(np.split(total, ends)[1:-1], widths, strict=True)
        ]
        for _, inputs, labels in blocks:
            total[0] += len(labels)
            inputs = inputs.astype(precision, copy=False)
            for network, own in zip(networks, parts, strict=True):
                for part, sums in zip(
                    own, _compute_partial_sums(network, inputs, labels, derivatives)
                ):
                    part += sums
        return total

    total = shards.total(add_up, step)
    # Weights that have overflowed give NaN, which would compare as neither better nor worse.
    return [
        LossEvaluation(
            float(np.fmin(means[0], np.inf)), means[1 : 1 + width], means[1 + width :]
        )
        for width, means in zip(
            widths, np.split(total / max(total[0], 1), ends)[1:-1], strict=True
        )
    ]


def run_minibatch_epoch(
    networks: Sequence[Network], blocks: Iterable[Block], rate: float
) -> Sequence[Network]:
    """One epoch of mini-batch descent, given all its blocks in the order of their steps."""
    for _, batch in groupby(blocks, attrgetter("step")):
        rows, gradients = 0, [np.zeros_like(network.weights) for network in networks]
        for block in batch:
            rows += len(block.labels)
            for network, gradient in zip(networks, gradients, strict=True):
                gradient += network.backpropagate(block.inputs, block.labels)[1]
        networks = [
            network.moved(-rate * gradient / rows)
            for network, gradient in zip(networks, gradients, strict=True)
        ]
    return networks


def descend(
    shards: Shards, networks: Sequence[Network], rate: float
) -> Sequence[Network]:
    """One epoch of mini-batch descent. A step's gradient is summed over all shards before it.

    That takes a job per step. A single shard has no other to wait for, and takes the same steps
    in one job.
    """

    def all_steps(blocks: Iterable[Block]) -> np.ndarray:
        return np.concatenate(
            [moved.weights for moved in run_minibatch_epoch(networks, blocks, rate)]
        )

    if shards.count == 1:
        ends = np.cumsum([len(network.weights) for network in networks])
        return list(
            map(Network.with_weights, networks, np.split(shards.total(all_steps), ends))
        )

    for step in range(shards.steps):
        readings = read_errors(shards, networks, 1, step)
        networks = [
            n.moved(-rate * r.gradient) for n, r in zip(networks, readings, strict=True)
        ]
    return networks


def damped_step(reading: LossEvaluation, damping: float) -> np.ndarray:
    """The Gauss-Newton step, shortened and turned downhill by the damping."""
    curvature = reading.curvature.reshape(len(reading.gradient), -1)
    ridge = damping * (curvature.trace() or 1.0) * np.eye(len(curvature))
    return -np.linalg.solve(curvature + ridge, reading.gradient)


def predicted_loss_reduction(reading: LossEvaluation, step: np.ndarray) -> float:
    """By how much the error would fall if the network were linear in its weights."""
    curvature = reading.curvature.reshape(len(step), -1)
    return float(-step @ (reading.gradient + curvature @ step / 2))
