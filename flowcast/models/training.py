"""The training loop. All networks being trained share each pass over the examples.

Examples stay on the executors; only weights and partial sums are transferred. Updates are
synchronous, so the number of shards or cores affects only speed and floating-point rounding.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np

from flowcast.models.network import Network
from flowcast.models.shards import Shards
from flowcast.models.solvers import (
    LossEvaluation,
    damped_step,
    descend,
    predicted_loss_reduction,
    read_errors,
)
from flowcast.sources.journal import CommitLog

# Maps each solver to the derivative order it needs from a full pass over the examples.
SOLVERS = {"sgd": 0, "gd": 1, "lm": 2}

REACHED_TOLERANCE = "reached tolerance"
LEVELLED_OFF = "levelled off"
EPOCH_LIMIT = "epoch limit"
CHECKPOINT_INTERVAL_EPOCHS = 10

# Damping is relative to the curvature. Below the minimum, steps along flat directions would amplify
# rounding errors across epochs. Above the maximum, steps are negligible.
_LEAST_DAMPING = 1e-6
_FIRST_DAMPING = 1e-2
_GREATEST_DAMPING = 1e6

# Mini-batches in the ``lm`` warm-up epoch on a large table, and damping multipliers tried on each.
OPENING_STEPS = 64
_DAMPING_MULTIPLIERS = (1 / 4, 1, 4)
# If an epoch reduces the loss by this fraction, training is likely to need many more steps.
_LARGE_GAIN_THRESHOLD = 0.01

# Precision used to compute steps on a large table. Its rounding error is well below the minimum
# damping. The losses used to accept an epoch and to stop training are always computed in float64.
_CURVATURE_DTYPE = np.float32


@dataclass(frozen=True)
class TrainingConfig:
    """Solver settings and stopping criteria.

    A ``gd`` epoch is one full-batch gradient descent step at ``learning_rate``. An ``sgd`` epoch is
    ``batches`` such steps, with examples assigned to mini-batches by a seeded hash of their keys.
    An ``lm`` epoch is one Levenberg-Marquardt step, retried with more damping until the loss
    decreases. On a large table, the first ``lm`` epoch takes ``OPENING_STEPS`` such steps, one per
    mini-batch, as do later epochs while ``is_falling`` is true.

    Training runs for at least one epoch. It stops once the loss (half the mean squared error) is at
    most ``tolerance``, or after ``max_epochs``. Setting ``patience`` also stops it early when the
    total relative improvement over that many epochs is less than ``min_gain``.
    """

    solver: str = "sgd"
    learning_rate: float = 0.1
    batches: int = 128
    tolerance: float = 0.1
    max_epochs: int = 2000
    patience: int = 0
    min_gain: float = 0.002

    def __post_init__(self) -> None:
        if self.solver not in SOLVERS:
            raise ValueError(
                f"solver must be one of {sorted(SOLVERS)}, not {self.solver!r}"
            )

    @property
    def steps(self) -> int:
        """Number of batches per epoch."""
        return self.batches if self.solver == "sgd" else 1

    @property
    def opening_steps(self) -> int:
        """Number of batches in the first epoch on a large table."""
        return OPENING_STEPS if self.solver == "lm" else self.steps

    def is_falling(self, errors: Sequence[float]) -> bool:
        """Return whether the loss fell sharply last epoch, or steadily for ``patience`` epochs."""

        def improved_every_epoch(epochs: int, threshold: float) -> bool:
            return 0 < epochs < len(errors) and all(
                after < (1 - threshold / epochs) * before
                for before, after in pairwise(errors[-1 - epochs :])
            )

        return improved_every_epoch(1, _LARGE_GAIN_THRESHOLD) or improved_every_epoch(
            self.patience, self.min_gain
        )

    def stop_reason(self, errors: Sequence[float]) -> str | None:
        """Return the reason to stop, if any, given the initial loss and the loss after each epoch."""
        epochs = len(errors) - 1
        if epochs > 0 and errors[-1] <= self.tolerance:
            return REACHED_TOLERANCE
        patience_elapsed = 0 < self.patience <= epochs
        if (
            patience_elapsed
            and errors[-1] >= (1 - self.min_gain) * errors[-1 - self.patience]
        ):
            return LEVELLED_OFF
        return EPOCH_LIMIT if epochs >= self.max_epochs else None


class Fit(NamedTuple):
    """Training state of one network, including its initial loss and the loss after each epoch.

    ``reading`` is the loss evaluation of ``network``. ``pending`` holds the candidate weights to
    evaluate next, and is None once training has finished. ``batches_help`` is set when the warm-up
    epoch reduces the loss, and cleared when a later mini-batch epoch fails to.
    """

    network: Network
    errors: tuple[float, ...] = ()
    pending: Network | None = None
    reading: LossEvaluation | None = None
    damping: float = _FIRST_DAMPING
    batches_help: bool = False

    @property
    def epochs(self) -> int:
        return max(len(self.errors) - 1, 0)

    def accept(self, reading: LossEvaluation) -> Self:
        """Accept the pending weights and record their loss, completing the epoch."""
        errors = (*self.errors, reading.error)
        return self._replace(network=self.pending, errors=errors, reading=reading)

    def accept_if_better(self, reading: LossEvaluation) -> Self:
        """Accept a damped step if it reduces the loss, and adapt the damping.

        The higher the ratio of actual to predicted loss reduction, the lower the next damping.
        A mini-batch epoch starts without a curvature matrix and has already chosen its damping.
        """
        if not self.errors:
            return self.accept(reading)
        gain = self.errors[-1] - reading.error
        if not self.reading.curvature.size:
            return (
                self.accept(reading) if gain > 0 else self._replace(batches_help=False)
            )
        if gain > 0:
            predicted_gain = predicted_loss_reduction(
                self.reading, self.pending.weights - self.network.weights
            )
            factor = max(1 / 5, 1 - (2 * gain / max(predicted_gain, gain) - 1) ** 3)
            return self.accept(reading)._replace(
                damping=max(self.damping * factor, _LEAST_DAMPING)
            )
        if self.damping < _GREATEST_DAMPING:
            return self._replace(damping=self.damping * 4)
        return self._replace(errors=(*self.errors, self.errors[-1]))

    def to_record(self) -> dict:
        return self._asdict() | {
            "network": self.network.weights.tolist(),
            "pending": self.pending and self.pending.weights.tolist(),
            "reading": [
                self.reading.gradient.tolist(),
                self.reading.curvature.tolist(),
            ],
        }

    def restored(self, record: dict) -> "Fit":
        """Return this fit restored from a checkpoint record created by ``to_record``."""
        network, pending = (
            record[name] and self.network.with_weights(np.array(record[name]))
            for name in ("network", "pending")
        )
        evaluation = LossEvaluation(
            record["errors"][-1], *map(np.array, record["reading"])
        )
        errors = tuple(record["errors"])
        batches_help = record.get("batches_help", False)
        return Fit(
            network, errors, pending, evaluation, record["damping"], batches_help
        )


def _compute_next_weights(
    shards: Shards, fits: Sequence[Fit], schedule: TrainingConfig
) -> Sequence[Network]:
    if schedule.solver == "lm":
        return [
            fit.network.moved(damped_step(fit.reading, fit.damping)) for fit in fits
        ]
    if schedule.solver == "gd":
        return [
            fit.network.moved(-schedule.learning_rate * fit.reading.gradient)
            for fit in fits
        ]
    return fits and descend(
        shards, [fit.network for fit in fits], schedule.learning_rate
    )


def _uses_minibatch_lm(shards: Shards, schedule: TrainingConfig) -> bool:
    """Return whether ``lm`` runs in mini-batches, which only happens on large tables."""
    return schedule.solver == "lm" and shards.steps > 1


def _with_curvature(shards: Shards, fits: dict[int, Fit]) -> dict[int, Fit]:
    """Add the gradient and curvature to the fits that lack them, and return only those fits."""
    missing = {i: fit for i, fit in fits.items() if not fit.reading.curvature.size}
    networks = [fit.network for fit in missing.values()]
    evaluations = (
        read_errors(shards, networks, 2, precision=_CURVATURE_DTYPE) if missing else []
    )
    return {
        i: missing[i]._replace(reading=e)
        for i, e in zip(missing, evaluations, strict=True)
    }


def _run_lm_batch_step(shards: Shards, fits: Sequence[Fit], step: int) -> list[Fit]:
    """Try several damping values per network and take the step that most reduces the batch loss."""

    def build_candidates(fit: Fit, reading: LossEvaluation) -> list[Fit]:
        dampings = {
            max(fit.damping * factor, _LEAST_DAMPING) for factor in _DAMPING_MULTIPLIERS
        }
        return [
            Fit(fit.network.moved(damped_step(reading, damping)), damping=damping)
            for damping in sorted(dampings)
        ]

    evaluations = read_errors(
        shards, [fit.network for fit in fits], 2, step, _CURVATURE_DTYPE
    )
    candidates_by_fit = list(map(build_candidates, fits, evaluations))
    candidate_networks = [candidate.network for candidate in chain(*candidates_by_fit)]
    candidate_evaluations = iter(
        read_errors(shards, candidate_networks, 0, step, _CURVATURE_DTYPE)
    )
    updated = []
    for fit, evaluation, candidates in zip(
        fits, evaluations, candidates_by_fit, strict=True
    ):
        losses = [
            evaluation.error,
            *(next(candidate_evaluations).error for _ in candidates),
        ]
        fallback = fit._replace(
            damping=min(candidates[-1].damping * 4, _GREATEST_DAMPING)
        )
        updated.append([fallback, *candidates][np.argmin(losses)])
    return updated


def _run_lm_minibatch_epoch(shards: Shards, fits: dict[int, Fit]) -> dict[int, Fit]:
    """Take one damped step per mini-batch and store the result as each fit's pending weights."""
    updated = list(fits.values())
    for step in range(shards.steps if fits else 0):
        updated = _run_lm_batch_step(shards, updated, step)
    return {
        i: fits[i]._replace(
            pending=result.network, damping=min(result.damping, _FIRST_DAMPING)
        )
        for i, result in zip(fits, updated, strict=True)
    }


def _with_pending_weights(
    shards: Shards, fits: Sequence[Fit], schedule: TrainingConfig
) -> list[Fit]:
    """Set each fit's next candidate weights, or None if it has finished training.

    A mini-batch epoch costs about as much as one full-batch step. A network that is still far from
    convergence needs dozens of steps, so on a large table it takes them in mini-batches.
    """
    unfinished = {
        i: fit for i, fit in enumerate(fits) if not schedule.stop_reason(fit.errors)
    }
    improving = {
        i: fit
        for i, fit in unfinished.items()
        if fit.batches_help and schedule.is_falling(fit.errors)
    }
    remaining = {i: fit for i, fit in unfinished.items() if i not in improving}
    if _uses_minibatch_lm(shards, schedule):
        remaining |= _with_curvature(shards, remaining)
    updated = _run_lm_minibatch_epoch(shards, improving)
    for i, pending in zip(
        remaining, _compute_next_weights(shards, [*remaining.values()], schedule)
    ):
        updated[i] = remaining[i]._replace(pending=pending)
    return [updated.get(i, fit._replace(pending=None)) for i, fit in enumerate(fits)]


def run_warmup_epoch(
    shards: Shards, networks: Sequence[Network], schedule: TrainingConfig
) -> list[Fit]:
    """Take one damped step per mini-batch, so that fewer full-batch steps are needed afterwards.

    Each example belongs to exactly one mini-batch. A network whose loss over all examples has not
    decreased by the end of the epoch is reset to its initial weights.
    """
    fits = _run_lm_minibatch_epoch(shards, dict(enumerate(map(Fit, networks))))
    n = len(networks)
    evaluations = read_errors(
        shards, [*networks, *(fit.pending for fit in fits.values())], 0
    )
    improved = {
        i: fits[i]._replace(errors=(before.error,), batches_help=True).accept(after)
        for i, before, after in zip(fits, evaluations[:n], evaluations[n:], strict=True)
        if after.error < before.error
    }
    improved = dict(
        zip(
            improved,
            _with_pending_weights(shards, [*improved.values()], schedule),
            strict=True,
        )
    )
    return [
        improved.get(i, Fit(network, pending=network))
        for i, network in enumerate(networks)
    ]


def run_epoch(
    shards: Shards, fits: Sequence[Fit], schedule: TrainingConfig
) -> list[Fit]:
    """Evaluate the pending weights in one pass, then compute new ones for the unfinished fits.

    The curvature dominates the cost of a pass. On a large table it is therefore computed in a
    separate pass, which is skipped for rejected steps and finished networks.
    """
    deriv_order = (
        0 if _uses_minibatch_lm(shards, schedule) else SOLVERS[schedule.solver]
    )
    evaluations = read_errors(shards, [fit.pending for fit in fits], deriv_order)
    accept_fn = Fit.accept_if_better if schedule.solver == "lm" else Fit.accept
    return _with_pending_weights(
        shards, list(map(accept_fn, fits, evaluations)), schedule
    )


def train(
    shards: Shards,
    networks: Sequence[Network],
    schedule: TrainingConfig,
    checkpoint_log: CommitLog | None = None,
) -> list[Fit]:
    """Train each network until a stopping criterion is met. Empty input leaves them unchanged.

    With ``checkpoint_log``, weights and losses are checkpointed every few epochs. Training resumes
    from the latest checkpoint, which must match the current examples, networks and schedule.
    """
    fits = [
        Fit(network, pending=network if shards.n_rows else None) for network in networks
    ]
    run_signature = {
        "examples": [shards.n_rows, shards.summary.fingerprint],
        "schedule": asdict(schedule),
        "networks": [
            [network.name, network.activation, network.to_lists()]
            for network in networks
        ],
    }
    epoch = 0
    if checkpoint := checkpoint_log and checkpoint_log.latest():
        if checkpoint["task"] != run_signature:
            raise ValueError(
                "The saved progress belongs to other examples, networks or settings"
            )
        epoch = checkpoint["epoch"] + 1
        fits = [
            fit.restored(record)
            for fit, record in zip(fits, checkpoint["fits"], strict=True)
        ]
    elif networks and _uses_minibatch_lm(shards, schedule):
        fits = run_warmup_epoch(shards, networks, schedule)

    while unfinished := [fit for fit in fits if fit.pending]:
        updated = iter(run_epoch(shards, unfinished, schedule))
        fits = [next(updated) if fit.pending else fit for fit in fits]
        all_finished = not any(fit.pending for fit in fits)
        if checkpoint_log and (all_finished or epoch % CHECKPOINT_INTERVAL_EPOCHS == 0):
            records = [fit.to_record() for fit in fits]
            checkpoint_log.append(
                {"task": run_signature, "epoch": epoch, "fits": records}
            )
        epoch += 1
    return fits
