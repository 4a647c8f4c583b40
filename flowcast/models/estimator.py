"""A neural network regressor for ``pyspark.ml``, whose built-in MLP only does classification."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession

from flowcast.functions.numeric import all_finite
from flowcast.models.network import Network
from flowcast.models.scoring import predict
from flowcast.models.shards import Shards, sharded
from flowcast.models.start_weights import (
    fold_standardization,
    orthogonal_network,
    uniform_network,
)
from flowcast.models.training import Fit, TrainingConfig, train
from flowcast.operators.split import SEED
from flowcast.schemas import INPUTS, LABEL
from flowcast.sources.tables import create_small_dataframe


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _NetworkParams(
    shared.HasInputCols,
    shared.HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    activation = _param(
        "activation", "logistic or tanh, on every layer", TypeConverters.toString
    )


class NetworkModel(Model, _NetworkParams):
    """A fitted network. ``transform`` adds the prediction column."""

    modelName = _param("modelName", "the network's name", TypeConverters.toString)
    sizes = _param(
        "sizes", "the inputs, then each layer's neurons", TypeConverters.toListInt
    )
    weights = _param(
        "weights", "by layer and neuron, bias first", TypeConverters.toListFloat
    )
    errors = _param(
        "errors", "training error from epoch 0 on", TypeConverters.toListFloat
    )
    stopReason = _param("stopReason", "why training ended", TypeConverters.toString)

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    @property
    def network(self) -> Network:
        get_param = self.getOrDefault
        sizes = tuple(get_param(self.sizes))
        weights = np.array(get_param(self.weights))
        return Network(
            get_param(self.modelName), get_param(self.activation), sizes, weights
        )

    @property
    def epochs(self) -> int:
        return Fit(self.network, self.getOrDefault(self.errors)).epochs

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return the training error per epoch from 0, with the stop reason on the last row."""
        rows = [
            (
                epoch,
                error,
                self.getOrDefault(self.stopReason) if epoch == self.epochs else None,
            )
            for epoch, error in enumerate(self.getOrDefault(self.errors))
        ]
        return create_small_dataframe(
            spark, rows, "epoch INT, half_mse DOUBLE, stop_reason STRING"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(
            dataset, self.network, self.getInputCols(), self.getPredictionCol()
        )


class NetworkRegressor(
    Estimator,
    _NetworkParams,
    shared.HasLabelCol,
    shared.HasMaxIter,
    shared.HasSeed,
    shared.HasSolver,
    shared.HasStepSize,
    shared.HasTol,
):
    """Fits a feed-forward network with squared error loss, skipping rows with non-finite values.

    The defaults give the basic traffic model: two hidden layers of three logistic neurons,
    uniform initialization and stochastic gradient descent. See ``training.TrainingConfig`` for
    ``solver``, ``stepSize``, ``numBatches``, ``tol``, ``maxIter``, ``patience`` and ``minGain``.
    ``numShards`` affects only performance.
    """

    hidden = _param(
        "hidden", "the width of each hidden layer", TypeConverters.toListInt
    )
    init = _param(
        "init", "start weights: uniform or orthogonal", TypeConverters.toString
    )
    keyCols = _param(
        "keyCols", "columns that tell the rows apart", TypeConverters.toListString
    )
    numBatches = _param("numBatches", "steps in an epoch of sgd", TypeConverters.toInt)
    patience = _param(
        "patience", "stalled epochs that end training, or 0", TypeConverters.toInt
    )
    minGain = _param(
        "minGain", "share of the error that those must gain", TypeConverters.toFloat
    )
    numShards = _param(
        "numShards", "fixed number of shards, or 0 to adapt", TypeConverters.toInt
    )

    def __init__(self, **params: Any):
        super().__init__()
        defaults = TrainingConfig()
        self._setDefault(
            inputCols=list(INPUTS),
            labelCol=LABEL,
            keyCols=["example_id"],
            hidden=[3, 3],
            activation="logistic",
            init="uniform",
            seed=SEED,
            solver=defaults.solver,
            stepSize=defaults.learning_rate,
            tol=defaults.tolerance,
            maxIter=defaults.max_epochs,
            numBatches=defaults.batches,
            patience=defaults.patience,
            minGain=defaults.min_gain,
            numShards=0,
        )
        self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, NetworkModel]]:
        """Fit all candidates, sharing data passes if only ``hidden`` and ``activation`` vary."""
        if any(
            set(param_map) - {self.hidden, self.activation} for param_map in paramMaps
        ):
            return super().fitMultiple(dataset, paramMaps)
        return enumerate(
            self._fit_together(
                dataset, [self.copy(param_map) for param_map in paramMaps]
            )
        )

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        return self._fit_together(dataset, [self])[0]

    def _columns(self) -> list[str]:
        return [*self.getInputCols(), self.getLabelCol()]

    def _shape(self) -> tuple[str, tuple[int, ...]]:
        sizes = (len(self.getInputCols()), *self.getOrDefault(self.hidden), 1)
        return self.getOrDefault(self.activation), sizes

    def _fit_together(
        self, dataset: DataFrame, candidates: Sequence["NetworkRegressor"]
    ) -> list[NetworkModel]:
        fit_methods = {
            "uniform": self._fit_from_uniform,
            "orthogonal": self._fit_from_orthogonal,
        }
        init = self.getOrDefault(self.init)
        if init not in fit_methods:
            raise ValueError(f"init must be one of {sorted(fit_methods)}, not {init!r}")
        examples = dataset.where(all_finite(self._columns()))
        fits = fit_methods[init](
            examples, [candidate._shape() for candidate in candidates]
        )
        return [
            NetworkModel(
                inputCols=self.getInputCols(),
                predictionCol=self.getPredictionCol(),
                modelName=fit.network.name,
                activation=fit.network.activation,
                sizes=fit.network.sizes,
                weights=fit.network.weights,
                errors=fit.errors,
                stopReason=self._schedule().stop_reason(fit.errors) or "no examples",
            )
            for fit in fits
        ]

    def _fit_from_uniform(
        self, examples: DataFrame, architectures: Sequence[tuple]
    ) -> list[Fit]:
        networks = [uniform_network(*arch, self.getSeed()) for arch in architectures]
        with self._sharded(examples, standardize=False) as shards:
            return train(shards, networks, self._schedule())

    def _fit_from_orthogonal(
        self, examples: DataFrame, architectures: Sequence[tuple]
    ) -> list[Fit]:
        """Train on standardized inputs, then fold the standardization into the weights."""
        with self._sharded(examples, standardize=True) as shards:
            means = shards.summary.means
            stddevs = shards.summary.spreads
            label_stats = means[-1], stddevs[-1]
            networks = [
                orthogonal_network(*arch, self.getSeed(), *label_stats)
                for arch in architectures
            ]
            fits = train(shards, networks, self._schedule())
        return [
            fit._replace(
                network=fold_standardization(fit.network, means[:-1], stddevs[:-1])
            )
            for fit in fits
        ]

    def _schedule(self) -> TrainingConfig:
        return TrainingConfig(
            solver=self.getSolver(),
            learning_rate=self.getStepSize(),
            batches=self.getOrDefault(self.numBatches),
            tolerance=self.getTol(),
            max_epochs=self.getMaxIter(),
            patience=self.getOrDefault(self.patience),
            min_gain=self.getOrDefault(self.minGain),
        )

    def _sharded(
        self, examples: DataFrame, standardize: bool
    ) -> AbstractContextManager[Shards]:
        key_cols = self.getOrDefault(self.keyCols)
        n_shards = self.getOrDefault(self.numShards) or None
        seed, config = self.getSeed(), self._schedule()
        steps = config.steps
        opening_steps = config.opening_steps
        return sharded(
            examples,
            self._columns(),
            key_cols,
            seed,
            steps,
            n_shards,
            standardize,
            opening_steps,
        )
