import math

import numpy as np
import pytest

from flowcast.models import scoring, store
from flowcast.models.network import ACTIVATIONS, Network
from flowcast.models.start_weights import (
    fold_standardization,
    orthogonal_network,
    uniform_network,
)
from flowcast.queries.inputs import load_saved_networks
from flowcast.queries.scoring import mlp_gradient
from flowcast.sources.tables import load_table, create_small_dataframe
from tests import brute_force
from tests.support import assert_rows, get_executed_plan

LAYERS = [
    [[0.1, 0.2, 0.3], [0.4, 0.5, 0.6]],
    [[0.7, 0.8, 0.9], [0.1, 0.3, 0.5]],
    [[0.2, 0.4, 0.6]],
]
EXAMPLE = np.array([[1.0], [0.5]])


def test_small_network_matches_reference_values():
    network = Network.from_layers("small", "logistic", LAYERS, 2)
    assert network.predict(EXAMPLE) == pytest.approx([0.71982881])
    tanh_network = Network.from_layers("small", "tanh", LAYERS, 2)
    assert tanh_network.predict(EXAMPLE) == pytest.approx([0.72520428])
    assert network.loss(EXAMPLE, np.array([0.25])) == pytest.approx(0.11036956)

    _, gradient = network.backpropagate(EXAMPLE, np.array([0.25]))
    assert gradient[:3] == pytest.approx([0.00173669, 0.00173669, 0.00086834], abs=1e-7)
    assert gradient[-3:] == pytest.approx(
        [0.09475286, 0.08221064, 0.06262528], abs=1e-7
    )


@pytest.mark.parametrize("name", ACTIVATIONS)
def test_vectorized_activation_matches_scalar(name):
    values = [-1000.0, -2.5, 0.0, 0.3, 1000.0]
    activation = ACTIVATIONS[name]
    expected = [activation.of_number(value) for value in values]
    assert activation.of_block(np.array(values)) == pytest.approx(expected, abs=1e-15)


def test_predictions_are_independent_of_batch_size():
    network = orthogonal_network("tanh", (10, *[3] * 16, 1), 1, 0.1, 0.1)
    for example in np.random.default_rng(0).random((20, 10, 1)):
        batches = [np.repeat(example, size, axis=1) for size in (1, 2, 7, 1001)]
        assert (
            len(
                {
                    prediction
                    for batch in batches
                    for prediction in network.predict(batch)
                }
            )
            == 1
        )


def test_invalid_networks_are_skipped_and_logged(spark, awkward_dir, caplog):
    names = [network.name for network in load_saved_networks(spark, awkward_dir)]
    assert names == ["deep", "one neuron's", "saturated", "tanh_2x3"]
    assert "'nine inputs' is skipped: layer 0 does not take 10 inputs" in caplog.text


def test_exceeding_max_shared_networks_raises(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(store, "MAX_SHARED_NETWORKS", 3)
    with pytest.raises(ValueError, match="More than 3 networks"):
        store.filter_valid_networks(load_table(spark, awkward_dir, "networks"))


@pytest.mark.parametrize(("depth", "in_python"), [(2, False), (16, True)])
@pytest.mark.parametrize("activation", ["logistic", "tanh"])
def test_only_deep_networks_use_python_udf(spark, activation, depth, in_python):
    network = orthogonal_network(activation, (2, *[3] * depth, 1), 1, 0.3, 0.1)
    rows = [(1, 1, 0.5), (2, None, 0.5), (3, 1, math.inf)]
    df = create_small_dataframe(spark, rows, "id INT, a INT, b DOUBLE")
    scored_df = scoring.predict(df, network, ["a", "b"])

    [expected] = brute_force.predict(network.to_lists(), activation, EXAMPLE.T)
    assert_rows(
        scored_df.select("id", "prediction"), [(1, expected), (2, None), (3, None)]
    )
    assert ("Python" in get_executed_plan(scored_df)) == in_python


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_gradients_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    examples = brute_force.feature_rows(data_dir)
    expected = []
    for network in load_saved_networks(spark, data_dir):
        layers = network.to_lists()
        gradients = brute_force.gradient(layers, network.activation, *examples)
        weights = brute_force.flatten_weights(layers)
        expected += [
            (network.name, *index, weights[index], gradients[index])
            for index in weights
        ]
    assert_rows(mlp_gradient(spark, data_dir), expected)


def test_gradients_are_zero_without_examples(spark, empty_dir):
    gradients = [row.gradient for row in mlp_gradient(spark, empty_dir).collect()]
    assert gradients == [0.0] * sum(
        len(network.weights) for network in load_saved_networks(spark, empty_dir)
    )


@pytest.mark.parametrize("activation", ["logistic", "tanh"])
def test_orthogonal_init_preserves_signal_through_sixteen_layers(activation):
    layer_sizes = (10, *[3] * 16, 1)
    inputs = np.random.default_rng(0).normal(size=(10, 1000))
    outputs = orthogonal_network(activation, layer_sizes, 42, 0.2, 0.1).predict(inputs)
    assert outputs.mean() == pytest.approx(0.2, abs=0.03)
    assert outputs.std() > 0.02
    assert uniform_network(activation, layer_sizes, 42).predict(inputs).std() < 1e-3


def test_standardization_folds_into_first_layer():
    network = Network.from_layers("small", "tanh", LAYERS, 2)
    means = np.array([5.0, -1.0])
    stds = np.array([2.0, 0.1])
    raw_inputs = EXAMPLE * stds[:, None] + means[:, None]
    assert fold_standardization(network, means, stds).predict(
        raw_inputs
    ) == pytest.approx(network.predict(EXAMPLE))
