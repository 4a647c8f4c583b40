"""Network persistence in a table of ``model_name``, ``activation`` and nested ``weights``."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.models.network import Network
from flowcast.schemas import INPUTS, TABLE_SCHEMAS
from flowcast.sources.outputs import resolve_published_path
from flowcast.sources.tables import create_small_dataframe
from flowcast.sources.workspace import write_table

NETWORKS_SCHEMA = TABLE_SCHEMAS["networks"]

# Networks applied to every row are serialized with each task, so this setting caps their number.
MAX_NETWORKS_SETTING = "spark.flowcast.maxSharedNetworks"
MAX_SHARED_NETWORKS = 1_000

_log = logging.getLogger(__name__)


def filter_valid_networks(
    networks_df: DataFrame, n_inputs: int = len(INPUTS)
) -> list[Network]:
    """Collect the valid networks with ``n_inputs`` inputs and one output, sorted by name.

    Each invalid network is skipped with a warning that gives the reason.
    """
    limit = int(
        networks_df.sparkSession.conf.get(
            MAX_NETWORKS_SETTING, str(MAX_SHARED_NETWORKS)
        )
    )
    rows = networks_df.select("model_name", "activation", "weights").take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"More than {limit} networks cannot be applied to every row; raise "
            f"{MAX_NETWORKS_SETTING}, or give each its own rows with per_group.predict_by_group"
        )
    networks = []
    for name, activation, layers in sorted(rows, key=lambda row: row.model_name):
        try:
            networks.append(Network.from_layers(name, activation, layers, n_inputs))
        except ValueError as exc:
            _log.warning("Network %r is skipped: %s", name, exc)
    return networks


def networks_to_df(spark: SparkSession, networks: Iterable[Network]) -> DataFrame:
    rows = [
        (network.name, network.activation, network.to_lists()) for network in networks
    ]
    return create_small_dataframe(spark, rows, NETWORKS_SCHEMA)


def save_networks(
    spark: SparkSession, networks: Iterable[Network], path: str
) -> DataFrame:
    """Write networks to a new directory and return the stored table."""
    return write_table(networks_to_df(spark, networks), path)


def load_networks(
    spark: SparkSession, path: str, n_inputs: int = len(INPUTS)
) -> list[Network]:
    networks_df = spark.read.schema(NETWORKS_SCHEMA).parquet(
        resolve_published_path(spark, path)
    )
    return filter_valid_networks(networks_df, n_inputs)


def explode_model_weights(networks_df: DataFrame, *keys: str) -> DataFrame:
    """Explode nested ``weights`` into one row per weight. Input 0 is the neuron's bias."""
    return (
        networks_df.select(*keys, F.posexplode("weights").alias("layer", "neurons"))
        .select(*keys, "layer", F.posexplode("neurons").alias("neuron", "inputs"))
        .select(
            *keys, "layer", "neuron", F.posexplode("inputs").alias("input_no", "weight")
        )
    )
