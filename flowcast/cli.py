"""Count tollgate traffic, prepare features, and train and test forecast models on Spark."""

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from flowcast.plans.count_files import count_passage_files
from flowcast.plans.forecasts import score_feature_files, score_test_files
from flowcast.plans.passage_forecasts import passages_to_test_forecasts
from flowcast.plans.preparation import build_feature_files, profile_weather_files
from flowcast.plans.quality import audit_files
from flowcast.plans.training import (
    passages_to_model,
    train_and_test_from_files,
    train_and_validate,
)
from flowcast.queries import (
    counts,
    features,
    files,
    incremental,
    scoring,
    streams,
    training,
    weather,
)
from flowcast.session import build_session
from flowcast.sources.outputs import publish_table

Job = Callable[..., DataFrame]

FILE_JOBS = (
    audit_files,
    count_passage_files,
    profile_weather_files,
    build_feature_files,
    train_and_validate,
    score_feature_files,
    train_and_test_from_files,
    passages_to_model,
    passages_to_test_forecasts,
    score_test_files,
)
QUERY_MODULES = (
    files,
    counts,
    weather,
    features,
    scoring,
    training,
    incremental,
    streams,
)


def _get_public_queries(module: ModuleType) -> list[Job]:
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def _add_commands(parser: argparse.ArgumentParser, jobs: Iterable[Job]) -> None:
    """Add a subcommand per job, exposing the parameters after the SparkSession as arguments."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for job in jobs:
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0]
        command = subparsers.add_parser(
            job.__name__, help=summary, description=docstring
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.kind is parameter.VAR_KEYWORD:
                command.add_argument(
                    "--params", type=json.loads, help="network settings as JSON"
                )
            elif parameter.default is parameter.empty:
                command.add_argument(name)
            else:
                action = "store_true" if parameter.annotation is bool else "store"
                command.add_argument(
                    f"--{name}", action=action, default=parameter.default
                )
        command.add_argument(
            "--save", metavar="FOLDER", help="save the whole result as Parquet"
        )
        command.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    _add_commands(
        subparsers.add_parser("job", help="run a job on folders of CSV files"),
        FILE_JOBS,
    )
    _add_commands(
        subparsers.add_parser(
            "query", help="run a query on a folder of Parquet tables"
        ),
        [query for module in QUERY_MODULES for query in _get_public_queries(module)],
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or query and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    params = args.pop("params", None) or {}
    spark = build_session()
    result_df = job(spark, **args, **params)
    if output_path:
        result_df = publish_table(result_df, output_path)
    result_df.show(truncate=False)
