"""Command-line interface: ``forecast``, ``query``, ``list``, ``sync`` and ``follow``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from quotevane import plans
from quotevane.jobs.feature_store import FeatureStore
from quotevane.jobs.forecast import run_forecast
from quotevane.models.learners import COMPARED_MODELS, SEED
from quotevane.operators.splits import HOLDOUT_SHARE
from quotevane.runtime import build_session
from quotevane.streaming.feeds import Feed
from quotevane.streaming.ingest import BookIngest
from quotevane.streaming.summaries import (
    BookFeatureStream,
    NaiveForecastStream,
    TradeStatsStream,
)

Query = Callable[[SparkSession, str], DataFrame]

_STREAMS = {
    "ingest": BookIngest,
    "features": BookFeatureStream,
    "forecasts": NaiveForecastStream,
    "trade-stats": TradeStatsStream,
}


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions that require exactly ``spark`` and ``data_dir``."""

    def is_query(func: Callable) -> bool:
        parameters = inspect.signature(func).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]

    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query for name, query in functions if name[0] != "_" and is_query(query)
    }


def available_queries() -> dict[str, Query]:
    """Return the queries from all modules in ``quotevane.plans``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    module_queries = (
        discover_queries(importlib.import_module(module.name)) for module in modules
    )
    return {
        name: query for queries in module_queries for name, query in queries.items()
    }


def add_query_subcommands(
    parser: argparse.ArgumentParser, queries: Mapping[str, Query]
) -> None:
    """Add a subcommand per query, exposing optional parameters as flags like ``--stock-id``."""
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in queries.items():
        subparser = subparsers.add_parser(
            name, help=_query_summary(query), description=inspect.getdoc(query)
        )
        subparser.add_argument("data", help="folder with the input tables")
        subparser.add_argument(
            "--output", help="new Parquet folder for the result; else a preview"
        )
        for option in _options(query):
            arg_type = (get_args(option.annotation) or [option.annotation])[0]
            kwargs = (
                {"action": "store_true"} if arg_type is bool else {"type": arg_type}
            )
            if get_origin(option.annotation) is Sequence:
                kwargs["nargs"] = "+"
            flag = f"--{option.name.replace('_', '-')}"
            default = option.default
            subparser.add_argument(
                flag, default=default, help=f"default: {default}", **kwargs
            )
        subparser.set_defaults(run=_query, query=query)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quotevane").setLevel(logging.INFO)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotevane")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    forecast_parser = subparsers.add_parser(
        "forecast", help="go from delivered files to a submission"
    )
    forecast_parser.add_argument(
        "data", help="folder with the order books, train.csv and test.csv"
    )
    forecast_parser.add_argument(
        "work", help="folder for the feature tables and each run's results"
    )
    forecast_parser.add_argument("--seed", type=int, default=SEED)
    forecast_parser.add_argument("--holdout-share", type=float, default=HOLDOUT_SHARE)
    forecast_parser.add_argument("--submit", choices=COMPARED_MODELS, default="light")
    forecast_parser.add_argument(
        "--refresh", action="store_true", help="rebuild the feature tables"
    )
    forecast_parser.add_argument(
        "--single-file", action="store_true", help="write one CSV part only"
    )
    forecast_parser.set_defaults(run=_forecast)

    query_parser = subparsers.add_parser(
        "query", help="run one of the ready-made queries"
    )
    add_query_subcommands(query_parser, available_queries())

    subparsers.add_parser("list", help="name the ready-made queries").set_defaults(
        run=_list
    )

    sync_parser = subparsers.add_parser(
        "sync", help="rebuild the stocks whose delivered files have changed"
    )
    sync_parser.add_argument(
        "book", help="folder with a stock_id=N subfolder of snapshots per stock"
    )
    sync_parser.add_argument(
        "work", help="folder for the stored book, its features and the manifest"
    )
    sync_parser.add_argument(
        "--by-contents", action="store_true", help="compare the bytes of files too"
    )
    sync_parser.set_defaults(run=_sync)

    follow_parser = subparsers.add_parser(
        "follow", help="keep a stored result current as files arrive"
    )
    follow_parser.add_argument("job", choices=_STREAMS)
    follow_parser.add_argument("feed", help="folder in which Parquet files arrive")
    follow_parser.add_argument("work", help="folder for the job's progress and tables")
    follow_parser.add_argument(
        "--files-per-batch", type=int, default=Feed.files_per_batch
    )
    follow_parser.add_argument(
        "--every", help="such as '30 seconds'; without it, stop when caught up"
    )
    follow_parser.set_defaults(run=_follow)
    return parser


def _query_summary(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]


def _options(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _forecast(arguments: argparse.Namespace) -> None:
    run_forecast(
        build_session(),
        arguments.data,
        arguments.work,
        seed=arguments.seed,
        holdout_share=arguments.holdout_share,
        submit=arguments.submit,
        refresh=arguments.refresh,
        single_file=arguments.single_file,
    )


def _query(arguments: argparse.Namespace) -> None:
    options = {
        option.name: getattr(arguments, option.name)
        for option in _options(arguments.query)
    }
    result_df = arguments.query(build_session(), arguments.data, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    queries = available_queries()
    width = max(map(len, queries))
    for name, query in sorted(queries.items()):
        sys.stdout.write(f"{name:{width}}  {_query_summary(query)}\n")


def _sync(arguments: argparse.Namespace) -> None:
    store = FeatureStore(build_session(), arguments.work)
    store.sync(arguments.book, arguments.by_contents).groupBy("action").count().show()


def _follow(arguments: argparse.Namespace) -> None:
    job = _STREAMS[arguments.job](build_session(), arguments.work)
    job.start(
        Feed(arguments.feed, arguments.files_per_batch, arguments.every)
    ).awaitTermination()
