"""Run a batch job, stream from a landing directory, or query a dataset with SQL."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roomair.jobs import JOBS, STREAMS
from roomair.session import build_session
from roomair.sources.catalog import register_dataset, register_date_range
from roomair.sources.csv_files import write_csv
from roomair.sources.database import Database
from roomair.sources.dataset import Dataset
from roomair.sources.store import Store
from roomair.streaming.feeds import Feed

# Converters for argument types that cannot be constructed directly from a command-line string.
_CONVERTERS: dict[type, Callable[[str], Any]] = {
    datetime: lambda text: None if text == "now" else datetime.fromisoformat(text),
    date: date.fromisoformat,
    Database: lambda url: Database(_session(), url),
    Dataset: lambda path: Dataset(_session(), path),
}


def sql(
    spark: SparkSession,
    data_dir: str,
    query: str,
    as_of: datetime | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Run a SQL query on the raw, clean, device and deployment tables or their views.

    Given one local date or an inclusive date range, only those days' samples and readings are visible and scanned.
    """
    if first_day or last_day:
        register_date_range(
            Dataset(spark, data_dir),
            as_of,
            first_day or last_day,
            last_day or first_day,
        )
    else:
        register_dataset(Dataset(spark, data_dir), as_of)
    return spark.sql(query)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and stream, deriving arguments from function signatures."""
    parser = argparse.ArgumentParser(prog="roomair", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, function: Callable, runner: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function, run=runner)
        return subparser

    for name, job in (JOBS | {"sql": sql}).items():
        subparser = add_command(name, job, _run_batch_job)
        _add_arguments(subparser, job, skip=1)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--save-as", choices=("parquet", "csv"), default="parquet"
        )

    for name, stream in STREAMS.items():
        subparser = add_command(name, stream, _run_stream)
        for dir_arg in ("store_dir", "landing_dir", "checkpoint_dir"):
            subparser.add_argument(dir_arg)
        _add_arguments(subparser, stream, skip=2)
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '10 minutes'"
        )
        subparser.add_argument("--files-per-batch", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("roomair").setLevel(logging.INFO)
    options = vars(build_parser().parse_args(arguments))
    options.pop("run")(**options)


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _add_arguments(
    subparser: argparse.ArgumentParser, function: Callable, skip: int
) -> None:
    for parameter in list(inspect.signature(function).parameters.values())[skip:]:
        origin = typing.get_origin(parameter.annotation)
        arg_type = (
            typing.get_args(parameter.annotation)[0] if origin else parameter.annotation
        )
        kwargs = {
            "type": _CONVERTERS.get(arg_type, arg_type),
            "nargs": None if origin in (None, UnionType) else "+",
        }
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **kwargs)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            help_text = "default: %(default)s"
            subparser.add_argument(
                flag, default=parameter.default, help=help_text, **kwargs
            )


def _run_batch_job(
    function: Callable[..., DataFrame], save: str | None, save_as: str, **arguments: Any
) -> None:
    result = function(_session(), **arguments)
    if save is None:
        result.show()
    elif save_as == "csv":
        write_csv(result, save)
    else:
        result.write.parquet(save)


def _run_stream(
    function: Callable,
    store_dir: str,
    landing_dir: str,
    checkpoint_dir: str,
    every: str | None,
    files_per_batch: int | None,
    **arguments: Any,
) -> None:
    feed = Feed(landing_dir, checkpoint_dir, every, files_per_batch)
    function(Store(_session(), store_dir), feed, **arguments).awaitTermination()
