"""Command-line interface: ``threadmill JOB DATA_DIR [options]``. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from threadmill.plans import (
    cleaning,
    collection,
    combining,
    dashboard,
    engagement,
    labelling,
    publishing,
    stages,
    topics,
    views,
)
from threadmill.session import build_session
from threadmill.sources.csv_tables import write_csv
from threadmill.streaming import comments as comment_streams
from threadmill.streaming import posts as post_streams
from threadmill.streaming import topics as topic_streams

BATCH_MODULES = (
    stages,
    collection,
    combining,
    cleaning,
    labelling,
    topics,
    engagement,
    dashboard,
    publishing,
    views,
)
STREAM_MODULES = (comment_streams, post_streams, topic_streams)
MODULES = (*BATCH_MODULES, *STREAM_MODULES)


def jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Run the selected job from ``modules`` and print the first rows of its result."""
    options = vars(_build_parser(modules).parse_args(argv))
    job, preview_rows, csv_dir, parquet_dir = (
        options.pop(name) for name in ("job", "show", "csv", "parquet")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threadmill").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if parquet_dir:
        result.write.parquet(parquet_dir)
        result = result.sparkSession.read.parquet(parquet_dir)
    if csv_dir:
        write_csv(result, csv_dir)
    if preview_rows:
        result.show(preview_rows, truncate=40)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threadmill", description="Text analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                arg_type = str if default is None else type(default)
                subparser.add_argument(
                    flag, type=arg_type, default=default, help="default: %(default)s"
                )
        subparser.add_argument(
            "--parquet",
            metavar="FOLDER",
            help="also write the result to this new folder",
        )
        subparser.add_argument(
            "--csv",
            metavar="FOLDER",
            help="also write the result as CSV to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print; default: 20",
        )
    return parser
