"""Command-line interface: run a job or a SQL statement on a lake, and show or write the result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from martflow.jobs import JOBS
from martflow.session import build_session
from martflow.sources.lake import Lake
from martflow.streaming.batches import TriggerConfig


def query_lake(spark: SparkSession, lake: str, statement: str) -> DataFrame:
    """Run a SQL statement with every lake table registered as a view."""
    Lake(spark, lake).create_views()
    return spark.sql(statement)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with ``sql`` and one subcommand per job, with job parameters as options."""
    parser = argparse.ArgumentParser(
        "martflow", description="Build and query a film data lake."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(handler).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of a preview"
        )
        subparser.set_defaults(run=handler)
        return subparser

    sql_parser = add_command("sql", query_lake)
    sql_parser.add_argument("lake", help="the lake's folder")
    sql_parser.add_argument("statement")
    for name, job in JOBS.items():
        _add_job_arguments(add_command(name, job), job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    output_path = options.pop("output")
    if "every" in options:
        options["pace"] = TriggerConfig(
            *(options.pop(field.name) for field in fields(TriggerConfig))
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martflow").setLevel(logging.INFO)

    result_df = handler(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument(
        "source", help="the input folder, as FOLDER[?INPUT=TABLE&...]"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "target":
            subparser.add_argument("--target", required=True, help="the lake's folder")
        elif name == "pace":
            subparser.add_argument(
                "--every", help="keep running at this interval, e.g. '5 minutes'"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            subparser.add_argument(
                "--position", help="a new name makes the stream forget old files"
            )
        elif default is False:
            subparser.add_argument(flag, action="store_true")
        elif default is not parameter.empty:
            help_text = f"default: {default}"
            subparser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
