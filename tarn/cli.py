"""Command-line interface for built-in jobs, table queries, SQL statements, transforms, event logs and streams."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.commands import monitoring as monitoring_commands
from tarn.commands import streams as stream_commands
from tarn.commands import tables as table_commands
from tarn.commands import transforms as transform_commands
from tarn.commands.common import WAREHOUSE_HELP, Action
from tarn.errors import TarnError, typed_errors
from tarn.plans import (
    adhoc,
    event_logs,
    ledger,
    lineage,
    live_tasks,
    models,
    tables,
    transforms,
    versions,
)
from tarn.session import build_session, scratch_scope

JOB_PACKAGES = (
    tables,
    adhoc,
    versions,
    transforms,
    ledger,
    lineage,
    event_logs,
    live_tasks,
    models,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: function
        for package in JOB_PACKAGES
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. A ``TarnError`` is printed to stderr with its kind."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tarn").setLevel(logging.INFO)
    try:
        with typed_errors(options.command):
            spark = spark or build_session()
            with scratch_scope(spark):
                options.action(spark, options)
    except TarnError as error:
        print(f"{error.kind}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in job."""
    job = jobs()[options.job]
    accepts_warehouse = "warehouse_dir" in inspect.signature(job).parameters
    result_df = job(
        spark,
        options.data,
        **({"warehouse_dir": options.warehouse} if accepts_warehouse else {}),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tarn", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Action) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        return command

    subparsers.add_parser("list", help="List the ready-made jobs.")
    run = add_command("run", _run_job)
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder of Parquet tables")
    run.add_argument(
        "--warehouse",
        help=f"{WAREHOUSE_HELP} that the job writes; default: a fresh one",
    )
    run.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    for module in (
        table_commands,
        transform_commands,
        monitoring_commands,
        stream_commands,
    ):
        module.register(add_command)
    return parser
