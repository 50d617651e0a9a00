"""Commands for running transforms, listing their runs, and ingesting and tracing their lineage."""

from __future__ import annotations

import pkgutil
from argparse import ArgumentTypeError, Namespace
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import SparkSession

from tarn.commands.common import (
    WAREHOUSE_HELP,
    AddCommand,
    comma_separated,
    json_object_file,
    print_json,
    print_rows,
)
from tarn.lineage import versions
from tarn.lineage.graph import LineageGraph
from tarn.plans.lake import platform_tables
from tarn.plans.transforms import STEPS
from tarn.sources.session_catalog import SessionCatalog
from tarn.sources.warehouse import Warehouse
from tarn.transforms.ledger import DEFAULT_RUN_LIMIT, list_runs, read_runs
from tarn.transforms.manifest import Manifest
from tarn.transforms.runner import Step, TransformRunner


def register(add: AddCommand) -> None:
    """Register the ``explain``, ``submit``, ``rerun``, ``runs``, ``ingest`` and ``trace`` subcommands."""
    explain = add("explain", _explain_manifest)
    submit = add("submit", _submit_transform)
    rerun = add("rerun", _rerun_transform)
    runs = add("runs", _list_runs)
    ingest = add("ingest", _ingest_runs)
    trace = add("trace", _trace_lineage)
    for command in (explain, submit, rerun, runs, ingest, trace):
        command.add_argument("--warehouse", required=True, help=WAREHOUSE_HELP)
    for command in (explain, submit):
        command.add_argument("manifest", type=json_object_file)
    for command in (explain, submit, rerun):
        command.add_argument(
            "--data", help="folder of Parquet tables whose versioned tables may be read"
        )
        command.add_argument(
            "--steps",
            type=_steps,
            default=STEPS,
            help="module:name of a mapping of DataFrame steps",
        )
        command.add_argument(
            "--catalog",
            type=comma_separated,
            help="catalogs or namespaces to write in place",
        )
        command.add_argument(
            "--table-format",
            help="format of the tables written to --catalog, such as iceberg",
        )
        command.add_argument(
            "--require-pins",
            action="store_true",
            help="refuse a manifest with an unpinned input",
        )
        command.add_argument(
            "--enable-writes", action="store_true", help="without it nothing is run"
        )
    submit.add_argument(
        "--pin",
        action="store_true",
        help="first pin unpinned inputs at their current versions",
    )
    rerun.add_argument("run_id")
    runs.add_argument("--transform", help="only the runs of this transform")
    runs.add_argument("--limit", type=int, default=DEFAULT_RUN_LIMIT)
    ingest.add_argument("run_id", nargs="?", help="default: the whole ledger")
    trace.add_argument("direction", choices=versions.DIRECTIONS)
    trace.add_argument("table")
    trace.add_argument("version", nargs="?", help="default: all versions of the table")


def _explain_manifest(spark: SparkSession, options: Namespace) -> None:
    """Validate a JSON manifest and print its plan without running it."""
    print(
        _create_runner(spark, options).explain(Manifest.from_document(options.manifest))
    )


def _submit_transform(spark: SparkSession, options: Namespace) -> None:
    """Run a transform from its JSON manifest."""
    runner = _create_runner(spark, options)
    manifest = Manifest.from_document(options.manifest)
    runner.require_writes()
    print_json(
        runner.submit(runner.pinned(manifest) if options.pin else manifest).as_row()
    )


def _rerun_transform(spark: SparkSession, options: Namespace) -> None:
    """Replay a recorded run."""
    print_json(_create_runner(spark, options).rerun(options.run_id).as_row())


def _list_runs(spark: SparkSession, options: Namespace) -> None:
    """List the most recent runs in the ledger."""
    runs_df = read_runs(Warehouse(spark, options.warehouse))
    print_rows(list_runs(runs_df, options.limit, options.transform), options.limit)


def _ingest_runs(spark: SparkSession, options: Namespace) -> None:
    """Ingest recorded runs into the lineage graph."""
    warehouse = Warehouse(spark, options.warehouse)
    graph = LineageGraph(warehouse)
    runs_df = read_runs(warehouse)
    print_json(
        asdict(
            graph.ingest_runs(runs_df)
            if options.run_id is None
            else graph.ingest_run(runs_df, options.run_id)
        )
    )


def _trace_lineage(spark: SparkSession, options: Namespace) -> None:
    """List the versions upstream or downstream of a table, nearest first."""
    runs_df = read_runs(Warehouse(spark, options.warehouse))
    lineage_df = versions.trace_lineage(
        runs_df, options.table, options.version, options.direction
    )
    print_rows(lineage_df.orderBy("hops", *versions.VERSION_KEY))


def _create_runner(spark: SparkSession, options: Namespace) -> TransformRunner:
    return TransformRunner(
        Warehouse(
            spark,
            options.warehouse,
            platform_tables(spark, options.data) if options.data else None,
        ),
        steps=options.steps,
        enable_writes=options.enable_writes,
        require_pins=options.require_pins,
        catalog=options.catalog
        and SessionCatalog(spark, tuple(options.catalog), options.table_format),
    )


def _steps(name: str) -> Mapping[str, Step]:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(f"cannot load {name}: {error}") from error
