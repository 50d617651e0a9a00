"""Commands for loading event logs and querying application history."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from tarn.commands.common import WAREHOUSE_HELP, AddCommand, named_value, print_rows
from tarn.errors import InvalidRequest
from tarn.monitoring.applications import APPLICATION_STATUSES
from tarn.monitoring.history import Application, History
from tarn.monitoring.store import MonitoringStore
from tarn.operators.sql import DEFAULT_ROW_LIMIT
from tarn.sources.warehouse import Warehouse

_DATE_BOUNDS = ("min_date", "max_date", "min_end_date", "max_end_date")
_VIEWS = [
    name
    for name, _ in inspect.getmembers(Application, inspect.isfunction)
    if not name.startswith("_")
]


def register(add: AddCommand) -> None:
    """Register the ``load-logs``, ``applications`` and ``application`` subcommands."""
    load_logs = add("load-logs", _load_event_logs)
    list_apps = add("applications", _list_applications)
    show_app = add("application", _show_application_view)
    for command in (load_logs, list_apps, show_app):
        command.add_argument("--warehouse", required=True, help=WAREHOUSE_HELP)
    for command in (list_apps, show_app):
        command.add_argument("--limit", type=int, default=DEFAULT_ROW_LIMIT)
    load_logs.add_argument("folder")
    load_logs.add_argument(
        "--compact",
        action="store_true",
        help="afterwards rewrite the tables without superseded loads",
    )
    list_apps.add_argument("--status", choices=APPLICATION_STATUSES)
    for bound in _DATE_BOUNDS:
        list_apps.add_argument(
            f"--{bound.replace('_', '-')}",
            help="a date or an ISO-8601 timestamp, inclusive",
        )
    show_app.add_argument("app_id")
    show_app.add_argument("view", choices=_VIEWS)
    show_app.add_argument(
        "args",
        nargs="*",
        type=named_value,
        metavar="name=value",
        help="such as stage_id=3",
    )
    show_app.add_argument("--attempt-id", help="default: the latest attempt")


def _load_event_logs(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of event logs into the monitoring tables."""
    store = _create_store(spark, options)
    print(f"loaded {store.load(options.folder)} logs")
    if options.compact:
        store.compact()


def _list_applications(spark: SparkSession, options: Namespace) -> None:
    """List the loaded applications."""
    filters = {name: getattr(options, name) for name in ("status", *_DATE_BOUNDS)}
    print_rows(
        History.of_store(_create_store(spark, options)).applications(**filters),
        options.limit,
    )


def _show_application_view(spark: SparkSession, options: Namespace) -> None:
    """Show the jobs, stages, tasks, executors, storage, settings or SQL of one application."""
    application = History.of_store(_create_store(spark, options)).application(
        options.app_id, options.attempt_id
    )
    view = getattr(application, options.view)
    kwargs = dict(options.args)
    try:
        inspect.signature(view).bind(**kwargs)
    except TypeError as error:
        raise InvalidRequest(f"{options.view}: {error}") from error
    print_rows(view(**kwargs), options.limit)


def _create_store(spark: SparkSession, options: Namespace) -> MonitoringStore:
    return MonitoringStore(Warehouse(spark, options.warehouse))
