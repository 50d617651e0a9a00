"""Commands for streaming files into tables and showing the state of a running application."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tarn.commands.common import WAREHOUSE_HELP, AddCommand, print_rows
from tarn.sources import schemas
from tarn.sources.warehouse import Warehouse
from tarn.streaming.activities import write_activities
from tarn.streaming.app_state import app_states, write_app_states
from tarn.streaming.feed_health import write_feed_health
from tarn.streaming.log_tail import LogTail
from tarn.streaming.runs import write_lineage, write_outcome_counts
from tarn.streaming.sink import start_stream
from tarn.streaming.tasks import write_stage_progress, write_task_states

PARQUET_STREAMS = {
    "lineage": (write_lineage, schemas.RUN_FEED_SCHEMA),
    "outcomes": (write_outcome_counts, schemas.RUN_FEED_SCHEMA),
    "feed-health": (write_feed_health, schemas.RUN_FEED_SCHEMA),
    "activities": (write_activities, schemas.LINEAGE_EVENTS_SCHEMA),
    "task-states": (write_task_states, schemas.TASK_POLLS_SCHEMA),
}
LOG_STREAMS = {"stage-progress": write_stage_progress, "app-states": write_app_states}
_FILES_PER_TRIGGER = 10_000


def register(add: AddCommand) -> None:
    """Register the ``stream`` and ``state`` subcommands."""
    stream = add("stream", _stream)
    state = add("state", _show_app_state)
    for command in (stream, state):
        command.add_argument("--warehouse", required=True, help=WAREHOUSE_HELP)
    stream.add_argument("stream", choices=[*PARQUET_STREAMS, *LOG_STREAMS])
    stream.add_argument("folder")
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; default: catch up and stop',
    )
    stream.add_argument(
        "--max-files",
        type=int,
        help=f"files per batch; default: {_FILES_PER_TRIGGER}, of logs all",
    )
    state.add_argument("log_id")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table from new or appended files in a folder."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.stream in PARQUET_STREAMS:
        writer, schema = PARQUET_STREAMS[options.stream]
        max_files = (
            _FILES_PER_TRIGGER if options.max_files is None else options.max_files
        )
        stream_df = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            .parquet(options.folder)
        )
        checkpoint_dir = f"{warehouse.root}/streams/{options.stream}"
        start_stream(
            stream_df, writer, warehouse, checkpoint_dir, options.every
        ).awaitTermination()
        return
    log_tail = LogTail(
        warehouse,
        options.stream,
        options.folder,
        LOG_STREAMS[options.stream],
        options.max_files,
    )
    log_tail.catch_up()
    if options.every:
        log_tail.start(options.every).awaitTermination()


def _show_app_state(spark: SparkSession, options: Namespace) -> None:
    """List the jobs, executors and SQL executions of one log, as last recorded by the app-states stream."""
    print_rows(
        app_states(Warehouse(spark, options.warehouse), options.log_id).orderBy(
            "entity", "start_ms"
        )
    )
