"""Schemas of the lakehouse platform's system tables. Timestamps are ``timestamp_ntz`` in UTC."""

TRANSFORM_KINDS = ("sql", "pyspark")
RUN_STATUSES = ("succeeded", "failed")

INPUTS_TYPE = "array<struct<table_name: string, as_of_version: string>>"

TABLE_SNAPSHOTS_SCHEMA = """
    snapshot_id bigint, table_name string, parent_id bigint, operation string, committed_at timestamp_ntz,
    schema_json string, run_id string"""

CATALOG_TABLES_SCHEMA = "table_name string, table_type string, description string, partition_columns array<string>"

OUTPUT_ROWS_SCHEMA = "snapshot_id bigint, row_id bigint, label string, val double"

TRANSFORM_STEPS_SCHEMA = (
    "step_id bigint, step_name string, operation string, min_val double"
)

TRANSFORM_MANIFESTS_SCHEMA = f"""
    manifest_id bigint, queued_at timestamp_ntz, transform_name string, kind string, body string, inputs {INPUTS_TYPE},
    output_table string, output_mode string"""

TRANSFORM_RUNS_SCHEMA = f"""
    run_id string, transform_name string, kind string, body string, status string, error_text string,
    inputs {INPUTS_TYPE}, output_table string, output_mode string, output_snapshot_id string, row_count bigint,
    submitted_at timestamp_ntz, completed_at timestamp_ntz, rerun_of string, remote_url string"""

RUN_FEED_SCHEMA = (
    "message_id bigint, arrived_at timestamp_ntz, remote_url string, payload string"
)

GRAPH_CHANGESETS_SCHEMA = """
    changeset_id bigint, submitted_at timestamp_ntz, connector string,
    entities array<struct<node_id: string, node_type: string, props: string>>,
    links array<struct<source_id: string, target_id: string, relationship: string>>"""

LINEAGE_EVENTS_SCHEMA = """
    event_id bigint, arrived_at timestamp_ntz, event_time timestamp_ntz, event_type string, activity_id string,
    run_id string, job_name string, input_tables array<string>, output_tables array<string>"""

TASK_POLLS_SCHEMA = """
    app_id string, task_id bigint, polled_at timestamp_ntz, stage_id bigint, stage_attempt int, task_index int,
    task_attempt int, status string, executor_id string, host string, locality string, speculative boolean,
    launch_time timestamp_ntz, duration_ms bigint, error_text string,
    task_metrics struct<run_ms: bigint, cpu_ns: bigint, gc_ms: bigint, input_bytes: bigint, output_bytes: bigint,
                        shuffle_read_bytes: bigint, shuffle_write_bytes: bigint, spill_bytes: bigint>"""

EVENT_LOG_SCHEMA = "log_id string, file_no int, line_no bigint, line string"

PLATFORM_TABLE_SCHEMAS = {
    "table_snapshots": TABLE_SNAPSHOTS_SCHEMA,
    "catalog_tables": CATALOG_TABLES_SCHEMA,
    "output_rows": OUTPUT_ROWS_SCHEMA,
    "source_rows": OUTPUT_ROWS_SCHEMA,
    "transform_steps": TRANSFORM_STEPS_SCHEMA,
    "transform_manifests": TRANSFORM_MANIFESTS_SCHEMA,
    "transform_runs": TRANSFORM_RUNS_SCHEMA,
    "run_feed": RUN_FEED_SCHEMA,
    "graph_changesets": GRAPH_CHANGESETS_SCHEMA,
    "lineage_events": LINEAGE_EVENTS_SCHEMA,
    "task_polls": TASK_POLLS_SCHEMA,
    "event_log": EVENT_LOG_SCHEMA,
}
