"""Spark event log schemas: the ID columns and JSON field paths of each event type."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A JSON field of an event. ``path`` separates nested field names with slashes."""

    path: str
    data_type: str = "string"


@dataclass(frozen=True)
class EventType:
    """An event schema. Within a log, a later event supersedes an earlier one with the same type and ``ids``.

    If ``accumulates`` is set, all events are retained. A column name has the same data type in every event type.
    """

    ids: tuple[str, ...]
    fields: Mapping[str, Field]
    accumulates: bool = False


ENVIRONMENT_SECTIONS = {
    "jvm_information": "JVM Information",
    "spark_properties": "Spark Properties",
    "hadoop_properties": "Hadoop Properties",
    "system_properties": "System Properties",
    "metrics_properties": "Metrics Properties",
    "classpath_entries": "Classpath Entries",
}

_STAGE_FIELDS = {
    "stage_id": Field("Stage Info/Stage ID", "bigint"),
    "stage_attempt": Field("Stage Info/Stage Attempt ID", "int"),
    "stage_name": Field("Stage Info/Stage Name"),
    "num_tasks": Field("Stage Info/Number of Tasks", "int"),
    "submitted_ms": Field("Stage Info/Submission Time", "bigint"),
    "completed_ms": Field("Stage Info/Completion Time", "bigint"),
    "failure_reason": Field("Stage Info/Failure Reason"),
    "rdds": Field(
        "Stage Info/RDD Info",
        "array<struct<`RDD ID`: bigint, Name: string, `Number of Partitions`: int>>",
    ),
    "accumulables": Field(
        "Stage Info/Accumulables", "array<struct<ID: bigint, Value: string>>"
    ),
}
_TASK_FIELDS = {
    "task_id": Field("Task Info/Task ID", "bigint"),
    "stage_id": Field("Stage ID", "bigint"),
    "stage_attempt": Field("Stage Attempt ID", "int"),
    "task_index": Field("Task Info/Index", "int"),
    "task_attempt": Field("Task Info/Attempt", "int"),
    "executor_id": Field("Task Info/Executor ID"),
    "host": Field("Task Info/Host"),
    "locality": Field("Task Info/Locality"),
    "speculative": Field("Task Info/Speculative", "boolean"),
    "launch_ms": Field("Task Info/Launch Time", "bigint"),
    "finish_ms": Field("Task Info/Finish Time", "bigint"),
}
_TASK_OUTCOME_FIELDS = {
    "reason": Field("Task End Reason/Reason"),
    "error_class": Field("Task End Reason/Class Name"),
    "description": Field("Task End Reason/Description"),
    "message": Field("Task End Reason/Message"),
    "kill_reason": Field("Task End Reason/Kill Reason"),
    "loss_reason": Field("Task End Reason/Loss Reason"),
    "run_ms": Field("Task Metrics/Executor Run Time", "bigint"),
    "cpu_ns": Field("Task Metrics/Executor CPU Time", "bigint"),
    "gc_ms": Field("Task Metrics/JVM GC Time", "bigint"),
    "input_bytes": Field("Task Metrics/Input Metrics/Bytes Read", "bigint"),
    "output_bytes": Field("Task Metrics/Output Metrics/Bytes Written", "bigint"),
    "remote_read_bytes": Field(
        "Task Metrics/Shuffle Read Metrics/Remote Bytes Read", "bigint"
    ),
    "local_read_bytes": Field(
        "Task Metrics/Shuffle Read Metrics/Local Bytes Read", "bigint"
    ),
    "shuffle_write_bytes": Field(
        "Task Metrics/Shuffle Write Metrics/Shuffle Bytes Written", "bigint"
    ),
    "spill_bytes": Field("Task Metrics/Disk Bytes Spilled", "bigint"),
    "memory_spill_bytes": Field("Task Metrics/Memory Bytes Spilled", "bigint"),
    "peak_memory_bytes": Field("Task Metrics/Peak Execution Memory", "bigint"),
    "deserialize_ms": Field("Task Metrics/Executor Deserialize Time", "bigint"),
    "fetch_wait_ms": Field(
        "Task Metrics/Shuffle Read Metrics/Fetch Wait Time", "bigint"
    ),
    "input_records": Field("Task Metrics/Input Metrics/Records Read", "bigint"),
    "output_records": Field("Task Metrics/Output Metrics/Records Written", "bigint"),
    "shuffle_read_records": Field(
        "Task Metrics/Shuffle Read Metrics/Total Records Read", "bigint"
    ),
    "shuffle_write_records": Field(
        "Task Metrics/Shuffle Write Metrics/Shuffle Records Written", "bigint"
    ),
}
_SQL_PLAN_FIELDS = {
    "execution_id": Field("executionId", "bigint"),
    "plan_text": Field("physicalPlanDescription"),
    # Spark schemas cannot represent the recursive plan tree, so it is kept as a JSON string.
    "plan_json": Field("sparkPlanInfo"),
}

EVENT_TYPES = {
    "LogStart": EventType((), {"spark_version": Field("Spark Version")}),
    "ApplicationStart": EventType(
        (),
        {
            "app_id": Field("App ID"),
            "attempt_id": Field("App Attempt ID"),
            "app_name": Field("App Name"),
            "user_name": Field("User"),
            "start_ms": Field("Timestamp", "bigint"),
        },
    ),
    "ApplicationEnd": EventType((), {"end_ms": Field("Timestamp", "bigint")}),
    "EnvironmentUpdate": EventType(
        (),
        {
            column: Field(section, "map<string, string>")
            for column, section in ENVIRONMENT_SECTIONS.items()
        },
    ),
    "JobStart": EventType(
        ("job_id",),
        {
            "job_id": Field("Job ID", "bigint"),
            "submitted_ms": Field("Submission Time", "bigint"),
            "stage_ids": Field("Stage IDs", "array<bigint>"),
            "stage_infos": Field(
                "Stage Infos",
                "array<struct<`Stage ID`: bigint, `Stage Name`: string, `Number of Tasks`: int,"
                " `Parent IDs`: array<bigint>>>",
            ),
            "execution_text": Field("Properties/spark.sql.execution.id"),
            "job_group": Field("Properties/spark.jobGroup.id"),
            "job_tags": Field("Properties/spark.job.tags"),
        },
    ),
    "JobEnd": EventType(
        ("job_id",),
        {
            "job_id": Field("Job ID", "bigint"),
            "completed_ms": Field("Completion Time", "bigint"),
            "result": Field("Job Result/Result"),
            "message": Field("Job Result/Exception/Message"),
        },
    ),
    "StageSubmitted": EventType(("stage_id", "stage_attempt"), _STAGE_FIELDS),
    "StageCompleted": EventType(("stage_id", "stage_attempt"), _STAGE_FIELDS),
    "TaskStart": EventType(("task_id",), _TASK_FIELDS),
    "TaskEnd": EventType(("task_id",), _TASK_FIELDS | _TASK_OUTCOME_FIELDS),
    "ExecutorAdded": EventType(
        ("executor_id",),
        {
            "executor_id": Field("Executor ID"),
            "added_ms": Field("Timestamp", "bigint"),
            "host": Field("Executor Info/Host"),
            "cores": Field("Executor Info/Total Cores", "int"),
        },
    ),
    "ExecutorRemoved": EventType(
        ("executor_id",),
        {
            "executor_id": Field("Executor ID"),
            "removed_ms": Field("Timestamp", "bigint"),
            "remove_reason": Field("Removed Reason"),
        },
    ),
    "ExecutorExcluded": EventType(
        ("executor_id",), {"executor_id": Field("executorId")}
    ),
    "BlockManagerAdded": EventType(
        ("executor_id",),
        {
            "executor_id": Field("Block Manager ID/Executor ID"),
            "host": Field("Block Manager ID/Host"),
            "max_memory": Field("Maximum Memory", "bigint"),
            "added_ms": Field("Timestamp", "bigint"),
        },
    ),
    "BlockUpdated": EventType(
        ("block_id", "executor_id"),
        {
            "block_id": Field("Block Updated Info/Block ID"),
            "executor_id": Field("Block Updated Info/Block Manager ID/Executor ID"),
            "memory_bytes": Field("Block Updated Info/Memory Size", "bigint"),
            "disk_bytes": Field("Block Updated Info/Disk Size", "bigint"),
        },
    ),
    "UnpersistRDD": EventType(("rdd_id",), {"rdd_id": Field("RDD ID", "bigint")}),
    "SQLExecutionStart": EventType(
        ("execution_id",),
        _SQL_PLAN_FIELDS
        | {"description": Field("description"), "start_ms": Field("time", "bigint")},
    ),
    "SQLAdaptiveExecutionUpdate": EventType(("execution_id",), _SQL_PLAN_FIELDS),
    "SQLExecutionEnd": EventType(
        ("execution_id",),
        {
            "execution_id": Field("executionId", "bigint"),
            "end_ms": Field("time", "bigint"),
            "message": Field("errorMessage"),
        },
    ),
    "DriverAccumUpdates": EventType(
        (), {"updates": Field("accumUpdates", "array<array<string>>")}, accumulates=True
    ),
    "MiscellaneousProcessAdded": EventType(
        ("process_id",),
        {
            "process_id": Field("processId"),
            "host_port": Field("info/hostPort"),
            "cores": Field("info/cores", "int"),
            "added_ms": Field("time", "bigint"),
        },
    ),
}
TASK_EVENTS = ("TaskStart", "TaskEnd")
PLAN_EVENTS = ("SQLExecutionStart", "SQLAdaptiveExecutionUpdate")
