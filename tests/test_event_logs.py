"""Tests for event log reports, using small logs whose expected results can be verified by hand."""

from __future__ import annotations

import pytest

from tarn.errors import InvalidRequest, NotFound
from tarn.monitoring import applications, executors, jobs, tasks, triage
from tarn.monitoring.history import History
from tarn.sources import event_log as event_log_module
from tarn.sources.event_log import parse_all_events
from tests.builders import (
    make_app_start,
    make_event,
    event_log,
    make_job_end,
    make_job_start,
    get_physical_plan,
    settings,
    stage,
    make_task_event,
    collect_sorted_tuples,
)


def make_block_update(block_id, executor_id, memory_bytes):
    info = {
        "Block Manager ID": {"Executor ID": executor_id},
        "Block ID": block_id,
        "Memory Size": memory_bytes,
    }
    return make_event("BlockUpdated", {"Block Updated Info": info})


def make_plan_node(name, *children, metrics=()):
    metric_entries = [
        {"name": "rows", "accumulatorId": accumulator_id} for accumulator_id in metrics
    ]
    return {"nodeName": name, "children": children, "metrics": metric_entries}


def test_jobs_use_last_valid_event_regardless_of_json_formatting(spark):
    # The malformed lines are synthetic.
    log = event_log(
        spark,
        a=[
            make_job_start(0, 10, {}),
            make_job_end(0, 20, "JobFailed"),
            '{"Job ID": 0, "Completion Time": "late", "Job Result": {"Result": "JobSucceeded"}, "Event": "JobEnd"}',
            make_job_end(0, 40, "JobFailed")[:-1],
            make_job_end(0, 50, "JobFailed") + make_job_end(0, 60),
            make_job_start(
                1, None, {3: [], 2: []}, {"spark.sql.execution.id": "x"}
            ).replace("JobStart", "Job\\u0053tart"),
            make_job_start(2, 5, {}, {"spark.sql.execution.id": "7"}),
            make_job_end(2, 6, None),
            make_job_start(None, 1, {}),
            make_job_end(9, 1),
            "",
        ],
    )
    assert collect_sorted_tuples(
        jobs.jobs(log), "job_id", "status", "duration_ms", "stage_ids", "execution_id"
    ) == [
        (0, "succeeded", None, [], None),
        (1, "running", None, [2, 3], None),
        (2, "unknown", 1, [], 7),
    ]


def test_line_with_trailing_content_after_json_object_is_malformed(spark):
    # The malformed lines are synthetic.
    log = event_log(
        spark,
        a=[
            make_job_end(0, 1) + suffix
            for suffix in (" ", ',"x":2', ',"whole":true} junk', ",{}")
        ],
    )
    assert collect_sorted_tuples(
        parse_all_events(log.rows), "line_no", "event_type"
    ) == [(0, "JobEnd"), (1, None), (2, None), (3, None)]


def test_stage_attempts_report_all_five_statuses(spark):
    lines = [
        make_job_start(0, 0, {0: [], 1: [], 2: []}),
        make_job_end(0, 9),
        make_job_start(1, 10, {2: [], 3: []}),
    ]
    lines += [
        stage(0, 0, 1, 2, {"Failure Reason": ""}),
        stage(0, 1, 3),
        stage(0, 1, 3, 4),
        stage(3, 0, 11),
    ]
    attempts_df = jobs.stage_attempts(event_log(spark, a=lines))
    assert collect_sorted_tuples(
        attempts_df, "stage_id", "stage_attempt", "status", "stage_name"
    ) == [
        (0, 0, "failed", None),
        (0, 1, "complete", None),
        (1, 0, "skipped", "stage 1 of job 0"),
        (2, 0, "pending", "stage 2 of job 1"),
        (3, 0, "active", None),
    ]


def test_task_table_uses_latest_task_end_event(spark):
    lines = [
        make_task_event(0, 0, "Success", 5),
        make_task_event(0, 0),
        make_task_event(1, 0, "Success", 5),
        make_task_event(1, 0, "Resubmitted"),
        make_task_event(2, 0),
    ]
    actual = collect_sorted_tuples(
        tasks.task_table(event_log(spark, a=lines)),
        "task_id",
        "status",
        "duration_ms",
        "run_ms",
    )
    assert actual == [
        (0, "SUCCESS", 5, 5),
        (1, "FAILED", 1, None),
        (2, "RUNNING", None, None),
    ]


def test_later_events_remove_cached_block_replicas(spark):
    lines = [
        stage(
            0,
            0,
            1,
            info={
                "RDD Info": [{"RDD ID": 1, "Name": "kept", "Number of Partitions": 4}]
            },
        )
    ]
    lines += [
        make_block_update("rdd_1_0", "1", 10),
        make_block_update("rdd_1_0", "2", 10),
        make_block_update("rdd_1_1", "1", 7),
        make_block_update("rdd_1_1", "1", 0),
    ]
    lines += [
        make_block_update("rdd_1_2", "3", 9),
        make_event("ExecutorRemoved", {"Executor ID": "3"}),
        make_block_update("broadcast_1", "1", 9),
    ]
    lines += [
        make_block_update("rdd_2_0", "1", 9),
        make_event("UnpersistRDD", {"RDD ID": 2}),
        make_block_update("rdd_2_1", "1", 5),
    ]
    cached_datasets_df = executors.cached_datasets(
        executors.held_blocks(event_log(spark, a=lines))
    )
    assert collect_sorted_tuples(
        cached_datasets_df,
        "rdd_id",
        "executor_id",
        "rdd_name",
        "cached_partitions",
        "rdd_memory_bytes",
    ) == [
        (1, "1", "kept", 1, 20),
        (1, "2", "kept", 1, 20),
        (2, "1", None, 1, 5),
    ]


def test_environment_drift_compares_consecutive_runs_with_same_app_name(spark):
    def make_run_events(start_time, properties):
        return [
            make_app_start("id", start_time),
            make_event("EnvironmentUpdate", {"Spark Properties": properties}),
        ]

    log = event_log(
        spark,
        c=make_run_events(0, {"memory": "8g", "empty": "", "spark.app.id": "1"}),
        a=make_run_events(10**9, {"memory": "8G", "spark.app.id": "2"}),
        b=make_run_events(10**9, None),
    )
    assert collect_sorted_tuples(
        applications.environment_drift(log).drop("app_name")
    ) == [
        ("a", "empty", "c", "", None),
        ("a", "memory", "c", "8g", "8G"),
        ("b", "memory", "a", "8G", None),
    ]


def test_critical_path_ignores_reused_stages_and_stage_numbering(spark):
    lines = [
        stage(9, 0, 0, 5),
        make_job_start(0, 10, {1: [5, 7, 404], 5: [9], 7: [9], 9: []}),
    ]
    lines += [
        stage(5, 0, 10, 13),
        stage(5, 1, 13, 17),
        stage(7, 0, 10, 16),
        stage(1, 0, 17, 19),
    ]
    assert collect_sorted_tuples(triage.critical_paths(event_log(spark, a=lines))) == [
        ("a", 0, 4, 15, 9, 1)
    ]


@pytest.mark.parametrize("broadcast_logs", [0, 100])
def test_triage_with_and_without_log_pruning(spark, monkeypatch, broadcast_logs):
    monkeypatch.setattr(event_log_module, "BROADCAST_LOGS", broadcast_logs)
    skewed_events = [
        make_job_start(0, 0, {0: []}),
        stage(0, 0, 0, 50),
        make_job_end(0, 60),
    ]
    skewed_events += [
        make_task_event(task_id, 0, "Success", run_ms)
        for task_id, run_ms in enumerate([10, 40, 10, 40, 1])
    ]
    failed_events = [
        make_job_start(0, 0, {0: []}),
        stage(0, 0, 0, 5, {"Failure Reason": "x"}),
    ]
    failed_events += [make_job_end(0, 6, "JobFailed", "why\nat")]
    failed_events += [
        make_task_event(0, 0, "ExecutorLostFailure"),
        make_task_event(1, 0, "TaskKilled"),
    ]
    failed_events += [
        make_task_event(
            task_id, 0, "ExceptionFailure", executor="2", error_class="OutOfMemory"
        )
        for task_id in (2, 3)
    ]
    job_only_events = [
        make_job_start(0, 0, {}),
        make_job_end(0, 1),
        make_job_end(1, 1, "JobFailed"),
    ]
    log = event_log(
        spark, skewed=skewed_events, failed=failed_events, bare=job_only_events
    )
    assert collect_sorted_tuples(
        triage.slow_jobs(log), "log_id", "stage_ms", "task_id", "skew_ratio", "cause"
    ) == [
        ("bare", None, None, None, "other"),
        ("failed", 5, None, None, "lost_executor"),
        ("skewed", 50, 1, 4.0, "skew"),
    ]
    assert collect_sorted_tuples(triage.failed_jobs(log)) == [
        ("bare", 1, None, None, None, 0, 0, None),
        ("failed", 0, "why", 0, 0, 3, 2, "OutOfMemory"),
    ]


def test_running_job_age_uses_latest_timestamp_in_its_log(spark):
    running_events = [
        make_job_start(0, 50, {0: []}),
        make_job_start(1, None, {}),
        make_task_event(1, 0),
        make_task_event(2, 0, "Success", 8),
        make_task_event(30, None),
    ]
    log = event_log(
        spark,
        live=running_events,
        ended=[*running_events, make_event("ApplicationEnd")],
    )
    actual = collect_sorted_tuples(jobs.runaway_jobs(log).drop("job_tags"))
    assert actual == [("live", 0, 80, 1, 1, 101), ("live", 1, None, 0, 0, None)]


def test_job_progress_counts_only_attempts_run_for_that_job(spark):
    first_job_events = [
        make_job_start(0, 0, {0: [], 1: [0]}),
        stage(0, 0, 1, 4, {"Failure Reason": "lost"}),
        stage(0, 1, 5, 9),
    ]
    first_job_events += [
        make_task_event(0, 0, "FetchFailed"),
        make_task_event(1, 0, "Success", attempt=1),
        make_task_event(2, None, "Success"),
        make_job_end(0, 10),
    ]
    second_job_events = [
        make_job_start(1, 20, {0: [], 2: [0]}),
        stage(2, 0, None),
        make_task_event(3, 2),
        make_task_event(4, 2, "TaskKilled"),
    ]
    log = event_log(
        spark, a=[*first_job_events, *second_job_events, make_job_start(2, None, {})]
    )
    assert collect_sorted_tuples(
        jobs.job_progress(
            jobs.jobs(log), jobs.stage_attempts(log), tasks.task_table(log)
        )
    ) == [
        ("a", 0, "succeeded", 0, 1, 1, 0, 1, 0, 1, 1, 0),
        ("a", 1, "running", 1, 0, 0, 1, 0, 1, 0, 0, 1),
        ("a", 2, "running", 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_cores_stay_allocated_until_executor_removal_or_end_of_log(spark):
    def make_executor_added(executor_id, timestamp):
        return make_event(
            "ExecutorAdded",
            {
                "Executor ID": executor_id,
                "Timestamp": timestamp,
                "Executor Info": {"Total Cores": 2},
            },
        )

    removal_event = make_event(
        "ExecutorRemoved", {"Executor ID": "1", "Timestamp": 150}
    )
    task_events = [
        make_task_event(0, 0, "Success", 40),
        make_task_event(1, 0, "TaskKilled", 20),
        make_task_event(2, 0),
    ]
    completed_app_events = [
        make_executor_added("1", 100),
        make_executor_added("2", 100),
        make_executor_added("3", None),
        removal_event,
        make_event("ApplicationEnd", {"Timestamp": 200}),
    ]
    log = event_log(
        spark,
        done=[*completed_app_events, *task_events],
        live=[make_executor_added("1", 100), *task_events],
        idle=[make_executor_added("1", 5)],
        unknown=task_events,
    )
    assert collect_sorted_tuples(executors.core_utilization(log)) == [
        ("done", 2, 300, 60, 20, 0.2),
        ("idle", 1, 0, 0, 0, None),
        ("live", 1, 80, 60, 20, 0.75),
    ]


@pytest.mark.parametrize("report", [jobs.stage_attempts, executors.held_blocks])
def test_reports_on_multiple_event_types_scan_log_once(spark, data_root, report):
    log = event_log_module.read_event_log(spark, str(data_root / "sf0.01"))
    assert get_physical_plan(report(log), run=True).count("FileScan") == 1


def test_single_log_query_pushes_down_log_id_filter(spark, data_root):
    log = event_log_module.read_event_log(spark, str(data_root / "sf0.01"))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "EqualTo(log_id,wanted)" in get_physical_plan(
            jobs.jobs(log.single("wanted"))
        )


@pytest.fixture
def history(spark):
    day_ms = 86_400_000
    latest_attempt_events = [
        make_app_start("app", 2 * day_ms, attempt="2"),
        make_event("LogStart", {"Spark Version": "4.1.2"}),
    ]
    latest_attempt_events += [
        make_job_start(0, 0, {0: [], 1: []}),
        stage(0, 0, 0, 9),
        make_job_end(0, 9),
        make_job_start(1, 9, {}),
    ]
    latest_attempt_events += [
        make_task_event(task_id, 0, "Success", 10 * task_id) for task_id in range(1, 5)
    ]
    latest_attempt_events += [
        make_event("ExecutorAdded", {"Executor ID": executor_id})
        for executor_id in "12"
    ]
    latest_attempt_events += [make_event("ExecutorRemoved", {"Executor ID": "2"})]
    latest_attempt_events += [
        make_event(
            "SQLExecutionStart",
            {"executionId": execution_id, "sparkPlanInfo": make_plan_node("Range")},
        )
        for execution_id in range(3)
    ]
    first_attempt_events = [
        make_app_start("app", day_ms, attempt="1"),
        make_job_start(7, 0, {}),
        make_event("ApplicationEnd", {"Timestamp": day_ms + 1}),
    ]
    completed_app_events = [
        make_app_start("done", day_ms),
        make_event("ApplicationEnd", {"Timestamp": 3 * day_ms}),
    ]
    return History.of_log(
        event_log(
            spark,
            app_2=[*latest_attempt_events, make_block_update("rdd_4_0", "1", 9)],
            app_1=first_attempt_events,
            done=completed_app_events,
        )
    )


def test_application_filters_use_latest_attempt(history):
    def collect_app_attempt_counts(**filters):
        return [
            (row.app_id, row.attempts)
            for row in history.applications(**filters).collect()
        ]

    assert collect_app_attempt_counts() == [("app", 2), ("done", 1)]
    assert (
        collect_app_attempt_counts(status="running")
        == collect_app_attempt_counts(limit=1)
        == collect_app_attempt_counts(min_date="1970-01-02T00:00:00.001GMT")
        == [("app", 2)]
    )
    assert (
        collect_app_attempt_counts(status="completed")
        == collect_app_attempt_counts(max_date="1970-01-02", max_end_date="1970-01-04")
        == [("done", 1)]
    )
    assert collect_sorted_tuples(
        history.attempts("app"), "attempt_id", "completed"
    ) == [("1", True), ("2", False)]
    assert collect_sorted_tuples(
        history.application("app", attempt_id="1").jobs(), "job_id"
    ) == [(7,)]


def test_single_application_queries(history):
    application = history.application("app")
    assert application.spark_version == "4.1.2"
    assert (
        collect_sorted_tuples(application.jobs("running"), "job_id") == [(1,)]
        and application.job(0).first().status == "succeeded"
    )
    assert collect_sorted_tuples(application.stages("skipped"), "stage_id") == [(1,)]
    assert collect_sorted_tuples(
        application.stage(0, 0, details=True), "succeeded", "run_ms"
    ) == [(4, 100)]
    assert collect_sorted_tuples(
        application.task_summary(0, 0, [0, 0.5, 1]), "run_ms"
    ) == [(10,), (30,), (40,)]
    assert [
        row.task_id
        for row in application.tasks(
            0, 0, offset=1, length=2, sort_by="-runtime"
        ).collect()
    ] == [3, 2]
    assert collect_sorted_tuples(
        history.executors("app", active_only=True), "executor_id", "tasks"
    ) == [("1", 4)]
    assert application.executors().count() == history.executors().count() == 2
    assert collect_sorted_tuples(application.cached_dataset(4), "memory_bytes") == [
        (9,)
    ]
    page_df = application.sql_executions(offset=1, length=1, plan_text=False)
    assert (
        collect_sorted_tuples(page_df, "execution_id") == [(1,)]
        and "plan_text" not in page_df.columns
    )
    assert collect_sorted_tuples(application.sql_metrics(2), "node_name") == [
        ("Range",)
    ]


def test_unknown_ids_and_statuses_raise_errors(history):
    application = history.application("app")
    lookups = [
        (history.application, "x"),
        (history.attempts, "x"),
        (history.executors, "x"),
        (application.job, 7),
    ]
    lookups += [
        (application.stage, 5),
        (application.stage, 0, 1),
        (application.tasks, 5, 0),
    ]
    for lookup, *ids in [
        *lookups,
        (application.cached_dataset, 5),
        (application.sql_execution, 5),
    ]:
        with pytest.raises(NotFound):
            lookup(*ids)
    for list_method in (history.applications, application.jobs, application.stages):
        with pytest.raises(InvalidRequest):
            list_method(status="finished")
