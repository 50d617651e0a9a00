"""Test each built-in job on the sample tables against its reference SQL, or its accuracy guarantees if it has none."""

from __future__ import annotations

import bisect
import math
from datetime import timedelta

import numpy as np
import pytest

from tarn.cli import jobs
from tarn.models.stage_profiles import PROFILE
from tarn.plans import event_logs, lineage, live_tasks, models, tables
from tarn.plans.expected import load_expected_sql
from tests.builders import get_physical_plan
from tests.comparison import assert_job_matches_its_sql, connect_duckdb
from tests.damage import TABLE_CONSTRAINTS, write_corrupted_copy

EXACT_JOBS = {name: job for name, job in jobs().items() if load_expected_sql(job)}
PLATFORM_JOBS = [
    name
    for name, job in EXACT_JOBS.items()
    if any(table in load_expected_sql(job) for table in TABLE_CONSTRAINTS)
]


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def damaged_folder(data_root, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(data_root / "sf0.01", target_dir, seed=1)
    return target_dir


@pytest.fixture
def query(folder):
    with connect_duckdb(folder) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def is_within_tolerance(estimate, expected, relative_error):
    return abs(estimate - expected) <= max(2, relative_error * expected)


def is_within_rank_tolerance(value, sorted_values, quantile, relative_error):
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(spark, folder, name):
    assert assert_job_matches_its_sql(EXACT_JOBS[name], spark, folder) > 0


@pytest.mark.parametrize("name", PLATFORM_JOBS)
def test_job_matches_reference_sql_on_corrupted_tables(spark, damaged_folder, name):
    assert assert_job_matches_its_sql(EXACT_JOBS[name], spark, damaged_folder) > 0


def test_approximate_summary_is_within_tolerance(spark, folder, query):
    rows = tables.summarize_table_approx(spark, folder).collect()
    assert len(rows) == 24
    for column_name, statistic, estimate in rows:
        sorted_values = [
            value
            for (value,) in query(
                f"SELECT {column_name} FROM lineitem WHERE {column_name} IS NOT NULL ORDER BY 1"
            )
        ]
        if statistic == "count":
            assert estimate == len(sorted_values)
        elif statistic == "distinct":
            assert is_within_tolerance(estimate, len(set(sorted_values)), 0.05)
        else:
            assert is_within_rank_tolerance(
                estimate, sorted_values, float(statistic[:-1]) / 100, 0.001
            )


def test_inventory_is_exact_except_for_distinct_counts(spark, folder, query):
    rows = tables.table_inventory(spark, folder).collect()
    expected_columns = {
        (table_name, column[0], ordinal)
        for table_name in tables.SHARED_TABLES
        for ordinal, column in enumerate(query(f"DESCRIBE {table_name}"), start=1)
    }
    assert {
        (row.table_name, row.column_name, row.ordinal) for row in rows
    } == expected_columns
    for row in rows:
        column = f'"{row.column_name}"'
        numeric_expr = (
            f"{column}::DOUBLE"
            if row.data_type in ("int", "bigint", "double")
            else "NULL"
        )
        aggregates = f"count(*), count(*) - count({column}), min({numeric_expr}), max({numeric_expr}), count(DISTINCT {column})"
        [(*exact_stats, distinct_count)] = query(
            f"SELECT {aggregates} FROM {row.table_name}"
        )
        assert [
            row.row_count,
            row.null_count,
            row.min_value,
            row.max_value,
        ] == exact_stats
        if row.data_type.startswith("array"):
            assert row.distinct_estimate is None
        else:
            assert is_within_tolerance(row.distinct_estimate, distinct_count, 0.05)


def test_approximate_task_quantiles_are_within_tolerance(spark, folder, query):
    run_times_by_scope = {}
    for app_id, day, run_ms in query(
        """SELECT app_id, launch_time::DATE::TEXT, task_metrics.run_ms FROM task_polls
           QUALIFY row_number() OVER (PARTITION BY app_id, task_id ORDER BY polled_at DESC) = 1
                   AND status = 'SUCCESS' AND task_metrics.run_ms IS NOT NULL"""
    ):
        for scope in (("app", app_id), ("day", day), ("cluster", "all")):
            run_times_by_scope.setdefault(scope, []).append(run_ms)
    rows = live_tasks.task_quantiles_approx(spark, folder).collect()
    assert {row[:2] for row in rows} == run_times_by_scope.keys()
    for row in rows:
        sorted_run_times = sorted(run_times_by_scope[row[:2]])
        assert (row.tasks, row.max_ms) == (len(sorted_run_times), sorted_run_times[-1])
        for estimate, quantile in (
            (row.p05_ms, 0.05),
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
        ):
            assert is_within_rank_tolerance(estimate, sorted_run_times, quantile, 0.005)


def test_approximate_reader_counts_are_within_tolerance(spark, folder, query):
    reads_by_table_day = {}
    sql = "SELECT unnest(input_tables), event_time::DATE, event_id, activity_id, job_name FROM lineage_events"
    for table_name, day, *read_event in query(sql):
        if table_name is not None:
            reads_by_table_day.setdefault((table_name, day), set()).add(
                tuple(read_event)
            )
    rows = lineage.table_readers_approx(spark, folder).collect()
    assert {row[:2] for row in rows} == reads_by_table_day.keys()
    for row in rows:
        trailing_week_reads = [
            read
            for days_ago in range(7)
            for read in reads_by_table_day.get(
                (row.table_name, row.read_day - timedelta(days_ago)), ()
            )
        ]
        assert row.day_events == len(reads_by_table_day[row[:2]])
        assert is_within_tolerance(
            row.week_activities,
            len({activity for _, activity, _ in trailing_week_reads}),
            0.05,
        )
        assert is_within_tolerance(
            row.week_jobs, len({job for *_, job in trailing_week_reads} - {None}), 0.05
        )


@pytest.mark.parametrize("job", [event_logs.job_progress, event_logs.core_utilization])
def test_event_log_is_scanned_at_most_twice(spark, folder, job):
    assert (
        get_physical_plan(job(spark, folder), run=True).count("FileScan parquet") <= 2
    )


def test_failure_model_meets_auc_and_calibration_thresholds_on_held_out_runs(
    spark, data_root
):
    predictions = models.run_failure_model(spark, str(data_root / "sf0.1")).toPandas()
    ranks = predictions.failure_probability.rank()
    failure_count = predictions.failed.sum()
    area_under_roc = (ranks[predictions.failed].mean() - (failure_count + 1) / 2) / (
        len(predictions) - failure_count
    )
    assert (
        len(predictions) >= 1000
        and predictions.run_id.is_unique
        and predictions.failure_probability.between(0, 1).all()
    )
    assert area_under_roc >= 0.75
    assert (
        abs(predictions.failure_probability.mean() - predictions.failed.mean()) <= 0.03
    )


def test_duration_model_outperforms_median_baseline_on_held_out_runs(spark, data_root):
    predictions = models.run_duration_model(spark, str(data_root / "sf0.1")).toPandas()
    log_actual = np.log(predictions.actual_seconds)
    assert len(predictions) >= 1000 and predictions.run_id.is_unique
    assert (log_actual - np.log(predictions.expected_seconds)).abs().mean() <= 0.4 * (
        log_actual - log_actual.median()
    ).abs().mean()
    assert (
        predictions.is_slow
        == (predictions.actual_seconds > 3 * predictions.expected_seconds)
    ).all() and predictions.is_slow.any()


def test_stage_clusters_explain_most_variance(spark, folder):
    clustered = models.stage_profile_clusters(spark, folder).toPandas()
    features = clustered[list(PROFILE)]
    within_cluster_sse = (
        ((features - features.groupby(clustered.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(clustered.cluster_id) <= set(range(5)) and not math.isnan(
        within_cluster_sse
    )
    assert (
        within_cluster_sse
        <= 0.15 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
