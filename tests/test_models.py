from __future__ import annotations

import random

import pytest

from tarn.models.runs import score_durations, score_failures
from tarn.models.stage_profiles import (
    cluster_profiles,
    describe_clusters,
    stage_profiles,
)
from tarn.monitoring.tasks import polled_tasks
from tests.builders import at, make_task_poll, run, table, collect_sorted_tuples

CUTOFF = at(20_000)


@pytest.fixture(scope="module")
def history():
    """Generate runs for a fast transform that mostly fails and a slow one that mostly succeeds."""
    rng = random.Random(5)
    transform_profiles = {"flaky": (0.7, 1), "steady": (0.05, 20)}
    return [
        run(
            f"{name} {start:05}",
            start,
            start + minutes * rng.uniform(0.8, 1.2),
            transform_name=name,
            status="failed" if rng.random() < failure_rate else "succeeded",
        )
        for start in range(0, 30_000, 100)
        for name, (failure_rate, minutes) in transform_profiles.items()
    ]


def test_models_learn_failure_rate_and_duration_per_transform(spark, history):
    unseen_run = run(
        "unseen", 25_000, None, transform_name="new", body=None, inputs=None
    )
    slow_run = run("crawling", 25_001, 25_101, transform_name="steady")
    runs = table(spark, "transform_runs", *history, history[-1], unseen_run, slow_run)
    failures = score_failures(runs, CUTOFF)
    durations = score_durations(runs, CUTOFF)
    assert failures.quality["runs"] == 202 and failures.quality["area_under_roc"] > 0.75
    assert (
        0 < failures.scores.filter("run_id = 'unseen'").first().failure_probability < 1
    )
    assert (
        durations.quality["log_error"] < 0.3 * durations.quality["baseline_log_error"]
    )
    assert collect_sorted_tuples(durations.scores.filter("is_slow"), "run_id") == [
        ("crawling",)
    ]


@pytest.mark.parametrize(
    ("model", "score"),
    [(score_failures, "failure_probability"), (score_durations, "expected_seconds")],
)
def test_future_outcomes_do_not_leak_into_scores(spark, history, model, score):
    def score_probe_run(end, status):
        in_progress_runs = [
            run("straddling", 19_000, end, status=status),
            run("just then", 21_000, 21_050, status=status),
        ]
        runs = table(
            spark,
            "transform_runs",
            *history,
            *in_progress_runs,
            run("probe", 21_050, end),
        )
        return model(runs, CUTOFF).scores.filter("run_id = 'probe'").first()[score]

    assert score_probe_run(22_000, "succeeded") == pytest.approx(
        score_probe_run(29_000, "failed")
    )


def test_training_includes_runs_without_completion_time(spark, history):
    runs = table(
        spark, "transform_runs", *history, run("never closed", 5, None, status="failed")
    )
    assert score_failures(runs, CUTOFF).quality["training_runs"] == 401


@pytest.mark.parametrize("earlier", [[], [run("only", 0)]])
def test_scores_runs_with_little_or_no_training_data(spark, earlier):
    runs = table(spark, "transform_runs", *earlier, run("later", 25_000, 25_001))
    assert 0 <= score_failures(runs, CUTOFF).scores.first().failure_probability <= 1
    assert score_durations(runs, CUTOFF).scores.first().expected_seconds > 0


def test_equal_profiles_share_a_cluster(spark):
    metric_profiles = [
        {"cpu_ns": 9_000_000, "input_bytes": 4},
        {"gc_ms": 5, "spill_bytes": 1, "shuffle_read_bytes": 3},
        {},
    ]
    records = [
        make_task_poll(i, 10, metrics=metric_profiles[i % 3], stage_id=i)
        for i in range(9)
    ]
    polls = table(spark, "task_polls", *records)
    clusters = describe_clusters(
        cluster_profiles(stage_profiles(polled_tasks(polls)))
    ).drop("cluster_id")
    assert collect_sorted_tuples(clusters) == [
        (3, 0, 0.5, 0, 0.75, 0.25),
        (3, pytest.approx(0.9), 0, 1, 0, 0),
    ]
    assert cluster_profiles(stage_profiles(polled_tasks(polls.limit(0)))).count() == 0
