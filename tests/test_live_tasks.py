from __future__ import annotations

import pytest

from tarn.errors import InvalidRequest
from tarn.monitoring import stages
from tarn.monitoring.tasks import polled_tasks
from tests.builders import make_task_poll, table, collect_sorted_tuples


@pytest.fixture
def tasks(spark):
    polls = [
        make_task_poll(0, 10),
        make_task_poll(0, 10),
        make_task_poll(0, 999, minute=0, status="RUNNING"),
        make_task_poll(1, 10, task_index=0),
        make_task_poll(2, 20),
        make_task_poll(3, 90, metrics={"input_bytes": 500}, host="h2", executor_id="2"),
        make_task_poll(4, None),
        make_task_poll(5, 5000, status="FAILED", host="h2", executor_id="2"),
    ]
    return polled_tasks(table(spark, "task_polls", *polls))


def test_totals_count_each_task_once(tasks):
    totals = stages.stage_totals(tasks)
    actual = collect_sorted_tuples(
        totals, "tasks", "running", "succeeded", "done_indexes", "executors", "run_ms"
    )
    assert actual == [(6, 0, 5, 4, 2, 5130)]


def test_pagination_has_no_overlaps_or_gaps(tasks):
    pages = [
        collect_sorted_tuples(
            stages.task_pages(tasks, offset, 4, "-runtime"), "place", "task_id"
        )
        for offset in (0, 4, 8)
    ]
    assert pages == [[(1, 5), (2, 3), (3, 2), (4, 0)], [(5, 1), (6, 4)], []]
    assert collect_sorted_tuples(
        stages.task_pages(tasks, status="failed"), "place", "task_id"
    ) == [(1, 5)]


@pytest.mark.parametrize(
    "mistake", [{"offset": -1}, {"sort_by": "speed"}, {"status": "done"}]
)
def test_invalid_pagination_options_are_rejected(tasks, mistake):
    with pytest.raises(InvalidRequest):
        stages.task_pages(tasks, **mistake)


def test_quantiles_are_computed_independently_per_metric(tasks):
    actual = collect_sorted_tuples(
        stages.task_quantiles(tasks, [0.05, 0.5, 0.95]),
        "quantile",
        "run_ms",
        "input_bytes",
        "gc_ms",
    )
    assert actual == [
        (0.05, 10, 500, None),
        (0.5, 20, 500, None),
        (0.95, 90, 500, None),
    ]


def test_detects_straggler_task_and_its_host(tasks):
    assert collect_sorted_tuples(
        stages.skewed_stages(tasks).drop(*stages.ATTEMPT_KEYS)
    ) == [(4, 20, 90, 90, 4.5, 3, "h2", True)]
    assert collect_sorted_tuples(stages.skewed_stages(tasks, factor=4.5)) == []
    hosts = collect_sorted_tuples(stages.host_health(tasks))
    assert hosts == [
        ("h1", 4, 1, 0, 0, pytest.approx(2 / 3), 0),
        ("h2", 2, 1, 1, 0.5, 4.5, 1),
    ]
