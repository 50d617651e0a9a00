from __future__ import annotations

import json

import pytest

from tarn.cli import main
from tarn.sources.warehouse import Warehouse
from tarn.streaming.feed_health import FEED_HEALTH
from tarn.streaming.tasks import TASK_STATES
from tests.builders import (
    make_app_start,
    make_job_end,
    make_job_start,
    make_message,
    make_task_poll,
    collect_sorted_tuples,
    write_table,
)

STEPS = {"evens": lambda _, inputs: inputs["numbers"].filter("id % 2 = 0")}


@pytest.fixture
def answer(spark, capsys):
    def run_and_parse(*args):
        assert main(args, spark) == 0
        return json.loads(capsys.readouterr().out)

    return run_and_parse


def test_lists_and_runs_jobs_by_name(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0 and "run_stats" in capsys.readouterr().out
    command = [
        "run",
        "count_rows",
        "--data",
        str(data_root / "sf0.001"),
        "--output",
        str(tmp_path / "counts"),
    ]
    assert (
        main(command, spark) == 0
        and spark.read.parquet(str(tmp_path / "counts")).count() == 4
    )
    assert main(command, spark) == 1 and "job_failed" in capsys.readouterr().err


def test_submit_requires_enable_writes_and_supports_rerun(spark, tmp_path, capsys):
    manifest_path = tmp_path / "seed.json"
    spec = {
        "transform": "seed",
        "kind": "sql",
        "body": "SELECT 1 AS one",
        "output": {"table": "t"},
    }
    manifest_path.write_text(json.dumps(spec))
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert (
        main(["submit", str(manifest_path), *warehouse_args], spark) == 1
        and "disabled" in capsys.readouterr().err
    )
    assert (
        main(["submit", str(manifest_path), *warehouse_args, "--enable-writes"], spark)
        == 0
    )
    run_id = json.loads(capsys.readouterr().out)["run_id"]
    assert main(["rerun", run_id, *warehouse_args, "--enable-writes"], spark) == 0
    assert json.loads(capsys.readouterr().out)["rerun_of"] == run_id
    assert Warehouse(spark, warehouse_args[1]).read("t").count() == 2


def test_stream_processes_available_data_and_stops(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_table(tmp_path / "inbox", "task_polls", [make_task_poll(0, 5)])
    assert (
        main(
            [
                "stream",
                "task-states",
                str(tmp_path / "inbox"),
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )
        == 0
    )
    assert TASK_STATES.read(warehouse).count() == 1


def test_streaming_aggregation_preserves_session_config(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox", "run_feed", [make_message(1), make_message(2, text=None)]
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert (
        main(
            [
                "stream",
                "feed-health",
                str(tmp_path / "inbox"),
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_tuples(
        FEED_HEALTH.read(warehouse), "messages", "invalid"
    ) == [(2, 1)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_query_count_describe_summarize_and_sql_commands(
    spark, tmp_path, answer, capsys
):
    write_table(
        tmp_path, "items", [{"id": item_id} for item_id in (1, 2, 3, None)], "id bigint"
    )
    data_args = ("--data", str(tmp_path))
    page = answer("query", "items", "--order-by=-id", "--limit", "2", *data_args)
    assert page == {
        "columns": ["id"],
        "row_count": 2,
        "truncated": True,
        "rows": [{"id": 3}, {"id": 2}],
    }
    assert answer("count", "items", "--where", "id > 1", *data_args) == 2
    assert answer("describe", "items", *data_args)["rows"][0]["data_type"] == "bigint"
    assert (
        answer("summarize", "items", "--statistics", "50%", *data_args)["rows"][0][
            "num_value"
        ]
        == 2
    )
    sql_args = (
        "sql",
        "SELECT :tag AS tag FROM items WHERE id = :id",
        "id=3",
        "tag=x",
        "--tables",
        "items",
        *data_args,
    )
    assert (
        answer(*sql_args)["rows"] == [{"tag": "x"}]
        and answer("sql", "SHOW CATALOGS")["row_count"] == 1
    )
    assert (
        main([*sql_args, "--explain", "simple"], spark) == 0
        and "FileScan" in capsys.readouterr().out
    )
    assert main(["count", "missing", *data_args], spark) == 1


def test_explains_pins_submits_lists_and_ingests_pyspark_step(
    spark, warehouse, tmp_path, answer, capsys
):
    version = str(warehouse.write("numbers", spark.range(5)).snapshot_id)
    manifest_path = tmp_path / "evens.json"
    warehouse_args = ("--warehouse", warehouse.root)
    spec = {"transform": "evens", "kind": "pyspark", "body": "evens"}
    manifest_path.write_text(
        json.dumps(
            {**spec, "inputs": [{"table": "numbers"}], "output": {"table": "evens"}}
        )
    )
    options = (
        str(manifest_path),
        *warehouse_args,
        "--steps",
        f"{__name__}:STEPS",
        "--require-pins",
        "--enable-writes",
    )
    assert (
        main(["explain", *options], spark) == 0
        and "Physical Plan" in capsys.readouterr().out
    )
    assert (
        main(["submit", *options], spark) == 1
        and "must be pinned" in capsys.readouterr().err
    )
    run = answer("submit", *options, "--pin")
    assert (
        run["inputs"][0]["as_of_version"] == version
        and answer("count", "evens", *warehouse_args) == 3
    )
    assert [
        row["run_id"]
        for row in answer("runs", "--transform", "evens", *warehouse_args)["rows"]
    ] == [run["run_id"]]
    assert (
        answer("ingest", run["run_id"], *warehouse_args)["edges"]
        == answer("ingest", *warehouse_args)["edges"]
        == 5
    )
    assert [
        row["table_name"]
        for row in answer("trace", "upstream", "evens", *warehouse_args)["rows"]
    ] == ["evens", "numbers"]


def test_lists_and_inspects_loaded_applications(
    spark, warehouse, tmp_path, answer, capsys
):
    (tmp_path / "logs").mkdir()
    lines = [
        make_app_start("app", 0),
        make_job_start(0, 1, {}),
        make_job_end(0, 2, "JobFailed"),
        make_job_start(1, 3, {}),
    ]
    (tmp_path / "logs" / "app").write_text("\n".join(lines))
    warehouse_args = ("--warehouse", warehouse.root)
    assert (
        main(["load-logs", str(tmp_path / "logs"), *warehouse_args], spark) == 0
        and "1 logs" in capsys.readouterr().out
    )
    assert (
        answer(
            "applications",
            "--status",
            "running",
            "--max-date",
            "1970-01-01",
            *warehouse_args,
        )["row_count"]
        == 1
    )
    assert [
        job["job_id"]
        for job in answer(
            "application", "app", "jobs", "status=failed", *warehouse_args
        )["rows"]
    ] == [0]
    assert (
        main(["application", "app", "job", *warehouse_args], spark) == 1
        and "job_id" in capsys.readouterr().err
    )


def test_streams_in_progress_log_and_reports_application_state(
    spark, warehouse, tmp_path, answer
):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "app.inprogress").write_text(make_job_start(0, 1, {}))
    assert (
        main(
            [
                "stream",
                "app-states",
                str(tmp_path / "logs"),
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )
        == 0
    )
    assert [
        row["status"]
        for row in answer("state", "app", "--warehouse", warehouse.root)["rows"]
    ] == ["running"]


def test_sql_resolves_warehouse_tables_automatically(spark, warehouse, answer):
    first_snapshot_id = warehouse.write("lake.numbers", spark.range(2)).snapshot_id
    warehouse.write("lake.numbers", spark.range(5))
    statement = (
        f"SELECT count(*) AS n FROM lake.numbers VERSION AS OF {first_snapshot_id}"
    )
    assert answer("sql", statement, "--warehouse", warehouse.root)["rows"] == [{"n": 2}]
