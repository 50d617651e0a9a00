from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tarn.errors import InvalidRequest
from tarn.session import materialize, run_concurrently, new_scratch_dir, scratch_scope


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_input_files(dfs):
        return [Path(urlparse(path).path) for df in dfs for path in df.inputFiles()]

    unscoped_files = get_input_files([materialize(spark.range(3))])
    with scratch_scope(spark):
        thread_results = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        scoped_files = get_input_files([materialize(spark.range(3)), *thread_results])
        assert scoped_files and all(path.exists() for path in scoped_files)
    assert all(path.exists() for path in unscoped_files) and not any(
        path.parent.exists() for path in scoped_files
    )


def test_cluster_session_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidRequest, match="spark.checkpoint.dir"):
        new_scratch_dir(cluster_session, "step")


def test_concurrent_actions_inherit_but_do_not_share_job_properties(spark):
    sc = spark.sparkContext

    def get_and_set_label():
        inherited = sc.getLocalProperty("test.label")
        sc.setLocalProperty("test.label", "inner")
        return inherited

    sc.setLocalProperty("test.label", "outer")
    assert run_concurrently(spark, [get_and_set_label] * 20) == ["outer"] * 20
    assert sc.getLocalProperty("test.label") == "outer"
