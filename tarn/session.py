"""SparkSession setup and helpers for materializing intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default gives a minimum split size of 4 MB, which takes about a second to parse for compressed logs.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column expression multiplies the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 8

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SCOPED_SCRATCH_DIRS: ContextVar[list[str] | None] = ContextVar(
    "scoped_steps", default=None
)


def build_session(
    app_name: str = "tarn",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended config. All functions also work with a session built elsewhere."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless a limit is already set. Tasks need several times the batch size in memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 << 20)


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``, the folder that all executors share.

    Everything one application writes there lies under one folder named after it, to be expired as a whole.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InvalidRequest(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarn-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tarn-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def new_scoped_scratch_dir(spark: SparkSession) -> str:
    """Return a :func:`new_scratch_dir` path that the enclosing :func:`scratch_scope`, if any, deletes on exit."""
    path = new_scratch_dir(spark, "step")
    if (scratch_dirs := _SCOPED_SCRATCH_DIRS.get()) is not None:
        scratch_dirs.append(path)
    return path


def write_observed(frame: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write ``frame`` to a new Parquet directory and return the ``rows`` count and ``metrics`` from the same pass."""
    observation = Observation()
    agg_exprs = [
        F.count(F.lit(1)).alias("rows"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]
    frame.observe(observation, *agg_exprs).write.parquet(path)
    return observation.get


def materialize_observed(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the ``rows`` count and ``metrics`` observed during the write."""
    path = new_scoped_scratch_dir(frame.sparkSession)
    observed = write_observed(frame, path, **metrics)
    return frame.sparkSession.read.schema(frame.schema).parquet(path), observed


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared scratch directory and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer the actual size, so the result is only broadcast if it is small.
    """
    path = new_scoped_scratch_dir(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables written inside the block. They must not be read afterwards."""
    scratch_dirs = []
    token = _SCOPED_SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_DIRS.reset(token)
        for scratch_dir in scratch_dirs:
            hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir)
            hadoop_path.getFileSystem(
                spark.sparkContext._jsc.hadoopConfiguration()
            ).delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Keep ``frame`` cached for the actions inside the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    width: int = CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently under the caller's job group and return their results.

    Actions must not share an expression containing a lambda over an in-memory table. Spark evaluates it during
    planning, so the threads would race on the same lambda variable.
    """
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
