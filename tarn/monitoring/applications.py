"""Applications, their settings and their auxiliary processes. Each event log covers one application attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.errors import require_non_negative, require_one_of
from tarn.functions.times import bound_to_millis
from tarn.operators.keyed import join_lookup
from tarn.operators.running import Running, with_running
from tarn.session import materialize
from tarn.sources.event_log import EventLog
from tarn.sources.event_types import ENVIRONMENT_SECTIONS

APPLICATION_STATUSES = ("completed", "running")

# Settings that identify a single application run and are expected to differ between runs.
_IS_RUN_SPECIFIC_SETTING = (
    "startswith(setting, 'spark.app.') OR setting = 'spark.driver.host'"
)


def attempts(log: EventLog) -> DataFrame:
    """Return one row per log with its application, timing and Spark version, even if no line can be parsed."""
    id_columns = ["app_id", "attempt_id", "app_name", "user_name"]
    events = log.by_id(
        LogStart=["spark_version"],
        ApplicationStart=[*id_columns, "start_ms"],
        ApplicationEnd=["end_ms"],
    )
    return (
        log.log_ids()
        .join(events, "log_id", "left")
        .selectExpr(
            "log_id",
            *(f"ApplicationStart.{name}" for name in id_columns),
            "LogStart.spark_version",
            "ApplicationStart.start_ms",
            "ApplicationEnd.end_ms",
            "ApplicationEnd.end_ms - ApplicationStart.start_ms AS duration_ms",
            "ApplicationEnd IS NOT NULL AS completed",
        )
    )


def with_attempt_counts(attempts: DataFrame) -> DataFrame:
    """Add an ``attempts`` column with the number of logs for each application."""
    attempts = materialize(attempts)
    return join_lookup(
        attempts,
        attempts.groupBy("app_id").agg(F.count("*").alias("attempts")),
        ["app_id"],
        "left",
    )


def list_applications(
    attempts: DataFrame,
    status: str | None = None,
    min_date: str | None = None,
    max_date: str | None = None,
    min_end_date: str | None = None,
    max_end_date: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """List each application's latest attempt, with running applications first and the rest by end time descending.

    Start and end bounds are inclusive and accept dates (midnight UTC) or ISO-8601 timestamps.
    """
    require_non_negative(limit=limit)
    latest_attempt = F.max_by(
        F.struct("app_name", "start_ms", "end_ms"), F.struct("start_ms", "log_id")
    )
    applications = (
        attempts.dropna(subset=["app_id", "start_ms"])
        .groupBy("app_id")
        .agg(latest_attempt.alias("latest"), F.count("*").alias("attempts"))
        .select("app_id", "latest.*", "attempts")
    )
    if status is not None:
        require_one_of("status", status, APPLICATION_STATUSES)
        applications = applications.filter(
            F.col("end_ms").isNotNull() == (status == "completed")
        )
    bounds = {
        "start_ms >=": min_date,
        "start_ms <=": max_date,
        "end_ms >=": min_end_date,
        "end_ms <=": max_end_date,
    }
    for comparison, bound in bounds.items():
        if bound is not None:
            applications = applications.filter(f"{comparison} {bound_to_millis(bound)}")
    sorted_applications = applications.orderBy(F.desc_nulls_first("end_ms"), "app_id")
    return sorted_applications if limit is None else sorted_applications.limit(limit)


def environment(log: EventLog) -> DataFrame:
    """Return each log's effective settings, one row per section and setting. Only the latest update is used."""
    (updates,) = log.last(EnvironmentUpdate=list(ENVIRONMENT_SECTIONS))
    sections = [
        F.col(column).alias(section) for column, section in ENVIRONMENT_SECTIONS.items()
    ]
    return updates.unpivot("log_id", sections, "section_name", "settings").select(
        "log_id",
        "section_name",
        F.explode("settings").alias("setting", "setting_value"),
    )


def environment_drift(log: EventLog) -> DataFrame:
    """Return the Spark settings that changed between consecutive runs with the same application name."""
    runs = materialize(
        log.by_id(
            ApplicationStart=["app_name", "start_ms"],
            EnvironmentUpdate=["spark_properties"],
        )
        .filter("EnvironmentUpdate IS NOT NULL")
        .selectExpr(
            "log_id",
            "ApplicationStart.app_name",
            "ApplicationStart.start_ms",
            "coalesce(EnvironmentUpdate.spark_properties, map()) AS settings",
        )
        .dropna(subset=["app_name", "start_ms"])
    )
    sort_keys = ["start_ms", "log_id"]
    previous_run = Running("max", F.struct(*sort_keys))
    run_pairs = with_running(
        runs.drop("settings"), ["app_name"], sort_keys, {"previous": previous_run}
    )
    zip_settings_sql = "map_zip_with(old_settings, settings, (_, old, new) -> struct(old AS old_value, new AS new_value))"
    return (
        run_pairs.selectExpr("log_id", "previous.log_id AS previous_log_id")
        .join(
            runs.selectExpr("log_id AS previous_log_id", "settings AS old_settings"),
            "previous_log_id",
        )
        .join(runs, "log_id")
        .selectExpr("*", f"explode({zip_settings_sql}) AS (setting, change)")
        .select("log_id", "setting", "app_name", "previous_log_id", "change.*")
        .filter(
            f"old_value IS DISTINCT FROM new_value AND NOT ({_IS_RUN_SPECIFIC_SETTING})"
        )
    )


def processes(log: EventLog) -> DataFrame:
    """Return auxiliary processes, such as an application master. They count as active until the application ends."""
    added_processes, app_ends = log.last(
        MiscellaneousProcessAdded=["host_port", "cores", "added_ms"], ApplicationEnd=[]
    )
    completed_apps = app_ends.select("log_id", F.lit(False).alias("is_active"))
    return (
        added_processes.drop("line_no")
        .join(completed_apps, "log_id", "left")
        .fillna({"is_active": True})
    )
