"""The sensor marts, built as governed transforms, and the queue of submitted manifests."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.lineage.graph import LineageGraph
from tarn.operators.keyed import union_all
from tarn.plans.lake import (
    READINGS_TABLE,
    REGISTRY_TABLE,
    REPORTING_CUTOFF,
    open_warehouse,
    runnable_tables,
    open_writable_lake,
)
from tarn.sources.tables import ParquetFolder, read_table

# Pre-aggregate readings by sensor and day before the join, so a skewed sensor key contributes one row per day.
SITE_DAILY = f"""
WITH sensor_days AS (
    SELECT sensor_id, date(measured_at) AS reading_day, count(*) AS readings, sum(val) AS total, max(val) AS peak
    FROM {READINGS_TABLE} GROUP BY ALL
), sites AS (SELECT sensor_id, min(site) AS site FROM {REGISTRY_TABLE} GROUP BY sensor_id)
SELECT site, reading_day, sum(readings) AS readings, count(sensor_id) AS sensors, sum(total) AS total, max(peak) AS peak
FROM sensor_days LEFT JOIN sites USING (sensor_id)
GROUP BY site, reading_day
"""
GOOD_READINGS = f"SELECT * FROM {READINGS_TABLE} WHERE quality = 'good'"
SILENT_SENSORS = f"""
SELECT DISTINCT sensor_id FROM {REGISTRY_TABLE}
ANTI JOIN (SELECT DISTINCT sensor_id FROM lake.marts.good_readings) USING (sensor_id)
"""


def _clean_readings_step(_: SparkSession, inputs: Mapping[str, DataFrame]) -> DataFrame:
    valid_readings = inputs["sensor_readings"].filter(
        "sensor_id IS NOT NULL AND measured_at IS NOT NULL AND val IS NOT NULL"
    )
    quality = F.lower(F.trim("quality")).alias("quality")
    return valid_readings.select(
        "reading_id", "sensor_id", "measured_at", "val", quality
    ).distinct()


STEPS = {"sensors.clean_readings": _clean_readings_step}


def _total_column() -> Column:
    return F.try_element_at("totals", F.lit("val")).alias("total")
