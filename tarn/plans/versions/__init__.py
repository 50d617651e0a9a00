"""Versioned tables: time travel reads, diffs, merges and snapshot log analysis."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tarn.catalog import profiles
from tarn.operators.keyed import latest_per_key
from tarn.operators.versioned_sql import versioned_sql
from tarn.plans.lake import (
    READINGS_TABLE,
    REGISTRY_TABLE,
    REPORTING_CUTOFF,
    open_read_only_lake,
    read_stored_rows,
    open_writable_lake,
)
from tarn.sources.tables import ParquetFolder, read_table
from tarn.transforms import upkeep

LATEST_READINGS_TABLE = "lake.marts.latest_readings"

# Aggregate each version to one row per sensor before joining on sensor_id, so hot keys cannot skew the joins.
SENSOR_VERSION_COMPARISON = f"""
WITH old AS (SELECT sensor_id, reading_id, val FROM {READINGS_TABLE} VERSION AS OF {{pin}}),
     new AS (SELECT sensor_id, reading_id, val FROM {READINGS_TABLE}),
     sites AS (SELECT sensor_id, min(site) AS site FROM {REGISTRY_TABLE} GROUP BY sensor_id),
     dropped AS (
         SELECT old.sensor_id, count(DISTINCT reading_id) AS readings FROM old ANTI JOIN new USING (reading_id)
         GROUP BY ALL
     ),
     sensors AS (
         SELECT sensor_id, count_if(is_old) AS old_readings, count_if(NOT is_old) AS new_readings,
                avg(val) FILTER (WHERE is_old) AS old_mean, avg(val) FILTER (WHERE NOT is_old) AS new_mean
         FROM (SELECT *, true AS is_old FROM old UNION ALL SELECT *, false FROM new)
         WHERE sensor_id IS NOT NULL GROUP BY sensor_id
     )
SELECT sensor_id, site, old_readings, new_readings, old_mean, new_mean, coalesce(readings, 0) AS dropped_readings
FROM sensors LEFT JOIN sites USING (sensor_id) LEFT JOIN dropped USING (sensor_id)
"""

logger = logging.getLogger(__name__)


def inspect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column statistics for the current version of the sensor readings table."""
    inspection = profiles.inspect_table(
        open_read_only_lake(spark, data_dir), READINGS_TABLE
    )
    sample = inspection.sample.fetch()
    logger.info(
        "sampled %d rows of %s, truncated: %s",
        sample.row_count,
        READINGS_TABLE,
        sample.truncated,
    )
    logger.debug("the sample: %s", sample.rows)
    return inspection.columns.drop("is_nullable")


def read_pinned_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor readings as of the reporting cutoff, using that version's schema."""
    lake = open_read_only_lake(spark, data_dir)
    return lake.read(READINGS_TABLE, lake.pin(READINGS_TABLE, before=REPORTING_CUTOFF))


def sensors_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's readings at the reporting cutoff with the current version in a single SQL query."""
    lake = open_read_only_lake(spark, data_dir)
    return versioned_sql(
        lake,
        SENSOR_VERSION_COMPARISON.format(
            pin=lake.pin(READINGS_TABLE, before=REPORTING_CUTOFF)
        ),
    )


def _latest_readings(readings: DataFrame) -> DataFrame:
    valid_df = readings.select("sensor_id", "reading_id", "measured_at", "val")
    valid_df = valid_df.dropna(subset=["sensor_id", "measured_at"])
    return latest_per_key(valid_df, ["sensor_id"], ["measured_at", "reading_id", "val"])
