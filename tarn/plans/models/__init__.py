"""Model training and scoring jobs. Evaluation metrics are reported through ``logging``."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarn.models.runs import score_durations, score_failures
from tarn.models.stage_profiles import (
    cluster_profiles,
    describe_clusters,
    stage_profiles,
)
from tarn.monitoring.tasks import TASK_METRICS, polled_tasks
from tarn.sources.tables import read_table

TRAINING_CUTOFF = datetime(2025, 4, 5)
NUM_STAGE_CLUSTERS = 5

logger = logging.getLogger(__name__)


def run_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability at submission time for each run since the training cutoff."""
    scored = score_failures(
        read_table(spark, data_dir, "transform_runs"), TRAINING_CUTOFF
    )
    logger.info("failure model on the scored runs: %s", scored.quality)
    return scored.scores


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each successful run since the training cutoff and flag slow runs."""
    scored = score_durations(
        read_table(spark, data_dir, "transform_runs"), TRAINING_CUTOFF
    )
    logger.info("duration model on the scored runs: %s", scored.quality)
    return scored.scores


def stage_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stage attempts into five clusters by resource profile."""
    profiles = stage_profiles(
        polled_tasks(read_table(spark, data_dir, "task_polls"), TASK_METRICS)
    )
    clustered = cluster_profiles(profiles, NUM_STAGE_CLUSTERS)
    logger.info(
        "stage profile clusters: %s",
        describe_clusters(clustered).take(NUM_STAGE_CLUSTERS),
    )
    return clustered
