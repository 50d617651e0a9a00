"""Cluster stage attempts by resource usage, such as CPU-bound or spill-heavy, so they can be tuned together."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.values import total
from tarn.monitoring.stages import ATTEMPT_KEYS
from tarn.monitoring.tasks import BYTE_METRICS
from tarn.session import materialize_observed

PROFILE = {
    "cpu_share": "cpu_ns / (1e6 * run_ms)",
    "gc_share": "gc_ms / run_ms",
    "input_share": "input_bytes / bytes",
    "shuffle_share": "(shuffle_read_bytes + shuffle_write_bytes) / bytes",
    "spill_share": "spill_bytes / bytes",
}


def stage_profiles(tasks: DataFrame) -> DataFrame:
    """Compute time and I/O ratios per stage attempt from successful tasks, skipping attempts with no run time or I/O."""
    return (
        tasks.filter("status = 'SUCCESS'")
        .groupBy(*ATTEMPT_KEYS)
        .agg(
            *(
                total(name).alias(name)
                for name in ("run_ms", "cpu_ns", "gc_ms", *BYTE_METRICS)
            )
        )
        .withColumn("bytes", F.expr(" + ".join(BYTE_METRICS)))
        .filter("run_ms > 0 AND bytes > 0")
        .selectExpr(
            *ATTEMPT_KEYS,
            *(f"{ratio_sql} AS {name}" for name, ratio_sql in PROFILE.items()),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``cluster_id``. All features are ratios, so no feature scaling is needed."""
    profiles, observed = materialize_observed(profiles)
    if not observed["rows"]:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.array(*PROFILE)))
    return (
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )


def describe_clusters(clustered_profiles: DataFrame) -> DataFrame:
    """Return each cluster's size and mean profile."""
    return clustered_profiles.groupBy("cluster_id").agg(
        F.count("*").alias("stage_attempts"),
        *(F.mean(name).alias(name) for name in PROFILE),
    )
