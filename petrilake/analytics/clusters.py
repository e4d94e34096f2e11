"""Cluster areas into peer groups by AST completeness and testing volume, not fixed thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, struct, when

from petrilake.functions import measures
from petrilake.functions.arithmetic import clamp
from petrilake.policy import (
    DEFAULT_POLICY,
    DEFAULT_WINDOW,
    ReliabilityPolicy,
    ReportingWindow,
)
from petrilake.reports.inputs import prepare_coverage
from petrilake.sources.workspace import checkpoint

_NUM_CLUSTERS = 4


def build_area_features(
    coverage: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute ``diligence`` and ``volume`` in [0, 1] per area, dropping areas that lack either."""
    features_df = (
        prepare_coverage(coverage, window)
        .filter(col("area_name").isNotNull())
        .groupBy("area_name")
        .agg(
            when(measures.total("isolates") > 0, measures.ast_completeness()).alias(
                "diligence"
            ),
            (measures.testing_density() / policy.full_density).alias("volume"),
        )
    )
    clamped_cols = {name: clamp(col(name), 0, 1) for name in ("diligence", "volume")}
    return features_df.dropna().withColumns(clamped_cols)


def _summarise_clusters(
    points_df: DataFrame, cluster_id: Column, previous_id: Column
) -> list[Row]:
    """Collect each cluster's size, centroid, min/max points and reassignment count (max 4 rows)."""
    point = struct("diligence", "volume")
    return (
        points_df.groupBy(cluster_id.alias("id"))
        .agg(
            count("*").alias("size"),
            count_if(cluster_id != previous_id).alias("newcomers"),
            avg("diligence").alias("diligence"),
            avg("volume").alias("volume"),
            F.min(point).alias("least"),
            F.max(point).alias("greatest"),
        )
        .collect()
    )


def _nearest_cluster_id(clusters: list[Row]) -> Column:
    distances = (
        f"struct(pow(diligence - {row.diligence!r}D, 2) + pow(volume - {row.volume!r}D, 2) "
        f"AS distance, {row.id} AS id)"
        for row in clusters
    )
    return expr(f"array_min(array({', '.join(distances)})).id")


def assign_clusters(features_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign each area a ``cluster_id`` from 0 to 3 using k-means.

    Clusters are initialised as the four quadrants around the feature means, so no random seed is
    needed and the result is never worse than that split. Iteration stops when the fraction of areas
    closer to another centroid is at most ``tolerance``. Each pass is one aggregation to four rows.
    """
    points_df = checkpoint(features_df)
    mean_diligence, mean_volume = points_df.agg(avg("diligence"), avg("volume")).first()
    is_high_diligence = col("diligence") > mean_diligence
    is_high_volume = col("volume") > mean_volume
    cluster_id = is_high_diligence.cast("int") * 2 + is_high_volume.cast("int")
    clusters = _summarise_clusters(points_df, cluster_id, cluster_id)
    while clusters:
        unused_ids = set(range(_NUM_CLUSTERS)) - {row.id for row in clusters}
        splittable_clusters = [row for row in clusters if row.least != row.greatest]
        if unused_ids and splittable_clusters:
            seed_point = max(
                splittable_clusters, key=lambda row: (row.size, row.id)
            ).greatest
            is_seed_point = (col("diligence") == seed_point.diligence) & (
                col("volume") == seed_point.volume
            )
            cluster_id = when(is_seed_point, min(unused_ids)).otherwise(cluster_id)
            clusters = _summarise_clusters(points_df, cluster_id, cluster_id)
            continue
        nearest_id = _nearest_cluster_id(clusters)
        clusters = _summarise_clusters(points_df, nearest_id, cluster_id)
        num_reassigned, num_areas = (
            sum(row[field] for row in clusters) for field in ("newcomers", "size")
        )
        if num_reassigned <= tolerance * num_areas:
            break
        cluster_id = nearest_id
    return points_df.withColumn("cluster_id", cluster_id)
