"""Distribution of testing density across areas, and an outlier-robust mean."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    percentile_approx,
    sqrt,
)

from petrilake.functions.arithmetic import finite_or_null
from petrilake.operators.grids import union_by_name
from petrilake.operators.joins import lookup_join, measure_table
from petrilake.policy import DEFAULT_WINDOW, ReportingWindow
from petrilake.sources.workspace import checkpoint

_GROUP_COLUMNS = ["report_year", "raw_infection_type"]

# A value that differs from nine equal ones is at exactly 3 sigma; rounding error must not clip it.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


def _select_densities(coverage: DataFrame, window: ReportingWindow) -> DataFrame:
    densities_df = coverage.select(
        *_GROUP_COLUMNS, finite_or_null("bcis_per_million").alias("value")
    )
    return densities_df.filter(window.covers() & col("value").isNotNull())


def compute_five_number_summary(
    coverage: DataFrame, window: ReportingWindow = DEFAULT_WINDOW, accuracy: int = 2000
) -> DataFrame:
    """Compute exact min/max and approximate quartiles, with rank error at most ``1 / accuracy``."""
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        _select_densities(coverage, window)
        .groupBy(_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("density_min"),
            quartiles[0].alias("density_q1"),
            quartiles[1].alias("density_median"),
            quartiles[2].alias("density_q3"),
            F.max("value").alias("density_max"),
        )
    )


def _compute_clipping_stats(histogram_df: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each group's count, mean, log-scale clipping bounds and convergence flag.

    Log values are offset by a ``centre`` near their mean to keep the variance numerically stable.
    """
    weight, count = col("weight"), F.sum("weight")
    offset = col("log") - col("centre")
    mean_offset = F.sum(weight * offset) / count
    variance = greatest(
        F.sum(weight * offset * offset) / count - mean_offset * mean_offset, lit(0.0)
    )
    margin = sqrt(variance) * (num_stddevs * _ROUNDING_TOLERANCE_FACTOR)
    mean_log = first("centre") + mean_offset
    min_log = F.min("log")
    max_log = F.max("log")
    all_in_bounds = (min_log >= mean_log - margin) & (max_log <= mean_log + margin)
    return histogram_df.groupBy(_GROUP_COLUMNS).agg(
        count.alias("kept_count"),
        (F.sum(weight * col("value").cast("double")) / count).alias("clipped_density"),
        mean_log.alias("centre"),
        greatest(min_log, mean_log - margin).alias("low"),
        least(max_log, mean_log + margin).alias("high"),
        (all_in_bounds | (min_log == max_log)).alias("settled"),
    )


def compute_sigma_clipped_density(
    coverage: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Compute mean density after iterative sigma clipping on a log scale.

    The retained values always form a range, so the state between iterations is one row per group.
    Each iteration reads a histogram of distinct values, whose size plateaus as the table grows.
    """
    if num_stddevs < 1:
        raise ValueError("clipping at less than one deviation could remove every value")
    histogram_df = checkpoint(
        _select_densities(coverage, window)
        .filter(col("value") > 0)
        .groupBy(*_GROUP_COLUMNS, "value")
        .agg(F.count("*").alias("weight"))
        .withColumn("log", log("value"))
    )
    retained_df = histogram_df.withColumn("centre", lit(0.0))
    iteration_dfs = []
    for iteration in itertools.count():
        stats_df = checkpoint(_compute_clipping_stats(retained_df, num_stddevs))
        iteration_dfs.append(stats_df.withColumn("number", lit(iteration)))
        active_bounds = measure_table(
            stats_df.filter(~col("settled")).select(
                *_GROUP_COLUMNS, "centre", "low", "high"
            )
        )
        if not active_bounds.count:
            break
        retained_df = lookup_join(histogram_df, active_bounds, _GROUP_COLUMNS).filter(
            "log BETWEEN low AND high"
        )
    return (
        union_by_name(*iteration_dfs)
        .groupBy(_GROUP_COLUMNS)
        .agg(
            F.max("kept_count").alias("value_count"),
            F.min("kept_count").alias("kept_count"),
            F.max("number").alias("rounds"),
            min_by("clipped_density", "number").alias("raw_density"),
            max_by("clipped_density", "number").alias("clipped_density"),
        )
    )
