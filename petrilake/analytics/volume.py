"""Isolate volume analytics: pathogen rankings, monitoring profiles and concentration by area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from petrilake.functions.arithmetic import clamp, or_zero, safe_divide
from petrilake.operators.joins import with_group_aggregates
from petrilake.operators.ordered import descending_ordering, running_sums
from petrilake.policy import DEFAULT_WINDOW, ReportingWindow
from petrilake.reports.inputs import prepare_resistance
from petrilake.sources.workspace import checkpoint


def filter_reported_isolates(coverage: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return rows in the reporting window with isolates and a non-null area and infection type."""
    reported = coverage.filter(window.covers() & (col("total_isolates") > 0))
    return reported.filter("area_name IS NOT NULL AND raw_infection_type IS NOT NULL")


def rank_pathogens(
    pathogens: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each pathogen's isolate count, dense rank and share within each year.

    Only the distinct volumes are ranked, block by block, so a year is never sorted in one task.
    """
    volumes = checkpoint(
        pathogens.filter(window.covers())
        .filter("pathogen_name IS NOT NULL AND total_bcis IS NOT NULL")
        .groupBy("report_year", "pathogen_name")
        .agg(F.sum("total_bcis").alias("isolates"))
    )

    def rank_volumes(distinct_volumes: DataFrame) -> DataFrame:
        ordering = descending_ordering(("report_year",), "isolates")
        return running_sums(
            distinct_volumes, ordering, rank=lit(1), mass=col("level_isolates")
        )

    aggs = [F.sum("isolates").alias("level_isolates")]
    ranked = with_group_aggregates(
        volumes, ["report_year", "isolates"], aggs, "pathogen_name", rank_volumes
    )
    return ranked.select(
        *volumes.columns,
        col("rank").cast("int").alias("volume_rank"),
        safe_divide("isolates", "mass_total").alias("volume_share"),
    )


def build_monitoring_profile(
    pathogens: DataFrame,
    resistance: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Summarise monitoring per pathogen: years, specimens, testing shares and antibiotics tested."""
    count_cols = ["total_bcis", "total_bcis_ast", "ctas_reported", "ctas_ast_80"]
    year_flags = [
        F.max((col("report_year") == year).cast("int")).alias(f"seen_{year}")
        for year in window.years
    ]
    profiles = (
        pathogens.filter(window.covers() & col("pathogen_name").isNotNull())
        .groupBy("pathogen_name", "specimen")
        .agg(*(F.sum(name).alias(name) for name in count_cols), *year_flags)
        .groupBy("pathogen_name")
        .agg(
            sum(F.max(f"seen_{year}") for year in window.years).alias("years_covered"),
            count("specimen").cast("int").alias("specimens_covered"),
            F.sum("total_bcis").alias("isolates"),
            safe_divide(F.sum("total_bcis_ast"), F.sum("total_bcis")).alias(
                "tested_share"
            ),
            safe_divide(F.sum("ctas_ast_80"), F.sum("ctas_reported")).alias(
                "thorough_area_share"
            ),
        )
    )
    antibiotic_counts = (
        prepare_resistance(resistance, window)
        .filter(col("total_bcis_ast") > 0)
        .groupBy("pathogen_name")
        .agg(count_distinct("antibiotic_name").cast("int").alias("antibiotics_tested"))
    )
    joined = profiles.join(antibiotic_counts, "pathogen_name", "left")
    return joined.withColumn("antibiotics_tested", or_zero("antibiotics_tested"))


def compute_concentration(
    coverage: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the top five areas' share of isolates and the number of areas needed to reach 80%.

    Returns one row per year and infection type. Areas with equal volume are grouped, and each group
    contributes only as many areas as are still needed to reach the threshold.
    """
    group_cols = ("report_year", "raw_infection_type")
    histogram = (
        filter_reported_isolates(coverage, window)
        .groupBy(*group_cols, "area_name")
        .agg(F.sum("total_isolates").alias("volume"))
        .groupBy(*group_cols, "volume")
        .agg(count("*").alias("tied"))
    )
    volume = col("volume")
    area_count = col("tied")
    cumulative = running_sums(
        histogram,
        descending_ordering(group_cols, "volume"),
        rank=area_count,
        mass=area_count * volume,
    )
    areas_in_top_five = clamp(5 - (col("rank") - area_count), 0, area_count)
    # Use integer arithmetic so that exactly 80% meets the threshold.
    shortfall_sql = "mass_total - mass_total div 5 - (mass - tied * volume)"
    areas_for_80 = clamp(
        expr(f"({shortfall_sql} + volume - 1) div volume"), 0, area_count
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum(area_count).alias("areas"),
        F.sum(area_count * volume).alias("isolates"),
        safe_divide(
            F.sum(areas_in_top_five * volume), F.sum(area_count * volume)
        ).alias("top5_share"),
        F.sum(areas_for_80).alias("areas_for_80"),
    )
