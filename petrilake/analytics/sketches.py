"""Approximate distinct counts of pathogens and pathogen-antibiotic pairs over any span of years.

Distinct counts are not additive across years, but HyperLogLog sketches are mergeable. A single scan
builds small yearly sketches, and every span is estimated from those without rescanning the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    xxhash64,
)

from petrilake.functions.arithmetic import or_zero
from petrilake.operators.grids import union_by_name, years
from petrilake.policy import DEFAULT_WINDOW, ReportingWindow
from petrilake.reports.inputs import prepare_resistance

# 2**15 registers: about 16 KB per sketch, and a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
_SKETCH_COLUMNS = {
    "pathogens": ["pathogen_name"],
    "pairs": ["pathogen_name", "antibiotic_name"],
}


def build_yearly_sketches(
    resistance: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row per year with its row count and HLL sketches of pathogens and pairs."""
    # Hash the names first because HLL sketches ignore empty strings.
    sketch_cols = (
        hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K).alias(name)
        for name, columns in _SKETCH_COLUMNS.items()
    )
    return (
        prepare_resistance(resistance, window)
        .filter(col("pathogen_name").isNotNull())
        .groupBy("report_year")
        .agg(count("*").alias("row_count"), *sketch_cols)
    )


def estimate_distinct_counts_by_span(
    sketches_df: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return exact row counts and estimated distinct counts for every year span in the window."""
    estimate_cols = (
        or_zero(hll_sketch_estimate(hll_union_agg(name))).alias(name)
        for name in _SKETCH_COLUMNS
    )
    return (
        union_by_name(
            sketches_df.filter(window.covers()), years(sketches_df.sparkSession, window)
        )
        .withColumn("first_year", explode(sequence(lit(window.first), "report_year")))
        .withColumn("last_year", explode(sequence("report_year", lit(window.last))))
        .groupBy("first_year", "last_year")
        .agg(or_zero(F.sum("row_count")).alias("row_count"), *estimate_cols)
    )
