"""Predict each area's risk of a critical gap next year, backtested on the window's last year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    when,
)

from petrilake.functions import measures
from petrilake.functions.arithmetic import or_zero
from petrilake.operators.grids import aggregate_by_year, in_year
from petrilake.policy import (
    DEFAULT_POLICY,
    DEFAULT_WINDOW,
    ReliabilityPolicy,
    ReportingWindow,
)
from petrilake.reports.inputs import coverage_measures, prepare_coverage
from petrilake.sources.workspace import checkpoint

# Bucket boundaries for the higher of an area's two measure-to-threshold ratios. A ratio below 1
# indicates a gap, so the bands are narrowest near 1.
_BAND_THRESHOLDS = (0.75, 0.9, 1.0, 1.1, 1.3)

# Above this many examples, a feature combination's observed rate outweighs its gap-state prior.
_PRIOR_PSEUDO_COUNT = 10

_FEATURE_COLUMNS = ["was_gap", "band", "was_gap_before"]


def _band(policy: ReliabilityPolicy) -> Column:
    max_ratio = greatest(
        or_zero("testing_density") / policy.gap_density,
        or_zero("ast_completeness") / policy.gap_completeness,
    )
    band_index = sum(
        (max_ratio >= threshold).cast("int") for threshold in _BAND_THRESHOLDS
    )
    return when(col("listed"), band_index).otherwise(-1)


def _build_labelled_examples(
    coverage: DataFrame, window: ReportingWindow, policy: ReliabilityPolicy
) -> DataFrame:
    """Build a gap label and lagged features for each year after an area's first listed year."""
    area_years_df = aggregate_by_year(
        prepare_coverage(coverage, window).filter(col("area_name").isNotNull()),
        ["area_name"],
        window,
        lambda year: {
            "listed": F.max(in_year(year)),
            **coverage_measures(in_year(year)),
        },
    )
    is_gap = measures.is_gap("testing_density", "ast_completeness", policy)
    area_window = Window.partitionBy("area_name").orderBy("report_year")
    examples_df = area_years_df.select(
        "area_name",
        "report_year",
        is_gap.alias("is_gap"),
        lag(is_gap).over(area_window).alias("was_gap"),
        lag(_band(policy)).over(area_window).alias("band"),
        coalesce(lag(is_gap, 2).over(area_window), lag(is_gap).over(area_window)).alias(
            "was_gap_before"
        ),
        F.max("listed")
        .over(area_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("known"),
    )
    return examples_df.filter("known").drop("known")


def backtest_gap_risk(
    coverage: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each area's last three gap states and its one-year-ahead risk for the final year.

    The model is a lookup table of next-year gap rates per feature combination, smoothed towards
    the rate of all areas in the same gap state. The final year is held out from training, and the
    table has at most a few dozen rows.
    """
    if len(window.years) < 3:
        raise ValueError("a back-test needs two years to learn from and one to test on")
    examples_df = checkpoint(_build_labelled_examples(coverage, window, policy))
    state_window = Window.partitionBy("was_gap")
    state_risk = (F.sum("gaps").over(state_window) + 0.5) / (
        F.sum("cases").over(state_window) + 1
    )
    prior_gaps = col("state_risk") * _PRIOR_PSEUDO_COUNT
    smoothed_risk = (col("gaps") + prior_gaps) / (col("cases") + _PRIOR_PSEUDO_COUNT)
    training_stats_df = (
        examples_df.filter(col("report_year") < window.last)
        .groupBy(_FEATURE_COLUMNS)
        .agg(count("*").alias("cases"), count_if("is_gap").alias("gaps"))
        .withColumn("state_risk", state_risk)
    )
    return (
        examples_df.filter(in_year(window.last))
        .join(
            broadcast(
                training_stats_df.select(*_FEATURE_COLUMNS, smoothed_risk.alias("risk"))
            ),
            _FEATURE_COLUMNS,
            "left",
        )
        .join(
            broadcast(training_stats_df.select("was_gap", "state_risk").distinct()),
            "was_gap",
            "left",
        )
        .select(
            "area_name",
            col("was_gap_before").alias(f"gap_{window.last - 2}"),
            col("was_gap").alias(f"gap_{window.last - 1}"),
            col("is_gap").alias(f"gap_{window.last}"),
            coalesce("risk", "state_risk", lit(0.5)).alias("gap_risk"),
        )
    )
