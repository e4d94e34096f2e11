"""Shared measure definitions.

Each fact row contributes additive components, called *parts*. Base measures are ratios of summed
parts, so they give the same result over raw rows, pre-aggregated rows or a union of fact tables,
and a total is never a mean of means. A base measure's ``scope`` is a predicate for conditional
aggregation, which lets a single aggregation compute several years as separate columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from petrilake.functions.arithmetic import (
    finite_or_null,
    null_safe_subtract,
    or_zero,
    safe_divide,
)
from petrilake.policy import DEFAULT_POLICY, ReliabilityPolicy

Parts = dict[str, Column]

# The status of an indicator that counts towards laboratory readiness.
AVAILABLE = "Available"

# Map colours: bright red for areas with a critical gap, light grey otherwise.
GAP_COLOUR = "#D32F2F"
NO_GAP_COLOUR = "#E0E0E0"


def _mean_parts(prefix: str, column: str) -> Parts:
    value = finite_or_null(column)
    return {f"{prefix}_sum": value, f"{prefix}_count": value.isNotNull().cast("int")}


def coverage_parts() -> Parts:
    return {
        "coverage_rows": lit(1),
        "isolates": col("total_isolates"),
        "tested": col("isolates_with_ast"),
        **_mean_parts("density", "bcis_per_million"),
    }


def pathogen_parts() -> Parts:
    return {"pathogen_rows": lit(1), "pathogen_isolates": col("total_bcis")}


def resistance_parts() -> Parts:
    return {"amr_rows": lit(1), **_mean_parts("rate", "rate_median")}


def capacity_parts() -> Parts:
    return {
        "capacity_rows": lit(1),
        "reporting": col("reporting_any_bci"),
        "enrolled": col("enrolled_ctas"),
    }


def indicator_parts() -> Parts:
    return {
        "available_percentage": when(
            col("status") == AVAILABLE, finite_or_null("percentage")
        )
    }


def total(part: str, scope: Column | None = None) -> Column:
    """Sum an additive column, returning null if there are no non-null values."""
    return F.sum(part if scope is None else when(scope, col(part)))


def sum_counts(part: str, scope: Column | None = None) -> Column:
    """Sum a row count column, returning 0 if there are no rows."""
    return or_zero(total(part, scope))


def testing_density(scope: Column | None = None) -> Column:
    """Return mean blood culture isolates per million people (the surveillance footprint)."""
    return safe_divide(total("density_sum", scope), total("density_count", scope))


def ast_completeness(scope: Column | None = None) -> Column:
    """Return the fraction of isolates that were tested for susceptibility."""
    return safe_divide(total("tested", scope), total("isolates", scope))


def resistance_avg(scope: Column | None = None) -> Column:
    """Return the unweighted mean of the reported median resistance rates."""
    return safe_divide(total("rate_sum", scope), total("rate_count", scope))


def active_reporting(scope: Column | None = None) -> Column:
    """Return the fraction of enrolled areas that submitted any isolates."""
    return safe_divide(total("reporting", scope), total("enrolled", scope))


def implementation_score(scope: Column | None = None) -> Column:
    """Return the laboratory readiness score. It is summed over indicators, so it may exceed 1."""
    return total("available_percentage", scope) / 100


def yoy_change(current: Column | str, previous: Column | str) -> Column:
    """Return the year-over-year change, or the current value if there is no previous year."""
    return null_safe_subtract(current, previous)


def reliability_score(
    readiness: Column | str,
    completeness: Column | str,
    density: Column | str,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> Column:
    """Return the weighted data reliability score. Null inputs count as 0, so it is never null."""
    volume_ratio = least(or_zero(density) / policy.full_density, lit(1.0))
    return (
        or_zero(readiness) * policy.readiness_points
        + or_zero(completeness) * policy.diligence_points
        + volume_ratio * policy.volume_points
    )


def strict_trend(
    resistance: Column, score: Column, policy: ReliabilityPolicy = DEFAULT_POLICY
) -> Column:
    """Return the resistance rate if its reliability score meets the threshold, otherwise null."""
    return when(score >= policy.score_floor, resistance)


def is_gap(
    density: Column | str,
    completeness: Column | str,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> Column:
    """Check whether density and completeness are both below threshold. No data counts as a gap."""
    is_low_density = or_zero(density) < policy.gap_density
    return is_low_density & (or_zero(completeness) < policy.gap_completeness)


def gap_colour(has_gap: Column) -> Column:
    return when(has_gap, GAP_COLOUR).otherwise(NO_GAP_COLOUR)
