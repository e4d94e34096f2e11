"""Surveillance capacity reports: enrolment, reporting and laboratory readiness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, grouping, inline

from petrilake.functions import measures
from petrilake.functions.arithmetic import safe_divide
from petrilake.operators.grids import (
    Record,
    aggregate_by_year,
    in_year,
    to_struct_array,
    rollup_grouping_sets,
    aggregate_grouping_sets,
)
from petrilake.policy import DEFAULT_WINDOW, ReportingWindow
from petrilake.reports.inputs import aggregate_by_period, prepare_capacity
from petrilake.schemas import FUNNEL_STAGES

# (numerator, denominator) columns for the conversion rates between consecutive funnel stages.
_RATE_COLUMNS = {
    "enrolment": ("enrolled_ctas", "total_ctas"),
    "active": ("reporting_any_bci", "enrolled_ctas"),
    "quality": ("reporting_80_ast", "reporting_any_bci"),
}


def active_reporting_by_period(
    reporting: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the share of enrolled areas that submitted data, per year and overall."""
    return aggregate_by_period(
        prepare_capacity(reporting, window),
        window,
        lambda condition, _: {
            "reporting": measures.total("reporting", condition),
            "enrolled": measures.total("enrolled", condition),
            "active_reporting": measures.active_reporting(condition),
        },
    )


def readiness_by_indicator(indicators: DataFrame) -> DataFrame:
    """Compute the implementation score per indicator and overall."""
    return aggregate_grouping_sets(
        indicators.withColumns(measures.indicator_parts()),
        rollup_grouping_sets(["indicator_name"]),
        {
            "is_total": grouping("indicator_name") == 1,
            "implementation_score": measures.implementation_score(),
        },
    ).select("is_total", "indicator_name", "implementation_score")


def build_funnel(
    reporting: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count areas per year and stage: total, enrolled, reporting and meeting the testing target."""
    stages = list(FUNNEL_STAGES)
    yearly_totals = aggregate_by_year(
        reporting.filter(window.covers()),
        [],
        window,
        lambda year: {stage: measures.total(stage, in_year(year)) for stage in stages},
    )
    stage_structs = to_struct_array(
        {
            "stage_no": stage_no,
            "stage": stage,
            "areas": col(stage),
            "share_of_total": safe_divide(stage, stages[0]),
            "share_of_previous": safe_divide(stage, previous) if previous else None,
        }
        for stage_no, (previous, stage) in enumerate(
            zip([None, *stages], stages), start=1
        )
    )
    return yearly_totals.select("report_year", inline(stage_structs))


def capacity_trend(
    reporting: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute yearly enrolment, activity and quality rates and their year-over-year changes."""

    def compute_rate(name: str, year: int) -> Column:
        return safe_divide(
            *(measures.total(stage, in_year(year)) for stage in _RATE_COLUMNS[name])
        )

    def build_measures(year: int) -> Record:
        rates = {f"{name}_rate": compute_rate(name, year) for name in _RATE_COLUMNS}
        return rates | {
            f"{name}_change": rates[f"{name}_rate"] - compute_rate(name, year - 1)
            for name in _RATE_COLUMNS
        }

    return aggregate_by_year(
        reporting.filter(window.covers()), [], window, build_measures
    )
