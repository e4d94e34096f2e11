"""Build dashboard pages from a published star schema for any number of filter selections.

Each page has one row per selection, visual and data point. Columns unused by a visual are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from petrilake import model
from petrilake.functions import measures
from petrilake.functions.arithmetic import safe_divide
from petrilake.operators.grids import aggregate_to_rows, alias_columns, union_by_name
from petrilake.operators.joins import lookup_join, measure_table, with_group_aggregates
from petrilake.operators.ordered import descending_ordering, running_sums
from petrilake.policy import DEFAULT_POLICY, ReliabilityPolicy
from petrilake.reports.coverage import with_reliability
from petrilake.reports.inputs import coverage_measures
from petrilake.reports.selections import (
    SLICER_COLUMNS,
    in_selected_years,
    aggregate_by_selection,
)
from petrilake.schemas import FUNNEL_STAGES
from petrilake.session import run_concurrently
from petrilake.sources.tables import Layer
from petrilake.sources.workspace import checkpoint


class _FilteredFacts:
    """Star schema fact tables filtered by each selection."""

    def __init__(self, gold: Layer, selections: DataFrame, *facts: model.Fact) -> None:
        self._gold, self._selections = gold, selections
        dimensions = model.get_fact_dimensions(facts)
        sized_tables = run_concurrently(
            gold.spark, lambda dim: measure_table(gold.read(dim.table)), dimensions
        )
        self._dimensions = dict(zip(dimensions, sized_tables))

    def cells(
        self, fact: model.Fact, components: measures.Parts, *group_cols: str
    ) -> DataFrame:
        """Sum the measure components of matching rows by selection, year and ``group_cols``."""
        df = fact_df = self._gold.read(fact.table)
        dimensions = [
            dimension
            for dimension in SLICER_COLUMNS
            if dimension in fact.lookups.values()
        ]
        for dimension in dimensions:
            df = lookup_join(
                df, self._dimensions[dimension], [dimension.key], usage=fact_df
            )
        slicers = {
            SLICER_COLUMNS[dimension]: dimension.name for dimension in dimensions
        }
        return aggregate_by_selection(
            self._selections, df, slicers, components, group_cols
        ).filter(in_selected_years())


def _union_visuals(**visuals: DataFrame) -> DataFrame:
    return union_by_name(
        *(df.withColumn("visual", lit(name)) for name, df in visuals.items())
    )


def _build_trend(
    gold: Layer, selections: DataFrame, facts: _FilteredFacts, policy: ReliabilityPolicy
) -> DataFrame:
    years = lit([row.report_year for row in gold.read("dim_year").collect()]).cast(
        "array<int>"
    )
    year_spine = selections.withColumn("report_year", explode(years)).filter(
        in_selected_years()
    )
    partial_sums = union_by_name(
        year_spine.select("selection_id", "report_year"),
        facts.cells(model.COVERAGE_FACT, measures.coverage_parts()),
        facts.cells(model.AMR_FACT, measures.resistance_parts()),
    )
    yearly_measures = partial_sums.groupBy("selection_id", "report_year").agg(
        measures.resistance_avg().alias("resistance_avg"),
        *alias_columns(coverage_measures()),
    )
    scored = with_reliability(
        yearly_measures, gold.read(model.INDICATOR_FACT.table), policy
    )
    masked = measures.strict_trend(
        col("resistance_avg"), col("reliability_score"), policy
    )
    return scored.withColumn("strict_trend", masked)


def _rank_by_volume(facts: _FilteredFacts) -> DataFrame:
    """Dense-rank pathogens by volume per selection. Only distinct volumes are ranked, in blocks."""
    volumes = checkpoint(
        facts.cells(
            model.PATHOGEN_FACT, {"isolates": col("total_bcis")}, "pathogen_name"
        )
        .groupBy("selection_id", "pathogen_name")
        .agg(F.sum("isolates").alias("isolates"))
        .dropna()
    )

    def add_rank(distinct_volumes: DataFrame) -> DataFrame:
        return running_sums(
            distinct_volumes,
            descending_ordering(("selection_id",), "isolates"),
            rank=lit(1),
        )

    ranked = with_group_aggregates(
        volumes, ["selection_id", "isolates"], [], "pathogen_name", add_rank
    )
    return ranked.withColumn("volume_rank", col("rank").cast("int"))


def insights(
    gold: Layer, selections: DataFrame, policy: ReliabilityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the resistance ``heatmap``, raw and masked ``trend`` and pathogen ``ranking``."""
    facts = _FilteredFacts(gold, selections, *model.FACTS)
    heatmap_cols = ["pathogen_name", "antibiotic_name"]
    heatmap = (
        facts.cells(model.AMR_FACT, measures.resistance_parts(), *heatmap_cols)
        .groupBy("selection_id", *heatmap_cols)
        .agg(measures.resistance_avg().alias("resistance_avg"))
    )
    trend = _build_trend(gold, selections, facts, policy)
    measure_cols = [
        "resistance_avg",
        "reliability_score",
        "strict_trend",
        "isolates",
        "volume_rank",
    ]
    page = _union_visuals(heatmap=heatmap, trend=trend, ranking=_rank_by_volume(facts))
    return page.select(
        "selection_id", "visual", "report_year", *heatmap_cols, *measure_cols
    )


def gap_detection(
    gold: Layer, selections: DataFrame, policy: ReliabilityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the critical gap ``map`` and the ``funnel``. Areas without data count as gaps."""
    facts = _FilteredFacts(gold, selections, model.COVERAGE_FACT)
    areas = gold.read(model.GEOGRAPHY.table).withColumn(
        "report_year", lit(None).cast("int")
    )
    placeholder_measure = {"listed": lit(1)}
    partial_sums = union_by_name(
        aggregate_by_selection(
            selections,
            areas,
            {"areas": "area_name"},
            placeholder_measure,
            ["area_name"],
        ),
        facts.cells(model.COVERAGE_FACT, measures.coverage_parts(), "area_name"),
    )
    colour = measures.gap_colour(
        measures.is_gap("testing_density", "ast_completeness", policy)
    )
    area_measures = partial_sums.groupBy("selection_id", "area_name").agg(
        *alias_columns(coverage_measures())
    )

    stage_counts = facts.cells(
        model.CAPACITY_FACT, {stage: col(stage) for stage in FUNNEL_STAGES}
    )
    stages = (
        {
            "stage": stage,
            "area_count": F.sum(stage),
            "share_of_total": safe_divide(F.sum(stage), F.sum("total_ctas")),
        }
        for stage in FUNNEL_STAGES
    )
    all_selection_counts = union_by_name(
        selections.select("selection_id"), stage_counts
    )
    funnel = aggregate_to_rows(all_selection_counts, ["selection_id"], stages)
    measure_cols = [*coverage_measures(), "gap_colour", "area_count", "share_of_total"]
    page = _union_visuals(
        map=area_measures.withColumn("gap_colour", colour), funnel=funnel
    )
    return page.select("selection_id", "visual", "area_name", "stage", *measure_cols)


PAGES = {"insights": insights, "gaps": gap_detection}
