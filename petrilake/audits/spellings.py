"""Audits of area name spelling variants, which cause duplicate dimension members and false gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    monotonically_increasing_id,
    struct,
    trim,
)

from petrilake.functions import measures
from petrilake.functions.names import count_escapes, decode_escapes
from petrilake.functions.text import ascii_lower
from petrilake.operators.components import connected_components
from petrilake.operators.grids import (
    Record,
    aggregate_by_year,
    in_year,
    alias_columns,
    union_by_name,
)
from petrilake.operators.joins import lookup_join, pinned, with_group_aggregates
from petrilake.operators.near_matches import find_one_edit_edges
from petrilake.policy import (
    DEFAULT_POLICY,
    DEFAULT_WINDOW,
    ReliabilityPolicy,
    ReportingWindow,
)
from petrilake.reports.inputs import coverage_measures, prepare_coverage
from petrilake.sources.workspace import checkpoint


def _count_area_names(coverage: DataFrame) -> DataFrame:
    named_rows = coverage.filter(col("area_name").isNotNull())
    return named_rows.groupBy("area_name").agg(count("*").alias("row_count"))


def decode_area_names(coverage: DataFrame) -> DataFrame:
    """Decode Unicode escapes in area names and count the spellings of each decoded name."""
    area_name = col("area_name")
    decoded = checkpoint(
        _count_area_names(coverage).withColumn(
            "decoded_name", decode_escapes(area_name)
        )
    )
    with_counts = with_group_aggregates(
        decoded, ["decoded_name"], [count("*").alias("spellings")], area_name
    )
    return with_counts.select(
        area_name,
        "decoded_name",
        count_escapes(area_name).alias("escape_count"),
        "row_count",
        "spellings",
    )


def group_spellings(coverage: DataFrame, min_fuzzy_length: int = 8) -> DataFrame:
    """Return each area name with its group's canonical (most frequent) spelling and size.

    Names are normalised by trimming spaces and lowercasing A-Z. Two names match if their normalised
    forms are equal, or are at edit distance 1 and both at least ``min_fuzzy_length`` characters long.
    Groups are the connected components of these matches.
    """
    normalised_name = ascii_lower(trim("area_name"))
    names = checkpoint(
        _count_area_names(coverage).withColumns(
            {"text": normalised_name, "id": monotonically_increasing_id()}
        )
    )
    node_id = F.min("id").alias("node")
    fuzzy_candidates = (
        names.filter(length("text") >= min_fuzzy_length).groupBy("text").agg(node_id)
    )
    components = connected_components(find_one_edit_edges(fuzzy_candidates))

    def add_component_root(nodes: DataFrame) -> DataFrame:
        return nodes.join(components, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )

    most_frequent_name = F.min(struct(-col("row_count"), "area_name"))["area_name"]
    aggs = [most_frequent_name.alias("canonical_name"), count("*").alias("group_size")]
    grouped = checkpoint(
        with_group_aggregates(names, ["text"], [node_id], "id", add_component_root)
    )
    return with_group_aggregates(grouped, ["root"], aggs, "id").select(
        "area_name", "canonical_name", "group_size"
    )


def find_false_gaps(
    coverage: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    policy: ReliabilityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Find coverage gaps that disappear when all spellings of an area are aggregated together.

    Each row includes the area's canonical name and the measures across all of its spellings.
    """
    parts = measures.coverage_parts()
    canonical_names = pinned(
        group_spellings(coverage).filter("group_size > 1").drop("group_size")
    )
    joined = lookup_join(
        prepare_coverage(coverage, window), canonical_names, ["area_name"]
    )

    def yearly_aggs(year: int) -> Record:
        is_gap = measures.is_gap(*coverage_measures(in_year(year)).values(), policy)
        return {"is_gap": is_gap} | {
            part: measures.total(part, in_year(year)) for part in parts
        }

    variant_rows = union_by_name(
        joined.filter("canonical_name IS NOT NULL"), canonical_names.rows
    )
    yearly_totals = checkpoint(
        aggregate_by_year(
            variant_rows, canonical_names.rows.columns, window, yearly_aggs
        )
    )
    group_cols = ["canonical_name", "report_year"]
    pooled_measures = coverage_measures()
    return (
        with_group_aggregates(
            yearly_totals,
            group_cols,
            alias_columns(pooled_measures),
            spread="area_name",
        )
        .filter(col("is_gap") & ~measures.is_gap(*pooled_measures, policy))
        .select("area_name", "report_year", "canonical_name", *pooled_measures)
    )
