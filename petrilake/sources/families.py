"""File name patterns and schemas for the six families of export files."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    inline_outer,
    when,
)
from pyspark.sql.types import StructType

from petrilake.functions.names import file_name
from petrilake.operators.grids import Record, to_struct_array
from petrilake.schemas import (
    COVERAGE_METRICS,
    INDICATOR_ENTRY,
    INT,
    SILVER,
    STATS,
    TEXT,
    schema,
)

# Map each column name to its header in the export files.
_HEADER_NAMES = {
    "area_name": "CountryTerritoryArea",
    "bcis_per_million": "BCIsPerMillion",
    "total_isolates": "TotalSpecimenIsolates",
    "isolates_per_million": "IsolsPerMillion",
    "isolates_with_ast": "TotalSpecimenIsolatesWithAST",
    "ast_result": "ASTResult",
    "report_year": "Year",
    "specimen": "Specimen",
    "pathogen_name": "PathogenName",
    "antibiotic_name": "AntibioticName",
    "ctas_reported": "CTAs_Reported_BCIs",
    "ctas_ast_80": "CTAs_Reported_BCIs_AST_80",
    "total_bcis": "Total_BCIs",
    "total_bcis_ast": "Total_BCIs_AST",
    "rate_min": "Min",
    "rate_q1": "Q1",
    "rate_median": "Median",
    "rate_q3": "Q3",
    "rate_max": "Max",
    "total_ctas": "Total_CTAs",
    "enrolled_ctas": "Enrolled_CTAs",
    "reporting_any_bci": "Reporting_Any_BCI",
    "reporting_80_ast": "Reporting_80_AST",
}


@dataclass(frozen=True)
class FileFamily:
    name: str
    # An exact file name, or a prefix followed by ``*``. Case-sensitive.
    pattern: str
    # Token that identifies the header line.
    header_token: str
    layout: StructType
    # Whether quoted numeric values are parsed as numbers.
    quoted_numbers: bool = True

    @property
    def headings(self) -> list[str]:
        """Return the export header for each column. Not defined for the stacked indicator reports."""
        return [_HEADER_NAMES[column] for column in self.layout.names]

    def matches(self, name: Column) -> Column:
        """Check whether the file name matches this family's pattern."""
        if self.pattern.endswith("*"):
            return name.startswith(self.pattern[:-1])
        return name == self.pattern


MAPS = FileFamily(
    "maps",
    "Global maps *",
    "CountryTerritoryArea",
    schema(area_name=TEXT, **COVERAGE_METRICS),
)
MACRO = FileFamily(
    "macro",
    "Testing coverage by infection type_All.csv",
    "Year",
    schema(report_year=INT, specimen=TEXT, **STATS),
)
ANTIBIOTICS = FileFamily(
    "antibiotic",
    "Testing coverage by bacterial *",
    "Year",
    SILVER["pathogen_antibiotic_coverage"],
)
PATHOGENS = FileFamily(
    "pathogen",
    "Testing coverage by infection type and bacterial pathogen*",
    "Year",
    SILVER["pathogen_infection_coverage"],
)
INDICATORS = FileFamily(
    "indicators",
    "Implementation indicators_All.csv",
    "Names",
    schema(**INDICATOR_ENTRY),
    quoted_numbers=False,
)
REPORTING = FileFamily(
    "reporting",
    "Numbers of CTAs reporting data_All.csv",
    "Year",
    SILVER["cta_reporting_status"],
    quoted_numbers=False,
)
FAMILIES = (MAPS, MACRO, ANTIBIOTICS, PATHOGENS, INDICATORS, REPORTING)

# Fallback family for unrecognised files, which are not loaded.
OTHER_FAMILY = "other"


def filter_by_family(df: DataFrame, *families: FileFamily) -> DataFrame:
    """Keep rows whose ``file_path`` matches any of ``families``, or all rows if none are given."""

    def matches_family(family: FileFamily) -> Column:
        # This predicate is redundant, but it can be pushed down to Parquet to skip whole row groups.
        contains_pattern = col("file_path").contains(family.pattern.removesuffix("*"))
        return contains_pattern & family.matches(file_name("file_path"))

    return (
        df.filter(reduce(operator.or_, map(matches_family, families)))
        if families
        else df
    )


def with_family_number(df: DataFrame, families: Iterable[FileFamily]) -> DataFrame:
    """Emit each row once per family matching its ``file_path``, with a 0-based ``family_no`` index.

    Partitioned writes require a sort, and Spark sorts integers much faster than strings.
    """
    name = col("file_name")
    family_indices = (
        when(family.matches(name), i).otherwise(-1) for i, family in enumerate(families)
    )
    family_no = explode(array_remove(array(*family_indices), -1)).alias("family_no")
    return df.withColumn("file_name", file_name("file_path")).select(
        *df.columns, family_no
    )


def with_family(
    lines_df: DataFrame, extra_fields: Callable[[FileFamily], Record] = lambda _: {}
) -> DataFrame:
    """Add ``file_name`` and the matching ``family``, ``header_token`` and ``extra_fields`` columns.

    This lets a single scan apply family-specific rules to every line. Unmatched files get nulls.
    """

    def build_family_metadata(family: FileFamily) -> Column:
        record = {
            "family": family.name,
            "header_token": family.header_token,
            **extra_fields(family),
        }
        return when(family.matches(col("file_name")), to_struct_array([record]))

    named_df = lines_df.withColumn("file_name", file_name("file_path"))
    return named_df.select(
        "*", inline_outer(coalesce(*map(build_family_metadata, FAMILIES)))
    )
