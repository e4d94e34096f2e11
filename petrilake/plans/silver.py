"""Silver layer job that cleanses six families of raw exports into six typed tables.

The landing zone is read once. Five tables are then parsed without a shuffle; only the multi-section
indicator reports depend on line order. The parsers preserve any additional input columns, such as
the file path and line number.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from petrilake.functions import names
from petrilake.operators.grids import union_by_name
from petrilake.operators.parsing import filter_data_lines, parse_cells, unstack_sections
from petrilake.plans.reshaping import find_malformed_lines, parse_by_header
from petrilake.session import run_concurrently
from petrilake.sources import families
from petrilake.sources.families import FileFamily
from petrilake.sources.landing import LandingZone, resolve_landing_zone
from petrilake.sources.tables import Layer

# Maps each silver table to its source file family.
SILVER_FAMILIES = {
    "coverage_maps": families.MAPS,
    "macro_coverage": families.MACRO,
    "pathogen_antibiotic_coverage": families.ANTIBIOTICS,
    "pathogen_infection_coverage": families.PATHOGENS,
    "system_indicators": families.INDICATORS,
    "cta_reporting_status": families.REPORTING,
}

# Stores lines with malformed quoting when parsing by header.
QUARANTINE_TABLE = "ill_formed_lines"


class TableLoadError(RuntimeError):
    """Raised when a table fails to load. The load can be retried without any cleanup."""

    def __init__(self, table: str) -> None:
        super().__init__(f"table {table} was not written")
        self.table = table


def parse_records(
    lines: DataFrame, family: FileFamily, by_header: bool = False
) -> DataFrame:
    """Parse data lines into typed records, either by position or as CSV by header name."""
    if by_header:
        return parse_by_header(lines, family).filter("well_formed")
    return parse_cells(filter_data_lines(lines, family), family)


def parse_coverage(lines: DataFrame, by_header: bool = False) -> DataFrame:
    """Parse per-area coverage. The year and specimen are only available from the file name."""
    file_name = names.file_name("file_path")
    records = parse_records(lines, families.MAPS, by_header).withColumns(
        {
            "report_year": names.year_from_file_name(file_name),
            "raw_infection_type": names.specimen_from_file_name(file_name),
            "area_name": names.repair_area(col("area_name")),
        }
    )
    label = names.recode(col("raw_infection_type"), names.INFECTION_LABELS, "Unknown")
    return records.withColumn("infection_type", label)


def parse_macro(lines: DataFrame, by_header: bool = False) -> DataFrame:
    """Parse yearly volumes per specimen. Unmapped specimen codes are used as the infection type."""
    specimen = col("specimen")
    label = names.recode(specimen, names.INFECTION_LABELS, specimen)
    return parse_records(lines, families.MACRO, by_header).withColumn(
        "infection_type", label
    )


def parse_indicators(lines: DataFrame) -> DataFrame:
    """Parse multi-section indicator reports, labelling each entry with its section title."""
    entries = unstack_sections(
        filter_data_lines(lines, families.INDICATORS), "indicator_name"
    )
    return parse_cells(entries, families.INDICATORS)


def cleanse(lines: DataFrame, family: FileFamily, by_header: bool = False) -> DataFrame:
    """Convert raw lines to silver records using the parser for their file family."""
    match family.name:
        case families.INDICATORS.name:
            return parse_indicators(lines)
        case families.MAPS.name:
            return parse_coverage(lines, by_header)
        case families.MACRO.name:
            return parse_macro(lines, by_header)
    return parse_records(lines, family, by_header)


def override_file_patterns(patterns: Mapping[str, str]) -> dict[str, FileFamily]:
    """Return a copy of :data:`SILVER_FAMILIES` with per-table file name pattern overrides."""
    if unknown_tables := patterns.keys() - SILVER_FAMILIES.keys():
        raise ValueError(
            f"no silver table is called {', '.join(sorted(unknown_tables))}"
        )
    return SILVER_FAMILIES | {
        table: replace(SILVER_FAMILIES[table], pattern=pattern)
        for table, pattern in patterns.items()
    }


def load_silver(
    spark: SparkSession,
    landing: LandingZone | str,
    location: str,
    tables: Mapping[str, FileFamily] = SILVER_FAMILIES,
    before_table: Callable[[str], None] | None = None,
    by_header: bool = False,
) -> Layer:
    """Overwrite the silver ``tables`` at ``location`` from a landing zone or directory.

    If ``by_header`` is set, lines are parsed as CSV by header name, and those with malformed
    quoting are quarantined in ``ill_formed_lines``. Indicator reports are not affected.

    The ``before_table`` hook is called with each table name before loading and may raise to abort
    that load. Raises :class:`TableLoadError` if a table fails after the landing zone was read.
    """
    silver = Layer(spark, location)
    with resolve_landing_zone(spark, landing).split(tables.values()) as lines_by_family:
        tabular_dfs = [
            df
            for family, df in lines_by_family.items()
            if family.name != families.INDICATORS.name
        ]

        def build_table(table: str) -> DataFrame:
            if table == QUARANTINE_TABLE:
                return find_malformed_lines(union_by_name(*tabular_dfs))
            return cleanse(lines_by_family[tables[table]], tables[table], by_header)

        def load_table(table: str) -> None:
            try:
                if before_table:
                    before_table(table)
                silver.overwrite(table, build_table(table))
            except Exception as exc:
                raise TableLoadError(table) from exc

        run_concurrently(
            spark,
            load_table,
            [*tables, QUARANTINE_TABLE] if by_header and tabular_dfs else tables,
        )
    return silver
