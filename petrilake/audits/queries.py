"""Entry points that run each audit against a directory of input tables.

Audits that persist their results write to ``output``, which defaults to a new location in the
session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrilake.audits import files, lines, spellings, tables
from petrilake.sources.landing import unpacked
from petrilake.sources.tables import Layer, read_table, read_tables
from petrilake.sources.workspace import temporary_folder


def landing_file_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each landing file with its family, file name attributes and line counts.

    Every load silently skips a misnamed file. The inventory lists such files with family
    ``other``.
    """
    audit_layer = Layer.at(spark, output, "audits")
    landing_lines = read_table(spark, data_dir, "landing_lines")
    with unpacked(landing_lines) as landing, temporary_folder(spark) as packed_dir:
        audit_layer.overwrite(
            "landing_inventory", files.build_file_inventory(landing.pack(packed_dir))
        )
    return audit_layer.read("landing_inventory")


def duplicate_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a manifest of landing file fingerprints and detect duplicate files.

    A file saved under two names is loaded twice. Returns one row per file, with the number of files
    that contain the same lines and the first of their paths.
    """
    audit_layer = Layer.at(spark, output, "audits")
    landing_lines = read_table(spark, data_dir, "landing_lines")
    audit_layer.overwrite(
        "landing_manifest", files.compute_file_fingerprints(landing_lines)
    )
    return files.add_duplicate_stats(audit_layer.read("landing_manifest"))


def header_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files whose header differs from their family's most frequent header.

    Returns one row per loaded file, classified as ``usual``, ``reordered``, ``different`` or
    ``missing``. Case, spaces and punctuation are ignored.
    """
    return files.classify_headers(read_table(spark, data_dir, "landing_lines"))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the areas whose coverage metrics the deliveries add, remove or revise.

    Returns one row per delivered file and changed area, for review before a release is loaded.
    """
    return files.diff_coverage_release(
        *read_tables(spark, data_dir, "landing_lines", "export_drops")
    )


def dropped_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landing lines by outcome to detect data dropped by the line filters.

    Returns one row per family and outcome. ``data_like`` lines classified as ``preamble`` or
    ``header`` indicate data loss.
    """
    return lines.count_line_outcomes(read_table(spark, data_dir, "landing_lines"))


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return lines that would load with misaligned columns or silent nulls.

    Each row has the file path, line number and first validation error: too few or too many cells,
    an unparseable number, or a missing year. Valid lines are written to a separate partition.
    """
    landing_lines = read_table(spark, data_dir, "landing_lines")
    quarantined, _ = lines.quarantine_lines(
        landing_lines, Layer.at(spark, output, "audits")
    )
    return quarantined


def numeric_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric field of the exports.

    Silver does not record why a value is null. This counts the absent, empty, ``NA``, dash and
    unparseable cells per family and column, and reports the range of the valid values.
    """
    return lines.profile_numeric_cells(read_table(spark, data_dir, "landing_lines"))


def indicator_section_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each indicator report section with its entry count and percentage total.

    Exposes problems that the load does not report: titles without entries, entries without a title,
    and percentages that don't add up.
    """
    return lines.build_section_index(read_table(spark, data_dir, "landing_lines"))


def decode_area_escapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Unicode escapes in area names and count the spellings of each decoded name.

    The portal escapes characters as ``<U+00E9>``, and the load repairs only one known name. Returns
    one row per distinct name.
    """
    return spellings.decode_area_names(read_table(spark, data_dir, "coverage_maps"))


def area_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each area and pick the most frequent as the canonical name.

    Returns one row per distinct name. Names are grouped transitively when they differ by a single
    typo, or only in case and surrounding spaces.
    """
    return spellings.group_spellings(read_table(spark, data_dir, "coverage_maps"))


def false_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the critical gaps caused only by inconsistent spellings of an area name.

    Returns one row per spelling and year that the map flags as a gap although the combined area is
    not one.
    """
    return spellings.find_false_gaps(read_table(spark, data_dir, "coverage_maps"))


def repeated_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resistance rows with duplicate grain keys, which are overweighted in averages.

    Returns one row per duplicated combination of year, specimen, pathogen and antibiotic.
    ``versions`` greater than 1 means that the values conflict.
    """
    return tables.find_duplicate_grains(
        read_table(spark, data_dir, "pathogen_antibiotic_coverage")
    )


def orphan_member_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names that have no matching dimension key.

    In gold, their rows cannot be sliced by that dimension, or are dropped if it is the antibiotic.
    Returns one row per table, column and name, with the number of affected rows.
    """
    source_tables = [fact.source for fact in tables.KEYED_FACTS]
    return tables.find_orphan_members(
        {name: read_table(spark, data_dir, name) for name in source_tables}
    )


def screening_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the yearly measures would change if rows with invalid values were excluded.

    One mistyped rate can skew a year's mean or determine whether the year is masked. Returns one row
    per year in the reporting window and measure, to help decide whether to refresh with screening.
    """
    fact_sources = (
        "coverage_maps",
        "pathogen_antibiotic_coverage",
        "cta_reporting_status",
    )
    return tables.compare_screened_measures(
        *read_tables(spark, data_dir, *fact_sources, "system_indicators")
    )


def macro_pathogen_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile isolate totals between the summary, per-pathogen and per-area reports.

    All three should count the same isolates, so a difference points to missing or duplicate files.
    Returns one row per year and specimen.
    """
    report_tables = ("macro_coverage", "pathogen_infection_coverage", "coverage_maps")
    return tables.reconcile_isolate_totals(
        *read_tables(spark, data_dir, *report_tables)
    )
