"""Batch job entry points. Each reads a directory of input tables and returns its result.

If ``output`` is omitted, a job writes to a new location in the session's shared directory. Jobs
that read text files reconstruct them from the ``landing_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from petrilake import model
from petrilake.plans.archive import Archive
from petrilake.plans.gold import (
    build_dimension,
    load_gold,
    build_star_schema,
    write_gold,
)
from petrilake.plans.history import CoverageHistory
from petrilake.plans.incremental import (
    MergedCoverage,
    parse_delivered_coverage,
    extend_dimension,
    load_year,
)
from petrilake.plans.reshaping import melt_capacity, parse_by_header, parse_quoted
from petrilake.plans.silver import SILVER_FAMILIES, load_silver
from petrilake.policy import DEFAULT_WINDOW, NEXT_WINDOW, ReportingWindow
from petrilake.schemas import GOLD, SILVER
from petrilake.sources.deliveries import explode_delivery_lines
from petrilake.sources.families import MAPS, filter_by_family
from petrilake.sources.landing import LandingTable, DeliveryOverlay, unpacked
from petrilake.sources.tables import Layer, read_table, read_tables
from petrilake.sources.workspace import new_location


def _load_silver_table(
    spark: SparkSession, data_dir: str, output: str | None, table: str
) -> DataFrame:
    family = SILVER_FAMILIES[table]
    location = output or new_location(spark, "silver")
    with unpacked(read_table(spark, data_dir, "landing_lines"), family) as landing:
        return load_silver(spark, landing, location, {table: family}).read(table)


def _load_dimension(
    spark: SparkSession, data_dir: str, output: str | None, dimension: model.Dimension
) -> DataFrame:
    gold = Layer.at(spark, output, "gold")
    source_df = read_table(spark, data_dir, dimension.source)
    gold.overwrite(dimension.table, build_dimension(source_df, dimension).rows)
    return gold.read(dimension.table)


def _load_fact(
    spark: SparkSession, data_dir: str, output: str | None, fact: model.Fact
) -> DataFrame:
    gold = Layer.at(spark, output, "gold")
    write_gold(gold, build_star_schema(Layer(spark, data_dir), [fact]))
    return gold.read(fact.table)


def bronze_landing_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all deliveries unchanged and return a manifest of file sizes and checksums.

    The archive is the audit trail for all published data, so it includes re-sent and empty files
    and preserves byte order marks and line endings. Reruns with the same ``output`` are
    idempotent.
    """
    archive = Archive(spark, output or new_location(spark, "archive"))
    archive.add(read_table(spark, data_dir, "export_drops"))
    return archive.manifest().drop("landed_at")


def ordered_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each delivery into numbered lines, handling any line ending style.

    Multi-section reports and error messages depend on physical line numbers. Numbering starts at 1
    within each delivery, and empty lines are preserved.
    """
    return explode_delivery_lines(
        read_table(spark, data_dir, "export_drops").drop("landed_at")
    )


def silver_coverage_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the per-area coverage exports, extracting year and infection type from the file names.

    Returns one row per data line, including duplicates. The year is null if the file name has
    none, and the infection type is ``Unknown`` if the name has no known specimen code.
    """
    return _load_silver_table(spark, data_dir, output, "coverage_maps")


def silver_macro_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the yearly testing volumes per specimen.

    Returns one row per data line. Specimen codes are mapped to the same labels as in the coverage
    table so that the two can be compared. Unknown codes pass through unchanged.
    """
    return _load_silver_table(spark, data_dir, output, "macro_coverage")


def silver_pathogen_antibiotic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the counts and resistance distributions per pathogen and antibiotic.

    This table is the source for all resistance measures. Returns one row per data line, with no
    year filter. Footnotes are parsed as all-null rows.
    """
    return _load_silver_table(spark, data_dir, output, "pathogen_antibiotic_coverage")


def silver_pathogen_infection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the counts and resistance distributions per pathogen and infection type.

    Returns one row per data line, with no year filter. This table is the source for pathogen
    volumes because it counts each isolate once rather than once per antibiotic.
    """
    return _load_silver_table(spark, data_dir, output, "pathogen_infection_coverage")


def silver_system_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the multi-section indicator reports, forward-filling section titles.

    Lines without a comma are titles. Each remaining line produces one row, labelled with the
    closest preceding title in its file, or with the file's first line if there is none.
    """
    return _load_silver_table(spark, data_dir, output, "system_indicators")


def silver_reporting_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the yearly counts of total, enrolled and reporting areas.

    Returns one row per data line. Quotes are not stripped, so quoted numbers are parsed as null.
    """
    return _load_silver_table(spark, data_dir, output, "cta_reporting_status")


def coverage_time_travel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the history of the silver coverage table as rows with validity intervals.

    Returns one row per file, parsed record and run of consecutive deliveries in which the record's
    occurrence count is unchanged. Use ``CoverageHistory.as_of`` for point-in-time queries.
    """
    lines, deliveries = read_tables(spark, data_dir, "landing_lines", "export_drops")
    history = CoverageHistory(spark, output or new_location(spark, "history"))
    history.rebuild(LandingTable(lines), deliveries)
    return history.read()


def coverage_quoted_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coverage exports as quoted CSV so that commas in names do not shift columns.

    Returns one row per data line, with its file path and line number. Lines with malformed quoting
    have null values and ``well_formed`` set to false.
    """
    return parse_quoted(read_table(spark, data_dir, "landing_lines"), MAPS)


def coverage_header_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coverage exports by header name to handle reordered columns.

    Returns one row per data line, with its file path and line number. CSV quoting is supported,
    and files without a header are parsed by position.
    """
    return parse_by_header(
        filter_by_family(read_table(spark, data_dir, "landing_lines"), MAPS), MAPS
    )


def wide_capacity_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide capacity reports to one row per area and year.

    Year columns vary between files, so the wide format cannot be filtered by year. Rows with a
    missing or unparseable count are kept with a null count.
    """
    return melt_capacity(read_table(spark, data_dir, "landing_lines"))


def dim_geography(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the geography dimension.

    Distinct area names from all years, including the empty string, get surrogate keys from 1 in
    code point order. Names are compared exactly, so each spelling is a separate member.
    """
    return _load_dimension(spark, data_dir, output, model.GEOGRAPHY)


def dim_infection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the infection dimension from the specimen codes in the coverage data.

    This is a conformed dimension shared by three facts, so one slicer filters them all. Surrogate
    keys are assigned from 1 in code point order.
    """
    return _load_dimension(spark, data_dir, output, model.INFECTION)


def dim_pathogen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the pathogen dimension.

    Members come from all years of the pathogen-by-antibiotic table. Surrogate keys are assigned
    from 1 in code point order.
    """
    return _load_dimension(spark, data_dir, output, model.PATHOGEN)


def dim_antibiotic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the antibiotic dimension, excluding empty names.

    An empty name means the row does not refer to a specific drug. All other names get surrogate
    keys from 1 in code point order.
    """
    return _load_dimension(spark, data_dir, output, model.ANTIBIOTIC)


def fact_country_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the coverage fact table by year, area and infection type.

    Returns one row per silver row in the reporting window, replacing names with surrogate keys and
    non-finite floats with null. Also writes both dimensions.
    """
    return _load_fact(spark, data_dir, output, model.COVERAGE_FACT)


def fact_global_pathogen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the monitoring fact table by year, infection type and pathogen.

    Returns one row per silver row in the reporting window. The dimensions come from other tables,
    so key lookups may find no match. Unmatched rows are kept so that they count towards totals.
    """
    return _load_fact(spark, data_dir, output, model.PATHOGEN_FACT)


def fact_global_amr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the resistance fact table, excluding rows without an antibiotic.

    Returns one row per remaining silver row in the reporting window, keyed by infection type,
    pathogen and antibiotic. Also writes all three dimensions.
    """
    return _load_fact(spark, data_dir, output, model.AMR_FACT)


def fact_system_capacity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the fact table of enrolment and reporting counts for the reporting window.

    Silver rows are copied unchanged. This fact can only be sliced by year.
    """
    return _load_fact(spark, data_dir, output, model.CAPACITY_FACT)


def coverage_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the coverage table, then upsert the delivered records into it.

    For each year, infection type and area, the last delivered line replaces all existing rows.
    Returns the full merged table with each row marked ``kept``, ``updated`` or ``inserted``.
    """
    coverage, deliveries = read_tables(spark, data_dir, "coverage_maps", "export_drops")
    target = MergedCoverage(spark, output or new_location(spark, "coverage"))
    target.store(coverage)
    target.merge(deliveries)
    return target.read().drop("infection_type")


def dim_geography_stable_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the geography dimension, then add newly delivered areas, preserving existing keys.

    A rebuild would reassign surrogate keys and invalidate the stored facts. New members get the
    next available keys instead and are flagged with ``is_new``.
    """
    source = Layer(spark, data_dir)
    gold = Layer.at(spark, output, "gold")
    geography = model.GEOGRAPHY
    existing = build_dimension(source.read(geography.source), geography)
    gold.overwrite(geography.table, existing.rows)
    extended = extend_dimension(
        gold, geography, parse_delivered_coverage(source.read("export_drops"))
    )
    return extended.rows.withColumn("is_new", col(geography.key) > existing.count)


def fact_new_year_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_WINDOW.last + 1,
) -> DataFrame:
    """Write the resistance fact, incrementally load a year twice and return yearly control totals.

    Loading a new year should not rewrite earlier years. The second load simulates a retry and must
    not create duplicates.
    """
    silver = Layer(spark, data_dir)
    gold = Layer.at(spark, output, "gold")
    write_gold(gold, build_star_schema(silver, [model.AMR_FACT]))
    for _ in range(2):
        load_year(silver, gold, year, (model.AMR_FACT,))
    return (
        gold.read(model.AMR_FACT.table)
        .groupBy("report_year")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(infection_id IS NULL OR pathogen_id IS NULL)").alias(
                "unkeyed_rows"
            ),
            expr(
                "sum(coalesce(infection_id, 0L) + coalesce(pathogen_id, 0L) + antibiotic_id)"
            ).alias("id_total"),
            avg("rate_median").alias("resistance_avg"),
        )
    )
