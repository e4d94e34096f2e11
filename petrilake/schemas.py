"""Explicit schemas for all stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
BYTES = BinaryType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COVERAGE_METRICS = dict(
    bcis_per_million=FLOAT,
    total_isolates=INT,
    isolates_per_million=FLOAT,
    isolates_with_ast=INT,
    ast_result=FLOAT,
)
AREA_COUNTS = dict(ctas_reported=INT, ctas_ast_80=INT)
ISOLATE_COUNTS = dict(total_bcis=INT, total_bcis_ast=INT)
RATES = dict(
    rate_min=FLOAT, rate_q1=FLOAT, rate_median=FLOAT, rate_q3=FLOAT, rate_max=FLOAT
)
STATS = AREA_COUNTS | ISOLATE_COUNTS | RATES
FUNNEL_STAGES = dict(
    total_ctas=INT, enrolled_ctas=INT, reporting_any_bci=INT, reporting_80_ast=INT
)
INDICATOR_ENTRY = dict(status=TEXT, cta_count=INT, percentage=FLOAT)

BRONZE = {
    "landing_lines": schema(file_path=TEXT, line_no=LONG, line_text=TEXT),
    "export_drops": schema(
        drop_id=LONG, file_path=TEXT, landed_at=TIME, file_text=TEXT
    ),
    "archive_manifest": schema(
        drop_id=LONG, file_path=TEXT, landed_at=TIME, size_bytes=LONG, checksum=TEXT
    ),
    "landed_manifest": schema(
        file_path=TEXT, first_line=LONG, size_bytes=LONG, checksum=TEXT
    ),
}

SILVER = {
    "coverage_maps": schema(
        report_year=INT,
        infection_type=TEXT,
        raw_infection_type=TEXT,
        area_name=TEXT,
        **COVERAGE_METRICS,
    ),
    "macro_coverage": schema(
        report_year=INT, infection_type=TEXT, specimen=TEXT, **STATS
    ),
    "pathogen_antibiotic_coverage": schema(
        report_year=INT,
        specimen=TEXT,
        pathogen_name=TEXT,
        antibiotic_name=TEXT,
        **STATS,
    ),
    "pathogen_infection_coverage": schema(
        report_year=INT, specimen=TEXT, pathogen_name=TEXT, **STATS
    ),
    "system_indicators": schema(indicator_name=TEXT, **INDICATOR_ENTRY),
    "cta_reporting_status": schema(report_year=INT, **FUNNEL_STAGES),
}

GOLD = {
    "dim_year": schema(report_year=INT),
    "dim_geography": schema(geography_id=INT, area_name=TEXT),
    "dim_infection": schema(infection_id=INT, raw_infection_type=TEXT),
    "dim_pathogen": schema(pathogen_id=INT, pathogen_name=TEXT),
    "dim_antibiotic": schema(antibiotic_name=TEXT, antibiotic_id=INT),
    "fact_country_coverage": schema(
        report_year=INT, geography_id=INT, infection_id=INT, **COVERAGE_METRICS
    ),
    "fact_global_pathogen": schema(
        report_year=INT,
        infection_id=INT,
        pathogen_id=INT,
        **AREA_COUNTS,
        **ISOLATE_COUNTS,
        rate_median=FLOAT,
    ),
    "fact_global_amr": schema(
        report_year=INT,
        infection_id=INT,
        pathogen_id=INT,
        antibiotic_id=INT,
        **ISOLATE_COUNTS,
        **RATES,
    ),
    "fact_system_capacity": SILVER["cta_reporting_status"],
    "fact_current_indicators": SILVER["system_indicators"],
}

SUPPORTING = {
    "slicer_selections": schema(
        selection_id=LONG,
        report_years=ArrayType(INT),
        areas=ArrayType(TEXT),
        specimens=ArrayType(TEXT),
        pathogens=ArrayType(TEXT),
        antibiotics=ArrayType(TEXT),
    ),
    "landing_inventory": schema(
        file_path=TEXT,
        family=TEXT,
        name_year=INT,
        name_category=TEXT,
        line_count=LONG,
        data_lines=LONG,
    ),
    "checked_lines": schema(
        file_path=TEXT,
        line_no=LONG,
        family=TEXT,
        fault=TEXT,
        line_text=TEXT,
        table=TEXT,
    ),
    "ill_formed_lines": BRONZE["landing_lines"],
    "coverage_history": StructType(
        [
            *schema(file_path=TEXT),
            *SILVER["coverage_maps"],
            *schema(copies=LONG, valid_from=TIME, valid_to=TIME),
        ]
    ),
    "landing_manifest": schema(file_path=TEXT, line_count=LONG, fingerprint=TEXT),
    "member_sketches": schema(
        report_year=INT, row_count=LONG, pathogens=BYTES, pairs=BYTES
    ),
}

TABLES = BRONZE | SILVER | GOLD | SUPPORTING

# Partition column per table. Facts are partitioned by year so that a single year can be overwritten.
PARTITIONED_BY = {
    "fact_country_coverage": "report_year",
    "fact_global_pathogen": "report_year",
    "fact_global_amr": "report_year",
    "fact_system_capacity": "report_year",
    "checked_lines": "table",
}
