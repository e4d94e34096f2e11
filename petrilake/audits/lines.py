"""Line-level landing audits. Loads never fail on bad input, so these report silent data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    exists,
    expr,
    get,
    inline,
    lit,
    split_part,
    substring_index,
    when,
)

from petrilake.functions import names, text
from petrilake.operators.grids import Record, computed_once
from petrilake.operators.parsing import (
    filter_data_lines,
    is_title,
    number_sections,
    parse_cells,
)
from petrilake.schemas import INT, TEXT
from petrilake.sources.families import (
    FAMILIES,
    INDICATORS,
    MAPS,
    FileFamily,
    filter_by_family,
    with_family,
)
from petrilake.sources.tables import Layer

# Markers that the exports use for intentionally missing numeric values.
_NULL_MARKERS = {"empty": "", "na": "NA", "dash": "-"}

# Matches a trivially valid numeric cell: a number too short to overflow, or a null marker.
_PLAIN_NUMBER = r"(?:[0-9]{1,9}+(?:\.[0-9]*+)?+|NA|-)?+"

QUARANTINED = "quarantined_lines"
ACCEPTED = "accepted_lines"


def _numeric_fields(family: FileFamily) -> Column:
    """Build an array literal with the name, position and type of the family's numeric fields."""
    field_structs = (
        f"named_struct('column_name', '{field.name}', 'place', {position}, "
        f"'is_int', {field.dataType == INT})"
        for position, field in enumerate(family.layout)
        if field.dataType != TEXT
    )
    return expr(f"array({', '.join(field_structs)})")


def _parse_number(cell: Column, is_int: Column) -> Column:
    return when(is_int, text.to_int(cell).cast("double")).otherwise(text.to_float(cell))


def _layout_metadata(family: FileFamily) -> Record:
    return {
        "width": len(family.layout),
        "number_fields": _numeric_fields(family),
        "quoted_numbers": family.quoted_numbers,
    }


def _select_loaded_lines(lines: DataFrame) -> DataFrame:
    """Select the lines of all six families in one scan, adding the ``record`` each load parses."""
    line = col("line_text")
    record = when(col("quoted_numbers"), text.strip_quotes(line)).otherwise(line)
    loaded_lines = with_family(lines, _layout_metadata).filter(
        col("family").isNotNull()
    )
    return loaded_lines.withColumn("record", record)


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that become silver rows."""
    is_section_title = (col("family") == INDICATORS.name) & is_title()
    is_data = text.is_data_line(col("line_text"), col("header_token"))
    return _select_loaded_lines(lines).filter(is_data & ~is_section_title)


def _is_plain_record() -> Column:
    """Check for the common case: a record with the expected cell count and only plain numbers."""

    def matches_layout(family: FileFamily) -> Column:
        cell_patterns = (
            "[^,]*+" if field.dataType == TEXT else _PLAIN_NUMBER
            for field in family.layout
        )
        return col("record").rlike(rf"\A{','.join(cell_patterns)}\z")

    return names.recode(
        col("family"),
        {family.name: matches_layout(family) for family in FAMILIES},
        None,
    )


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count each family's lines by outcome: blank, preamble, header or kept.

    A line is ``data_like`` if the last cell of its layout parses as a number. Data-like lines
    classified as preamble or header are real data dropped by the filters.
    """
    line = col("line_text")
    outcome = (
        when(text.is_blank(line), "blank")
        .when(text.is_preamble(line), "preamble")
        .when(line.contains(col("header_token")), "header")
        .otherwise("kept")
    )
    last_cell = split_part("record", lit(","), "width")
    ends_in_int = element_at("number_fields", -1)["is_int"]
    is_data_like = _parse_number(col("last_cell"), ends_in_int).isNotNull()
    return (
        _select_loaded_lines(lines)
        .withColumns({"outcome": outcome, "last_cell": last_cell})
        .groupBy("family", "outcome")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_path").alias("file_count"),
            count_if(is_data_like).alias("data_like"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its first validation error in ``fault``, or null if it is valid."""

    def is_unparseable(field: Column) -> Column:
        cell = get("cells", field["place"])
        is_null_marker = text.strip_space(cell).isin(*_NULL_MARKERS.values())
        return _parse_number(cell, field["is_int"]).isNull() & ~is_null_marker

    family = col("family")
    record = col("record")
    width = col("width")
    year = when(
        family == MAPS.name, names.year_from_file_name(col("file_name"))
    ).otherwise(text.to_int(substring_index(record, ",", 1)))
    error_code = (
        when(array_size("cells") < width, "too_few_cells")
        .when(array_size("cells") > width, "too_many_cells")
        .when(
            col("cells").isNotNull() & exists("number_fields", is_unparseable),
            "bad_number",
        )
        .when((family != INDICATORS.name) & year.isNull(), "no_year")
    )
    # Only records that fail the regex fast path are split and validated cell by cell.
    return (
        _filter_data_lines(lines)
        .withColumn("cells", when(~_is_plain_record(), text.split_cells(record)))
        .select(
            "file_path", "line_no", "family", error_code.alias("fault"), "line_text"
        )
    )


def quarantine_lines(
    lines: DataFrame, audit_layer: Layer
) -> tuple[DataFrame, DataFrame]:
    """Validate and write the data lines, then return the quarantined and accepted tables.

    They are the partitions ``table=quarantined_lines`` and ``table=accepted_lines`` of one write, so
    each line is validated once and lands in exactly one of them, and both are committed together.
    """
    target_table = when(col("fault").isNull(), ACCEPTED).otherwise(QUARANTINED)
    audit_layer.overwrite(
        "checked_lines", validate_lines(lines).withColumn("table", target_table)
    )
    checked_lines = audit_layer.read("checked_lines")
    return (
        checked_lines.filter(col("table") == QUARANTINED).drop("table"),
        checked_lines.filter(col("table") == ACCEPTED).drop("table", "fault"),
    )


def profile_numeric_cells(lines: DataFrame) -> DataFrame:
    """Profile each family's numeric columns: valid count, null counts by cause, and value range."""
    cell, value = col("cell"), col("value")
    cells = (
        _filter_data_lines(lines)
        .transform(computed_once, {"cells": text.split_cells(col("record"))})
        .select("family", "cells", inline("number_fields"))
        .withColumn("cell", get("cells", col("place")))
        .withColumn("value", _parse_number(cell, col("is_int")))
        .withColumn("rejected", when(value.isNull(), text.strip_space(cell)))
    )
    rejected = col("rejected")
    return cells.groupBy("family", "column_name").agg(
        count_if(cell.isNull()).alias("absent_cells"),
        *(
            count_if(rejected == marker).alias(f"{kind}_cells")
            for kind, marker in _NULL_MARKERS.items()
        ),
        count(value).alias("valid_cells"),
        count_if(~rejected.isin(*_NULL_MARKERS.values())).alias("unreadable_cells"),
        F.min(value).alias("least_value"),
        F.max(value).alias("greatest_value"),
    )


def build_section_index(lines: DataFrame) -> DataFrame:
    """Return one row per indicator report section. Data before the first title is section 0."""
    data_lines = filter_data_lines(filter_by_family(lines, INDICATORS), INDICATORS)
    return (
        parse_cells(number_sections(data_lines), INDICATORS)
        .groupBy("file_path", "section_no")
        .agg(
            F.max(when(is_title(), col("line_text"))).alias("title"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            count_if(~is_title()).alias("entry_count"),
            F.sum("percentage").alias("percentage_total"),
        )
    )
