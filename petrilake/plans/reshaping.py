"""Parsers for what positional parsing mishandles: quoted commas, reordered and per-year columns.

Column positions are extracted from each file's header and joined back to its data lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    lit,
    min_by,
    posexplode,
    transform,
    when,
)

from petrilake.functions import text
from petrilake.functions.names import file_name
from petrilake.operators.joins import lookup_join, pinned
from petrilake.operators.parsing import filter_data_lines, parse_csv
from petrilake.sources.families import FileFamily, filter_by_family

CAPACITY_FILE = "Capacity by year_All.csv"
CAPACITY_HEADER_CELL = "Area"


def parse_quoted(lines: DataFrame, family: FileFamily) -> DataFrame:
    """Parse a file family's data lines as quoted CSV, keeping the file path and line number."""
    return parse_csv(
        filter_data_lines(filter_by_family(lines, family), family), family
    ).drop("line_text")


def _filter_content_lines(lines: DataFrame) -> DataFrame:
    line = col("line_text")
    return lines.filter(~text.is_preamble(line) & ~text.is_blank(line))


def _with_header_summary(
    lines: DataFrame, is_header: Column, **summary_exprs: Column
) -> DataFrame:
    """Evaluate ``summary_exprs`` on each file's first header and join to its non-header lines."""
    first_header = min_by("line_text", "line_no").alias("line_text")
    headers = lines.filter(is_header).groupBy("file_path").agg(first_header)
    summaries = pinned(headers.withColumns(summary_exprs).drop("line_text"))
    return lookup_join(lines.filter(~is_header), summaries, ["file_path"], usage=lines)


def parse_by_header(lines: DataFrame, family: FileFamily) -> DataFrame:
    """Parse a file family's lines as quoted CSV, resolving columns by header name.

    Names are matched case-insensitively on ASCII letters and digits, using the leftmost match. A
    line is a header if any cell matches the header token, and a file's first header applies to all
    its lines. Columns missing from the header are null. Files without a header are parsed by
    position and have ``has_header`` set to false.
    """
    line = col("line_text")
    headings = transform(
        text.split_csv(line), lambda cell: text.normalise_heading(cell)
    )
    is_header = (
        text.may_contain_heading(line, family.header_token)
        & text.is_csv(line)
        & array_contains(headings, family.header_token.lower())
    )
    expected = lit([heading.lower().replace("_", "") for heading in family.headings])
    positions = transform(
        expected, lambda name: array_position(headings, name).cast("int") - 1
    )
    data_lines = _with_header_summary(
        _filter_content_lines(lines), is_header, places=positions
    ).withColumns(
        {
            "has_header": col("places").isNotNull(),
            "places": coalesce("places", lit(list(range(len(family.layout))))),
        }
    )
    return parse_csv(data_lines, family, col("places")).drop(
        "line_text", "places", "cell_count"
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines with malformed quoting, which :func:`parse_by_header` cannot parse."""
    return _filter_content_lines(lines).filter(~text.is_csv(col("line_text")))


def melt_capacity(lines: DataFrame) -> DataFrame:
    """Unpivot the wide capacity reports to one row per data line and year column.

    Year columns are identified from each file's first header. Files without one produce no rows.
    """
    cells = text.split_cells(text.strip_quotes(col("line_text")))
    years = transform(
        cells, lambda cell: when(cell.rlike(r"\A[0-9]{4}\z"), cell).cast("int")
    )
    capacity_lines = _filter_content_lines(
        lines.filter(file_name("file_path") == CAPACITY_FILE)
    )
    return (
        _with_header_summary(
            capacity_lines, cells[0] == CAPACITY_HEADER_CELL, years=years
        )
        .withColumn("cells", cells)
        .select(
            "file_path", "line_no", "cells", posexplode("years").alias("place", "year")
        )
        .filter(col("year").isNotNull())
        .select(
            "file_path",
            "line_no",
            (col("place") + 1).alias("cell_no"),
            col("cells")[0].alias("area_name"),
            col("year").alias("report_year"),
            text.to_int(get("cells", col("place"))).alias("laboratories"),
        )
    )
