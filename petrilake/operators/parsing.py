"""Parse the lines of export files into typed records."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, when
from pyspark.sql.types import DataType

from petrilake.functions import text
from petrilake.operators.ordered import (
    Ordering,
    forward_fill,
    integer_block,
    running_sums,
)
from petrilake.schemas import FLOAT, INT, TEXT
from petrilake.sources.families import FileFamily


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to the given type, returning null for unparseable numbers."""
    if data_type == INT:
        return text.to_int(cell)
    return text.to_float(cell) if data_type == FLOAT else cell


def filter_data_lines(lines: DataFrame, family: FileFamily) -> DataFrame:
    """Drop blank lines, preamble lines and the file family's header."""
    return lines.filter(text.is_data_line(col("line_text"), family.header_token))


@cache
def _typed_cells(family: FileFamily) -> dict[str, Column]:
    columns = {}
    for position, field in enumerate(family.layout):
        cell = get("_cells", position)
        if field.dataType == TEXT and not family.quoted_numbers:
            cell = text.strip_quotes(cell)
        columns[field.name] = cast_cell(cell, field.dataType)
    return columns


def parse_cells(lines: DataFrame, family: FileFamily) -> DataFrame:
    """Split lines on every comma and add the columns of the family's schema by position.

    Missing cells are null, extra cells are ignored, and malformed cells never fail the job.
    """
    line = col("line_text")
    cells = text.split_cells(text.strip_quotes(line) if family.quoted_numbers else line)
    return (
        lines.withColumn("_cells", cells)
        .withColumns(_typed_cells(family))
        .drop("_cells")
    )


def parse_csv(
    lines: DataFrame, family: FileFamily, positions: Column | None = None
) -> DataFrame:
    """Parse lines like :func:`parse_cells`, but without splitting on commas inside quotes.

    Also adds ``well_formed`` and ``cell_count``. Lines with malformed quoting are not parsed: every
    added column except ``well_formed`` is null. ``positions`` optionally gives the index of each
    schema column, for lines whose column order differs from the schema.
    """
    line = col("line_text")
    well_formed = col("well_formed")
    tokenized = lines.withColumn("well_formed", text.is_csv(line)).withColumn(
        "_cells", when(well_formed, text.split_csv(line))
    )
    unquoted_columns = {
        field.name: text.unquote_csv(
            get("_cells", i if positions is None else positions[i])
        )
        for i, field in enumerate(family.layout)
    }
    typed_columns = {
        field.name: cast_cell(col(field.name), field.dataType)
        for field in family.layout
    }
    return (
        tokenized.withColumns({"cell_count": array_size("_cells"), **unquoted_columns})
        .withColumns(typed_columns)
        .drop("_cells")
    )


def file_order() -> Ordering:
    """Return an ordering by line number within each file."""
    return Ordering(("file_path",), integer_block(col("line_no")), "line_no")


def is_title() -> Column:
    """Return whether a stacked report line is a section title. Unlike data, titles have no comma."""
    return ~col("line_text").contains(",")


def unstack_sections(lines: DataFrame, title_col: str) -> DataFrame:
    """Forward-fill section titles of stacked reports into ``title_col`` and drop the title lines.

    Lines before a report's first title use the text of its first line as their title.
    """
    line = col("line_text")
    filled = forward_fill(
        lines, file_order(), title_col, when(is_title(), line), opening=line
    )
    return filled.filter(~is_title())


def number_sections(lines: DataFrame) -> DataFrame:
    """Add ``section_no``, the report's running count of titles up to and including the line."""
    numbered = running_sums(lines, file_order(), section_no=is_title().cast("int"))
    return numbered.drop("section_no_total")
