"""Parse exported text into lines, cells and numbers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    when,
)

from petrilake.functions.arithmetic import finite_or_null

# Tokens that mark the preamble, where the export portal lists active filters above the header.
PREAMBLE_TOKENS = ("Filters", "filter:")

_WHITE_SPACE = " \t\n\x0b\f\r"

# All repeating quantifiers below are possessive, so matching takes linear time and constant stack
# space even on multi-kilobyte footnotes.
_INT = r"\A\s*+[+-]?[0-9]++(?:\.[0-9]*+)?\s*+\z"
_FLOAT = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_LINE = r"(?:\A\ufeff)?+(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"
_CSV_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(text: Column) -> Column:
    """Split file contents into an array of lines, matching Spark's text reader.

    One leading byte order mark is dropped, lines end at CRLF, LF or CR, and a trailing line
    terminator does not produce an extra empty line.
    """
    return regexp_extract_all(text, lit(_LINE), 1)


def strip_space(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def strip_quotes(text: Column) -> Column:
    """Remove all double quotes."""
    return replace(text, lit('"'))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def is_blank(line: Column) -> Column:
    return line.rlike(r"\A\s*+\z")


def is_preamble(line: Column) -> Column:
    first_token, second_token = PREAMBLE_TOKENS
    return line.contains(first_token) | line.contains(second_token)


def is_header(line: Column, header_token: Column | str) -> Column:
    return line.contains(header_token) & ~is_preamble(line)


def is_data_line(line: Column, header_token: Column | str) -> Column:
    """Check that a line is not a blank, preamble or header line.

    Tokens match anywhere in the line, so data lines that contain one are also dropped. The
    dropped-line audit reports how often that happens.
    """
    return ~(is_preamble(line) | line.contains(header_token) | is_blank(line))


def normalise_header(line: Column) -> Column:
    """Lowercase a header line, keeping only ASCII letters, digits and commas."""
    return ascii_lower(regexp_replace(line, "[^A-Za-z0-9,]++", ""))


def normalise_heading(cell: Column) -> Column:
    """Lowercase a cell, keeping only ASCII letters and digits."""
    return lower(regexp_replace(cell, "[^A-Za-z0-9]++", ""))


def may_contain_heading(line: Column, heading: str) -> Column:
    """Cheaply pre-filter for lines with a cell matching the heading after normalisation.

    False positives are possible, but false negatives are not.
    """
    return line.rlike("(?i)" + "[^a-z0-9]*+".join(heading))


def split_cells(line: Column) -> Column:
    """Split a line on every comma, including commas inside quotes."""
    return split(line, ",")


def is_csv(line: Column) -> Column:
    """Check whether a line is well-formed CSV.

    Each cell must either contain no quotes or commas, or be quoted with inner quotes doubled.
    """
    return line.rlike(rf"\A{_CSV_CELL}(?:,{_CSV_CELL})*+\z")


def split_csv(line: Column) -> Column:
    """Split a line that passes :func:`is_csv` into cells, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_CELL}),"), 1)


def unquote_csv(cell: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_csv` cell and unescape doubled quotes."""
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def to_int(cell: Column) -> Column:
    """Parse a cell as a 32-bit integer, truncating any fraction. Return null if invalid."""
    return when(cell.rlike(_INT), substring_index(cell, ".", 1)).try_cast("int")


def to_float(cell: Column) -> Column:
    """Parse a cell as a finite 32-bit float.

    Invalid values such as ``NA``, ``-``, ``NaN`` and ``1f`` become null.
    """
    return when(cell.rlike(_FLOAT), finite_or_null(cell.try_cast("float")))
