"""Extract metadata from file names, and label and clean dimension member names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    decode,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    unhex,
    when,
)

# Maps specimen codes to infection types.
INFECTION_LABELS = {
    "URINE": "Urinary tract",
    "UROGENITAL": "Gonorrhoea",
    "STOOL": "Gastrointestinal",
    "BLOOD": "Bloodstream",
}

# Maps area names mis-encoded by the export portal to the spellings stored in silver.
AREA_REPAIRS = {"C<U+00F4>te d<U+2019>Ivoire": "Côte dIvoire"}

# NUL and surrogate code points are not valid text, so their escapes are not decoded.
_ESCAPE = r"<U\+(?!0000|[Dd][89A-Fa-f])[0-9A-Fa-f]{4}>"


def file_name(path: Column | str) -> Column:
    """Return the last segment of a slash-separated path."""
    return substring_index(path, "/", -1)


def network(path: Column | str) -> Column:
    """Return a file's reporting network, which is the first segment of its path."""
    return substring_index(path, "/", 1)


def year_from_file_name(name: Column) -> Column:
    """Return the year from a file name such as ``coverage_2023-URINE.csv``, or null."""
    return nullif(regexp_extract(name, r"_(\d{4})-", 1), lit("")).cast("int")


def specimen_from_file_name(name: Column) -> Column:
    """Return the specimen code from a file name such as ``coverage_2023-URINE.csv``, or ``''``."""
    return regexp_extract(name, r"-([A-Z]+)\.csv", 1)


def recode(
    code: Column, labels: Mapping[str, Column | str], default: Column | str | None
) -> Column:
    """Map a code to its label, falling back to ``default`` for unmapped codes."""
    return coalesce(
        *(when(code == key, label) for key, label in labels.items()), lit(default)
    )


def repair_area(name: Column, replacements: Mapping[str, str] = AREA_REPAIRS) -> Column:
    """Replace known mis-encoded spellings in an area name."""
    for garbled, replacement in replacements.items():
        name = replace(name, lit(garbled), lit(replacement))
    return name


def count_escapes(name: Column) -> Column:
    """Count the escape sequences that :func:`decode_escapes` replaces."""
    return regexp_count(name, lit(_ESCAPE))


def decode_escapes(name: Column) -> Column:
    """Decode Unicode escapes such as ``<U+00E9>`` in a single pass."""

    def decode_token(token: Column) -> Column:
        character = decode(unhex(token.substr(4, 4)), "UTF-16BE")
        return when(token.rlike(_ESCAPE), character).otherwise(token)

    tokens = regexp_extract_all(name, lit(f"{_ESCAPE}|[^<]++|<"), 0)
    decoded = array_join(transform(tokens, decode_token), "")
    return when(name.contains("<U+"), decoded).otherwise(name)
