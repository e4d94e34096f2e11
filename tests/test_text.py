"""Tests for parsing lines, CSV fields, numbers and names. All malformed input is synthetic."""

from __future__ import annotations

import csv
import itertools
import re

import pytest
from pyspark.sql.functions import col, struct, transform, when

from petrilake.functions import names, text
from tests.support import BOM, settings


def evaluate_column_function(spark, function, inputs) -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], "input string")
    return dict(df.select("input", function(col("input"))).collect())


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_is_independent_of_ansi_mode(spark, ansi):
    invalid_cases = dict.fromkeys(
        ["", "NA", "-", ".", "NaN", "Inf", "1f", "0x1A", "1 2", '"7"', None]
    )
    int_cases = {"12": 12, " +7\t": 7, "-12.7": -12, "5.": 5, ".5": None, "1e+05": None}
    int_cases |= {"2147483647": 2**31 - 1, "2147483648": None, **invalid_cases}
    float_cases = {
        "5": 5.0,
        " .5 ": 0.5,
        "-5.25": -5.25,
        "1e+05": 1e5,
        "1e39": None,
        **invalid_cases,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(spark, text.to_int, int_cases) == int_cases
        assert (
            evaluate_column_function(spark, text.to_float, float_cases) == float_cases
        )


def test_split_lines_splits_only_on_crlf_lf_and_cr(spark):
    def reference_split_lines(content: str) -> list[str]:
        lines = re.split("\r\n|\n|\r", content.removeprefix(BOM))
        return lines if lines[-1] else lines[:-1]

    texts = generate_all_strings(f"a\r\n{BOM}\N{LINE SEPARATOR}", 5)
    assert evaluate_column_function(spark, text.split_lines, texts) == {
        content: reference_split_lines(content) for content in texts
    }


def test_quoted_field_parsing_matches_csv_module(spark):
    def parse_fields(line):
        return when(
            text.is_csv(line), transform(text.split_csv(line), text.unquote_csv)
        )

    parsed = evaluate_column_function(
        spark, parse_fields, generate_all_strings('a",', 6)[1:]
    )
    assert parsed['"a,",a'] == ["a,", "a"]
    assert parsed['a"a'] is parsed['"a'] is parsed['"a"a'] is None
    for line, fields in parsed.items():
        assert fields is None or fields == next(csv.reader([line], strict=True))


def test_is_data_line_rejects_preamble_header_and_blank_lines(spark):
    expected = dict.fromkeys(
        ["", " \t", "Filters", "a filter: b", "Year,A", "1,Yearnella"], False
    )
    expected |= dict.fromkeys(["2020,a", "filters", "year", "\N{NO-BREAK SPACE}"], True)
    assert (
        evaluate_column_function(
            spark, lambda line: text.is_data_line(line, "Year"), expected
        )
        == expected
    )


def test_extracts_first_year_and_specimen_from_file_name(spark):
    def extract_year_and_specimen(path):
        name = names.file_name(path)
        return struct(
            names.year_from_file_name(name), names.specimen_from_file_name(name)
        )

    expected = {
        "n/maps_2023-URINE.csv": (2023, "URINE"),
        "n_2001-STOOL.csv/maps.csv": (None, ""),
        "maps_2019-x_2022-A.csv-B.csv": (2019, "A"),
        "maps_2020-Blood.csv": (2020, ""),
    }
    assert (
        evaluate_column_function(spark, extract_year_and_specimen, expected) == expected
    )


def test_escapes_are_decoded_once(spark):
    expected = {
        "Caf<U+00e9>": "Café",
        "<U+003C>U+0041>": "<U+0041>",
        "<<U+0041>": "<A",
        "": "",
    }
    expected |= {
        unchanged: unchanged
        for unchanged in ["<U+0000>", "<U+D800>", "<U+12>", "<U+1F9EA>"]
    }
    assert evaluate_column_function(spark, names.decode_escapes, expected) == expected
