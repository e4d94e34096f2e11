"""Tests for writing many small text files and reading them back by file family."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

from pyarrow.fs import LocalFileSystem

from petrilake.sources import families, raw_files
from petrilake.sources.landing import unpacked
from tests.support import assert_same_rows, make_file_lines, frame


def test_parent_folder_is_created_once_for_multiple_files(tmp_path):
    filesystem = Mock(wraps=LocalFileSystem())
    folder = tmp_path / "north" / "maps"
    for name in "abc":
        raw_files.put_file(filesystem, f"{folder}/{name}", iter([name.encode(), b"!"]))
    assert filesystem.create_dir.call_count == 1
    assert sorted(file.read_text() for file in folder.iterdir()) == ["a!", "b!", "c!"]


def test_family_pattern_matches_encoded_file_names(spark):
    names = ["a b.csv", "a%20b.csv", "a+b (1).csv", "é:b.csv", "_a.csv"]
    rows = [row for name in names for row in make_file_lines(f"north/{name}", [name])]
    with unpacked(frame(spark, "landing_lines", rows)) as staged:
        for name in names:
            (lines_df,) = staged.parts(replace(families.MAPS, pattern=name))
            assert_same_rows(lines_df, [(f"north/{name}", 1, name)])
