"""Tests for reading landing folders and converting between raw files and packed tables."""

from __future__ import annotations

import gzip
import itertools
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from petrilake.plans.silver import cleanse, load_silver
from petrilake.schemas import SILVER
from petrilake.sources import families, raw_files
from petrilake.sources.landing import (
    LandingFolder,
    DeliveryOverlay,
    restore_folder,
    unpacked,
)
from tests import awkward_tables
from tests.sample_exports import FILES, INDICATOR_FILE, write_landing_files, maps_file
from tests.support import (
    assert_same_rows,
    make_deliveries,
    make_file_lines,
    frame,
    settings,
)


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 500])
def test_restore_and_pack_round_trip_preserves_lines(spark, tmp_path, whole_file_bytes):
    rows = awkward_tables.ROWS["landing_lines"]
    folder = tmp_path / "zone [1] 100%+"
    restore_folder(frame(spark, "landing_lines", rows), str(folder))
    packed_rows = (
        LandingFolder(spark, str(folder), whole_file_bytes).numbered_lines().collect()
    )

    def sort_lines(lines) -> list[tuple[str, str]]:
        sorted_lines = sorted(
            lines, key=lambda line: (line["file_path"], line["line_no"])
        )
        return [(line["file_path"], line["line_text"]) for line in sorted_lines]

    assert sort_lines(packed_rows) == sort_lines(rows)
    assert list(tmp_path.iterdir()) == [folder], "a path from the data left the folder"


def test_large_file_is_staged_in_chunks_and_restored_as_one_file(spark, tmp_path):
    lines_df = spark.range(1, 70_000).selectExpr(
        "'a/long.csv' AS file_path", "id AS line_no", "string(id) AS line_text"
    )
    with unpacked(lines_df) as staged:
        assert len(next(staged.parts()).inputFiles()) == 3
        packed_df = staged.numbered_lines()
    assert (
        packed_df.count() == packed_df.intersect(lines_df).count() == lines_df.count()
    )
    restore_folder(lines_df, str(tmp_path))
    assert (tmp_path / "a" / "long.csv").read_text().split() == list(
        map(str, range(1, 70_000))
    )


def test_task_failure_mid_write_does_not_corrupt_output(spark, tmp_path, monkeypatch):
    original_put_file = raw_files.put_file

    def fail_on_first_attempt(filesystem, path, chunks) -> None:
        def truncate_and_fail():
            yield next(iter(chunks))[:3]
            raise OSError("made-up loss of an executor")

        original_put_file(
            filesystem,
            path,
            chunks if TaskContext.get().attemptNumber() else truncate_and_fail(),
        )

    monkeypatch.setattr(raw_files, "put_file", fail_on_first_attempt)
    lines_df = frame(
        spark, "landing_lines", make_file_lines("a/b.csv", ["first", "second"])
    )
    restore_folder(lines_df, str(tmp_path))
    assert list(tmp_path.rglob(".draft-*")), "no task died"
    assert_same_rows(
        LandingFolder(spark, str(tmp_path)).numbered_lines(), lines_df.collect()
    )


def test_section_titles_are_forward_filled_across_file_splits(spark, tmp_path):
    sizes = [3, 2000, 0, 1, 700]
    sections = [
        [f"Title {n}", *[f"Available,{n},1"] * size] for n, size in enumerate(sizes)
    ]
    write_landing_files(
        tmp_path, {INDICATOR_FILE: "\r\n".join(itertools.chain(*sections))}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        folder = LandingFolder(spark, str(tmp_path), whole_file_bytes=1000)
        (lines_df,) = folder.parts()
        assert lines_df.rdd.getNumPartitions() > 10
        entries_df = cleanse(lines_df, families.INDICATORS)
    assert_same_rows(
        entries_df.groupBy("indicator_name", "cta_count").count(),
        [(f"Title {n}", n, size) for n, size in enumerate(sizes) if size],
    )


def test_reads_gzip_compressed_exports(spark, tmp_path):
    (tmp_path / "Global maps a_2020-URINE.csv.gz").write_bytes(
        gzip.compress(b"Brava,1,2\n")
    )
    records_df = cleanse(
        LandingFolder(spark, str(tmp_path)).numbered_lines(), families.MAPS
    )
    assert_same_rows(records_df.select("report_year", "area_name"), [(2020, "Brava")])


def test_files_of_other_families_are_never_opened(spark, tmp_path):
    # The .gz file is deliberately invalid gzip, so reading it would fail.
    write_landing_files(
        tmp_path, {maps_file(2020, "BLOOD"): "Brava,1\n", "stray.csv.gz": "plain text"}
    )
    assert (
        LandingFolder(spark, str(tmp_path)).numbered_lines(families.MAPS).count() == 1
    )


def test_latest_deliveries_replace_add_and_truncate_files(spark, tmp_path):
    folder = LandingFolder(
        spark,
        write_landing_files(
            tmp_path, dict.fromkeys(["kept", "revised", "gone"], "old")
        ),
    )
    deliveries = make_deliveries(
        ("revised", "first"), ("revised", "a\nb"), ("gone", ""), ("added", "new")
    )
    assert_same_rows(
        DeliveryOverlay(
            folder, frame(spark, "export_drops", deliveries)
        ).numbered_lines(),
        [
            ("kept", 1, "old"),
            ("revised", 1, "a"),
            ("revised", 2, "b"),
            ("added", 1, "new"),
        ],
    )


def test_batched_listing_matches_unbatched_listing(spark, tmp_path):
    extra_files = {
        f"south/{maps_file(year, 'URINE')}": "Alba,1" for year in range(2010, 2019)
    }
    location = write_landing_files(
        tmp_path / "landing", FILES | extra_files | {"_uploading/x": "", ".draft": "x"}
    )
    unbatched = LandingFolder(spark, location)
    batched = LandingFolder(spark, location, most_listed=6)
    batch_sizes = [len(part.inputFiles()) for part in batched.parts()]
    assert max(batch_sizes) <= 6 and sum(batch_sizes) == len(FILES | extra_files)
    assert batched.signature() == unbatched.signature()
    expected, actual = (
        load_silver(spark, source, f"{tmp_path}/{id(source)}")
        for source in (unbatched, batched)
    )
    for table in SILVER:
        assert_same_rows(actual.read(table), expected.read(table).collect(), table)


def test_staging_preserves_invalid_paths_and_special_characters(spark):
    long_name = f"n/{'é' * 200}/Global maps {'_' * 300}_2020-URINE.csv"
    paths = ["n", "n/l", "n/l/x.csv", long_name, "nul\0:/\uf000/\uf000d", "line\nend"]
    texts = ["a\rb", "c\r\n", "\uf000n\uf000", ""]
    lines_df = frame(
        spark,
        "landing_lines",
        sum((make_file_lines(path, texts) for path in paths), []),
    )
    with unpacked(lines_df, most_listed=8) as staged:
        assert_same_rows(staged.numbered_lines(), lines_df.collect())
        maps_df = staged.numbered_lines(families.MAPS)
    assert_same_rows(maps_df.select("file_path").distinct(), [(long_name,)])


def test_filesystem_unsupported_by_pyarrow_raises_clear_error(spark):
    lines_df = frame(spark, "landing_lines", make_file_lines("a.csv", ["x"]))
    with pytest.raises(OSError, match="need PyArrow to reach madeup://"):
        raw_files.write_text_files(
            lines_df, SimpleNamespace(location="madeup://host/shared folder")
        )


def test_landed_files_are_never_overwritten(spark, tmp_path):
    lines_df = frame(spark, "landing_lines", make_file_lines("a.csv", ["new"]))
    with pytest.raises(FileExistsError):
        restore_folder(lines_df, write_landing_files(tmp_path, {"a.csv": "old"}))


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, str(tmp_path / "mistyped"))
