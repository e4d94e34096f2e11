"""Tests for the raw archive. File contents and corruption are synthetic."""

from __future__ import annotations

import pytest

from petrilake.plans.archive import Archive
from petrilake.sources.landing import LandingTable
from tests.support import (
    BOM,
    assert_same_rows,
    make_deliveries,
    make_file_lines,
    snapshot_files,
    frame,
)

SAMPLE_DELIVERIES = make_deliveries(
    ("a b+%.csv", f"{BOM}é\r\nold"), ("empty.csv", ""), ("a b+%.csv", "new\n")
)


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    raw_archive = Archive(spark, str(tmp_path))
    raw_archive.add(frame(spark, "export_drops", SAMPLE_DELIVERIES[:2]))
    raw_archive.add(frame(spark, "export_drops", SAMPLE_DELIVERIES))
    return raw_archive


def test_add_is_idempotent_and_preserves_bytes(spark, archive, tmp_path):
    before = snapshot_files(tmp_path)
    archive.add(frame(spark, "export_drops", SAMPLE_DELIVERIES))
    assert snapshot_files(tmp_path) == before
    stored_bytes = [path.read_bytes() for path in sorted(tmp_path.rglob("*.raw"))]
    assert stored_bytes == [
        delivery["file_text"].encode() for delivery in SAMPLE_DELIVERIES
    ]
    assert archive.manifest().count() == len(SAMPLE_DELIVERIES)
    assert archive.damaged().isEmpty()


def test_replay_returns_point_in_time_snapshot(archive):
    assert_same_rows(archive.replay().numbered_lines(), [("a b+%.csv", 1, "new")])
    snapshot = archive.replay(landed_by=str(SAMPLE_DELIVERIES[1]["landed_at"]))
    assert_same_rows(
        snapshot.numbered_lines(), [("a b+%.csv", 1, "é"), ("a b+%.csv", 2, "old")]
    )


def test_corrupt_and_missing_files_are_detected_and_not_replayed(archive, tmp_path):
    next(tmp_path.rglob("2.raw")).write_bytes(b"NEW\n")
    next(tmp_path.rglob("0.raw")).unlink()
    assert_same_rows(archive.damaged().select("drop_id"), [(0,), (2,)])
    with pytest.raises(Exception, match="other bytes for delivery 2"):
        archive.replay()


def test_landed_files_are_verified_and_replayed_unless_superseded(
    spark, archive, tmp_path
):
    landed_lines = make_file_lines(
        "kept.csv", [f"{BOM}a", "", "b\r"]
    ) + make_file_lines("empty.csv", ["old"])
    archive.add_landed(LandingTable(frame(spark, "landing_lines", landed_lines)))
    expected = [*(line.values() for line in landed_lines[:3]), ("a b+%.csv", 1, "new")]
    assert_same_rows(archive.replay().numbered_lines(), expected)
    for chunk_path in tmp_path.glob("files/landed/*/*/*"):
        chunk_path.write_text("altered")
    assert_same_rows(
        archive.damaged().select("file_path"), [("kept.csv",), ("empty.csv",)]
    )
    with pytest.raises(Exception, match="other bytes for kept.csv"):
        archive.replay()
