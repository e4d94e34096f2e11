"""Tests for temporary folder cleanup in the shared workspace."""

from __future__ import annotations

from pathlib import Path

import pytest

from petrilake.sources.workspace import temporary_folder
from tests.sample_exports import write_landing_files
from tests.support import stage_sizes

MANY_FILES = {f"net {n}%/{k}.csv": "" for n in range(50) for k in range(100)}


def test_large_temporary_folder_is_removed_by_multiple_tasks(spark):
    with stage_sizes(spark) as task_counts, temporary_folder(spark) as location:
        write_landing_files(
            Path(location, "all"), MANY_FILES | {"loose.csv": "", ".draft": ""}
        )
    assert task_counts == [3] and not Path(location).exists()


def test_small_temporary_folder_is_removed_without_spark_job(spark):
    with stage_sizes(spark) as task_counts, temporary_folder(spark) as location:
        write_landing_files(Path(location))
    assert not task_counts and not Path(location).exists()


def test_cleanup_does_not_follow_symlinks(spark, tmp_path):
    with temporary_folder(spark) as location:
        Path(location, "link").symlink_to(write_landing_files(tmp_path, MANY_FILES))
    assert not Path(location).exists()
    assert len(list(tmp_path.rglob("*.csv"))) == len(MANY_FILES)


def test_temporary_folder_is_removed_after_exception(spark):
    with pytest.raises(InterruptedError), temporary_folder(spark) as location:
        write_landing_files(Path(location))
        raise InterruptedError
    assert not Path(location).exists()
