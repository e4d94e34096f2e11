from __future__ import annotations

import os
import time

import pytest

from petrilake.sources.inbox import read_inbox_stream
from petrilake.sources.tables import MAX_FILE_AGE_CONF
from tests.support import settings

SECONDS_PER_DAY = 24 * 60 * 60


@pytest.mark.parametrize(
    "chosen, expected",
    [
        ({}, ["ancient", "first", "late"]),
        ({MAX_FILE_AGE_CONF: "30d"}, ["first", "late"]),
    ],
    ids=["for good", "for 30 days"],
)
def test_old_files_are_ignored_only_when_max_file_age_is_set(
    spark, tmp_path, chosen, expected
):
    inbox = tmp_path / "inbox"
    output_path = str(tmp_path / "output")

    def upload(name: str, days_old: int) -> None:
        file = inbox / f"upload-{name}" / name
        file.parent.mkdir(parents=True)
        file.write_text("text")
        os.utime(file, (time.time() - days_old * SECONDS_PER_DAY,) * 2)

    def process_available_files() -> None:
        with settings(spark, chosen):
            writer = read_inbox_stream(spark, str(inbox)).writeStream.trigger(
                availableNow=True
            )
        writer.start(
            output_path, checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()

    upload("first", days_old=0)
    process_available_files()
    upload("late", days_old=20)
    upload("ancient", days_old=400)
    process_available_files()
    assert (
        sorted(row.file_path for row in spark.read.parquet(output_path).collect())
        == expected
    )
