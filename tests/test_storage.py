"""Tests for commits, keyed tables and the shared working folder."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from petrilake.schemas import schema
from petrilake.sources import workspace


def test_temporary_folder_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_CONF))
    with workspace.temporary_folder(spark) as location:
        assert checkpoint_dir in Path(location).parents and Path(location).is_dir()
    assert checkpoint_dir.is_dir() and not Path(location).exists()


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_CONF):
        workspace.get_shared_folder(mock_spark)
