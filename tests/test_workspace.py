"""Tests for intermediate storage, caching and collect limits."""

from pathlib import Path
from unittest import mock

import pytest

from tripflow import workspace
from tripflow.sources.files import FileSystemDirectory


def session_without_shared_folder(master: str) -> mock.Mock:
    spark = mock.Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.resolve_output_dir(spark).startswith(checkpoint_dir)
    assert workspace.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert workspace.get_shared_dir(session_without_shared_folder("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session_without_shared_folder("yarn"))


def test_scratch_dir_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with FileSystemDirectory(spark, str(tmp_path)).scratch() as path:
        Path(path, "staged").touch()
    assert [entry.name for entry in tmp_path.iterdir()] == ["kept"]


def test_small_cached_batch_coalesces_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    with workspace.cached(
        session.range(100).selectExpr("id % 50").distinct()
    ) as batch_df:
        assert batch_df.count() == 50
        assert batch_df.select("*").rdd.getNumPartitions() == 1


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(workspace.collect_bounded(spark.range(5), "things", limit=5)) == 5
    with pytest.raises(ValueError, match="at most 5 things"):
        workspace.collect_bounded(spark.range(6), "things", limit=5)
