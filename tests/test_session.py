"""Tests for the checkpoint directory, materialization and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from martwright import session
from tests.support import collect_sorted_rows


def make_mock_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.getLocalProperty.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert session.new_scratch_path(spark, "job").startswith("hdfs:///shared/job-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_raises_when_checkpoint_dir_is_unset():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(make_mock_session("yarn"))


def test_local_mode_falls_back_to_default_checkpoint_dir():
    spark = make_mock_session("local[2]")
    checkpoint_dir = session.get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_materialization_preserves_rows(spark):
    df, count = session.materialize_and_aggregate(spark.range(3), F.count("*"))
    assert (collect_sorted_rows(df), count) == ([(0,), (1,), (2,)], 3)
    assert collect_sorted_rows(
        session.materialize_as_parquet(df)
    ) == collect_sorted_rows(df)


def test_failed_concurrent_task_does_not_cancel_others(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_scratch_cleanup_removes_only_files_written_by_job_threads(spark):
    out_of_scope_df = session.materialize_as_parquet(spark.range(1))
    with session.leaving_no_scratch(spark):
        (in_scope_df,) = session.run_concurrently(
            spark, lambda: session.materialize(spark.range(1))
        )
        scratch_files = [Path(urlparse(uri).path) for uri in in_scope_df.inputFiles()]
        assert scratch_files and all(path.exists() for path in scratch_files)
    assert not any(path.exists() for path in scratch_files)
    assert (
        collect_sorted_rows(out_of_scope_df)
        == collect_sorted_rows(session.materialize_as_parquet(out_of_scope_df))
        == [(0,)]
    )
