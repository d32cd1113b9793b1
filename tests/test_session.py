from unittest.mock import Mock

import pytest

from feedmart.session import (
    materialize,
    run_concurrently,
    scratch_copy,
    new_scratch_path,
)
from feedmart.sources.hadoop import HadoopPath
from tests.builders import sorted_rows


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(session, "work").startswith("hdfs:///shared/feedmart-work-")
    assert new_scratch_path(session, "work") != new_scratch_path(session, "work")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session("yarn", None), "work")


def test_materialized_rows_are_read_from_files(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.inputFiles() and sorted_rows(materialized_df) == [
        (0,),
        (1,),
        (2,),
    ]


def test_scratch_copy_is_deleted_on_context_exit(spark):
    with scratch_copy(spark.range(3), "numbers") as scratch_df:
        assert scratch_df.count() == 3
        scratch_dir = HadoopPath(spark, scratch_df.inputFiles()[0].rpartition("/")[0])
        assert scratch_dir.names("*")
    assert not scratch_dir.names("*")


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
