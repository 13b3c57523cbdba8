from itertools import islice
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from adrank.plans.dataset import Dataset
from adrank.runtime import (
    cached,
    run_concurrently,
    iterate_with_checkpoints,
    materialize,
    create_scratch_dir,
    scratch_scope,
    session_settings,
)
from adrank.sources import storage


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    df = materialize(spark.range(10))
    assert df.count() == 10
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(mock_spark, "rows")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]


def test_concurrent_writers_share_query_output_dir(spark, empty_dir):
    assert (
        len(set(run_concurrently(spark, Dataset(spark, empty_dir).path, ["table"] * 8)))
        == 1
    )


def test_cached_preserves_existing_cache(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            assert df.is_cached
        assert df.is_cached
    assert not df.is_cached


def test_session_settings_are_restored_after_failure(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), session_settings(spark, {key: "77"}):
        raise KeyError
    assert spark.conf.get(key) == original_value


def exists(df):
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_scratch_scope_cleans_up_all_but_retained_results(spark):
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            (temp_df,) = run_concurrently(spark, materialize, [spark.range(3)])
            retained_df = retain(temp_df)
        assert exists(retained_df) and not exists(temp_df)
    assert not exists(retained_df)


def test_remove_temp_dir_ignores_dirs_not_created_by_library(spark, tmp_path):
    storage.remove_temp_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_iteration_uses_at_most_two_checkpoint_dirs(spark):
    states = islice(
        iterate_with_checkpoints(
            spark.range(1), lambda df: df.selectExpr("id + 1 AS id")
        ),
        6,
    )
    checkpoints = [
        (state_df.first().id, Path(state_df.inputFiles()[0]).parent)
        for state_df in states
    ]
    assert [value for value, _ in checkpoints] == list(range(6))
    assert len({checkpoint_dir for _, checkpoint_dir in checkpoints}) == 2
