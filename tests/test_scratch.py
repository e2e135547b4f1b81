"""Tests that intermediate tables use the shared directory and cleanup only deletes library-owned directories."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from hazeline.scratch import Checkpoints, materialize, scratch_scope, shared_root
from hazeline.session import run_in_parallel, session_settings


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_checkpoint_dir(spark):
    assert get_table_dir(materialize(spark.range(3), "numbers")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope():
        scoped_dirs = run_in_parallel(
            spark, [lambda: get_table_dir(materialize(unscoped_df, "inside"))] * 2
        )
        assert all(table_dir.exists() for table_dir in scoped_dirs)
    assert not any(table_dir.exists() for table_dir in scoped_dirs)
    assert unscoped_df.count() == 3


def test_only_latest_checkpoint_is_retained(spark):
    checkpoints = Checkpoints("loop")
    first_df = checkpoints.save(spark.range(3))
    first_dir = get_table_dir(first_df)
    assert checkpoints.save(first_df.filter("id > 0")).count() == 2
    assert not first_dir.exists()


def test_session_settings_are_restored_after_exception(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": 77, "spark.unset": 1}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.unset", None),
    ) == (original_partitions, None)
