"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a DataFrame there as Parquet truncates its lineage. The resulting table survives executor loss, supports
column pruning downstream, and gives Spark accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.folders import ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="hazeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a directory that is deleted when the enclosing :func:`scratch_scope`, or else the application, exits."""
    folder = ManagedFolder(spark, shared_root(spark), f"hazeline-{label}")
    folder.remove_at_exit()
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in a long-running stream."""
    created_folders: list[ManagedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back. ``options`` are passed to the Parquet writer."""
    return _write_and_reload(df, scratch_folder(df.sparkSession, label), options)


class Checkpoints:
    """Checkpoints for the state of an iterative computation. Each one replaces the previous one.

    They belong to the scope in which the loop started, so each iteration may have its own :func:`scratch_scope`.
    """

    def __init__(self, label: str) -> None:
        self._label = label
        self._context = copy_context()
        self._current: ManagedFolder | None = None

    def save(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint ``state_df`` and delete the previous checkpoint."""
        previous_folder, self._current = self._current, self._context.run(
            scratch_folder, state_df.sparkSession, self._label
        )
        checkpointed_df = _write_and_reload(state_df, self._current)
        if previous_folder is not None:
            previous_folder.remove()
        return checkpointed_df


def _write_and_reload(
    df: DataFrame, folder: ManagedFolder, options: Mapping[str, str] | None = None
) -> DataFrame:
    df.write.options(**(options or {})).mode("append").parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
