"""Loaders for the text tables in a data directory, and checkpointing for the operators' intermediate results."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from hazeline.scratch import materialize
from hazeline.session import session_settings

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted after each action and Python gets small Arrow batches."""
    return session_settings(spark, _LOW_FOOTPRINT_CONF)


def checkpoint_frame(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` once to the shared checkpoint directory and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df, label)
