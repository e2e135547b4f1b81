"""Table and cluster size estimates used to choose join, partitioning and streaming strategies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Fixed size of each field in a Spark row, excluding any variable-length data.
_SLOT_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a stored table, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a stored table, once decoded, lies within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Files can be a hundred times smaller than their rows, so a table whose files are small enough is measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        estimate_size_bytes(df) <= threshold
        and _estimate_decoded_bytes(df) <= threshold
    )


def _estimate_decoded_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a table that is small on disk. The scan runs in a single task."""
    [(total_bytes,)] = (
        df.coalesce(1).selectExpr(f"sum({_fields_size_sql('', df.schema)})").collect()
    )
    return total_bytes or 0


def _fields_size_sql(prefix: str, schema: StructType) -> str:
    return " + ".join(
        _value_size_sql(f"{prefix}`{field.name}`", field.dataType) for field in schema
    )


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    size_sql = "0"
    if isinstance(data_type, StringType | BinaryType):
        size_sql = f"octet_length({value_sql})"
    elif isinstance(data_type, StructType):
        size_sql = _fields_size_sql(f"{value_sql}.", data_type)
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({value_sql}, 0L, (total, it) -> total + {_value_size_sql('it', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        size_sql = _value_size_sql(f"map_entries({value_sql})", ArrayType(entry_type))
    return f"{_SLOT_BYTES}L + coalesce({size_sql}, 0)"


def cluster_memory(spark: SparkSession) -> int:
    """Return the total Spark-managed heap memory across all executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def task_count(
    spark: SparkSession, total_size: float, min_per_task: float, max_per_task: float
) -> int:
    """Return a task count that aims to use all cores, targeting ``min_per_task`` to ``max_per_task`` in each task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / min_per_task)
    )
    return max(1, parallelism, math.ceil(total_size / max_per_task))
