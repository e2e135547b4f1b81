"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve the
input columns. See the operators in :mod:`hazeline.llm` for how nulls, ties and duplicate rows are handled.

Stages leave the small-batch settings on the session because their results are evaluated lazily. :func:`run` restores
the original settings.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import tables
from hazeline.llm.decontamination import remove_contaminated
from hazeline.llm.jaccard import JaccardJoin
from hazeline.llm.language_id import filter_identified, train_classifier
from hazeline.llm.line_dedup import keep_novel_text
from hazeline.llm.queries import build_packing_manifest
from hazeline.scratch import Checkpoints, scratch_scope
from hazeline.session import session_settings

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Spark's default batch sizes suit narrow rows. With whole documents, each batch would use tens of megabytes per task.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def _with_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in _SMALL_BATCH_CONF.items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``lang`` labels and drop documents with no letters or no identifiable language."""
    return filter_identified(docs, train_classifier(docs))


@_with_small_batches
def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    deduplicated = keep_novel_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


@_with_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return JaccardJoin(docs).first_of_each_group()


@_with_small_batches
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, tables.load_benchmark(spark, sf_dir))


@_with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest that assigns every document piece to a 2048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet for the next stage."""
    docs = tables.load_documents(spark, sf_dir)
    checkpoints = Checkpoints("corpus")
    for _, stage in STAGES:
        with scratch_scope(), tables.shuffle_cleanup(spark), session_settings(
            spark, _SMALL_BATCH_CONF
        ):
            docs = checkpoints.save(stage(spark, docs, sf_dir))
    return docs
