"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import tables
from hazeline.llm.decontamination import flag_contaminated
from hazeline.llm.jaccard import JaccardJoin
from hazeline.llm.language_id import identify_languages, train_classifier
from hazeline.llm.language_model import score_documents, train_language_model
from hazeline.llm.line_dedup import remove_repeated_blocks
from hazeline.llm.packing import tokenize_and_split, pack_pieces
from hazeline.llm.pii import find_personal_data, train_detector
from hazeline.llm.pii_candidates import VALIDATED_GENERATORS
from hazeline.llm.pii_examples import generate_synthetic_examples
from hazeline.llm.quality import score_quality
from hazeline.llm.sharding import Topology, assign_shards
from hazeline.llm.shingles import Similarity

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, spread across two regions of three racks each.

    ``grown_shard`` is the document's shard after a 25th is added. ``size`` and ``text_crc32`` describe the stored
    record, which consists of the UTF-8 text (empty if null) and an 8-byte id.
    """
    topology = Topology.uniform(regions=2, racks_per_region=3, shards_per_rack=4)
    digests_df = tables.load_documents(spark, data_dir).selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 8L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'key' AS law",
    )
    grown_shard = topology.grown("region-0", "rack-0").locate(
        F.col("doc_id").cast("long")
    )
    return assign_shards(digests_df, topology).withColumn("grown_shard", grown_shard)


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 2048-token sequences, with a checksum instead of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenize_and_split(documents, tokenizer_path, SEQUENCE_TOKENS)
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_packing_manifest` on the whole corpus."""
    return build_packing_manifest(tables.load_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    documents = tables.load_documents(spark, data_dir).withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    predictions_df = identify_languages(
        documents, train_classifier(documents.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, quality probability, failed rules and ``kept`` flag."""
    return score_quality(tables.load_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus. A tenth is ``held_out`` from training."""
    documents = tables.load_documents(spark, data_dir)
    held_out = _is_in_fold(0, 10)
    model = train_language_model(documents.filter(~held_out), order=3)
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, word for word or with other numbers, names and units."""
    return flag_contaminated(
        tables.load_documents(spark, data_dir), tables.load_benchmark(spark, data_dir)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate text by removing blocks of lines that already appear in an earlier document."""
    return remove_repeated_blocks(
        tables.load_documents(spark, data_dir).select("doc_id", "text")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans that match a validated format."""
    documents = tables.load_documents(spark, data_dir).select("doc_id", "text")
    pii_df = find_personal_data(
        documents, train_detector(generate_synthetic_examples(documents))
    )

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, it -> concat_ws(':', it.kind, it.start, it.`end`)), ',')"

    return pii_df.withColumn(
        "base", F.expr("filter(spans, it -> it.is_validated)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, it -> it.kind = '{kind}'))) AS n_{kind}"
            for kind, *_ in VALIDATED_GENERATORS
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose four-word shingles have at least 85% Jaccard similarity."""
    return JaccardJoin(
        tables.load_documents(spark, data_dir), Similarity(width=4, percent=85)
    ).groups()
