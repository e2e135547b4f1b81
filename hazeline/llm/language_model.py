"""Perplexity scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts the vocabulary, then the highest-order n-grams, and derives each lower order from the one above with one
shuffle. Nothing is pruned. Every order is stored as sorted hash arrays, which the scoring tasks memory-map, so
scoring needs no shuffle and the counts are never collected on a single node.

Text is tokenized by splitting on ASCII whitespace, lowercasing A to Z, and appending one end token.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.arrays import downcast_unsigned, offsets, concat_ranges, row_sums
from hazeline.llm.counting import (
    BLOCK_SCHEMA,
    Counts,
    ShardResult,
    aggregate_into_table,
    to_blocks,
)
from hazeline.llm.hash_arrays import ShardedHashTable, HashTableReader
from hazeline.llm.hashing import hash_columns, hash_windows, hash_words
from hazeline.llm.tables import shuffle_cleanup
from hazeline.llm.tasks import map_partitions, map_texts, slice_text_batches
from hazeline.scratch import scratch_folder, scratch_scope
from hazeline.sources import folders

# Reserved hash for the end token. Word id 0 is reserved for unknown words and id 1 for the start token.
_END_HASH = 1
_START_ID, _FIRST_WORD_ID = 1, 2

_TOKENS_PER_SHARD = 2**20
# Each task pre-aggregates counts over this many bytes of text before the shuffle.
_COUNTED_BYTES = 2**23
_UNIGRAM_PSEUDO_COUNT = 0.1
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """Table locations and summary statistics for a trained model whose counts are stored in a shared folder.

    Attributes:
        vocabulary: Each token's count and id.
        orders: The n-gram tables for n = 1, 2, ... The highest order stores raw counts. Lower orders store
            continuation counts (the number of distinct preceding tokens) and context statistics: the number of
            extensions with a count of 1, 2 and 3+, and the sum of each extension's count in excess of 3.
        discounts: Per order, the discounts for counts of 1, 2 and 3+.
        empty_context: The same four context statistics for the empty (unigram) context.
        tokens: The number of training tokens.
        distinct_tokens: The number of distinct training tokens.
    """

    vocabulary: ShardedHashTable
    orders: Sequence[ShardedHashTable]
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]
    tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model that :func:`train_language_model` saved to ``folder``."""
        fields = json.loads(folders.read_text_line(spark, f"{folder}/model.json"))
        location = {"folder": folders.resolve_uri(spark, folder)}
        vocabulary, *orders = (
            ShardedHashTable(**table | location)
            for table in (fields["vocabulary"], *fields["orders"])
        )
        for table in (vocabulary, *orders):
            table.distribute(spark)
        return cls(**fields | {"vocabulary": vocabulary, "orders": orders})


def train_language_model(
    documents: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order`` in the ``text`` column.

    A null or empty text yields only the end token, duplicate rows are each counted, and no other column is read. With
    empty input, the model gives every token probability 1. ``folder`` must be a new folder accessible to all
    executors; by default the model is stored in the checkpoint folder for the lifetime of the application.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = folder or scratch_folder(spark, "language-model").path
    if folders.names(spark, folder):
        raise FileExistsError(folder)
    folders.make_dirs(spark, folder)
    uri = folders.resolve_uri(spark, folder)
    model_id = uuid4().hex

    word_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = ShardedHashTable(
        uri, f"vocabulary-{model_id}", word_shards, columns=2, tail_bytes=8
    )
    word_counts = map_texts(
        texts, partial(_count_words, vocabulary), BLOCK_SCHEMA, _COUNTED_BYTES
    )
    with scratch_scope():
        _run_job(
            aggregate_into_table(
                word_counts, vocabulary, 1, partial(_assign_word_ids, vocabulary)
            )
        )
    [(num_tokens, vocab_size, *_)] = _compute_counts_of_counts(spark, [vocabulary])

    ngram_shards = max(
        math.ceil(num_tokens / _TOKENS_PER_SHARD), spark.sparkContext.defaultParallelism
    )
    orders = [
        ShardedHashTable(
            uri,
            f"order-{n}-{model_id}",
            ngram_shards if n > 1 else word_shards,
            columns=5 if n < order else 1,
        )
        for n in range(1, order + 1)
    ]
    blocks = map_partitions(
        texts, partial(_count_ngrams, vocabulary, orders), BLOCK_SCHEMA
    )
    with scratch_scope():
        for n in range(order, 0, -1):
            blocks = aggregate_into_table(
                blocks, orders[n - 1], n, partial(_finalize_ngram_shard, orders)
            )
        _run_job(blocks)

    summaries = _compute_counts_of_counts(spark, orders)
    total, num_distinct, n1, n2, *_ = summaries[0]
    n3_plus = num_distinct - n1 - n2
    empty_context = [n1, n2, n3_plus, total - n1 - 2 * n2 - 3 * n3_plus]
    discounts = [_estimate_discounts(summary[2:]) for summary in summaries]
    model = LanguageModel(
        vocabulary, orders, discounts, empty_context, num_tokens, vocab_size
    )
    folders.write_text_line(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def _run_job(df: DataFrame) -> None:
    with shuffle_cleanup(df.sparkSession):
        df.count()


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text."""
    word_hashes, word_counts = hash_words(batch["text"])
    return np.insert(word_hashes, offsets(word_counts)[1:], _END_HASH), word_counts + 1


def _factorize_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode tokens, returning the distinct values and each token's index into them."""
    encoded = pa.array(tokens).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _pad_with_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text; return the padded ids and the original tokens' positions."""
    padded = np.full(len(ids) + (order - 1) * len(lengths), _START_ID, np.int64)
    positions = concat_ranges(offsets(lengths + order - 1)[:-1] + order - 1, lengths)
    padded[positions] = ids
    return downcast_unsigned(padded), positions


def _count_words(vocabulary: ShardedHashTable, batch: pa.RecordBatch) -> Sequence:
    chunk_counts = (
        np.unique(_tokenize(chunk)[0], return_counts=True)
        for chunk in slice_text_batches([batch])
    )
    tokens, counts = map(np.concatenate, zip(*chunk_counts))
    return to_blocks(Counts([tokens], [counts, np.zeros_like(counts)]), vocabulary)


def _assign_word_ids(
    vocabulary: ShardedHashTable, shard: int, words: Counts
) -> ShardResult:
    """Assign ids to the words of a shard so that frequent words get small ids, which compress well."""
    counts = words.amounts[0]
    ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
    return ShardResult(
        [counts, downcast_unsigned(_FIRST_WORD_ID + ranks * vocabulary.shards + shard)]
    )


def _count_ngrams(
    vocabulary: ShardedHashTable,
    orders: Sequence[ShardedHashTable],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    vocab_reader = HashTableReader(vocabulary)
    for batch in slice_text_batches(batches, _COUNTED_BYTES):
        chunks = []
        for tokens, lengths in map(_tokenize, slice_text_batches([batch])):
            unique_tokens, codes = _factorize_tokens(tokens)
            ids, positions = _pad_with_start_tokens(
                vocab_reader.look_up(hash_columns([unique_tokens]))[1][codes],
                lengths,
                len(orders),
            )
            chunks.append(
                [ids[positions - lag] for lag in reversed(range(len(orders)))]
            )
        ngrams = list(map(np.concatenate, zip(*chunks)))
        yield to_blocks(Counts(ngrams, [np.ones(len(ngrams[0]), np.uint8)]), orders[-1])


def _finalize_ngram_shard(
    orders: Sequence[ShardedHashTable], shard: int, ngrams: Counts
) -> ShardResult:
    return ShardResult(ngrams.amounts, _emit_lower_order_counts(orders, ngrams))


def _emit_lower_order_counts(
    orders: Sequence[ShardedHashTable], ngrams: Counts
) -> Iterator[Sequence]:
    """Yield the next lower order's continuation counts (by suffix) and context statistics (by prefix)."""
    n = len(ngrams.keys)
    if n > 1:
        was_seen = ngrams.amounts[0] > 0
        count, *words = (
            column[was_seen] for column in (ngrams.amounts[0], *ngrams.keys)
        )
        zeros = np.zeros(len(count), np.uint8)
        yield to_blocks(Counts(words[1:], [zeros + 1, *[zeros] * 4]), orders[n - 2])
        context_stats = [count == 1, count == 2, count > 2, np.maximum(count, 3) - 3]
        yield to_blocks(Counts(words[:-1], [zeros, *context_stats]), orders[n - 2])


def _compute_counts_of_counts(
    spark: SparkSession, tables: Sequence[ShardedHashTable]
) -> list[list[int]]:
    """Return each table's total count and the number of counts that are positive and exactly 1, 2, 3 and 4."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table_index, table in enumerate(tables):
                if shard < table.shards:
                    counts, frequencies = HashTableReader(table).first_counts(shard)
                    metrics = [counts, counts > 0, *(counts == k for k in range(1, 5))]
                    yield [table_index], [
                        [int(frequencies @ metric) for metric in metrics]
                    ]

    shard_stats = map_partitions(
        spark.range(max(table.shards for table in tables)),
        summarize_shards,
        "n int, sums array<long>",
    )
    totals = shard_stats.groupBy("n").agg(
        F.array(*(F.sum(F.col("sums")[i]) for i in range(6)))
    )
    return [sums for _, sums in sorted(totals.collect())]


def _estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate an order's discounts from its counts of counts 1 to 4, using defaults where no estimate is valid."""
    if all(counts_of_counts):
        base_discount = counts_of_counts[0] / (
            counts_of_counts[0] + 2 * counts_of_counts[1]
        )
        discounts = [
            k - (k + 1) * base_discount * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        return [
            estimate if estimate > 0 else fallback
            for estimate, fallback in zip(discounts, _FALLBACK_DISCOUNTS)
        ]
    return list(_FALLBACK_DISCOUNTS)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with the log10 probability ``score`` and the ``perplexity`` of its full text.

    ``n_tokens`` counts its tokens and ``n_known`` those seen in training. ``base_score`` is the baseline log10
    probability under an add-0.1 unigram model. All out-of-vocabulary words map to one unknown token. A null or
    empty text yields only the end token; ``doc_id`` is passed through, and other columns are ignored.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored = map_partitions(
        documents.select("doc_id", "text"), partial(_score_batches, model), schema
    )
    return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _score_batches(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    vocab_reader = HashTableReader(model.vocabulary)
    orders = [HashTableReader(table) for table in model.orders]
    unigram_total = model.tokens + _UNIGRAM_PSEUDO_COUNT * (model.distinct_tokens + 1)
    for batch in slice_text_batches(batches):
        tokens, lengths = _tokenize(batch)
        unique_tokens, codes = _factorize_tokens(tokens)
        train_counts, ids = vocab_reader.look_up(hash_columns([unique_tokens]))
        padded_codes, positions = _pad_with_start_tokens(
            _FIRST_WORD_ID + codes, lengths, len(orders)
        )
        code_to_id = np.insert(ids, 0, range(_FIRST_WORD_ID))
        probabilities = _interpolate(
            model, orders, code_to_id, padded_codes.astype(np.intp)
        )[positions - len(orders) + 1]
        yield (
            batch["doc_id"],
            lengths,
            row_sums((train_counts > 0).astype(np.int64)[codes], lengths),
            row_sums(
                np.log10((train_counts + _UNIGRAM_PSEUDO_COUNT) / unigram_total)[codes],
                lengths,
            ),
            row_sums(np.log10(probabilities), lengths),
        )


def _interpolate(
    model: LanguageModel,
    orders: Sequence[HashTableReader],
    code_to_id: np.ndarray,
    codes: np.ndarray,
) -> np.ndarray:
    """Compute each highest-order n-gram's conditional probability, interpolating up from the uniform distribution.

    ``codes`` holds each token's index into ``code_to_id``, the ids in this batch, so each unigram is looked up once.
    """
    unigrams = [
        column.take(codes) for column in orders[0].look_up(hash_columns([code_to_id]))
    ]
    probabilities = np.full(len(codes) + 1, 1 / (model.distinct_tokens + 1))
    context_stats = model.empty_context
    ids = code_to_id.take(codes)
    for n, (table, discounts) in enumerate(zip(orders, model.discounts), start=1):
        count, *next_context_stats = (
            table.look_up(hash_windows(ids, n)) if n > 1 else unigrams
        )
        *extension_counts, excess_count = context_stats
        total = excess_count + sum(
            float(k) * n_k for k, n_k in enumerate(extension_counts, start=1)
        )
        discounted_count = count - np.array([0, *discounts]).take(count, mode="clip")
        backoff_mass = sum(
            discount * n_k for discount, n_k in zip(discounts, extension_counts)
        )
        lower_order_probs = probabilities[1:]
        probabilities = np.divide(
            discounted_count + backoff_mass * lower_order_probs,
            total,
            out=lower_order_probs,
            where=total > 0,
        )
        context_stats = [column[:-1] for column in next_context_stats]
    return probabilities
