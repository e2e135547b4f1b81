"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The weights are fitted by stochastic gradient descent on a bounded sample. A fifth of the labelled texts is held
out, and Spark uses the full holdout set to calibrate the probabilities and the rejection threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.frames import with_expensive_columns
from hazeline.llm.arrays import (
    to_list_array,
    offsets,
    row_indices,
    concat_ranges,
    row_sums,
)
from hazeline.llm.expressions import let, struct
from hazeline.llm.hashing import hash_windows
from hazeline.llm.tables import checkpoint_frame
from hazeline.llm.tasks import (
    map_texts,
    release_memory,
    ship_library,
    slice_text_batches,
)
from hazeline.scratch import scratch_scope

UNDETERMINED = "und"

_BUCKETS = 2**18
_SUBWORD_WIDTHS = (1, 2, 3, 4)
_DIMENSIONS = 16

# Number of subword positions sampled per training example, evenly spaced across the text.
_POSITIONS_PER_EXAMPLE = 96
_EXAMPLES_PER_FETCH = 1500
_STEPS = 1500
_EXAMPLES_PER_STEP = 32
_SUBWORDS_PER_STEP = 64
_LEARNING_RATE = 0.5

_CALIBRATION_FOLDS = 5
_LOGIT_SCALES = [2 ** (step / 2) for step in range(-6, 7)]
_SCORE_BINS = 1000
# Shrinkage for short texts, whose mean embedding is noisy: a text with this many subwords has its logits halved.
_HALF_EVIDENCE = 20


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained model. If ``languages`` is empty, it always predicts ``und`` and rejects only texts without letters.

    Attributes:
        languages: The class labels seen in training.
        embeddings: One vector per hash bucket; zero for buckets not seen in training.
        output: The linear layer that maps a mean embedding to one logit per language.
        scale: The inverse temperature used to calibrate the softmax probabilities.
        threshold: The minimum probability for a prediction to be accepted.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    threshold: float = 0.0


@dataclass(frozen=True)
class _Subwords:
    """Hashed subword features for a batch of texts, computed once per distinct word.

    Attributes:
        buckets: The hash bucket for each subword width and each start position in the distinct words.
        positions: The number of positions in each distinct word.
        words: For each token in the texts, its index among the distinct words.
        words_per_text: The number of words in each text.
    """

    buckets: np.ndarray
    positions: np.ndarray
    words: np.ndarray
    words_per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Subwords:
        """Extract subwords from each word's lowercased letters, space-padded on both sides. Bucket 0 means no subword."""
        tokens = pc.utf8_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        letters = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+", ""
        )
        padded = pc.if_else(
            pc.equal(letters, ""),
            "",
            pc.binary_join_element_wise(" ", letters, " ", ""),
        )
        lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
        joined = pc.binary_join(to_list_array(padded, [len(padded)]), "")[0].as_py()
        codepoints = np.frombuffer(
            joined.ljust(len(joined) + max(_SUBWORD_WIDTHS)).encode("utf-32-le"),
            np.uint32,
        )
        remaining_chars = offsets(lengths)[1:][row_indices(lengths)] - np.arange(
            len(joined)
        )
        buckets = np.empty((len(_SUBWORD_WIDTHS), len(joined)), np.int32)
        for row, width in zip(buckets, _SUBWORD_WIDTHS):
            is_subword = (
                remaining_chars >= width
                if width > 1
                else codepoints[: len(joined)] != ord(" ")
            )
            row[:] = (
                hash_windows(codepoints, width)[: len(joined)] & (_BUCKETS - 1)
            ) * is_subword
        return cls(
            buckets,
            lengths,
            encoded.indices.to_numpy(),
            pc.list_value_length(tokens).to_numpy(),
        )

    def sum_per_text(self, bucket_vectors: np.ndarray) -> np.ndarray:
        """Look up each subword in ``bucket_vectors`` and sum the vectors per text."""
        position_sums = sum(bucket_vectors.take(row, axis=0) for row in self.buckets)
        return row_sums(
            row_sums(position_sums, self.positions).take(self.words, axis=0),
            self.words_per_text,
        )

    def spread_over_each_text(self, count: int) -> np.ndarray:
        """Sample the buckets at ``count`` evenly spaced positions in each text. Every text must contain a letter."""
        token_offsets = offsets(self.positions[self.words])
        text_offsets = token_offsets[offsets(self.words_per_text)]
        sampled = (
            text_offsets[:-1, None]
            + np.diff(text_offsets)[:, None] * np.arange(count) // count
        ).ravel()
        token_idx = np.searchsorted(token_offsets, sampled, side="right") - 1
        return self.buckets[
            :,
            offsets(self.positions)[self.words[token_idx]]
            + sampled
            - token_offsets[token_idx],
        ].T.ravel()


def train_classifier(
    labelled: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.95,
    seed: int = 0,
) -> LanguageClassifier:
    """Train a classifier on ``text`` and ``lang``, skipping rows with a null label or no letters.

    Args:
        labelled: The training data. Other columns are ignored, and the result does not depend on row order.
        max_examples: Maximum sample size for gradient descent, split equally across languages.
        min_precision: Target precision of accepted predictions, used to set the rejection threshold.
        seed: Random seed for sampling and gradient descent.
    """
    valid_rows = labelled.filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    ).select("text", "lang")
    # Assign folds by text hash so that duplicates of a training text cannot leak into the calibration set.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    train_count = F.count_if(~is_holdout)
    class_sizes = dict(
        valid_rows.groupBy("lang").agg(train_count).limit(max_examples + 1).collect()
    )
    if len(class_sizes) > max_examples:
        raise ValueError("max_examples must allow one example for each language")
    languages = tuple(sorted(class_sizes))
    if not languages:
        return LanguageClassifier(
            (), np.zeros((_BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32)
        )

    valid_rows = valid_rows.withColumn(
        "label",
        (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast("int"),
    )
    class_size = F.lit([class_sizes[language] for language in languages])[
        F.col("label")
    ]
    is_holdout &= class_size > 0
    sample_key = F.xxhash64(F.lit(seed), "text", "lang")
    is_sampled = (sample_key / 2.0**64 + 0.5) * class_size <= max_examples // len(
        languages
    )
    sample = valid_rows.filter(~is_holdout & is_sampled).withColumn("draw", sample_key)
    model = LanguageClassifier(
        languages, *_fit_sgd(*_examples(sample, max_examples), len(languages), seed)
    )
    release_memory()
    return _calibrate(model, valid_rows.filter(is_holdout), min_precision)


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _examples(sample: DataFrame, max_examples: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect fixed-length subword features and labels for the deduplicated sample.

    Fetch in small chunks to limit driver memory: each result is copied several times into buffers that stay allocated.
    """
    num_features = _POSITIONS_PER_EXAMPLE * len(_SUBWORD_WIDTHS)

    def featurise(batch: pa.RecordBatch) -> Sequence:
        buckets = _Subwords.of(batch["text"]).spread_over_each_text(
            _POSITIONS_PER_EXAMPLE
        )
        return (
            batch["draw"],
            batch["label"],
            to_list_array(buckets, np.full(len(batch), num_features)),
        )

    features = map_texts(
        sample.select("draw", "label", "text"),
        featurise,
        "draw long, label int, buckets array<int>",
    )
    deduped = features.groupBy("draw", "label").agg(F.first("buckets").alias("buckets"))
    with scratch_scope():
        examples = checkpoint_frame(
            deduped.orderBy("draw").limit(max_examples), "examples"
        )
        keys, labels = map(
            np.array, examples.select("draw", "label").toArrow().sort_by("draw").columns
        )
        subwords = np.zeros((len(keys), num_features), np.int32)
        num_chunks = math.ceil(len(keys) / _EXAMPLES_PER_FETCH)
        for chunk_idx in range(num_chunks):
            chunk = examples.filter(f"pmod(draw, {num_chunks}) = {chunk_idx}").toArrow()
            buckets = (
                pc.list_flatten(chunk["buckets"]).to_numpy().reshape(-1, num_features)
            )
            subwords[keys.searchsorted(chunk["draw"].to_numpy())] = buckets
    return subwords, labels


def _fit_sgd(
    subwords: np.ndarray, labels: np.ndarray, num_classes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with mini-batch SGD. Each step samples a few subwords per example to mimic short texts."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_BUCKETS, _DIMENSIONS), np.float32)
    output = rng.normal(size=(_DIMENSIONS, num_classes)).astype(np.float32)
    for lr in np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False, dtype=np.float32):
        rows = rng.integers(len(labels), size=(_EXAMPLES_PER_STEP, 1))
        batch = subwords[
            rows,
            rng.integers(
                subwords.shape[1], size=(_EXAMPLES_PER_STEP, _SUBWORDS_PER_STEP)
            ),
        ]
        mean_embeddings = embeddings[batch].mean(axis=1)
        logits = mean_embeddings @ output
        logit_grads = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grads /= logit_grads.sum(axis=1, keepdims=True)
        logit_grads[np.arange(_EXAMPLES_PER_STEP), labels[rows[:, 0]]] -= 1
        embedding_updates = np.repeat(
            lr * logit_grads @ output.T / _SUBWORDS_PER_STEP, _SUBWORDS_PER_STEP, axis=0
        )
        flat_indices = concat_ranges(
            batch.ravel() * _DIMENSIONS, np.full(batch.size, _DIMENSIONS)
        )
        np.subtract.at(embeddings.ravel(), flat_indices, embedding_updates.ravel())
        embeddings[0] = 0
        output -= lr * mean_embeddings.T @ logit_grads / _EXAMPLES_PER_STEP
    return embeddings, output


def _calibrate(
    model: LanguageClassifier, holdout: DataFrame, min_precision: float
) -> LanguageClassifier:
    """Choose the temperature that minimises log loss, then the lowest threshold that meets ``min_precision``.

    Label smoothing (Platt, 1999) stops perfect predictions from driving the temperature to zero. The threshold is
    at least a third of the way from the chance probability to 1, so that scripts not seen in training are rejected.
    """
    spark = holdout.sparkSession
    chance_prob = 1 / len(model.languages)
    min_threshold = chance_prob + (1 - chance_prob) / 3
    scored = checkpoint_frame(
        holdout.select(
            "label", _compute_logits(spark, model, F.col("text")).alias("logits")
        ),
        "calibration",
    )
    num_rows = scored.count()
    if not num_rows:
        return replace(model, threshold=min_threshold)

    eps = 1 / (num_rows + 2)
    target = f"{1 - eps}D * logits[label] + {eps * chance_prob}D * aggregate(logits, 0D, (sum, it) -> sum + it)"
    losses = scored.selectExpr(
        *(
            f"sum(ln({_softmax_denominator_sql(scale)}) - {scale}D * ({target}))"
            for scale in _LOGIT_SCALES
        )
    ).first()
    scale = _LOGIT_SCALES[int(np.argmin(losses))]

    binned = scored.groupBy(
        F.expr(f"floor({_SCORE_BINS} / {_softmax_denominator_sql(scale)})")
    )
    bins = np.array(
        sorted(
            binned.agg(F.count("*"), F.expr("count_if(logits[label] = 0)")).collect(),
            reverse=True,
        )
    )
    meets_precision = np.cumsum(bins[:, 2]) >= min_precision * np.cumsum(bins[:, 1])
    threshold = (
        bins[meets_precision, 0].min() / _SCORE_BINS
        if meets_precision.any() and not meets_precision[-1]
        else 0
    )
    return replace(model, scale=scale, threshold=max(min_threshold, float(threshold)))


def _softmax_denominator_sql(scale: float) -> str:
    """Build SQL for the softmax denominator of ``logits``.

    The maximum logit is 0, so the top probability is the reciprocal of this value.
    """
    return f"aggregate(logits, 0D, (sum, it) -> sum + exp({scale}D * it))"


def _compute_logits(
    spark: SparkSession, model: LanguageClassifier, text: Column
) -> Column:
    """Compute one logit per language, shifted so that the maximum is 0.

    The model is linear, so the output layer is applied to the embeddings up front when there are fewer languages than
    dimensions. Either way, the broadcast vectors are no larger than the embeddings.
    """
    ship_library(spark)
    num_classes, vectors, output = len(model.languages), model.embeddings, model.output
    if num_classes < _DIMENSIONS:
        vectors, output = vectors @ output, np.eye(num_classes)
    is_subword = (np.arange(_BUCKETS) > 0).astype(np.float32)
    broadcast_vectors = spark.sparkContext.broadcast(
        np.column_stack([vectors, is_subword])
    )

    def score_batch(batch: pa.RecordBatch) -> np.ndarray:
        sums = (
            _Subwords.of(batch["text"])
            .sum_per_text(broadcast_vectors.value)
            .astype(np.float64)
        )
        logits = sums[:, :-1] @ output / (sums[:, -1:] + _HALF_EVIDENCE)
        return (logits - logits.max(axis=1, keepdims=True, initial=-np.inf)).ravel()

    def score_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            logits = [
                score_batch(batch)
                for batch in slice_text_batches([pa.record_batch({"text": texts})])
            ]
            yield to_list_array(
                np.concatenate(logits or [[]]), np.full(len(texts), num_classes)
            )
        release_memory()

    return F.arrow_udf(score_partition, "array<double>")(text)


def identify_languages(documents: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag.

    Each prediction depends only on the row's full ``text``, so duplicate rows and null IDs need no special handling.
    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. Ties resolve to the first
    language in ``model.languages``. Existing columns with the output names are replaced; all others are preserved.
    """
    return _predict(documents.drop("lang_pred", "score", "rejected"), model).select(
        "row.*", "prediction.*"
    )


def filter_identified(documents: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Return the input rows that :func:`identify_languages` does not reject, unchanged."""
    return _predict(documents, model).filter("NOT prediction.rejected").select("row.*")


def _predict(documents: DataFrame, model: LanguageClassifier) -> DataFrame:
    text = F.col("row.text")
    scored = with_expensive_columns(
        documents.select(F.struct("*").alias("row")),
        {
            "logits": _compute_logits(documents.sparkSession, model, text),
            "has_letter": _has_letter(text),
        },
    )
    prediction_sql = let(
        struct(
            lang_pred=f"if(score > 0, element_at(languages, int(array_position(logits, 0D))), '{UNDETERMINED}')",
            score="score",
            rejected=f"NOT has_letter OR score < {model.threshold}D",
        ),
        score=f"if(has_letter AND size(logits) > 0, 1 / {_softmax_denominator_sql(model.scale)}, 0D)",
    )
    with_languages = scored.withColumn(
        "languages", F.lit(list(model.languages)).cast("array<string>")
    )
    return with_languages.selectExpr("row", f"{prediction_sql} AS prediction")
