"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hazeline.llm import counting
from hazeline.llm.hash_arrays import ShardedHashTable
from hazeline.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from hazeline.llm.queries import document_perplexities
from tests.llm.support import (
    make_corpus,
    edge_case_documents,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import require_sample_dir

START, END = " start", " end"


class ReferenceKneserNeyModel:
    """Textbook implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.unigrams = Counter(
            ngram[-1] for text in texts for ngram in self.ngrams(text)
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.kept = {}
        self.freed = defaultdict(float)
        self.total = Counter()
        for _ in range(order):
            count_freqs, discounts = Counter(counts.values()), {1: 0.5, 2: 1.0, 3: 1.5}
            if all(count_freqs[count] for count in (1, 2, 3, 4)):
                base_discount = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimated = {
                    k: k - (k + 1) * base_discount * count_freqs[k + 1] / count_freqs[k]
                    for k in discounts
                }
                discounts |= {
                    k: discount for k, discount in estimated.items() if discount > 0
                }
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3)]
                self.freed[ngram[:-1]] += discounts[min(count, 3)]
                self.total[ngram[:-1]] += count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if not self.total[context]:
            return lower_order_prob
        return (
            self.kept.get(ngram, 0) + self.freed[context] * lower_order_prob
        ) / self.total[context]

    def figures(self, text: str | None) -> tuple:
        counts = [self.unigrams[ngram[-1]] for ngram in self.ngrams(text)]
        smoothed_total = self.unigrams.total() + 0.1 * (len(self.unigrams) + 1)
        base_score = sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return len(counts), sum(map(bool, counts)), base_score, score


def figures(scored_df) -> np.ndarray:
    return np.array(
        sorted(scored_df.select("n_tokens", "n_known", "base_score", "score").collect())
    )


def test_reference_probabilities_sum_to_one_in_each_context():
    model = ReferenceKneserNeyModel([generate_text(seed, 200) for seed in range(10)], 3)
    for context in [
        (START, START),
        ("ta", "ki"),
        ("unseen", "ta"),
        model.ngrams(generate_text(0, 200))[5][:2],
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.unigrams, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_including_edge_cases(spark, order):
    train_rows = [
        *edge_case_documents(),
        *((n, generate_text(n % 37, 10 + n)) for n in range(60)),
    ]
    rows = [
        *train_rows,
        *(
            (n, generate_text(f"new {n}", 40, language))
            for n, language in enumerate(["aa", "aa", "bb"])
        ),
    ]
    reference = ReferenceKneserNeyModel([text for _, text in train_rows], order)
    scored_df = score_documents(
        make_corpus(spark, rows),
        train_language_model(make_corpus(spark, train_rows), order),
    )
    np.testing.assert_allclose(
        figures(scored_df),
        sorted(reference.figures(text) for _, text in rows),
        rtol=1e-9,
    )


def test_saved_model_can_be_loaded_but_not_overwritten(spark, tmp_path):
    documents_df = make_corpus(spark, [(n, "the cat sat on the mat") for n in range(5)])
    train_language_model(documents_df, folder=str(tmp_path))
    with pytest.raises(FileExistsError):
        train_language_model(documents_df, folder=str(tmp_path))
    rows = [(1, "The cat sat on the mat"), (2, "mat the on sat cat the")]
    fluent, shuffled = sorted(
        score_documents(
            make_corpus(spark, rows), LanguageModel.load(spark, str(tmp_path))
        ).collect()
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert 1 < fluent.perplexity < 2 < 10 < shuffled.perplexity


@pytest.mark.parametrize("trained", ["there", "elsewhere"])
def test_model_on_unmounted_storage_matches_reference_scores(spark, tmp_path, trained):
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{trained}.link./models", tmp_path.as_uri()
    )
    remote_uri = f"viewfs://{trained}/models/a model"
    rows = [*edge_case_documents(), *((n, generate_text(n % 7, 50)) for n in range(20))]
    if trained == "there":
        model = train_language_model(make_corpus(spark, rows), folder=remote_uri)
    else:
        train_language_model(make_corpus(spark, rows), folder=str(tmp_path / "a model"))
        model = LanguageModel.load(spark, remote_uri)
    assert not any(table.is_mounted for table in (model.vocabulary, *model.orders))
    reference = ReferenceKneserNeyModel([text for _, text in rows], 3)
    expected = sorted(reference.figures(text) for _, text in rows)
    np.testing.assert_allclose(
        figures(score_documents(make_corpus(spark, rows), model)), expected, rtol=1e-9
    )


def test_empty_tables(spark):
    model = train_language_model(make_corpus(spark, []))
    assert score_documents(make_corpus(spark, []), model).count() == 0
    assert figures(
        score_documents(make_corpus(spark, [(1, "a b")]), model)
    ).tolist() == [[3, 0, 0, 0]]


def test_merge_blocks_sums_counts_across_multiple_batches(monkeypatch):
    monkeypatch.setattr(counting, "_ROWS_PER_MERGE", 50)
    key_arrays = [
        np.random.default_rng(seed).integers(1, 40, 100, np.uint64) << (20 * (seed % 3))
        for seed in range(9)
    ]
    table = ShardedHashTable("", "", shards=1, columns=1)
    blocks = [
        counting.to_blocks(
            counting.Counts([keys], [np.full(100, 200, np.uint8)]), table
        )[1][0]
        for keys in key_arrays
    ]
    [keys], [totals] = counting._merge_blocks(iter(blocks), 1, 1)
    expected = {
        key: 200 * count
        for key, count in Counter(np.concatenate(key_arrays).tolist()).items()
    }
    assert dict(zip(keys.tolist(), totals.tolist())) == expected | {0: 0}


def test_query_excludes_holdout_from_training_and_scores_all_documents(spark):
    texts = dict(sample_rows("documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    result = document_perplexities(spark, require_sample_dir("sf0.001")).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.unigrams.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.figures(texts[row.doc_id])
        )
