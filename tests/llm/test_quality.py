"""Test quality signals against a Python reference, and the label model against known accuracies and labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from hazeline.llm.quality import fit_label_model, score_quality
from hazeline.llm.queries import document_quality
from tests.llm.support import (
    make_corpus,
    count_combinations,
    edge_case_documents,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import require_sample_dir

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference_including_edge_cases(spark):
    rng = random.Random(0)
    random_rows = [
        (n, "".join(rng.choices(["a", "A", "b|", " ", " ", "\n", "\r\n", "😀"], k=n)))
        for n in range(200)
    ]
    rows = [
        *edge_case_documents(),
        *random_rows,
        (-1, "a a a a"),
        (-2, "spam and eggs " * 50_000),
    ]
    scored_df = score_quality(make_corpus(spark, rows))
    assert count_combinations(scored_df, *BASE_COLUMNS) == Counter(
        reference_base_metrics(*row) for row in rows
    )
    assert (
        scored_df.filter(
            "(base_failed AND kept) OR kept IS NULL OR NOT quality BETWEEN 0 AND 1"
        ).count()
        == 0
    )
    assert score_quality(make_corpus(spark, [])).count() == 0


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((100_000, 5)) < accuracy, true_labels, -true_labels) * (
        rng.random((100_000, 5)) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracy_on_good == pytest.approx(accuracy, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy, abs=0.07)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    model_preds = model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert np.mean(model_preds == (true_labels[:, 0] > 0)) > np.mean(
        majority_preds == (true_labels[:, 0] > 0)
    )


def test_keeps_documents_with_one_negative_vote_and_rejects_those_with_several(spark):
    clean_rows = [(n, generate_text(n, 150)) for n in range(100)]
    # Synthetic low-quality documents.
    symbol_heavy_rows = [
        (100 + n, generate_text(-n, 150).replace(" ", separator))
        for n, separator in enumerate(["### ", " | "] * 8)
    ]
    uppercase_rows = [(200, generate_text("loud", 150).upper().replace(" ", "!! "))]
    repeated_line_rows = [(-1, generate_text("song", 150) + "\nOh yes." * 3)]
    scored_by_id = {
        row.doc_id: row
        for row in score_quality(
            make_corpus(
                spark,
                clean_rows + symbol_heavy_rows + uppercase_rows + repeated_line_rows,
            )
        ).collect()
    }
    assert scored_by_id[-1].objections == ["repeated_lines"]
    assert {doc_id for doc_id, row in scored_by_id.items() if row.kept} == set(
        range(-1, 100)
    )
    assert not any(row.base_failed for row in scored_by_id.values())


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        score_quality(
            make_corpus(spark, [(n, generate_text(n, 60 + n)) for n in range(100)])
        )
        .filter("NOT kept")
        .count()
        == 0
    )


def test_sample_predictions_agree_with_held_out_labels(spark):
    labels = dict(sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    scored_df = document_quality(spark, require_sample_dir("sf0.01"))
    texts = sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert count_combinations(scored_df, *BASE_COLUMNS) == Counter(
        reference_base_metrics(*row) for row in texts
    )
    eval_rows = [
        row
        for row in scored_df.filter("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) >= 0.98
