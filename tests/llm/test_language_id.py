"""Tests for language identification: held-out accuracy and rejection of predictions."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.llm import language_id
from hazeline.llm.language_id import (
    identify_languages,
    filter_identified,
    train_classifier,
)
from hazeline.llm.queries import document_languages
from hazeline.session import create_small_dataframe
from tests.llm.support import (
    SYLLABLES,
    make_corpus,
    count_combinations,
    edge_case_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    write_table,
)
from tests.support import require_sample_dir

LABELLED_ROWS = [
    (generate_text(seed, 5 + seed, language), language)
    for language in SYLLABLES
    for seed in range(60)
]


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(
        create_labelled_df(
            spark, [*LABELLED_ROWS, (None, "aa"), ("123", "zz"), ("words", None)]
        )
    )


def test_unseen_texts_are_identified_and_accepted(spark, model):
    languages = [language for language in SYLLABLES for _ in range(30)]
    documents = make_corpus(
        spark,
        [
            (n, generate_text(f"new {n}", 8, language))
            for n, language in enumerate(languages)
        ],
    )
    predictions = identify_languages(documents, model).orderBy("doc_id").collect()
    assert model.languages == tuple(SYLLABLES)
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (language, False) for language in languages
    ]


def test_predicts_from_full_text_and_rejects_unknown_script(spark, model):
    rows = [
        (1, f"{generate_text(1, 2000, 'aa')} {generate_text(2, 6000, 'bb')}"),
        (2, "Съешь же ещё этих мягких французских булок"),
    ]
    long_doc, unknown_script_doc = (
        identify_languages(make_corpus(spark, rows), model).orderBy("doc_id").collect()
    )
    assert long_doc.lang_pred == "bb"
    assert (
        unknown_script_doc.rejected and unknown_script_doc.lang_pred in model.languages
    )


def test_edge_case_rows_get_valid_predictions(spark, model):
    documents = make_corpus(spark, [*edge_case_documents(), (1, "12 + 3 = 15 😀")])
    predictions = identify_languages(documents, model)
    assert count_combinations(predictions, "doc_id", "text") == count_combinations(
        documents, "doc_id", "text"
    )
    for row in predictions.collect():
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    accepted_df = filter_identified(documents, model)
    assert accepted_df.dtypes == documents.dtypes
    assert count_combinations(accepted_df, "doc_id") == count_combinations(
        predictions.filter("NOT rejected"), "doc_id"
    )
    assert identify_languages(make_corpus(spark, []), model).count() == 0


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained = train_classifier(
        create_labelled_df(spark, LABELLED_ROWS[::-1]).repartition(5)
    )
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.threshold == model.threshold
    )


def test_supports_more_languages_than_embedding_dimensions(spark):
    def make_text(seed: int, language: int) -> str:
        return "".join(
            chr(0x4E00 + 128 * language + ord(char)) if char.isalpha() else char
            for char in generate_text(seed, 20)
        )

    model = train_classifier(
        create_labelled_df(
            spark, [(make_text(n, n % 24), str(n % 24)) for n in range(240)]
        )
    )
    predictions = identify_languages(
        make_corpus(spark, [(n, make_text(-1, n)) for n in range(24)]), model
    )
    assert set(count_combinations(predictions, "doc_id", "lang_pred", "rejected")) == {
        (n, str(n), False) for n in range(24)
    }


def test_indistinguishable_languages_are_rejected(spark):
    ambiguous_rows = [(generate_text(seed, 60), "xy"[seed % 2]) for seed in range(400)]
    model = train_classifier(
        create_labelled_df(
            spark,
            [
                *ambiguous_rows,
                *((generate_text(n, 60, "bb"), "bb") for n in range(200)),
            ],
        ),
        300,
    )
    rows = [
        (n, generate_text(f"new {n}", 60, "aa" if n < 50 else "bb")) for n in range(100)
    ]
    rejected_ids = {
        row.doc_id
        for row in identify_languages(make_corpus(spark, rows), model).collect()
        if row.rejected
    }
    assert len(rejected_ids) >= 40 and max(rejected_ids) < 50


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, False)), ([("word", "aa")], ("aa", 1, False))],
)
def test_handles_models_with_zero_or_one_language(spark, rows, expected):
    predictions = identify_languages(
        make_corpus(spark, [(1, "text"), (2, None)]),
        train_classifier(create_labelled_df(spark, rows)),
    )
    assert count_combinations(predictions, "lang_pred", "score", "rejected") == Counter(
        [expected, ("und", 0, True)]
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    true_labels = dict(sample_rows("documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    result = sorted(document_languages(spark, require_sample_dir("sf0.001")).collect())
    assert [row.doc_id for row in result if row.held_out] == sorted(held_out_ids)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        >= 0.95
    )

    documents = spark.read.parquet(f"{require_sample_dir('sf0.001')}/documents.parquet")
    mislabelled_df = documents.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(F.col("lang")),
    )
    assert (
        sorted(
            document_languages(
                spark, write_table(tmp_path, "documents", mislabelled_df)
            ).collect()
        )
        == result
    )


def test_training_sample_is_fetched_in_batches_without_changing_model(
    spark, model, monkeypatch
):
    labelled_df = create_labelled_df(spark, LABELLED_ROWS)
    fetched_batches = []
    original_to_arrow = type(labelled_df).toArrow
    monkeypatch.setattr(
        type(labelled_df),
        "toArrow",
        lambda df: fetched_batches.append(original_to_arrow(df)) or fetched_batches[-1],
    )
    monkeypatch.setattr(language_id, "_EXAMPLES_PER_FETCH", 25)
    assert np.array_equal(train_classifier(labelled_df).embeddings, model.embeddings)
    batch_sizes = [
        len(table) for table in fetched_batches if "buckets" in table.column_names
    ]
    assert max(batch_sizes) < 50 < sum(batch_sizes)
