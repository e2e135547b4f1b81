"""Tests for benchmark leak detection on verbatim, reparameterised and merely similar text. Questions are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from hazeline.llm.decontamination import (
    find_leaks,
    flag_contaminated,
    remove_contaminated,
)
from hazeline.llm.queries import benchmark_leaks
from hazeline.session import create_small_dataframe
from tests.llm.support import (
    make_corpus,
    count_combinations,
    edge_case_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import require_sample_dir

QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to school with {1} every morning. If {2} then runs {5} {7} further than {3} does, "
    "how far has the faster child gone in total?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ann", "Tom", "Ann", 3, 3, "km", "km"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "Which river flows through the old town?"),
    (3, "Is it true?"),
    (4, "1 + 2 = 3, 4 + 5 = 9, 6 + 7 = ?"),
    (5, "一个长方形的周长是多少厘米呢"),
    *((7, ORIGINAL_QUESTION), (None, generate_text("item", 30)), (8, None), (9, "")),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def embedded(passage: str) -> str:
    return f"{generate_text(passage, 40)} ta {passage} ki {generate_text(len(passage), 40)}"


def test_detects_leaks_regardless_of_case_and_parameters(splitting):
    cases = [
        (ORIGINAL_QUESTION, 1, False),
        (ORIGINAL_QUESTION.upper().replace(" ", " ’\n"), 1, False),
        (
            QUESTION_TEMPLATE.format(
                "Mary Jo",
                "Émile",
                "Mary Jo",
                "Émile",
                "2.5",
                "twelve",
                "miles",
                "miles",
            ),
            1,
            True,
        ),
        ("which river flows through the old town", 2, False),
        ("请问一个长方形的周长是多少厘米呢？", 5, False),
        (generate_text("item", 30), None, False),
    ]
    # Drop the final clause, which has no slots, so only template matching can detect the reparameterised question.
    texts = [
        text.partition(" how far")[0] if reparameterised else text
        for text, _, reparameterised in cases
    ]
    flagged_df = flag_contaminated(
        make_corpus(splitting, enumerate(map(embedded, texts))), items(splitting)
    )
    assert count_combinations(
        flagged_df, "doc_id", "contaminated", "item_id", "reparameterised"
    ) == Counter(
        (doc_id, True, item_id, reparameterised)
        for doc_id, (_, item_id, reparameterised) in enumerate(cases)
    )


def test_inconsistent_slot_bindings_are_not_a_leak(spark):
    swapped = QUESTION_TEMPLATE.format(
        "Bob", "Eve", "Eve", "Bob", 4, 5, "miles", "feet"
    ).partition(" how far")[0]
    [match] = find_leaks(
        make_corpus(spark, [(1, f"so {swapped}")]), items(spark)
    ).collect()
    assert (
        match.n_verbatim == 0
        and 0 < match.n_consistent < match.n_templated / 2
        and not match.is_leak
    )
    assert (match.first_word, match.end_word) == (1, 1 + len(swapped.split()))


def test_superficial_and_cross_document_matches_are_not_flagged(spark):
    texts = [
        "Is it true?",
        "8 + 1 = 9, 2 + 2 = 4, 3 + 3 = ?",
        "Which river flows",
        "through the old town?",
    ]
    documents = create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(1)
    assert (
        flag_contaminated(documents, items(spark)).filter("contaminated").count() == 0
    )


@pytest.mark.parametrize("benchmark", [BENCHMARK_ITEMS, []], ids=["items", "no items"])
def test_edge_case_rows_are_each_classified_once(spark, benchmark):
    leaks = [
        (None, ORIGINAL_QUESTION),
        (903, ORIGINAL_QUESTION),
        (903, ORIGINAL_QUESTION),
        (5, f"{generate_text(5, 100_000)} {ORIGINAL_QUESTION}"),
    ]
    documents = make_corpus(spark, edge_case_documents() + leaks)
    expect_flagged = bool(benchmark)
    expected = [(doc_id, False) for doc_id, _ in edge_case_documents()] + [
        (doc_id, expect_flagged) for doc_id, _ in leaks
    ]
    assert count_combinations(
        flag_contaminated(documents, items(spark, benchmark)), "doc_id", "contaminated"
    ) == Counter(expected)
    clean_df = remove_contaminated(documents, items(spark, benchmark))
    assert clean_df.dtypes == documents.dtypes
    assert count_combinations(clean_df, "doc_id", "text") == Counter(
        edge_case_documents() + ([] if expect_flagged else leaks)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "?")]])
def test_handles_tables_without_words(spark, rows):
    assert flag_contaminated(make_corpus(spark, rows), items(spark, rows)).filter(
        "NOT contaminated"
    ).count() == len(rows)


def test_query_matches_naive_ngram_search_on_sample_data(spark):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(10))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in sample_rows("benchmark", "text", scale="sf0.01")
        )
    )
    documents = sample_rows("documents", "doc_id", "text", scale="sf0.01")
    expected = Counter(
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in documents
    )
    assert (
        count_combinations(
            benchmark_leaks(spark, require_sample_dir("sf0.01")),
            "doc_id",
            "contaminated",
        )
        == expected
    )
