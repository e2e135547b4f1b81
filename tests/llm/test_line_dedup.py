"""Test patience alignment and the removal of duplicate line blocks from later documents."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.line_dedup import (
    OverlapRule,
    find_repeated_blocks,
    keep_novel_text,
    remove_repeated_blocks,
)
from hazeline.llm.patience import MatchingBlock, find_common_blocks
from hazeline.llm.queries import deduplicated_lines
from tests.llm.support import (
    make_corpus,
    count_combinations,
    edge_case_documents,
    generate_text,
    sample_rows,
)
from tests.support import require_sample_dir

A, B, C, D = (generate_text(seed, 15) for seed in "ABCD")
BOILERPLATE_LINE = "This made-up notice stands in far too many documents to be rare."


def run_line_dedup(spark, documents: list[list[str]]) -> list[list[str]]:
    result_df = remove_repeated_blocks(
        make_corpus(spark, enumerate("\n".join(lines) for lines in documents))
    )
    rows = result_df.orderBy("doc_id").collect()
    deduplicated = [row.text.split("\n") if row.text else [] for row in rows]
    assert [row.n_lines_removed for row in rows] == [
        len(old) - len(new) for old, new in zip(documents, deduplicated)
    ]
    return deduplicated


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("abcdefgh", max_size=30), st.text("abcdefgx", max_size=30))
def test_blocks_match_in_both_sequences_and_cover_each_common_item_once(later, earlier):
    blocks = find_common_blocks(later, earlier)
    assert all(later[i : i + size] == earlier[j : j + size] for i, j, size in blocks)
    covered_indices = [i + offset for i, _, size in blocks for offset in range(size)]
    assert covered_indices == [i for i, item in enumerate(later) if item in earlier]


def test_alignment_anchors_on_unique_items():
    assert find_common_blocks("x}b}", "}a}}b}") == [
        MatchingBlock(later=1, earlier=3, size=3)
    ]


def test_reversed_and_repetitive_sequences_align_quickly():
    items = list(range(20_000))
    assert (
        len(find_common_blocks(items[::-1], items))
        == len(find_common_blocks([0] * 20_000, items))
        == 20_000
    )


def test_removes_duplicate_blocks_from_later_documents_at_any_position(splitting):
    verse = [
        "Roses are red,",
        "violets are blue,",
        "lines can be short,",
        "and still count too.",
    ]
    documents = [
        [A, "Yes.", B, C, *verse, "No."],
        ["new", f"  {A}\r", "", "Yes.", B, "newer", "No."],
        [C, D, A],
        ["other", *verse],
        [D],
    ]
    assert run_line_dedup(splitting, documents) == [
        documents[0],
        ["new", "newer", "No."],
        [D],
        ["other"],
        [],
    ]


def test_keeps_only_first_occurrence_of_frequent_lines_passages_and_documents(
    splitting,
):
    passage = [generate_text(f"passage {line}", 5) for line in range(12)]
    with_boilerplate = [[BOILERPLATE_LINE, generate_text(n, 15)] for n in range(30)]
    with_passage = [[f"page {n}", *passage] for n in range(30)]
    documents = [
        *with_boilerplate,
        [*with_boilerplate[7], "own"],
        *with_passage,
        *[[A]] * 30,
    ]
    deduped_boilerplate = [
        with_boilerplate[0],
        *(lines[1:] for lines in with_boilerplate[1:]),
    ]
    expected = [
        *deduped_boilerplate,
        ["own"],
        with_passage[0],
        *(lines[:1] for lines in with_passage[1:]),
        [A],
        *[[]] * 29,
    ]
    assert run_line_dedup(splitting, documents) == expected


@pytest.mark.parametrize("holders", [10, 11, 1000])
def test_short_block_is_aligned_once_per_document_regardless_of_frequency(
    splitting, holders
):
    documents_df = make_corpus(
        splitting,
        [
            (n, f"page {n}\n{BOILERPLATE_LINE}\nThank you.\nend {n}")
            for n in range(holders)
        ],
    )
    block_counts = count_combinations(
        find_repeated_blocks(documents_df),
        "key.doc_id",
        "origin.doc_id",
        "first_line",
        "last_line",
    )
    assert block_counts == {(n, 0, 1, 2): 1 for n in range(1, holders)}


def test_duplicate_documents_and_internal_repeats_do_not_prevent_block_removal(spark):
    documents = [
        *[[BOILERPLATE_LINE, "copied"]] * 12,
        ["quoted", BOILERPLATE_LINE],
        [A] * 12,
        [A, "once"],
    ]
    assert run_line_dedup(spark, documents) == [
        documents[0],
        *[[]] * 11,
        ["quoted"],
        [A] * 12,
        ["once"],
    ]


def test_removes_short_trailing_line_absent_from_first_matching_document(spark):
    documents = [
        [BOILERPLATE_LINE],
        ["first", BOILERPLATE_LINE, "Thank you.", A],
        ["second", BOILERPLATE_LINE, "Thank you.", B],
        ["Thank you.", C],
    ]
    assert run_line_dedup(spark, documents) == [
        [BOILERPLATE_LINE],
        ["first", "Thank you.", A],
        ["second", B],
        documents[3],
    ]


def test_duplicate_documents_align_only_with_first_occurrence(spark):
    blocks_df = find_repeated_blocks(
        make_corpus(spark, [(n, f"{A}\n{B}") for n in range(300)])
    )
    assert count_combinations(
        blocks_df, "origin.doc_id", "first_line", "last_line"
    ) == {(0, 0, 1): 299}


def test_preserves_edge_case_rows_and_empties_their_duplicates(spark):
    rows = [*edge_case_documents(), (1, f"{A}\n{A}")]
    duplicate_rows = [(None, rows[3][1]), (2**62 + 1, rows[-2][1]), (2, f"\n{A}\n ")]
    documents_df = make_corpus(spark, rows + duplicate_rows)
    emptied_rows = [(None, ""), (2**62 + 1, ""), (2, "\n ")]
    assert count_combinations(
        remove_repeated_blocks(documents_df), "doc_id", "text"
    ) == Counter(rows + emptied_rows)
    deduplicated_df = keep_novel_text(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes and count_combinations(
        deduplicated_df, "doc_id", "text"
    ) == Counter(rows)
    assert remove_repeated_blocks(make_corpus(spark, [])).count() == 0
    assert count_combinations(
        remove_repeated_blocks(make_corpus(spark, [(1, None)])), "text"
    ) == {(None,): 1}


def test_query_removes_long_duplicate_lines_and_keeps_first_occurrences(spark):
    rule = OverlapRule()
    texts = sorted(sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    result = {
        row.doc_id: row.text
        for row in deduplicated_lines(spark, require_sample_dir("sf0.01")).collect()
    }
    seen_lines = set()
    for doc_id, text in texts:
        lines, remaining_lines = text.split("\n"), (
            result[doc_id].split("\n") if result[doc_id] else []
        )
        assert [line for line in remaining_lines if line not in seen_lines] == [
            line for line in lines if line not in seen_lines
        ]
        for line in seen_lines.intersection(remaining_lines):
            assert len(line) < rule.min_block_chars
        seen_lines.update(lines)
