"""Test that each corpus pipeline stage applies its filter and preserves clean documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hazeline.llm import tables
from hazeline.llm.chat import format_windows
from hazeline.llm.pii import SpanDetector, find_personal_data
from hazeline.llm.quality import compute_text_signals
from hazeline.session import create_small_dataframe
from tests.llm.support import (
    SYLLABLES,
    make_corpus,
    count_combinations,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import require_sample_dir

BENCHMARK_ITEM = generate_text("benchmark item", 30)


def write_documents_table(spark, data_dir, documents_df) -> str:
    write_table(
        data_dir,
        "benchmark",
        create_small_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    )
    return write_table(
        data_dir,
        "documents",
        documents_df.withColumn("n_chars", F.length("text").cast("long")),
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 100, language), language)
        for n, language in enumerate(list(SYLLABLES) * 10)
    ]
    dirty_rows = [
        (100, "12345 !!!", "aa"),
        (101, clean_rows[0][1], "aa"),
        (102, f"{generate_text('own', 50)}\n{clean_rows[3][1]}", None),
        (103, f"{clean_rows[6][1]} ta", "aa"),
        (104, f"{generate_text('host', 50)} {BENCHMARK_ITEM}", "aa"),
        clean_rows[1],
    ]
    documents_df = with_conflicting_columns(
        create_small_dataframe(
            spark, clean_rows + dirty_rows, "doc_id long, text string, lang string"
        )
    )
    data_dir = write_documents_table(spark, tmp_path, documents_df)

    current_df = tables.load_documents(spark, data_dir)
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = tables.checkpoint_frame(stage(spark, current_df, data_dir), name)
        assert filtered_df.dtypes == current_df.dtypes
        removed_by_stage[name], current_df = (
            sorted(
                count_combinations(current_df, "doc_id")
                - count_combinations(filtered_df, "doc_id")
            ),
            filtered_df,
        )
    assert list(removed_by_stage.values()) == [
        [(100,)],
        [(101,)],
        [(1,), (103,)],
        [(104,)],
    ]
    expected = {
        (doc_id, text, len(text))
        for doc_id, text, _ in [*clean_rows, (102, generate_text("own", 50), None)]
    }
    assert set(count_combinations(current_df, "doc_id", "text", "n_chars")) == expected
    assert count_combinations(
        corpus_pipeline.run(spark, data_dir), "doc_id"
    ) == count_combinations(current_df, "doc_id")


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    documents_df = make_corpus(spark, rows).withColumn(
        "lang", F.expr("if(doc_id % 2 = 0, 'aa', NULL)")
    )
    packed_df = corpus_pipeline.run(
        spark, write_documents_table(spark, tmp_path, documents_df)
    )
    non_blank_counts = Counter(
        (doc_id,) for doc_id, text in set(rows) if text and text.strip()
    )
    assert (
        count_combinations(packed_df.where("piece = 0"), "doc_id") == non_blank_counts
    )


def test_sql_only_operators_have_no_python_plan_nodes(spark):
    documents_df = tables.load_documents(spark, require_sample_dir("sf0.001"))
    for result_df in (
        format_windows(tables.load_conversations(spark, require_sample_dir("sf0.001"))),
        compute_text_signals(documents_df),
        find_personal_data(documents_df, SpanDetector([0.0], 1.0, 0.0, {"phone": 0.5})),
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan
            for node in ("Python", "Pandas", "Arrow", "ExistingRDD", "Cartesian")
        )
