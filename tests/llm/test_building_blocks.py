"""Tests for hashing, prefix sums, ranking, sharded hash tables and connected components."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.llm.components import connected_components
from hazeline.llm.expressions import prefix_scan
from hazeline.llm.hash_arrays import ShardedHashTable, HashTableReader
from hazeline.llm.hashing import hash_columns, hash_windows, hash_words
from hazeline.llm.ranks import rank_within_groups
from hazeline.llm.tasks import slice_text_batches
from hazeline.session import create_small_dataframe
from tests.llm.support import split_words


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("aAbé\x00 \n\u00a0", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_window_hashes_depend_on_order_but_not_dtype():
    values = np.array([1, 2, 3, 2, 1, 2, 3], np.uint8)
    hashes = hash_windows(values, 3).tolist()
    assert hashes[0] == hashes[4] and len(set(hashes)) == 4
    assert hashes[:1] == hash_columns(np.array([[1], [2], [3]], np.uint64)).tolist()


def test_batch_slicing_preserves_rows_and_bounds_text_size():
    texts = ["ab", None, "x" * 50, "", "cd", "ef", "gh"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 4)
    ]
    assert slices == [["ab", None, "x" * 50], ["", "cd", "ef"], ["gh"]]


def test_prefix_scan_handles_any_array_length(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 3, 4, 5, 8, 9, 17, 1025)]
    result = create_small_dataframe(
        spark, [(array,) for array in arrays], "numbers array<int>"
    ).selectExpr(prefix_scan("numbers"))
    assert [totals for (totals,) in result.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_ranking_identical_rows_uses_multiple_tasks(spark):
    result = rank_within_groups(
        spark.range(3000).selectExpr("1 AS same"), F.col("same"), [F.col("same")]
    )
    assert sorted(row.rank for row in result.collect()) == list(range(3000))
    assert len(result.inputFiles()) > 1


@pytest.mark.parametrize(
    ("entries", "tail_bytes"), [(1, 4), (255, 4), (256, 8), (70_000, 4)]
)
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, entries, tail_bytes
):
    rng = np.random.default_rng(entries)
    hashes = rng.integers(2**64, size=2 * entries, dtype=np.uint64)
    counts = rng.integers(1, 2**40, size=(2, entries), dtype=np.uint64)
    table = ShardedHashTable(
        str(tmp_path), "table", shards=1, columns=2, tail_bytes=tail_bytes
    )
    for _ in range(2):
        table.write(0, table.encode(hashes[:entries], list(counts)))
    assert np.array_equal(
        HashTableReader(table).look_up(hashes),
        np.hstack([counts, np.zeros_like(counts)]),
    )
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == 1


def test_connected_components_of_long_chain_star_and_clique(spark):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 700)
    chain = nodes[:500]
    star = nodes[500:690]
    clique = nodes[690:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *((a, b) for a in clique for b in clique),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == {
        node: min(component)
        for component in (chain, star, clique)
        for node in component
        if node != min(component)
    }
