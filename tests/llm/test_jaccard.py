"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import jaccard
from hazeline.llm.jaccard import JaccardJoin
from hazeline.llm.queries import near_duplicate_groups
from hazeline.llm.shingles import (
    Similarity,
    compute_bitmap_signature,
    find_candidate_pairs,
)
from tests.llm.support import (
    make_corpus,
    count_combinations,
    edge_case_documents,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import require_sample_dir


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similarity_join(
    rows: list[tuple], similarity: Similarity
) -> tuple[set, Counter]:
    """Return the edges between similar shingle sets, and each document's shingle count and component.

    Each distinct shingle set is represented by its lowest document ID.
    """
    shingle_sets = {
        doc_id: reference_shingles(text, similarity.width) for doc_id, text in rows
    }
    representatives = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    edges = {
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(representatives.values()), 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    }
    components = {
        doc_id: representatives.get(shingles, doc_id)
        for doc_id, shingles in shingle_sets.items()
    }
    for a, b, _ in edges:
        low, high = sorted((components[a], components[b]))
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    return edges, Counter(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [f"new{rng.randrange(3)}"] * rng.choice(
            [len(words) == 1, 1, 2]
        )
    return " ".join(words)


def assign_doc_ids(texts: list[str]) -> list[tuple]:
    return list(zip(random.Random(0).sample(range(10 * len(texts)), len(texts)), texts))


def collect_groups(join: JaccardJoin) -> Counter:
    return count_combinations(join.groups(), "doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 85), Similarity(5, 80), Similarity(2, 50)], ids=str
)
def test_matches_brute_force_near_threshold(spark, similarity):
    rng, texts = random.Random(similarity.percent), []
    for num_words in (1, 3, 5, 20, 35, 66, 70, 131, 260):
        variants = [generate_text(num_words, num_words)]
        for _ in range(12):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(0, 1 + num_words // 40), rng
                )
            )
        texts += [*variants, variants[0].upper()]
    expected_edges, expected_groups = reference_similarity_join(
        assign_doc_ids(texts), similarity
    )
    join = JaccardJoin(make_corpus(spark, assign_doc_ids(texts)), similarity)
    assert len(expected_edges) > 30
    assert count_combinations(
        join.pairs(), "class_id", "other_class_id", "overlap"
    ) == Counter(expected_edges)
    assert collect_groups(join) == expected_groups


@pytest.mark.parametrize("crowd", [2, 10**6], ids=["pivots and tiles", "tiles alone"])
def test_tiling_hot_buckets_preserves_groups(splitting, monkeypatch, crowd):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 8)
    monkeypatch.setattr(jaccard, "_CROWD", crowd)
    rng = random.Random(1)
    rows = assign_doc_ids(
        [
            apply_random_edits(generate_text(n % 2, 120), rng.randint(1, 3), rng)
            for n in range(300)
        ]
    )
    expected = reference_similarity_join(rows, Similarity())[1]
    assert 10 < len({group for *_, group in expected}) < 250
    assert collect_groups(JaccardJoin(make_corpus(splitting, rows))) == expected


def test_large_near_duplicate_group_verifies_few_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    rows = [(n, f"{generate_text('page', 150)} visitor{n}") for n in range(2000)]
    assert count_combinations(
        JaccardJoin(make_corpus(spark, rows)).groups(), "component_id"
    ) == {(0,): 2000}
    assert sum(pair_counts) < 2 * len(rows)


def test_threshold_is_inclusive_across_size_bands(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rows = list(
        enumerate(
            [
                make_text("a", 140),
                make_text("a", 119),
                make_text("b", 140),
                make_text("b", 118),
            ]
        )
    )
    assert set(
        collect_groups(JaccardJoin(make_corpus(spark, rows), Similarity(1, 85)))
    ) == {*((0, 140, 0), (1, 119, 0), (2, 140, 2), (3, 118, 3))}


def test_mixed_width_signatures_select_only_similar_candidates():
    shingles = np.random.default_rng(0).integers(-(2**63), 2**63, 1000)
    members = [
        {
            "set_id": n,
            "size": len(subset),
            "component": n,
            "block": 0,
            "bitmap": compute_bitmap_signature(subset),
        }
        for n, subset in enumerate(
            [shingles[:250], shingles[:300], shingles[100:370], shingles[500:760]]
        )
    ]
    assert find_candidate_pairs(pa.array(members), True, Similarity()).T.tolist() == [
        [0, 1]
    ]


def test_handles_edge_case_rows(spark):
    rows = edge_case_documents()
    near_duplicates = [
        (None, f"{rows[3][1]} more"),
        (2**62 + 1, f"{rows[-1][1]} more"),
        (7, "ONE\n"),
    ]
    documents = make_corpus(spark, rows + near_duplicates)
    join = JaccardJoin(documents)
    expected = [(doc_id, doc_id) for doc_id, _ in rows] + [
        (None, 903),
        (2**62 + 1, 2**62),
        (7, -904),
    ]
    assert count_combinations(join.groups(), "doc_id", "component_id") == Counter(
        expected
    )
    deduplicated_df = join.first_of_each_group()
    assert deduplicated_df.dtypes == documents.dtypes and count_combinations(
        deduplicated_df, "doc_id", "text"
    ) == Counter(set(rows))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_handles_tables_without_words(spark, rows):
    assert collect_groups(JaccardJoin(make_corpus(spark, rows))) == Counter(
        (doc_id, 0, doc_id) for doc_id, _ in rows
    )


def test_query_matches_brute_force_on_sample_data(spark):
    expected = reference_similarity_join(
        sample_rows("documents", "doc_id", "text", scale="sf0.01"), Similarity(4, 85)
    )[1]
    result = near_duplicate_groups(spark, require_sample_dir("sf0.01"))
    assert (
        count_combinations(result, "doc_id", "n_shingles", "component_id") == expected
    )
