"""Test cached tokenization and packing plans against reference implementations, and the packing round trip."""

from __future__ import annotations

import math
import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeline.llm import token_cache, tokens
from hazeline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from hazeline.llm.packing_plan import PackingPattern, plan_patterns
from hazeline.llm.queries import TOKENIZER_FILE, pack_documents
from tests.llm.support import (
    make_corpus,
    count_combinations,
    edge_case_documents,
    generate_text,
    sample_rows,
)
from tests.support import require_sample_dir

FRAGMENTS = [
    *"ab Z9.,'s\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000é漢😀’",
    "  ",
    " the",
    "'ll",
    "\n\n",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers_for(name: str = TOKENIZER_FILE) -> tuple[Tokenizer, tokens.Encoder]:
    return Tokenizer.from_file(get_tokenizer_path(name)), tokens.Encoder(
        Path(get_tokenizer_path(name)).read_text()
    )


def reference_token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return tokenizers_for(name)[0].encode(text or "", add_special_tokens=False).ids


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_reference_token_ids(name, texts):
    encoded = tokenizers_for(name)[1].encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in encoded] == [
        reference_token_ids(text, name) for text in texts
    ]


@pytest.mark.parametrize(
    "collides", [False, True], ids=["own hashes", "one hash for all"]
)
def test_full_cache_does_not_change_token_ids(monkeypatch, collides):
    encoder = tokenizers_for()[1]
    monkeypatch.setattr(encoder, "_cache", token_cache.TokenCache(64))
    if collides:
        monkeypatch.setattr(
            token_cache, "_hash", lambda chunks: np.zeros(len(chunks), np.int64)
        )
    for seed in range(5):
        text = generate_text(seed, 300)
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(text)


def test_cache_skips_long_chunks_and_evicts_newest_entries_first():
    chunk_cache = token_cache.TokenCache(4)
    chunks = ["a", "x" * 33, "é", "c", "d", "e"]
    chunk_cache.add(pa.array(chunks), [chunk.encode() for chunk in chunks])
    assert chunk_cache.get(pa.array(chunks)).to_pylist() == [
        b"a",
        None,
        "é".encode(),
        b"c",
        b"d",
        None,
    ]
    chunk_cache.add(pa.array(["e"]), [b"e"])
    assert chunk_cache.get(pa.array(chunks)).to_pylist() == [
        b"a",
        None,
        "é".encode(),
        b"c",
        None,
        b"e",
    ]


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_uses_each_piece_once_and_respects_capacity(histogram):
    packed_counts: Counter[int] = Counter()
    for lengths, num_sequences in plan_patterns(histogram, 40):
        assert num_sequences > 0 and 0 < sum(lengths) <= 40
        packed_counts.update(
            {
                length: count * num_sequences
                for length, count in Counter(lengths).items()
            }
        )
    assert packed_counts == histogram


def test_complementary_lengths_pack_tighter_than_best_fit():
    assert plan_patterns({4: 100, 3: 200}, 10) == [PackingPattern((4, 3, 3), 100)]
    assert best_fit_decreasing([4] * 100 + [3] * 200, 10) == 117
    assert plan_patterns({8: 5, 5: 5, 4: 5, 3: 5}, 20)[0] == PackingPattern(
        (8, 8, 4), 2
    )
    assert plan_patterns({11: 5, 3: 15}, 20) == [PackingPattern((11, 3, 3, 3), 5)]


@pytest.mark.parametrize("seed", range(3))
def test_plan_for_skewed_lengths_uses_no_more_sequences_than_best_fit(seed):
    rng = random.Random(seed)
    lengths = [int(rng.lognormvariate(6.3, 0.9)) % 2048 + 1 for _ in range(3000)]
    assert sum(
        num_sequences for _, num_sequences in plan_patterns(Counter(lengths), 2048)
    ) <= best_fit_decreasing(lengths, 2048)


def test_rejects_lengths_exceeding_capacity():
    with pytest.raises(ValueError):
        plan_patterns({11: 1}, 10)


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_packing_round_trips_pieces_of_edge_case_documents(spark, rows):
    pieces_df = tokenize_and_split(
        make_corpus(spark, rows), get_tokenizer_path(), capacity=256, end_id=7
    )
    actual: Counter = Counter()
    for sequence in assemble_sequences(
        pack_pieces(pieces_df.selectExpr("*", "1 AS rank", "2 AS offset"), 256)
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) == sequence.length <= 256 and sequence.offsets[0] == 0
        actual.update(
            zip(sequence.doc_ids, map(tuple, np.split(token_ids, sequence.offsets[1:])))
        )
    expected = [(doc_id, (*reference_token_ids(text), 7)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, token_ids[max(end - 256, 0) : end])
        for doc_id, token_ids in expected
        for end in range(len(token_ids), 0, -256)
    )


def test_query_packs_sample_contiguously_with_near_minimal_sequence_count(spark):
    texts = sample_rows("documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 0], "<u4")
        for doc_id, text in texts
    }
    manifest_df = pack_documents(spark, require_sample_dir("sf0.001"))
    sequence_lengths = defaultdict(int)
    doc_lengths = defaultdict(int)
    for row in manifest_df.orderBy("sequence_id", "offset").collect():
        assert row.offset == sequence_lengths[
            row.sequence_id
        ] and row.piece == math.ceil(row.start / 2048)
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        sequence_lengths[row.sequence_id] += row.length
        doc_lengths[row.doc_id] += row.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(count_combinations(manifest_df, "doc_id", "piece").values()) == 1
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= math.ceil(sum(doc_lengths.values()) / 2048) + 1
    )
