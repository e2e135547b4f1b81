"""Test weighted hierarchical hash sharding: key distribution, limited rebalancing and contiguous slots."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hazeline.llm.queries import shard_documents
from hazeline.llm.sharding import Shard, Topology, assign_shards, write_shards
from tests.llm.support import (
    make_corpus,
    count_combinations,
    edge_case_documents,
    write_table,
)

TOPOLOGY = Topology.uniform(regions=2, racks_per_region=2, shards_per_rack=2)
NUM_KEYS = 40_000


def reweight_topology(weights: dict[int, float]) -> Topology:
    return Topology(
        tuple(
            replace(shard, weight=weights.get(shard.number, 1.0))
            for shard in TOPOLOGY.shards
        )
    )


def count_moved_keys(spark, new_topology: Topology) -> dict[tuple[int, int], int]:
    """Count reassigned keys for each (old shard, new shard) pair."""
    assignment_counts = (
        spark.range(NUM_KEYS)
        .groupBy(TOPOLOGY.locate(F.col("id")), new_topology.locate(F.col("id")))
        .count()
        .collect()
    )
    return {
        (old_shard, new_shard): count
        for old_shard, new_shard, count in assignment_counts
        if old_shard != new_shard
    }


def test_key_distribution_is_proportional_to_shard_weight(spark):
    shard_counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(reweight_topology({0: 4, 5: 0}).locate(F.col("id")))
        .count()
        .collect()
    )
    assert shard_counts == pytest.approx(
        {0: 0.4 * NUM_KEYS} | dict.fromkeys((1, 2, 3, 4, 6, 7), 0.1 * NUM_KEYS),
        rel=0.06,
    )


def test_reweighting_within_rack_moves_keys_only_within_that_rack(spark):
    assert count_moved_keys(
        spark, reweight_topology({0: 1.5, 1: 0.5})
    ) == pytest.approx({(1, 0): NUM_KEYS / 16}, rel=0.1)


def test_reweighting_between_racks_does_not_affect_other_region(spark):
    moved_counts = count_moved_keys(
        spark, reweight_topology({0: 1.5, 1: 1.5, 2: 0.5, 3: 0.5})
    )
    assert set(moved_counts) == {(2, 0), (2, 1), (3, 0), (3, 1)}


def test_adding_shard_moves_keys_evenly_and_only_to_new_shard(spark):
    expected = {(old_shard, 8): NUM_KEYS / 72 for old_shard in range(8)}
    assert count_moved_keys(
        spark, TOPOLOGY.grown("region-0", "rack-1")
    ) == pytest.approx(expected, rel=0.2)


@pytest.mark.parametrize(
    "shards",
    [(), (Shard(0, "r", "a", -1), Shard(1, "r", "a")), (Shard(0, "r", "a"),) * 2],
)
def test_rejects_invalid_topologies(shards):
    with pytest.raises(ValueError):
        Topology(shards)


def test_edge_case_rows_get_contiguous_slots_and_can_be_written(spark, tmp_path):
    rows = [*edge_case_documents(), *((doc_id, "text") for doc_id in range(200))]
    documents_df = make_corpus(spark, rows)
    sharded_df = assign_shards(documents_df, TOPOLOGY)
    assert set(sharded_df.columns) == set(documents_df.columns)
    assert count_combinations(sharded_df, "doc_id", "text") == Counter(rows)
    assert len(count_combinations(sharded_df, "doc_id", "shard")) == len(dict(rows))
    expected_slots = {
        (shard, slot)
        for (shard,), size in count_combinations(sharded_df, "shard").items()
        for slot in range(size)
    }
    assert set(count_combinations(sharded_df, "shard", "slot")) == expected_slots

    assignment_cols = ("doc_id", "shard", "slot")
    assert count_combinations(
        assign_shards(documents_df.repartition(1), TOPOLOGY), *assignment_cols
    ) == count_combinations(sharded_df, *assignment_cols)
    write_shards(sharded_df, f"{tmp_path}/shards", slots_per_file=20)
    assert count_combinations(
        spark.read.parquet(f"{tmp_path}/shards"), *assignment_cols
    ) == count_combinations(sharded_df, *assignment_cols)


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_query_reports_sizes_and_checksums(spark, tmp_path, rows):
    result_df = shard_documents(
        spark, write_table(tmp_path, "documents", make_corpus(spark, rows))
    )
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in encoded_rows
    )
    assert count_combinations(result_df, "doc_id", "size", "text_crc32") == expected
    assert all(
        0 <= shard < 24 and new_shard in (shard, 24)
        for shard, new_shard in count_combinations(result_df, "shard", "grown_shard")
    )
