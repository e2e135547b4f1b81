"""Exact Jaccard similarity self-join on word shingles, using size bands and tiled bitmap signature comparison.

1. Deduplicate identical shingle sets, and prune sets with too many unique shingles to match any other set.
2. Group sets into *buckets* by size band and by each of their rarest shingles. Any two matching sets share at least
   one bucket (the prefix filter of Chaudhuri et al., 2006).
3. Split buckets into *tiles* of bounded size, and use signature popcounts to get an upper bound on each overlap.
4. Verify the remaining candidate pairs by intersecting their sorted shingles.

No step introduces false negatives. When only groups are needed, a large bucket is first compared against a pivot
member and tiles skip pairs that are already connected, so a huge group of near-duplicates takes linear work.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import to_list_array, offsets, row_sums
from hazeline.llm.components import connected_components
from hazeline.llm.expressions import KEY_TYPE, document_key, to_keyed_rows
from hazeline.llm.hash_filter import might_join
from hazeline.llm.shingles import (
    Similarity,
    compute_bitmap_signature,
    intersection_size,
    find_candidate_pairs,
    shingle_sets,
)
from hazeline.llm.tables import checkpoint_frame
from hazeline.llm.tasks import map_partitions, map_texts
from hazeline.operators.joins import lookup

# Target number of sets per block. Each tile compares two blocks.
_BLOCK_SETS = 256
# A bucket gets a pivot if more than _CROWD sets are outside its largest component. The threshold grows each round.
_CROWD, _CROWD_GROWTH = 32, 16
# Pruning a set requires more unique shingles than a match may lack. Probes oversample that number by this factor.
_PROBE_MARGIN = 1.6


class JaccardJoin:
    """Jaccard self-join of ``documents``. The constructor eagerly runs the steps through bucketing.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle width has one
    shingle; a text that is null or has no words has none and never matches. Rows represent the same document only if
    both their ID and their text match, and null IDs sort last. Other columns are ignored, and empty input produces
    empty results.
    """

    def __init__(
        self, documents: DataFrame, similarity: Similarity = Similarity()
    ) -> None:
        self._documents = documents
        self._similarity = similarity
        texts = documents.select(document_key().alias("key"), "text")
        schema = f"key {KEY_TYPE}, set_id long, size long, probes array<long>"
        raw_sketches = map_texts(texts, partial(_compute_sketches, similarity), schema)
        sketches = checkpoint_frame(
            raw_sketches.withColumn(
                "set_id", F.expr("if(size > 0, set_id, xxhash64(key))")
            ),
            "sketches",
        )
        self._rows = sketches.drop("probes")
        self._classes = checkpoint_frame(
            self._rows.groupBy("set_id", "size").agg(F.min("key").alias("key")),
            "classes",
        )
        candidates = checkpoint_frame(self._linkable(sketches), "linkable")
        candidate_texts = (
            texts.filter(might_join(candidates, "key"))
            .dropDuplicates(["key"])
            .join(candidates, "key", "left_semi")
        )
        schema = "set_id long, size long, shingles array<long>, bitmap binary"
        self._sets = checkpoint_frame(
            map_texts(
                candidate_texts, partial(_compute_signatures, similarity), schema
            ),
            "sets",
        )
        self._members = self._fill_buckets()

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets with their ``overlap`` and ``jaccard`` similarity.

        Each set is identified by its lowest document ID. Use :meth:`groups` to map documents to their ``class_id``.
        """
        matches = checkpoint_frame(
            self._verify(self._tile(_find_unresolved_members(self._members))), "links"
        )
        keyed_matches = matches
        for side in "ab":
            class_keys = self._classes.selectExpr(
                f"set_id AS {side}", f"key AS key_{side}"
            )
            keyed_matches = lookup(keyed_matches, class_keys, [side], like=matches)
        return keyed_matches.selectExpr(
            "least(key_a, key_b).doc_id AS class_id",
            "greatest(key_a, key_b).doc_id AS other_class_id",
            "overlap",
            "overlap / (sizes - overlap) AS jaccard",
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each input row.

        ``component_id`` is the lowest document ID in the connected component, and ``class_id`` is the lowest among
        documents with an identical shingle set.
        """
        return lookup(self._rows, self._leaders(), ["set_id"]).selectExpr(
            "key.doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "first.doc_id AS class_id",
        )

    def first_of_each_group(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the lowest ID in each group unchanged."""
        key_counts = (
            lookup(self._rows, self._leaders(), ["set_id"])
            .groupBy("key", "leader")
            .count()
        )
        duplicates = checkpoint_frame(
            key_counts.filter("key <> leader OR count > 1"), "surplus"
        )
        rows = to_keyed_rows(self._documents)
        maybe_duplicate = might_join(duplicates, "key")
        deduped = (
            rows.filter(maybe_duplicate)
            .dropDuplicates(["key"])
            .join(duplicates.filter("key <> leader"), "key", "left_anti")
        )
        return deduped.unionByName(rows.filter(~maybe_duplicate)).select("row.*")

    def _linkable(self, sketches: DataFrame) -> DataFrame:
        """Return the lowest document key of each set that may share enough shingles to match another set."""
        by_shingle = sketches.selectExpr(
            "set_id", "explode(probes) AS shingle"
        ).groupBy("shingle")
        unshared = by_shingle.agg(
            F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
        ).filter("set_id = last")
        counts = self._classes.join(
            unshared.groupBy("set_id").agg(F.count("*").alias("unshared")),
            "set_id",
            "left",
        )
        return counts.filter(
            f"size > 0 AND size - nvl(unshared, 0) >= {self._similarity.min_overlap}"
        ).select("key")

    def _fill_buckets(self) -> DataFrame:
        """Assign sets to buckets, dropping singleton buckets and deduplicating buckets with identical members.

        Band n covers set sizes with bit length n. Each set is assigned to every band that could contain a match of
        equal or smaller size.
        """
        min_overlap = self._similarity.min_overlap
        shingles = self._sets.selectExpr(
            "set_id", "size", "explode(shingles) AS shingle"
        )
        shared = checkpoint_frame(
            shingles.groupBy("shingle")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1"),
            "shared",
        )
        frequency_rank = (
            "row_number() OVER (PARTITION BY set_id ORDER BY holders, shingle)"
        )
        postings = checkpoint_frame(
            lookup(shingles, shared, ["shingle"])
            .withColumn(
                "unshared", F.expr("size - count(*) OVER (PARTITION BY set_id)")
            )
            .withColumn("rarer", F.expr(f"unshared + {frequency_rank} - 1"))
            .filter(f"rarer <= size - {min_overlap}")
            .withColumn(
                "band",
                F.expr(
                    f"explode(sequence(length(bin({min_overlap})), length(bin(size))))"
                ),
            )
            .selectExpr("xxhash64(band, shingle) AS bucket", "set_id", "unshared"),
            "postings",
        )
        fingerprints = postings.groupBy("bucket").agg(
            F.count("*").alias("sets"), F.bit_xor("set_id").alias("content")
        )
        buckets = (
            fingerprints.filter("sets > 1")
            .groupBy("sets", "content")
            .agg(F.min("bucket").alias("bucket"))
        )
        members = lookup(
            postings, checkpoint_frame(buckets.select("bucket"), "buckets"), ["bucket"]
        )
        return members.withColumn("component", F.col("set_id"))

    def _leaders(self) -> DataFrame:
        """Map each ``set_id`` to its lowest document key (``first``) and the lowest key in its group (``leader``)."""
        classes = checkpoint_frame(
            _with_components(
                self._classes.selectExpr("set_id", "key AS first"), self._components()
            ),
            "labelled",
        )
        leaders = checkpoint_frame(
            classes.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
        )
        return checkpoint_frame(
            lookup(classes, leaders, ["component"]).drop("component"), "led"
        )

    def _components(self) -> DataFrame:
        members = _find_unresolved_members(self._members)
        pivot_threshold = _CROWD
        edges = members.sparkSession.range(0).selectExpr("id AS a", "id AS b")
        while (oversized := members.filter(f"outsiders > {pivot_threshold}")).count():
            pivot_expr = F.expr("min(struct(unshared, set_id)).set_id AS pivot")
            pivots = checkpoint_frame(
                oversized.filter("NOT is_insider").groupBy("bucket").agg(pivot_expr),
                "pivots",
            )
            pairs = (
                lookup(oversized, pivots, ["bucket"])
                .filter("set_id <> pivot")
                .selectExpr("set_id AS a", "pivot AS b")
            )
            components = connected_components(
                edges.union(self._verify(pairs).select("a", "b"))
            )
            # Drop each pivot from its bucket, since it has been compared with every other member.
            remaining = members.join(
                pivots.withColumnRenamed("pivot", "set_id"),
                ["bucket", "set_id"],
                "left_anti",
            )
            members = _find_unresolved_members(
                _with_components(
                    remaining.select("bucket", "set_id", "unshared"), components
                )
            )
            edges = components.toDF("a", "b")
            pivot_threshold = pivot_threshold * _CROWD_GROWTH
        return connected_components(
            edges.union(self._verify(self._tile(members)).select("a", "b"))
        )

    def _tile(self, members: DataFrame) -> DataFrame:
        """Return the candidate pairs that pass the signature filter.

        Blocks within a bucket's largest component are already connected, so they are not compared with each other.
        """
        fits_one_block = f"outsiders + insiders <= {_BLOCK_SETS}"
        block_sql = "if(is_insider AND inside > 0, outside + pmod(set_id, inside), pmod(set_id, outside))"
        tiles = (
            lookup(members, self._sets.select("set_id", "size", "bitmap"), ["set_id"])
            .withColumn("outside", F.expr(f"ceil(outsiders / {_BLOCK_SETS})"))
            .withColumn(
                "inside",
                F.expr(f"if({fits_one_block}, 0, ceil(insiders / {_BLOCK_SETS}))"),
            )
            .withColumn("block", F.expr(block_sql))
            .withColumn(
                "other",
                F.expr(
                    "explode(sequence(0, outside + if(block < outside, inside, 0) - 1))"
                ),
            )
            .groupBy(
                "bucket",
                F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"),
            )
            .agg(
                F.collect_list(
                    F.struct("set_id", "size", "component", "block", "bitmap")
                ).alias("members")
            )
            .selectExpr("members", "low = high AS is_diagonal")
        )
        return map_partitions(
            tiles, partial(_compare_signatures, self._similarity), "a long, b long"
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct candidate ``pairs`` that meet the similarity threshold."""
        pairs = with_shingles = checkpoint_frame(pairs.distinct(), "pairs")
        for side in "ab":
            sets = self._sets.selectExpr(
                f"set_id AS {side}", f"shingles AS shingles_{side}"
            )
            with_shingles = lookup(with_shingles, sets, [side], like=pairs)
        schema = "a long, b long, overlap long, sizes long"
        return map_partitions(
            with_shingles, partial(_verify_candidate_pairs, self._similarity), schema
        )


def _with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", F.coalesce("component", "set_id"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components, with set counts inside and outside the largest one."""
    members = checkpoint_frame(members, "members")
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("sets"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        .filter("sets > largest.count")
    )
    with_counts = lookup(
        members, checkpoint_frame(buckets, "unsettled"), ["bucket"]
    ).selectExpr(
        *members.columns,
        "component = largest.component AS is_insider",
        "largest.count AS insiders",
        "sets - largest.count AS outsiders",
    )
    return checkpoint_frame(with_counts, "described")


def _compute_sketches(similarity: Similarity, batch: pa.RecordBatch) -> Sequence:
    """Return each text's key, set ID, set size and probe shingles, sampled from a fixed part of the hash range."""
    shingles, sizes = shingle_sets(batch["text"], similarity.width)
    probe_indices = np.flatnonzero(
        (shingles >> 32) % 1000 < _PROBE_MARGIN * 10 * (100 - similarity.percent)
    )
    probe_counts = np.diff(probe_indices.searchsorted(offsets(sizes)))
    return (
        batch["key"],
        row_sums(shingles, sizes),
        sizes,
        to_list_array(shingles[probe_indices], probe_counts),
    )


def _compute_signatures(similarity: Similarity, batch: pa.RecordBatch) -> Sequence:
    shingles, sizes = shingle_sets(batch["text"], similarity.width)
    bitmaps = [
        compute_bitmap_signature(shingle_set)
        for shingle_set in np.split(shingles, offsets(sizes)[1:-1])
    ]
    return row_sums(shingles, sizes), sizes, to_list_array(shingles, sizes), bitmaps


def _compare_signatures(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for batch in batches:
        pair_buffer, num_buffered = [], 0
        for tile_idx, (members, is_diagonal) in enumerate(
            zip(batch["members"], batch["is_diagonal"].to_pylist())
        ):
            pair_buffer.append(
                find_candidate_pairs(members.values, is_diagonal, similarity)
            )
            num_buffered += pair_buffer[-1].shape[1]
            if num_buffered >= _BLOCK_SETS**2 or tile_idx == len(batch) - 1:
                yield np.concatenate(pair_buffer, axis=1)
                pair_buffer, num_buffered = [], 0


def _verify_candidate_pairs(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for batch in batches:
        left, right = batch["shingles_a"], batch["shingles_b"]
        overlaps = np.array(
            [
                intersection_size(a.values.to_numpy(), b.values.to_numpy())
                for a, b in zip(left, right)
            ]
        )
        sizes = (
            left.value_lengths().to_numpy().astype(np.int64)
            + right.value_lengths().to_numpy()
        )
        is_match = similarity.holds(overlaps, sizes)
        yield batch["a"].filter(is_match), batch["b"].filter(is_match), overlaps[
            is_match
        ], sizes[is_match]
