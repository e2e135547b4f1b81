"""Deduplicate blocks of lines across documents using pairwise alignment.

Documents that share a line are paired, each pair is aligned by patience diff, and the common blocks are deleted from
the later document. Each document containing a line is paired only with the earliest one containing it, so the pair
count is linear rather than quadratic in the number of repeated lines. Only texts that need editing are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import offsets, row_indices
from hazeline.llm.expressions import (
    KEY_TYPE,
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    let,
)
from hazeline.llm.hash_filter import might_join
from hazeline.llm.hashing import hash_windows, mix
from hazeline.llm.patience import find_common_blocks
from hazeline.llm.tables import checkpoint_frame
from hazeline.llm.tasks import map_partitions
from hazeline.operators.joins import lookup

# Summarize non-blank lines. Surrounding whitespace is ignored, and blank lines do not interrupt a block.
_LINE_SUMMARY_SQL = r"""filter(
    transform(
        transform(split(text, '\n'), line -> btrim(line, ' \t\u000B\u000C\r')),
        (line, number) -> struct(number AS number, xxhash64(line) AS hash, length(line) AS chars)),
    line -> line.chars > 0)"""


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for detecting overlap between two documents.

    Attributes:
        min_block_chars: Shorter common blocks are treated as coincidental and kept. Shorter lines are hashed
            together with the following lines until this length is reached.
        min_passage_chars: A run of lines this long, or a whole text, is also matched to the earliest document
            containing it. This aligns a copy with its original even if earlier documents contain parts of it.
    """

    min_block_chars: int = 50
    min_passage_chars: int = 200


def find_repeated_blocks(
    documents: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each duplicate block with the later document's ``key``, its ``origin``, and its line numbers in both.

    Line numbers are zero-based. The block spans ``first_line`` to ``last_line`` and starts at ``origin_line`` in the
    origin document.
    """
    summarized = documents.select(
        document_key().alias("key"),
        F.expr(f"coalesce({_LINE_SUMMARY_SQL}, array())").alias("lines"),
    )
    line_summaries = checkpoint_frame(summarized.dropDuplicates(["key"]), "outlines")
    schema = f"key {KEY_TYPE}, anchor long, first int, last int"
    anchors = checkpoint_frame(
        map_partitions(line_summaries, partial(_extract_anchors, rule), schema),
        "anchors",
    )
    pairs = checkpoint_frame(_find_overlapping_pairs(anchors), "pairs")

    def slice_lines_sql(first_col: str, last_col: str) -> str:
        """Build SQL for the lines around the shared anchors. Blocks longer than this margin have their own anchors."""
        start = f"greatest({first_col} - {rule.min_passage_chars}, 0)"
        return f"slice(lines, {start} + 1, {last_col} + {rule.min_passage_chars} - {start} + 1)"

    with_later_lines = (
        lookup(pairs, line_summaries, ["key"])
        .withColumn("ours", F.expr(slice_lines_sql("first", "last")))
        .drop("lines")
    )
    with_origin_lines = lookup(
        with_later_lines,
        line_summaries.withColumnRenamed("key", "origin"),
        ["origin"],
        like=pairs,
    )
    pairs_to_align = with_origin_lines.selectExpr(
        "key",
        "origin",
        "ours",
        f"{slice_lines_sql('origin_first', 'origin_last')} AS theirs",
    )
    schema = f"key {KEY_TYPE}, origin {KEY_TYPE}, first_line int, last_line int, origin_line int"
    return map_partitions(pairs_to_align, partial(_align_pairs, rule), schema)


def remove_repeated_blocks(
    documents: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Remove blocks found in an earlier document from each ``text`` and add ``n_lines_removed``, keeping all rows.

    Earlier means a lower ``doc_id``; null ids sort last, and ties are broken by text hash. Rows with the same id and
    text count as one document and get the same result. A copy of an earlier text becomes empty. Null texts, empty
    texts and repeats within one document are left unchanged. Other columns are preserved, but an existing
    ``n_lines_removed`` column is overwritten.
    """
    deduplicated = _strip_repeated_blocks(documents.drop("n_lines_removed"), rule)
    return deduplicated.select("row.*", "n_lines_removed")


def keep_novel_text(
    documents: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Like :func:`remove_repeated_blocks`, but keep the input columns and drop edited rows with no words left."""
    return (
        _strip_repeated_blocks(documents, rule)
        .filter(f"n_lines_removed = 0 OR row.text RLIKE r'{WORD_PATTERN}'")
        .select("row.*")
    )


def _strip_repeated_blocks(documents: DataFrame, rule: OverlapRule) -> DataFrame:
    blocks_by_key = find_repeated_blocks(documents, rule).groupBy("key")
    deletions = checkpoint_frame(
        blocks_by_key.agg(
            F.collect_set(F.struct("first_line", "last_line")).alias("blocks")
        ),
        "deletions",
    )
    delete_lines_sql = let(
        "struct(concat_ws('\\n', transform(kept, n -> lines[n])) AS text, bigint(size(lines) - size(kept)) AS removed)",
        lines="split(row.text, '\\n')",
        gone="flatten(transform(blocks, block -> sequence(block.first_line, block.last_line)))",
        kept="array_except(sequence(0, size(lines) - 1), gone)",
    )
    rows = to_keyed_rows(documents)
    may_change = might_join(deletions, "key")
    joined = rows.filter(may_change).join(deletions.hint("merge"), "key", "left")
    deduplicated = joined.unionByName(
        rows.filter(~may_change), allowMissingColumns=True
    ).selectExpr(
        "row",
        f"inline(array(if(blocks IS NULL, struct(row.text AS text, 0L AS removed), {delete_lines_sql})))",
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    return deduplicated.select(
        updated_row.alias("row"), F.col("removed").alias("n_lines_removed")
    )


def _extract_anchors(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Hash the shortest block and passage starting at each line, and the shortest block ending there."""
    for batch in batches:
        line_counts = batch["lines"].value_lengths().to_numpy()
        _, hashes, line_lengths = (
            field.to_numpy() for field in batch["lines"].flatten().flatten()
        )
        hashes = hashes.view(np.uint64)
        doc_indices = row_indices(line_counts)
        line_indices = np.arange(len(line_lengths))
        doc_starts = offsets(line_counts)[doc_indices]
        doc_ends = offsets(line_counts)[doc_indices + 1]
        char_offsets = offsets(line_lengths)
        # A run's hash is its first line's hash plus those of its adjacent line pairs, so prefix sums cover any run.
        hash_prefix_sums = np.cumsum(np.insert(mix(hash_windows(hashes, 2)), 0, 0))

        block_ends = char_offsets.searchsorted(char_offsets[:-1] + rule.min_block_chars)
        passage_ends = char_offsets.searchsorted(
            char_offsets[:-1] + rule.min_passage_chars
        )
        passage_ends = np.where(
            line_indices == doc_starts, np.minimum(passage_ends, doc_ends), passage_ends
        )
        block_starts = (
            char_offsets.searchsorted(char_offsets[1:] - rule.min_block_chars, "right")
            - 1
        )
        block_starts = np.minimum(block_starts, line_indices)
        is_new = (block_ends[block_starts] != line_indices + 1) & (
            passage_ends[block_starts] != line_indices + 1
        )
        for starts, ends, is_candidate in (
            (line_indices, block_ends, block_ends < passage_ends),
            (line_indices, passage_ends, block_ends <= passage_ends),
            (block_starts, line_indices + 1, is_new),
        ):
            is_valid = is_candidate & (starts >= doc_starts) & (ends <= doc_ends)
            first, last = starts[is_valid], ends[is_valid] - 1
            anchors = (
                hashes[first] + hash_prefix_sums[last] - hash_prefix_sums[first]
            ).view(np.int64)
            doc_offset = doc_starts[first]
            yield batch["key"].take(
                doc_indices[first]
            ), anchors, first - doc_offset, last - doc_offset


def _find_overlapping_pairs(anchors: DataFrame) -> DataFrame:
    """Pair each document with the earliest document containing each of its anchors, with the anchor range in both."""
    earliest = F.min(F.struct("key", "first", "last")).alias("earliest")
    repeated = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("occurrences"), earliest)
        .filter("occurrences > 1")
    )
    return (
        lookup(anchors, checkpoint_frame(repeated, "repeated"), ["anchor"])
        .filter("key > earliest.key")
        .groupBy("key", F.col("earliest.key").alias("origin"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("earliest.first").alias("origin_first"),
            F.max("earliest.last").alias("origin_last"),
        )
    )


def _align_pairs(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for batch in batches:
        matches = []
        for pair_index, (later_lines, origin_lines) in enumerate(
            zip(batch["ours"], batch["theirs"])
        ):
            line_numbers, hashes, line_lengths = (
                field.to_numpy().tolist() for field in later_lines.values.flatten()
            )
            origin_line_numbers, origin_hashes, _ = (
                field.to_numpy().tolist() for field in origin_lines.values.flatten()
            )
            for start, origin_start, size in find_common_blocks(hashes, origin_hashes):
                if sum(line_lengths[start : start + size]) >= rule.min_block_chars:
                    matches.append(
                        (
                            pair_index,
                            line_numbers[start],
                            line_numbers[start + size - 1],
                            origin_line_numbers[origin_start],
                        )
                    )
        pair_indices, *line_columns = np.array(matches, np.int32).reshape(-1, 4).T
        yield batch["key"].take(pair_indices), batch["origin"].take(
            pair_indices
        ), *line_columns
