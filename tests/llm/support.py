"""Synthetic test corpora and reference implementations of the shared text rules."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.session import create_small_dataframe
from tests.support import require_sample_dir

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ta ki mo ru ne sa po li ya fu".split(),
    "bb": "schn ung ein ber lich zwö kraft heit gär pf".split(),
    "cc": "ción ñe que rro gua dos illa ez ía jo".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row key group rank order range shard slot score rejected logits label lang_pred spans redacted lines blocks words
    body kept quality size window set_id lane lanes length piece offset tokens block system n_lines_removed it n
""".split()


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, unusual characters, null and duplicate IDs, and duplicate rows."""
    duplicate_row = (903, generate_text("repeated", 80))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        duplicate_row,
        duplicate_row,
        (903, generate_text("same id", 60)),
        (None, generate_text("no id", 70)),
        (None, None),
        (-904, "One"),
        (905, "ÀÉ İß\u00a0x\u2003y 😀😀 漢字 \ufeffz\x00 \x1c 12 ½"),
        (906, "x" * 200_000),
        (2**62, "\n".join(generate_text(line, 300) for line in range(100))),
    ]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with three partitions and conflicting column names."""
    return with_conflicting_columns(
        create_small_dataframe(
            spark, list(rows), "doc_id long, text string"
        ).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of :data:`CONFLICTING_COLUMN_NAMES`, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "a.b")}
    )


def count_combinations(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters by default."""
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if lower else encoded).decode()
    )


def sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    rows = pq.read_table(
        f"{require_sample_dir(scale)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_table(data_dir: Path, name: str, table: DataFrame | pa.Table) -> str:
    """Write a table to ``data_dir`` as Parquet and return the directory path."""
    pq.write_table(
        table.toArrow() if isinstance(table, DataFrame) else table,
        data_dir / f"{name}.parquet",
    )
    return str(data_dir)
