"""Detect and redact PII with boosted trees over candidate spans, in pure Spark SQL.

Validated formats are always accepted. Heuristic patterns generate additional, overlapping candidates, which the trees
score by format and context and a calibrated per-kind threshold filters. The trees are compiled into one expression, so
the corpus is processed row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.boosting import Split, fit_calibration, fit_trees, margin_sql, sigmoid
from hazeline.llm.expressions import let, prefix_scan, struct
from hazeline.llm.pii_candidates import (
    FEATURES,
    PII_KINDS,
    HEURISTIC_GENERATORS,
    VALIDATED_GENERATORS,
    features_sql,
    spans_sql,
)
from hazeline.llm.tables import checkpoint_frame

_CALIBRATION_FOLDS = 4
_MIN_THRESHOLD = 0.5
_ADDED_COLUMNS = ("spans", "redacted")


@dataclass(frozen=True)
class SpanDetector:
    """Boosted trees, a linear calibration from their margin to log odds, and a probability threshold per PII kind."""

    trees: Sequence[Split | float]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def train_detector(
    labelled: DataFrame, max_examples: int = 20_000, min_precision: float = 0.95
) -> SpanDetector:
    """Train a candidate classifier on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    The trees are fitted on at most ``max_examples`` candidates. A quarter of the texts is held out, and all of their
    candidates are used for calibration: each kind gets the lowest threshold of at least 0.5 that reaches
    ``min_precision``. A kind with no such threshold is never selected. Null texts and null spans count as empty.
    """
    label_sql = "exists(spans, span -> span.kind = it.kind AND span.start = it.start AND span.`end` = it.stop)"
    example_sql = struct(
        kind="it.kind", features=features_sql(), label=f"coalesce({label_sql}, false)"
    )
    candidates_sql = f"inline(transform({spans_sql(HEURISTIC_GENERATORS, 'text')}, it -> {example_sql}))"
    candidates = checkpoint_frame(
        labelled.selectExpr("xxhash64(text) AS draw", candidates_sql), "candidates"
    )
    is_holdout = F.pmod("draw", F.lit(_CALIBRATION_FOLDS)) == 0

    train_rows = (
        candidates.filter(~is_holdout)
        .orderBy("draw", "features", "label")
        .limit(max_examples)
        .collect()
    )
    features = np.array([row.features for row in train_rows], bool).reshape(
        -1, len(FEATURES)
    )
    trees = fit_trees(features, np.array([row.label for row in train_rows], float))

    by_margin = candidates.filter(is_holdout).groupBy(
        F.expr(f"round({margin_sql(trees, 'features')}, 1)"), "kind"
    )
    bins = sorted(
        by_margin.agg(F.count_if("label"), F.count("*")).collect(), reverse=True
    )
    margins, kinds, positives, totals = (
        np.array([row[i] for row in bins]) for i in range(4)
    )
    slope, intercept = fit_calibration(margins, positives, totals)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in sorted(set(kinds.tolist())):
        is_eligible = (kinds == kind) & (probabilities >= _MIN_THRESHOLD)
        meets_precision = np.cumsum(
            positives[is_eligible]
        ) >= min_precision * np.cumsum(totals[is_eligible])
        if meets_precision.any():
            thresholds[kind] = (
                _MIN_THRESHOLD
                if meets_precision[-1]
                else float(probabilities[is_eligible][meets_precision].min())
            )
    return SpanDetector(trees, slope, intercept, thresholds)


def find_personal_data(documents: DataFrame, detector: SpanDetector) -> DataFrame:
    """Scan each full ``text`` for PII, and add the detected ``spans`` and the ``redacted`` text.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), a ``probability`` and an
    ``is_validated`` flag. Spans are ordered by start and then kind. All validated spans are kept, even if they overlap;
    a selected candidate is dropped if another span contains it. In the redacted text, overlapping spans are
    replaced by a single tag such as ``<EMAIL>``.

    A null text has no spans and stays null. Rows are processed independently, so ids and duplicates do not matter.
    Existing output columns are overwritten, and all other columns are preserved.
    """
    merged_spans_sql = let(
        _merge_spans_sql("concat(validated, selected)"),
        validated=f"transform({spans_sql(VALIDATED_GENERATORS, 'row.text')}, it -> {_ranked_span_sql('1D', 'true')})",
        selected=_select_spans_sql(
            detector, spans_sql(HEURISTIC_GENERATORS, "row.text")
        ),
    )
    rows = documents.drop(*_ADDED_COLUMNS).select(F.struct("*").alias("row"))
    with_spans = rows.selectExpr("row", f"explode(array({merged_spans_sql})) AS spans")
    return with_spans.selectExpr(
        "row.*",
        "spans",
        f"if(size(spans) = 0, row.text, {_redact_text_sql()}) AS redacted",
    )


def _ranked_span_sql(probability: str, is_validated: str) -> str:
    """Build SQL for the span ``it`` as a struct that sorts after every span that could contain it."""
    return struct(
        start="it.start",
        shortness="-it.stop",
        doubt=f"if({is_validated}, -1, 1 - {probability})",
        stop="it.stop",
        kind="it.kind",
        probability=probability,
        is_validated=is_validated,
    )


def _select_spans_sql(detector: SpanDetector, candidates: str) -> str:
    scored_span = let(
        _ranked_span_sql("probability", "false"),
        features=features_sql(),
        margin=margin_sql(detector.trees, "features"),
        probability=f"1 / (1 + exp(-({detector.slope}D * margin + {detector.intercept}D)))",
    )
    predicates = (
        f"(it.kind = '{kind}' AND it.probability >= {threshold}D)"
        for kind, threshold in detector.thresholds.items()
    )
    return f"filter(transform({candidates}, it -> {scored_span}), it -> {' OR '.join(predicates) or 'false'})"


def _merge_spans_sql(ranked_spans: str) -> str:
    output_span = struct(
        **{
            name: f"it.`{name}`"
            for name in ("kind", "start", "end", "probability", "is_validated")
        }
    )
    sortable_span = struct(
        start="it.start",
        place=f"array_position(array{PII_KINDS}, it.kind)",
        end="it.stop",
        **{name: f"it.{name}" for name in ("kind", "probability", "is_validated")},
    )
    return let(
        f"transform(sort_array(transform(kept, it -> {sortable_span})), it -> {output_span})",
        ordered=f"sort_array({ranked_spans})",
        reach=prefix_scan("ordered.stop", "greatest({}, {})"),
        kept="filter(ordered, (it, n) -> it.is_validated OR n = 0 OR it.stop > reach[n - 1])",
    )


def _redact_text_sql() -> str:
    """Build SQL that replaces the ``spans`` in ``row.text`` with tags.

    Slicing a string at a code point requires a scan from its start, so slicing is done in fixed-width UTF-32.
    The decoder strips a leading byte order mark, so one is prepended to each slice to preserve any in the text.
    """

    def slice_text_sql(start: str, stop: str) -> str:
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({stop} - {start}))), 'UTF-32')"

    redacted_segment = let(
        f"if(span.start < done, '', concat({slice_text_sql('done', 'span.start')}, '<', upper(span.kind), '>'))",
        done="coalesce(get(reach, n - 1), 0)",
    )
    return let(
        f"array_join(transform(spans, (span, n) -> {redacted_segment}), '') || substring(row.text, element_at(reach, -1) + 1)",
        wide="encode(row.text, 'UTF-32')",
        reach=prefix_scan("spans.`end`", "greatest({}, {})"),
    )
