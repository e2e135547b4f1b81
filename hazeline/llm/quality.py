"""Document quality scoring with weak supervision, using only native Spark SQL expressions.

Heuristic rules vote a document good or bad, or abstain. Expectation-maximisation estimates each rule's accuracy from
the agreement between rules, without labels (Dawid and Skene, 1979). Documents are kept based on their posterior
probability of being good, so unlike in an all-must-pass filter, a single negative vote can be outweighed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.expressions import WORD_PATTERN, let, struct
from hazeline.llm.tables import checkpoint_frame

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The model is fitted on counts per distinct vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12

# Priors for rule accuracy on good and bad documents, and for the fraction of good documents. Their weight is a
# pseudo-count of a few documents plus a small fraction of the corpus, so that a corpus with no low-quality documents
# is not forced into two classes.
_PRIOR_ACCURACY = np.array([[0.95], [0.5]])
_PRIOR_GOOD_FRACTION = 0.8
_ASSUMED_TEXTS, _ASSUMED_SHARE = 10, 0.01

_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes negative if ``bad`` is true, otherwise positive if ``good`` is true.

    Both are SQL predicates over the output of :func:`compute_text_signals`.
    """

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        """SQL for the vote: 1 (good), -1 (bad) or 0 (abstain). All rules abstain on documents with no words."""
        return f"CASE WHEN n_words = 0 THEN 0 WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    QualityRule(
        "symbols", good="n_symbols <= 0.02 * n_words", bad="n_symbols > 0.1 * n_words"
    ),
    QualityRule(
        "word_length",
        good="word_chars / n_words BETWEEN 4 AND 7",
        bad="word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    QualityRule(
        "letterless_words",
        good="n_letterless_words <= 0.05 * n_words",
        bad="n_letterless_words > 0.2 * n_words",
    ),
    QualityRule(
        "function_words",
        good="n_short_words >= 0.1 * n_words",
        bad="n_short_words < 0.04 * n_words",
    ),
    QualityRule(
        "shouting",
        good="n_capital_runs <= 0.05 * n_words",
        bad="n_capital_runs > 0.3 * n_words",
    ),
    QualityRule(
        "stacked_marks",
        good="n_mark_runs <= 0.02 * n_words",
        bad="n_mark_runs > 0.1 * n_words",
    ),
    QualityRule(
        "sentences",
        good="n_sentence_breaks >= 0.025 * n_words",
        bad="n_sentence_breaks < 0.005 * n_words",
    ),
    QualityRule(
        "line_endings",
        good="n_closed_lines >= 0.95 * n_lines",
        bad="n_closed_lines < 0.3 * n_lines",
    ),
    QualityRule(
        "repeated_lines",
        good="n_dup_lines = 0 AND n_lines > 1",
        bad="n_dup_lines > 0.3 * n_lines",
    ),
    QualityRule(
        "repeated_phrases",
        good="n_repeat_words <= 0.1 * n_words",
        bad="n_repeat_words > 0.35 * n_words",
    ),
)


def _repeated_words_sql() -> str:
    """Return SQL for the number of ``words`` covered by a trigram that occurs more than once.

    Sorting trigrams by hash makes duplicates adjacent. Each duplicate contributes its words only up to the start of
    the next one, so overlaps are not double-counted.
    """
    coverage_sql = let(
        "aggregate(added, 0, (sum, more) -> sum + more)",
        by_hash="sort_array(transform(windows, (hash, start) -> struct(hash AS hash, start AS start)))",
        repeats="filter(by_hash, (it, n) -> it.hash IN (get(by_hash, n - 1).hash, get(by_hash, n + 1).hash))",
        starts="sort_array(repeats.start)",
        added="transform(starts, (start, n) -> least(3, get(starts, n + 1) - start))",
    )
    count_sql = let(
        f"if(size(array_distinct(windows)) = size(windows), 0, {coverage_sql})",
        windows="transform(sequence(2, size(words) - 1), n -> xxhash64(words[n - 2], words[n - 1], words[n]))",
    )
    return f"if(size(words) < 4, 0, {count_sql})"


_SIGNALS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _repeated_words_sql(),
    "n_lines": "size(lines)",
    "n_closed_lines": r"size(filter(lines, line -> right(line, 4) RLIKE r'[.!?。！？][\p{Pf}\p{Pe}\x22\x27\s]*$'))",
    "n_short_words": "size(filter(words, word -> length(word) IN (2, 3)))",
    "n_letterless_words": r"regexp_count(concat(' ', body), r'\s[^\s\p{L}]++(?!\S)')",
    "n_capital_runs": r"regexp_count(body, r'\p{Lu}\p{Lu}++')",
    "n_mark_runs": r"regexp_count(body, r'[!?#*$%&|<>=~^_][!?#*$%&|<>=~^_]++')",
    "n_sentence_breaks": r"regexp_count(body, r'[.!?。！？]\x20*+[\p{Lu}\p{Lo}]')",
}


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and quality signals, computed over the full text. Null is treated as empty."""
    signals_sql = let(
        struct(
            **{name: f"bigint({count_sql})" for name, count_sql in _SIGNALS.items()}
        ),
        body="coalesce(text, '')",
        words=f"regexp_extract_all(body, r'{WORD_PATTERN}', 0)",
        lines=rf"filter(split(body, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
    )
    return documents.selectExpr("doc_id", f"inline(array({signals_sql}))")


@dataclass(frozen=True)
class LabelModel:
    """Per-rule accuracy on good and bad documents (excluding abstentions), and the fraction of good documents."""

    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray
    good_share: float

    @property
    def _evidence(self) -> np.ndarray:
        """Per-rule log-likelihood ratios (good vs. bad) for a negative vote, an abstention and a positive vote."""
        negative_llr = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        positive_llr = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        return np.column_stack(
            [negative_llr, np.zeros_like(negative_llr), positive_llr]
        )

    @property
    def _prior(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good, for each row of ``votes``."""
        log_odds = self._prior + self._evidence[
            np.arange(votes.shape[1]), votes + 1
        ].sum(axis=1)
        return 1 / (1 + np.exp(-log_odds))

    def posterior_column(self, votes: Column) -> Column:
        """Return :meth:`posterior` as a Spark expression over an array column of votes."""
        terms = (
            F.lit(llr_by_vote)[votes[i] + 1]
            for i, llr_by_vote in enumerate(self._evidence.tolist())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self._prior))))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model by expectation-maximisation on the distinct rows of ``votes``, weighted by ``counts``."""
    pseudo_count = _ASSUMED_TEXTS + _ASSUMED_SHARE * counts.sum()
    model = LabelModel(*np.tile(_PRIOR_ACCURACY, votes.shape[1]), _PRIOR_GOOD_FRACTION)
    for _ in range(_MAX_ITERATIONS):
        posterior = model.posterior(votes)
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        correct_votes = np.array([good_counts @ (votes > 0), bad_counts @ (votes < 0)])
        total_votes = np.array([good_counts @ (votes != 0), bad_counts @ (votes != 0)])
        accuracy_on_good, accuracy_on_bad = (
            correct_votes + pseudo_count * _PRIOR_ACCURACY
        ) / (total_votes + pseudo_count)
        good_share = (good_counts.sum() + pseudo_count * _PRIOR_GOOD_FRACTION) / (
            counts.sum() + pseudo_count
        )
        # Clamp the accuracy so that a rule can become uninformative, but its votes are never inverted.
        model = LabelModel(
            accuracy_on_good,
            np.maximum(accuracy_on_bad, 1 - accuracy_on_good),
            good_share,
        )
        if np.abs(model.posterior(votes) - posterior).max(initial=0) < _TOLERANCE:
            break
    return model


def score_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each input row's signals, failed rules (``objections``), ``quality`` score and ``kept`` flag.

    The label model is fitted on the votes of all rows. ``base_failed`` flags texts that are too short (including null
    and empty texts) or more than half repetition; these are never kept. Other texts are kept if their quality is at
    least ``min_probability``. Rows are not deduplicated, ids are passed through, and other columns are ignored.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    signals_df = checkpoint_frame(compute_text_signals(documents), "signals")
    votes_df = signals_df.withColumn(
        "votes", F.array(*(F.expr(rule.vote) for rule in rules))
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts], np.int64).reshape(
        -1, len(rules)
    )
    model = fit_label_model(
        votes, np.array([count for _, count in pattern_counts], np.float64)
    )

    quality = model.posterior_column(F.col("votes"))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    rule_names = F.lit([rule.name for rule in rules])
    return votes_df.select(
        *signals_df.columns,
        F.filter(rule_names, lambda _, i: F.col("votes")[i] < 0).alias("objections"),
        quality.alias("quality"),
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= min_probability)).alias("kept"),
    )
