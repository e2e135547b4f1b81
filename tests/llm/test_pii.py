"""Test PII detection: validated spans against reference regexes, and boosted trees on unseen examples.

All addresses, numbers and keys in this file are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from hazeline.llm.boosting import fit_calibration, fit_trees, margin_sql, sigmoid
from hazeline.llm.pii import find_personal_data, train_detector
from hazeline.llm.pii_examples import generate_synthetic_examples
from hazeline.llm.queries import personal_data
from hazeline.session import create_small_dataframe
from tests.llm.support import (
    make_corpus,
    count_combinations,
    edge_case_documents,
    generate_text,
    sample_rows,
    write_table,
)
from tests.support import require_sample_dir


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(
        generate_synthetic_examples(
            make_corpus(
                spark,
                [
                    *edge_case_documents(),
                    *((n, generate_text(n, 30)) for n in range(50)),
                ],
            )
        )
    )


def test_trees_learn_feature_interaction_and_compile_to_sql(spark):
    features = np.random.default_rng(0).random((400, 4)) < 0.5
    labels = (features[:, 0] ^ features[:, 1]) & features[:, 2]
    labeled_df = create_small_dataframe(
        spark,
        list(zip(features.tolist(), labels.tolist())),
        "features array<boolean>, label boolean",
    )
    assert (
        labeled_df.filter(
            f"label <> ({margin_sql(fit_trees(features, labels), 'features')} > 0)"
        ).count()
        == 0
    )


def test_calibration_recovers_true_log_odds():
    margins = np.linspace(-6, 6, 25)
    totals = np.full(25, 100_000)
    assert fit_calibration(
        margins, totals * sigmoid(0.5 * margins - 1), totals
    ) == pytest.approx((0.5, -1), abs=1e-3)


def test_validated_spans_match_reference_on_adversarial_text(spark, detector):
    fragments = [
        *"@@..-_+ ()a1😀é\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "000000000000",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(1500)]
    for row in find_personal_data(make_corpus(spark, rows), detector).collect():
        assert [
            span[:3] for span in row.spans if span.is_validated
        ] == reference_pii_spans(row.text)
        assert [span.start for span in row.spans] == sorted(
            span.start for span in row.spans
        )
        redacted_offsets = {
            offset for span in row.spans for offset in range(span.start, span.end)
        }
        assert re.sub("<[A-Z]+>", "", row.redacted) == "".join(
            c for n, c in enumerate(row.text) if n not in redacted_offsets
        )


def test_detector_uses_context_to_resolve_ambiguous_formats(spark, detector):
    expected = {
        "Call 7025550143 today": "Call <PHONE> today",
        "Order 7025550143 today": None,
        "try (212) 555-0198, or jo [at] example [dot] com": "try <PHONE>, or <EMAIL>",
        "SSN: 078-05-1120.": "SSN: <SSN>.",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "<SECRET>"',
        "commit 0123456789abcdef0123456789abcdef01234567": None,
        "both 4111111111111111 5500005555555559 work": "both <CARD> <CARD> work",
        "number 4111111111111112 fails its check": None,
        "from 2001:db8:85a3:42:1000:8a2e:370:7334 at 10:15:30": "from <IP> at 10:15:30",
        "pay DE89 3704 0044 0532 0130 00 now": "pay <IBAN> now",
        "On 2024-03-11 it cost 1 250 000, up from $12000000 in 1999-2004.": None,
        "\ufeff😀 a@example.com\ufeff 10.0.0.1 é": "\ufeff😀 <EMAIL>\ufeff <IP> é",
    }
    result_df = find_personal_data(make_corpus(spark, enumerate(expected)), detector)
    assert dict(result_df.select("text", "redacted").collect()) == {
        text: redacted or text for text, redacted in expected.items()
    }


def test_detects_alphabetic_secrets_with_or_without_digits_elsewhere(spark, detector):
    digit_free_cases = {
        'token = "qHwZrTnLbXcVmKpDsGfYjAeU"': 'token = "<SECRET>"',
        "password: purplewalrusladderteapot": "password: <SECRET>",
        "use zz_qHwZrTnLbXcVmKpDsGfYjAeU here": "use <SECRET> here",
        "an uncharacteristically long word": None,
        "see docs/manual/chapters/introduction": None,
        "then getElementsByClassName returns": None,
    }
    expected = {
        text + suffix: (redacted or text) + suffix
        for text, redacted in digit_free_cases.items()
        for suffix in ("", " on day 3")
    }
    result_df = find_personal_data(make_corpus(spark, enumerate(expected)), detector)
    assert dict(result_df.select("text", "redacted").collect()) == expected


def test_precision_and_recall_on_examples_from_unseen_text(spark, detector):
    examples_df = generate_synthetic_examples(
        make_corpus(spark, [(n, generate_text(n, 30, "cc")) for n in range(50)]), 2000
    )
    outcomes: Counter = Counter()
    for row in find_personal_data(
        examples_df.withColumnRenamed("spans", "truth"), detector
    ).collect():
        if not any(span.is_validated for span in row.spans):
            expected = set(map(tuple, row.truth))
            predicted = {span[:3] for span in row.spans}
            outcomes.update(
                right=len(expected & predicted),
                missed=len(expected - predicted),
                wrong=len(predicted - expected),
            )
    assert (
        outcomes["right"] > 300
        and max(outcomes["missed"], outcomes["wrong"]) < 0.05 * outcomes["right"]
    )


def test_duplicate_documents_do_not_skew_example_sampling(spark):
    words = ["ø" + "".join(letters) for letters in product("abcdefghijk", repeat=3)]
    documents_df = make_corpus(spark, enumerate(words + words[:10] * 1000))
    examples = generate_synthetic_examples(documents_df, len(words)).collect()
    assert sorted(row.text.split()[0] for row in examples) == words


def test_examples_sample_text_from_all_parts_of_documents(spark):
    documents_df = make_corpus(
        spark,
        [
            (n, f"{'opening ' * 30}{'middle ' * 30}{'closing ' * 30}{n}")
            for n in range(200)
        ],
    )
    examples = generate_synthetic_examples(documents_df, 500).collect()
    assert len(examples) == 500
    assert {"opening", "middle", "closing"} <= {
        word for row in examples for word in row.text.split()
    }


def test_handles_edge_case_rows_and_long_repetitive_text(spark, detector):
    repetitive_rows = [
        (1, "7" * 300_000),
        (2, "1-" * 150_000),
        (3, "a." * 150_000 + "@"),
        (4, "é a@example.com " * 20_000),
    ]
    documents_df = make_corpus(spark, edge_case_documents() + repetitive_rows)
    result_df = find_personal_data(documents_df, detector)
    assert set(result_df.columns) == set(documents_df.columns)
    assert count_combinations(result_df, "doc_id", "redacted") == Counter(
        [*edge_case_documents(), *repetitive_rows[:3], (4, "é <EMAIL> " * 20_000)]
    )


def test_query_returns_no_rows_for_empty_table(spark, tmp_path):
    assert (
        personal_data(
            spark, write_table(tmp_path, "documents", make_corpus(spark, []))
        ).collect()
        == []
    )


def test_query_span_hashes_and_counts_match_reference_on_sample(spark):
    texts = dict(sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    result = personal_data(spark, require_sample_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        text = texts[row.doc_id]
        reference_spans = [
            ":".join(map(str, span)) for span in reference_pii_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(reference_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            ",".join(reference_spans).count(kind) for kind in REFERENCE_RULES
        ]
        spans = row.spans.split(",") if row.spans else []
        assert [span for span in spans if span in reference_spans] == reference_spans
        for kind, start, end in (
            span.split(":") for span in spans if span not in reference_spans
        ):
            assert kind == "secret" or is_card(text[int(start) : int(end)])
