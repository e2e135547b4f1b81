"""Spark SQL expressions that extract candidate PII spans and compute their features.

All regex patterns run in linear time and without recursion on any input.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from hazeline.llm.expressions import let, prefix_scan, struct

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CHARS_BEFORE, _CHARS_AFTER = 32, 12


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of ``pattern`` whose ``value`` passes ``check``.

    ``hint`` is a prefilter regex: texts that do not match it cannot match ``pattern`` and are skipped.
    """

    kind: str
    hint: str
    pattern: str
    check: str = "true"


def luhn_remainder(digits: str) -> str:
    """Return SQL for the Luhn checksum of ``digits`` modulo 10, which is 0 for a valid card number."""
    terms = f"transform(split(reverse({digits}), ''), (digit, n) -> int(digit) * (1 + n % 2))"
    return f"aggregate({terms}, 0, (sum, term) -> sum + term % 10 + int(term > 9)) % 10"


_DIGITS = "regexp_replace(it.value, '[^0-9]', '')"
_IS_CARD_NUMBER = (
    f"if(length({_DIGITS}) BETWEEN 12 AND 19, {luhn_remainder(_DIGITS)} = 0, false)"
)

# Formats treated as PII regardless of context. The lookbehinds only skip start positions that cannot match.
VALIDATED_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(it.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _IS_CARD_NUMBER),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
)

# Permissive patterns that improve recall. Their matches can overlap each other and the validated matches.
HEURISTIC_GENERATORS = (
    CandidateGenerator(
        "email",
        r"[@\[(]",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+\x20?(?:@|(?i:[\[(]at[\])]))\x20?[\p{L}\p{N}-]{1,63}+"
        r"(?:(?:\.|\x20?(?i:[\[(]dot[\])])\x20?)[\p{L}\p{N}-]{1,63}+)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?<!\w.)[0-9]{3}(?:[\x20./-]?[0-9]{4}){2}[\x20./-]?[0-9]{1,7}+(?!\w)",
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"[+(0-9](?<![\w.+-].)[0-9\x20()./-]{5,18}[0-9](?!\w)"
    ),
    CandidateGenerator(
        "ssn",
        "[0-9]",
        r"[0-9](?<![\w.-].)[0-9]{2}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])[\w+/-]{20}", r"(?<![\w+/-])[\w+/-]{20,}+={0,2}"
    ),
)

# Context keywords (cues) that indicate each kind of PII, followed by those that indicate a non-PII value.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "ipv6", "host", "server", "client"),
    "card": ("card", "visa", "mastercard", "amex", "credit"),
    "phone": ("phone", "telephone", "tel", "call", "mobile", "cell", "fax"),
    "ssn": ("ssn", "social security", "tax id"),
    "iban": ("iban", "account", "bank"),
    "secret": ("token", "key", "secret", "password", "bearer"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "version",
    "commit",
    "checksum",
    "sku",
    "tracking",
    "total",
)


def _preceded_by_cue(cues: Sequence[str]) -> str:
    return rf"it.before RLIKE r'(?i)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})[^0-9\n]{{0,14}}$'"


def _value_matches(pattern: str) -> str:
    return f"it.value RLIKE r'{pattern}'"


# SQL feature expressions over the candidate span ``it`` and its digit count ``digits``.
FEATURES = {
    **{f"proposed as {kind}": f"it.kind = '{kind}'" for kind in PII_KINDS},
    **{
        f"{count} digits or more": f"digits >= {count}"
        for count in (1, 3, 7, 9, 10, 11, 12, 13, 16)
    },
    **{
        f"{count} characters or more": f"length(it.value) >= {count}"
        for count in (12, 18, 32)
    },
    "passes Luhn": _IS_CARD_NUMBER,
    "only digits": _value_matches("^[0-9]++$"),
    "only hex digits": _value_matches(r"^[\p{XDigit}-]++$"),
    "mixed case": _value_matches("[a-z][A-Z]"),
    "has a dot": _value_matches("[.]"),
    "has a slash": _value_matches("/"),
    "dialling prefix": _value_matches(r"^[+(0]"),
    "ends in three and four digits": _value_matches(
        r"(?<![0-9])[0-9]{3}[\x20.-][0-9]{4}$"
    ),
    "groups of four": _value_matches(r"^(?:\w{4}[\x20./-]){3}"),
    "groups of thousands": _value_matches(r"^[0-9]{1,3}(?:[\x20.][0-9]{3})++$"),
    "three, two and four digits": _value_matches(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
    "has a year": _value_matches("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
    "ends in a domain": _value_matches(r"[.\])]\x20?\p{L}{2,6}$"),
    "short prefix": _value_matches(
        "^(?:[a-z]{2,4}[_-][A-Za-z0-9]{16}|[A-Z]{4}[A-Z0-9]{16}$)"
    ),
    "announced": f"CASE it.kind {' '.join(f'WHEN {kind!r} THEN {_preceded_by_cue(CUES[kind])}' for kind in PII_KINDS)} END",
    "announced as harmless": _preceded_by_cue(NON_PII_CUES),
    "assigned": r"it.before RLIKE r'[=:]\s*[\x22\x27]?$'",
    "an amount": r"(it.before RLIKE r'\p{Sc}\s?$' OR it.after RLIKE r'(?i)^\s?(?:[%\p{Sc}]|(?:usd|eur|kg|km)\b)')",
}


def spans_sql(generators: Sequence[CandidateGenerator], text_sql: str) -> str:
    """Return SQL for the array of candidate spans that ``generators`` find in a text. Null is treated as empty.

    Each span has a ``kind``, ``start`` and ``stop`` offsets in code points, the matched ``value``, and the context
    ``before`` and ``after`` it, which never extends into an adjacent match.
    """
    hint_aliases = {
        hint: f"has_hint_{i}"
        for i, hint in enumerate(dict.fromkeys(gen.hint for gen in generators))
    }
    span_arrays = ", ".join(
        f"if({hint_aliases[gen.hint]}, {_matches_sql(gen)}, array())"
        for gen in generators
    )
    hint_checks = {
        alias: f"searched RLIKE r'{hint}'" for hint, alias in hint_aliases.items()
    }
    return let(
        f"concat({span_arrays})", searched=f"coalesce({text_sql}, '')", **hint_checks
    )


def _matches_sql(generator: CandidateGenerator) -> str:
    """Return SQL for one generator's spans.

    Spark does not return match offsets, so they are computed as a prefix sum of match and gap lengths.
    """
    span = struct(
        kind=f"'{generator.kind}'",
        start="stops[n] - length(value)",
        stop="stops[n]",
        value="value",
        before=f"right(gaps[n], {_CHARS_BEFORE})",
        after=f"left(gaps[n + 1], {_CHARS_AFTER})",
    )
    return let(
        f"filter(transform(found, (value, n) -> {span}), it -> {generator.check})",
        found=f"regexp_extract_all(searched, r'{generator.pattern}', 0)",
        gaps=f"if(size(found) > 0, split(searched, r'{generator.pattern}'), array())",
        stops=prefix_scan(
            "transform(found, (value, n) -> length(gaps[n]) + length(value))"
        ),
    )


def features_sql() -> str:
    """Return SQL for the array of :data:`FEATURES` values of the span ``it``."""
    return let(f"array({', '.join(FEATURES.values())})", digits=f"length({_DIGITS})")
