"""Synthetic training data for the PII detector, for use when no labelled data is available.

Fake PII values and similar-looking non-PII strings are inserted into text snippets sampled from the corpus.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.expressions import let, struct
from hazeline.llm.pii_candidates import CUES, NON_PII_CUES, luhn_remainder
from hazeline.llm.tables import checkpoint_frame

# Character set for each format placeholder. A trailing ! is replaced with a valid Luhn check digit, and a
# trailing ? with an invalid one.
_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": string.ascii_letters,
    "*": string.ascii_letters + string.digits,
}

# Formats labelled as PII unless preceded by a non-PII cue.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~.~~~##@~~~~~.org",
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~~(at)~~~~~.de",
        "~~é~~ @ ~~~~~~.net",
    ),
    "ip": (
        "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
        "fe80::%%%%:%%%:%%%%",
        "2a0#:%%%%:%%::%%%",
    ),
    "card": (
        "4" + "#" * 14 + "!",
        "37" + "#" * 12 + "!",
        *("5### #### #### ###!".replace(" ", sep) for sep in " -."),
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1 (###) ###-####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "FR## #### #### #### #### #### ###",
    ),
    "secret": (
        "~~_" + "*" * 24 + "#",
        "~~~_" + "*" * 35 + "#",
        "^^^^#^^##^^^#^^^^#^^",
        "~~_" + "&" * 25,
    ),
}

# Formats labelled as PII only when preceded by a cue for their kind.
_AMBIGUOUS_FORMATS = {
    "card": ("4##############?", "###############?", "#### #### #### ###?"),
    "phone": ("7#########", "###-####", "6## ## ## ##"),
    "ssn": ("#########", "### ## ####"),
    "secret": (
        *(
            "%" * 32,
            "%" * 40,
            "%" * 64,
            "^#^^##^###" * 4,
            "*" * 29 + "#",
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        ),
        *("&" * 20, "&" * 40, "~" * 25, "^" * 32),
    ),
}

# Negative examples: dates, times, amounts, versions, paths, long words, etc.
_NON_PII_FORMATS = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "19##-20##",
        "20##-0#-2# 1#:##:##",
        "0#:##:##",
    ),
    *(
        "# ### ###",
        "###.###.###",
        "$########",
        "#########.## EUR",
        "#.########",
        "## ## ## ## ## ##",
    ),
    *(
        "978-#-###-#####-#",
        "#.##.####.###",
        "9##.3##.###.##",
        "~~~~~@##.#.#",
        "## @ #.##",
    ),
    *(
        "~~~/~~~~~~/~~~~#/~~~~~~~~",
        "~~~~~-~~~-~~~~~~~-~~~~-20##",
        "~~~/~~~~~~/~~~~~/~~~~~~~~",
    ),
    *("~" * 21 + " #", "^" + "~" * 24 + " #", "^" * 22 + " #"),
)

_CUE_SEPARATORS = (" ", ": ", " number ", " is ", ' = "')
_ENDINGS = (" ", ". ", ", ", '" ')
_TEMPLATES_TYPE = "array<struct<shape string, cues array<string>, kind string>>"
_NON_PROSE_PATTERN = r"[A-Za-z]{20,}|[^\p{L}.,!]+"


def _iter_templates() -> Iterator[dict]:
    """Yield a labelled template for each format and context: its own PII cues (if any), no cue, and non-PII cues."""
    for formats_by_kind, is_unambiguous in (
        (_UNAMBIGUOUS_FORMATS, True),
        (_AMBIGUOUS_FORMATS, False),
    ):
        for kind, formats in formats_by_kind.items():
            cue_label_pairs = (
                (CUES[kind], kind),
                ((), kind if is_unambiguous else None),
                (NON_PII_CUES, None),
            )
            for value_format, (cues, label) in product(formats, cue_label_pairs):
                yield {"shape": value_format, "cues": cues, "kind": label}
    for value_format, cues in product(_NON_PII_FORMATS, ((), NON_PII_CUES)):
        yield {"shape": value_format, "cues": cues, "kind": None}


def _random_choice_sql(choices: str, salt: str) -> str:
    return f"get({choices}, int(pmod(xxhash64(seed, '{salt}'), greatest(size({choices}), 1))))"


def generate_synthetic_examples(
    documents: DataFrame, num_examples: int = 12_000, context_chars: int = 40
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` with ground-truth ``spans``, or no rows if the corpus is empty.

    One snippet is sampled from each document at a hash-based offset, providing up to ``context_chars`` characters
    on each side of the inserted value. Snippets are deduplicated, and are reused only if there are fewer than
    ``num_examples``.

    Snippets retain only punctuation and words too short to be secret keys, so they contain no unlabelled PII.
    """
    start_sql = f"1 + int(pmod(xxhash64(text), greatest(length(text) - {2 * context_chars} + 1, 1)))"
    snippet_sql = f"regexp_replace(coalesce(substring(text, {start_sql}, {2 * context_chars}), ''), r'{_NON_PROSE_PATTERN}', ' ')"
    snippets_df = documents.selectExpr(f"{snippet_sql} AS prose").distinct()
    contexts_df = checkpoint_frame(
        snippets_df.orderBy(F.xxhash64("prose"), "prose").limit(num_examples),
        "contexts",
    )
    num_repeats = math.ceil(num_examples / max(contexts_df.count(), 1))

    when_clauses = " ".join(
        f"WHEN '{placeholder}' THEN substring('{alphabet}', 1 + int(pmod(xxhash64(seed, n), {len(alphabet)})), 1)"
        for placeholder, alphabet in _ALPHABETS.items()
    )
    remainder = luhn_remainder("regexp_replace(filled, '[^0-9]', '') || '0'")
    span = struct(
        kind="template.kind", start="length(lead)", end="length(lead) + length(value)"
    )
    example_sql = let(
        struct(
            text=f"concat(lead, value, ending, substring(prose, {context_chars + 1}))",
            spans=f"filter(array({span}), span -> span.kind IS NOT NULL)",
        ),
        template=_random_choice_sql("templates", "template"),
        filled=f"array_join(transform(split(template.shape, ''), (sign, n) -> CASE sign {when_clauses} ELSE sign END), '')",
        value=f"translate(filled, '!?', concat(string((10 - {remainder}) % 10), string((13 - {remainder}) % 10)))",
        cue=_random_choice_sql("template.cues", "cue"),
        lead_in=_random_choice_sql(f"array{_CUE_SEPARATORS}", "lead-in"),
        ending=_random_choice_sql(f"array{_ENDINGS}", "ending"),
        lead=f"concat(left(prose, {context_chars}), ' ', coalesce(cue || lead_in, ''))",
    )
    templates = F.from_json(
        F.lit(json.dumps(list(_iter_templates()))), _TEMPLATES_TYPE
    ).alias("templates")
    seeds = F.posexplode(
        F.transform(
            F.sequence(F.lit(1), F.lit(num_repeats)), lambda i: F.xxhash64("prose", i)
        )
    )
    sampled_df = (
        contexts_df.select("prose", seeds.alias("use", "seed"))
        .orderBy("use", "seed")
        .limit(num_examples)
    )
    return sampled_df.select("prose", "seed", templates).selectExpr(
        f"inline(array({example_sql}))"
    )
