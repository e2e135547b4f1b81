"""Normalize texts into templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.arrays import offsets
from hazeline.llm.hashing import hash_columns, hash_words, utf8_bytes

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Words treated as units after a number, with an optional plural "s": length, mass, volume, time, money and others.
_UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot feet
    yard mile mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre cup pint quart gallon second sec
    minute min hour hr day week month year cent dollar euro yen rupee usd eur percent degree mph kph watt volt joule
""".split()

# Common sentence-initial words, which are not treated as names even when capitalized.
_SENTENCE_START_WORDS = """
    a after all an and are as at before but by calculate can compute did do does each explain find for from given he
    her his how i if in is it let of on she so solve suppose that the their then there these they this to was we what
    when where which while who why with write you
""".split()

# Byte classes: 1 for digits, 2 for letters and all non-ASCII bytes, 0 for word separators.
_BYTE_CLASS = bytes(
    2 if byte > 127 or chr(byte).isalpha() else chr(byte).isdigit()
    for byte in range(256)
)


class Tokens(NamedTuple):
    """Tokens for a batch of texts, stored in flat arrays.

    Attributes:
        hashes: Hash of each token, based on its lowercased word or, for a placeholder, its type.
        bounds: Start offset of each text's tokens, followed by the total token count.
        kinds: Type of each token.
        first_words: Batch-wide index of each token's first word, followed by the total word count.
        repeats: For a name or unit, the distance in tokens to its previous occurrence in the same text; otherwise 0.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    kinds: np.ndarray
    first_words: np.ndarray
    repeats: np.ndarray


def canonicalise(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the verbatim tokens and template tokens of the texts, both ignoring case, punctuation and whitespace.

    Capitalized words are treated as names. Adjacent words of the same type, as in "Mary Ann" or "3.5", collapse
    into one placeholder.
    """
    words, text_offsets = _split_words(texts)
    dict_encoded = words.dictionary_encode()
    indices = dict_encoded.indices.to_numpy()
    lowercase = pc.utf8_lower(dict_encoded.dictionary)
    hashes = hash_words(lowercase)[0][indices]
    kinds = _classify_words(dict_encoded.dictionary, lowercase)[indices]

    prev_kinds = np.concatenate([[LITERAL], kinds], dtype=np.int8, casting="unsafe")
    prev_kinds[text_offsets] = LITERAL
    kinds[(kinds == UNIT) & (prev_kinds[:-1] != NUMBER)] = LITERAL
    first_words = np.flatnonzero(
        np.append((kinds == LITERAL) | (kinds != prev_kinds[:-1]), True)
    )

    token_kinds = kinds[first_words[:-1]]
    token_hashes = hashes[first_words[:-1]]
    token_offsets = first_words.searchsorted(text_offsets)
    repeats = _repeat_distances(
        token_hashes, np.flatnonzero(token_kinds >= NAME), token_offsets
    )
    template_hashes = np.where(
        token_kinds == LITERAL, token_hashes, token_kinds.astype(np.uint64)
    )
    verbatim = Tokens(
        hashes,
        text_offsets,
        np.zeros_like(kinds),
        np.arange(len(kinds) + 1),
        np.zeros(len(kinds), np.int32),
    )
    return verbatim, Tokens(
        template_hashes, token_offsets, token_kinds, first_words, repeats
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into runs of letters or of digits, and return these words with each text's start offset.

    Each Chinese or Japanese character is a separate word.
    """
    spaced = pc.replace_substring_regex(
        texts, r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pM\pN]", r" \1 "
    )
    data, text_offsets = utf8_bytes(spaced, ending=" ")
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS), np.uint8)
    run_starts = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
    is_word = classes[run_starts[:-1]] > 0
    word_offsets = offsets(np.diff(run_starts)[is_word]).astype(np.int32)
    word_bytes = pa.array(data).filter(classes > 0).to_numpy()
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    return words, run_starts[:-1][is_word].searchsorted(text_offsets)


def _classify_words(words: pa.Array, lowercase: pa.Array) -> np.ndarray:
    def is_in(word_list: list[str]) -> pa.Array:
        return pc.is_in(lowercase, pa.array(word_list))

    masks = {
        NUMBER: pc.or_(pc.utf8_is_numeric(words), is_in(_NUMBER_WORDS)),
        UNIT: is_in([unit + suffix for unit in _UNIT_WORDS for suffix in ("", "s")]),
        NAME: pc.and_not(pc.utf8_is_title(words), is_in(_SENTENCE_START_WORDS)),
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks.values()], list(masks)
    ).astype(np.int8)


def _repeat_distances(
    values: np.ndarray, positions: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Compute the distance from each of ``positions`` to the previous one with the same value in the same text."""
    keys = hash_columns(
        [
            values[positions],
            text_offsets.searchsorted(positions, side="right").astype(np.uint64),
        ]
    )
    order = np.argsort(keys, kind="stable")
    keys, positions = keys[order], positions[order]
    distances = np.zeros(len(values), np.int32)
    distances[positions[1:]] = np.diff(positions) * (keys[1:] == keys[:-1])
    return distances
