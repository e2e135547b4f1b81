"""Encode texts as token ids using a ``tokenizers`` file, with a word cache for byte-level vocabularies."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hazeline.llm.arrays import offsets, row_sums
from hazeline.llm.hashing import utf8_bytes
from hazeline.llm.token_cache import TokenCache

ID_TYPE = np.dtype("<u4")

_CHUNKS_PER_BATCH = 256

# Byte classes as bit flags. _INK marks bytes that cannot start a UTF-8 whitespace character.
_WHITE = 1
_BREAK = 2
_LETTER = 4
_MARK = 8
_INK = 16
_CLASS_MEMBERS = {
    _WHITE: string.whitespace.encode(),
    _BREAK: string.whitespace.strip(" ").encode(),
    _LETTER: string.ascii_letters.encode(),
    _MARK: string.punctuation.encode(),
    _INK: set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3},
}
_BYTE_CLASSES = bytes(
    sum(flag for flag, members in _CLASS_MEMBERS.items() if byte in members)
    for byte in range(256)
)


class Encoder:
    """Caching encoder that produces the same ids as tokenizing each full text without adding special tokens.

    A byte-level tokenizer never merges across pre-tokenizer boundaries. Texts are split wherever two adjacent bytes
    guarantee such a boundary, and each distinct chunk is tokenized once. Other tokenizers receive the full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._is_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._cache = TokenCache()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text, treating nulls as empty strings."""
        texts = texts.fill_null("")
        skip_chunking = np.full(len(texts), not self._is_byte_level)
        for added_token in self._added.values():
            skip_chunking |= pc.match_substring(texts, added_token).to_numpy(
                zero_copy_only=False
            )
        ids, token_counts = self._encode_in_chunks(pc.if_else(skip_chunking, "", texts))
        encoded = [ids[start:end] for start, end in pairwise(offsets(token_counts))]
        for row in np.flatnonzero(skip_chunking):
            encoded[row] = self._ids(texts[row].as_py())
        return encoded

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_in_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, chunks_per_text = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        packed_ids = self._cache.get(dict_encoded.dictionary)
        is_miss = packed_ids.is_null()
        packed_ids = pc.replace_with_mask(
            packed_ids, is_miss, self._learn(dict_encoded.dictionary.filter(is_miss))
        )
        tokens_per_chunk = (
            pc.binary_length(packed_ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
        )
        token_counts = row_sums(
            tokens_per_chunk.take(dict_encoded.indices.to_numpy()), chunks_per_text
        )
        _, _, data = packed_ids.take(dict_encoded.indices).buffers()
        return np.frombuffer(data, ID_TYPE, token_counts.sum()), token_counts

    def _learn(self, uncached_chunks: pa.Array) -> pa.Array:
        """Tokenize uncached chunks, add them to the cache and return their packed ids."""
        chunks = uncached_chunks.to_numpy(zero_copy_only=False).tolist()
        words = [
            chunk
            for chunk in chunks
            if chunk.isprintable() and chunk != " " and " " not in chunk[1:]
        ]
        ids_by_word = dict(zip(words, self._encode_words(words)))
        packed_ids = [
            ids_by_word.get(chunk) or self._ids(chunk).tobytes() for chunk in chunks
        ]
        self._cache.add(uncached_chunks, packed_ids)
        return pa.array(packed_ids, pa.binary())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Tokenize words in concatenated batches, then split the ids by word using token byte lengths.

        Words without a leading space are prefixed with a newline, which is always a separate token.
        """
        prefixed = [word if word[0] == " " else f"\n{word}" for word in words]
        batches = [
            "".join(prefixed[start : start + _CHUNKS_PER_BATCH])
            for start in range(0, len(words), _CHUNKS_PER_BATCH)
        ]
        ids = np.concatenate([self._ids(batch) for batch in batches or [""]])
        word_bytes, word_offsets = utf8_bytes(pa.array(prefixed, pa.string()))
        id_offsets = (
            offsets(self._token_bytes[ids]).searchsorted(word_offsets)
            * ID_TYPE.itemsize
        )
        starts = (
            id_offsets[:-1]
            + (word_bytes[word_offsets[:-1]] != ord(" ")) * ID_TYPE.itemsize
        )
        packed_ids = ids.tobytes()
        return [
            packed_ids[start:end]
            for start, end in zip(starts.tolist(), id_offsets[1:].tolist())
        ]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level pre-tokenizer boundaries, and return the chunks and their count per text.

    Splits occur before the last whitespace character preceding other text, after that character unless it is a
    space, and between an ASCII letter and punctuation.
    """
    data, text_offsets = utf8_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)

    def is_transition(left: int, right: int) -> np.ndarray:
        return (classes[:-1] & left > 0) & (classes[1:] & right > 0)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= is_transition(_WHITE, _INK) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_transition(_BREAK, _INK) | is_transition(_LETTER, _MARK)
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder for the given tokenizer JSON. Its cache persists across tasks."""
    return Encoder(definition)
