"""Batch tokenization using a ``tokenizers`` vocabulary file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stationlake.llm.arrays import iter_chunk_ranges, from_binary_array, to_binary_array

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Limit on the distinct words in a worker's token id cache. Each entry takes about 150 bytes.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_ENCODE_BATCH_BYTES = 1 << 15

_BLANK, _STOP, _LETTER, _VISIBLE = 1, 2, 3, 4
_BYTE_CLASS = np.zeros(256, np.uint8)
_BYTE_CLASS[0x21:0x7F] = _VISIBLE
_BYTE_CLASS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER
_BYTE_CLASS[list(b".,;:!?")] = _STOP
_BYTE_CLASS[list(b" \n")] = _BLANK


def read_tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default of ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class CachingTokenizer:
    """Equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, with token ids cached per word.

    A byte-level tokenizer never merges across word boundaries, so its input can safely be split into words.
    Other tokenizers receive each text unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _supports_word_caching(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Null texts have no tokens."""
        data, offsets = from_binary_array(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = from_binary_array(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed_ids = np.array(list(map(self._known.get, words)), object)
        cache_misses = np.flatnonzero(np.equal(packed_ids, None))
        for begin, end in iter_chunk_ranges(
            np.diff(from_binary_array(distinct_words)[1])[cache_misses],
            _ENCODE_BATCH_BYTES,
        ):
            indices = cache_misses[begin:end]
            packed_ids[indices] = self._encode_words(words[indices])
            self._known.update(
                entry
                for entry in zip(words[indices], packed_ids[indices])
                if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return pa.array(packed_ids, pa.large_binary())

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        texts = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return to_binary_array(
            np.array(encoding.ids, "<u4"), 4 * token_offsets
        ).to_numpy(zero_copy_only=False)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where whitespace follows a visible character or punctuation follows a letter."""
    byte_classes = _BYTE_CLASS[data]
    ends_visible_char = byte_classes >= _STOP
    # No whitespace character has a UTF-8 lead byte in the range C3-DF or E4-EF.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_visible_char[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (byte_classes[1:] == _BLANK) | (
        byte_classes[:-1] == _LETTER
    ) & (byte_classes[1:] == _STOP)
    return is_boundary


def _supports_word_caching(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_cross_word_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or _find_word_boundaries(
            np.frombuffer(f"a{token['content']}".encode(), np.uint8)
        ).any()
        for token in definition.get("added_tokens", [])
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
        or has_cross_word_tokens
    )
