"""Vectorised word tokenisation over the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from stationlake.llm.arrays import from_binary_array, concat_ranges, to_binary_array

SPACE = 0x20

# A split table is a byte translation table that maps every separator to a space. Lowercasing only affects A-Z.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
LOWERCASE_WHITESPACE_SPLIT_TABLE = WHITESPACE_SPLIT_TABLE.lower()
LOWERCASE_PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


class Words(NamedTuple):
    """The words of a batch of texts, indexed from 0 across the whole batch."""

    data: bytes
    """All words concatenated, each followed by one space."""
    offsets: np.ndarray
    """Word ``i`` starts at byte ``offsets[i]``."""
    bounds: np.ndarray
    """Text ``t`` spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive)."""

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> list[bytes]:
        """Return the space-separated phrase of ``lengths`` words at each start index."""
        byte_starts = self.offsets[starts]
        byte_ends = np.maximum(self.offsets[starts + lengths] - 1, byte_starts)
        data = self.data
        return [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``size`` words within a single text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def vocabulary(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = to_binary_array(self.data, self.offsets).dictionary_encode()
        data, offsets = from_binary_array(encoded.dictionary)
        return (
            to_binary_array(data[data != SPACE], offsets - np.arange(len(offsets))),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab, word_ids = self.vocabulary()
        return hash_byte_strings(vocab.to_numpy(zero_copy_only=False))[word_ids]


def hash_byte_strings(values: list[bytes] | np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def split_words(texts: pa.Array, split_table: bytes) -> Words:
    """Split each text into words. Null texts yield no words."""
    data, offsets = from_binary_array(texts)
    delimited = np.frombuffer(
        np.insert(data, offsets[1:], SPACE).tobytes().translate(split_table), np.uint8
    )
    in_word = delimited != SPACE
    prev_in_word = np.roll(in_word, 1)
    compacted = delimited[in_word | prev_in_word]
    bounds = np.searchsorted(
        np.flatnonzero(prev_in_word & ~in_word), offsets + np.arange(len(offsets))
    )
    return Words(
        compacted.tobytes(),
        np.concatenate([[0], np.flatnonzero(compacted == SPACE) + 1]),
        bounds,
    )
