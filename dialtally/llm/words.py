"""Vectorized word tokenization of text batches into NumPy byte offsets and 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables that map separators to spaces. The first splits on ASCII whitespace.
# The second splits on all non-alphanumeric ASCII characters and lowercases A to Z.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_with_labels(hashes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer label into a new hash."""
    return mix64(hashes + labels.astype(np.uint64) * _HASH_MULTIPLIER)


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def hash_ngrams(
    hashes: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the n-grams of ``length`` words at ``starts``, or at every position by default."""
    count = max(len(hashes) - length + 1, 0) if starts is None else len(starts)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(length):
        ngram_hashes += (
            hashes[offset : offset + count]
            if starts is None
            else hashes[starts + offset]
        )
        ngram_hashes *= _HASH_MULTIPLIER
    return ngram_hashes


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch. A null text has no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` holds the words from ``bounds[t]`` up
    to ``bounds[t + 1]``. ``raw`` is ``data`` before translation; a newline precedes each text.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        self.raw = b"\n".join([b"", *encoded, b" " * 8])
        self.data = self.raw.translate(translation_table)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        """Hash words in 8-byte blocks, labelling each with its word's remaining byte count."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            return hash_with_labels(blocks[offsets] << excess_bits, remaining_bytes)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * (positions_within_groups(extra_blocks) + 1)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
        )
        return hashes

    def by_text(self) -> list[np.ndarray]:
        """Return the word hashes grouped by text."""
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def phrase(self, start: int, length: int) -> bytes:
        """Return ``length`` consecutive words from index ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + length - 1]].split()
        )
