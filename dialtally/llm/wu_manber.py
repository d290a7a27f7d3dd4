"""Multi-pattern search over words, based on Wu and Manber, "A Fast Algorithm for Multi-Pattern
Searching" (1994).

Patterns are fixed-length windows of words. A shift table over blocks of words gives how far a
cursor can advance without skipping the end of any window. When the shift is zero, the suffix hash
(the last block) selects a bucket of windows, the prefix hash narrows it down, and an exact text
comparison verifies the match. Windows overlap, so they are stored as offsets rather than strings.
"""

from collections.abc import Iterator

import numpy as np

from dialtally.llm.words import TokenizedTexts, hash_ngrams

MAX_BLOCK_SIZE = 3
# The search is vectorized over many cursors, each scanning a chunk of this many words.
WORDS_PER_CURSOR = 64

_HALF_HASH_BITS = np.uint64(32)
_MIN_SLOT_BITS = 20
_MAX_CACHED_PHRASES = 2**16


class WindowSearch:
    """Searches texts for the ``length``-word windows that begin at ``starts`` in ``patterns``."""

    def __init__(
        self, patterns: TokenizedTexts, starts: np.ndarray, length: int
    ) -> None:
        self.length, self._patterns = length, patterns
        self._block = min(MAX_BLOCK_SIZE, (length + 1) // 2)
        self._last_block = length - self._block
        self._compared: dict[bytes, list[int]] = {}

        # Keep the load factor low so that most blocks of a text get the maximum shift.
        slot_bits = max(len(starts).bit_length() + 4, _MIN_SLOT_BITS)
        self._unused_bits = np.uint64(64 - slot_bits)
        self._shifts = np.full(2**slot_bits, min(self._last_block + 1, 255), np.uint8)
        for offset in range(self._last_block + 1):
            slots = self._slots(patterns.hashes, starts + offset)
            self._shifts[slots] = min(self._last_block - offset, 255)

        buckets = self._buckets_at(patterns.hashes, starts)
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._starts = starts[order]

    def _slots(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return hash_ngrams(hashes, self._block, block_starts) >> self._unused_bits

    def _buckets_at(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (high bits) and prefix hash (low bits) into bucket keys.

        The prefix hash separates windows that share a suffix.
        """
        suffix = (
            hash_ngrams(hashes, self._block, starts + self._last_block)
            >> _HALF_HASH_BITS
        )
        return (
            suffix << _HALF_HASH_BITS
            | hash_ngrams(hashes, self._last_block, starts) >> _HALF_HASH_BITS
        )

    def possible_starts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        end = len(hashes) - self.length + 1
        cursors = np.arange(0, end, WORDS_PER_CURSOR)
        stops = np.minimum(cursors + WORDS_PER_CURSOR, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors + self._last_block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(candidates)

    def _holders(self, phrase: bytes, bucket: slice) -> list[int]:
        """Return the indices of pattern texts with a window in ``bucket`` equal to ``phrase``.

        Recent results are cached.
        """
        if phrase not in self._compared:
            if len(self._compared) == _MAX_CACHED_PHRASES:
                self._compared.clear()
            starts = self._starts[bucket]
            is_equal = [
                self._patterns.phrase(start, self.length) == phrase
                for start in starts.tolist()
            ]
            self._compared[phrase] = list(
                set(self._patterns.text_of(starts[is_equal]).tolist())
            )
        return self._compared[phrase]

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, bytes, list[int]]]:
        """Yield (text index, word offset in that text, phrase, pattern text indices) per match."""
        starts = self.possible_starts(words.hashes)
        buckets = self._buckets_at(words.hashes, starts)
        lows, highs = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        text_indices = words.text_of(starts)
        is_candidate = (lows < highs) & (
            starts + self.length <= words.bounds[text_indices + 1]
        )
        candidates = np.column_stack(
            [text_indices, starts, starts - words.bounds[text_indices], lows, highs]
        )
        for text_index, start, position, low, high in candidates[is_candidate].tolist():
            phrase = words.phrase(start, self.length)
            if pattern_indices := self._holders(phrase, slice(low, high)):
                yield text_index, position, phrase, pattern_indices
