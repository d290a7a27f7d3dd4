"""Order MinHash, from Marçais et al., "Locality-Sensitive Hashing for the Edit Distance" (2019).

Each k-mer (k consecutive words) is labelled with its number of prior occurrences, so repeats count.
A sketch takes the few labelled k-mers with the smallest values under one hash function and lists
them in text order. Two texts share a sketch only if they select the same k-mers *in the same order*.
"""

from typing import NamedTuple

import numpy as np

from dialtally.llm.words import hash_with_labels, hash_ngrams, mix64

# Apply hash functions in chunks of about this many values to bound memory use on long texts.
_CELLS_PER_CHUNK = 2**18


class SketchConfig(NamedTuple):
    """Sketch settings: words per k-mer, k-mers per sketch and sketches per text.

    Texts with Jaccard similarity J and k-mers in the same order share a given sketch with
    probability about J². They share at least one of 48 with 99% probability at J = 0.3, which
    corresponds to changing about one word in seven at random, or one in nine at regular intervals.
    Texts with no common k-mer, for example when every k-th word is changed, share no sketches.
    """

    kmer_words: int = 5
    kmers_per_sketch: int = 2
    sketches: int = 48


def _count_prior_occurrences(kmers: np.ndarray) -> np.ndarray:
    sorted_kmers = np.sort(kmers)
    counts = np.zeros(len(kmers), np.int64)
    if (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        run_starts = np.searchsorted(sorted_kmers, sorted_kmers)
        counts[np.argsort(kmers, kind="stable")] = np.arange(len(kmers)) - run_starts
    return counts


class Sketcher:
    """Computes a text's sketches from its word hashes, each as one 64-bit integer."""

    def __init__(self, sketch_config: SketchConfig) -> None:
        self._sketching = sketch_config
        self._seeds = mix64(np.arange(1, sketch_config.sketches + 1, dtype=np.uint64))
        self._factors = self._seeds.astype(np.uint32) | np.uint32(1)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        """Return the sketches, empty if there are no words. Fewer than k words form one k-mer."""
        if not len(words):
            return np.empty(0, np.int64)
        kmers = hash_ngrams(words, min(self._sketching.kmer_words, len(words)))
        kmers = hash_with_labels(kmers, _count_prior_occurrences(kmers))
        sketches = self._seeds
        for positions in np.sort(
            self._least_positions(kmers.astype(np.uint32)), axis=0
        ):
            sketches = mix64(sketches + kmers[positions])
        return sketches.view(np.int64)

    def _least_positions(self, kmers: np.ndarray) -> np.ndarray:
        """Return the positions of the lowest-hashing k-mers, one column per hash function."""
        sketch_size = min(self._sketching.kmers_per_sketch, len(kmers))
        positions = np.empty((sketch_size, len(self._factors)), np.int64)
        chunk_size = max(_CELLS_PER_CHUNK // len(kmers), 1)
        for start in range(0, len(self._factors), chunk_size):
            hashes = np.multiply.outer(self._factors[start : start + chunk_size], kmers)
            for min_positions in positions[:, start : start + chunk_size]:
                min_positions[:] = hashes.argmin(axis=1)
                hashes[np.arange(len(hashes)), min_positions] = 2**32 - 1
        return positions
