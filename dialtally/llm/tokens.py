"""Count tokens with a byte-level BPE vocabulary, without producing token IDs.

Each text is pre-tokenized into pieces, and each piece starts as one symbol per byte. A heap yields
the lowest-ranked adjacent pair and a linked list tracks neighbours across merges, so a piece of n
bytes takes O(n log n) time. Its token count is its byte length minus the number of merges. No
shuffle is required.
"""

import json
import os
import re
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from string import punctuation
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from tokenizers import Regex, pre_tokenizers

from dialtally.llm.batches import make_text_udf
from dialtally.llm.corpus import read_corpus_table, text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# Limits for the per-task token count cache: number of entries and word length in characters.
MAX_CACHED_WORDS = 1_200_000
MAX_CACHED_WORD_LENGTH = 40

# The byte-level BPE pre-tokenization pattern. Merges never cross piece boundaries.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space followed by non-whitespace always starts a new piece.
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_REMOVED_SYMBOL = -1

Merges = dict[tuple[int, int], tuple[int, int]]


class Vocabulary(NamedTuple):
    """BPE merge rules and special tokens, which always count as a single token.

    ``merges`` maps each symbol pair to its rank and merged symbol. Symbols 0 to 255 are raw bytes.
    """

    merges: Merges
    special_tokens: tuple[str, ...] = ()


def _bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in a vocabulary file."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]


def _is_plain_byte_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "end_of_word_suffix", "continuing_subword_prefix")),
        model.get("ignore_merges"),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in tokenizer["added_tokens"]
        ),
    ]
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer's JSON file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    if not _is_plain_byte_bpe(tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    symbols = {character: byte for byte, character in enumerate(_bytes_to_unicode())}
    merges = {}
    for rank, merge in enumerate(tokenizer["model"]["merges"]):
        parts = merge.split(" ") if isinstance(merge, str) else merge
        left, right, merged = (
            symbols.setdefault(s, len(symbols)) for s in (*parts, "".join(parts))
        )
        merges[left, right] = rank, merged
    return Vocabulary(
        merges, tuple(token["content"] for token in tokenizer["added_tokens"])
    )


def merged_length(piece: bytes, merges: Merges) -> int:
    """Count a piece's symbols after all merges, applied lowest rank first and leftmost on ties."""
    # The sentinel terminates the list on the right and, as index -1, on the left.
    symbols = [*piece, _REMOVED_SYMBOL]
    get_merge = merges.get
    prev_pos = [*range(-1, len(piece))]
    next_pos = [*range(1, len(piece) + 2)]
    pairs = enumerate(map(get_merge, zip(piece, piece[1:])))
    heap = [merge[0] << 32 | pos for pos, merge in pairs if merge]
    heapify(heap)
    n_merges = 0
    while heap:
        rank_and_pos = heappop(heap)
        pos = rank_and_pos & 0xFFFFFFFF
        successor = next_pos[pos]
        merge = get_merge((symbols[pos], symbols[successor]))
        if not merge or merge[0] != rank_and_pos >> 32:
            continue
        n_merges += 1
        left = prev_pos[pos]
        symbol = merge[1]
        right = next_pos[successor]
        symbols[pos], symbols[successor], next_pos[pos], prev_pos[right] = (
            symbol,
            _REMOVED_SYMBOL,
            right,
            pos,
        )
        if merge := get_merge((symbols[left], symbol)):
            heappush(heap, merge[0] << 32 | left)
        if merge := get_merge((symbol, symbols[right])):
            heappush(heap, merge[0] << 32 | pos)
    return len(piece) - n_merges


class _TokenCounter(dict):
    """Counts tokens per text, caching the count for each space-prefixed word."""

    def __init__(self, merges: Merges, special_tokens: tuple[str, ...]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        # Use the tokenizer's own regex engine, as Unicode versions differ on what a letter is.
        self._cut = pre_tokenizers.Split(
            Regex(_PRETOKENIZE_PATTERN), "isolated"
        ).pre_tokenize_str
        self._merges = merges
        self._count_ending = lru_cache(partial(merged_length, merges=merges))

    def __call__(self, texts: pa.Array) -> list[int]:
        split_texts = (self._special.split(text or "") for text in texts.to_pylist())
        return [
            len(parts) - 1 + sum(map(self._count_text, parts)) for parts in split_texts
        ]

    def _count_text(self, text: str) -> int:
        first, *rest = _SPACE_BEFORE_WORD.split(text)
        return self._count_pieces(first) + sum(map(self.__getitem__, rest))

    def _count_pieces(self, text: str) -> int:
        return sum(self._count_piece(piece) for piece, _ in self._cut(text))

    def _count_piece(self, piece: str) -> int:
        is_word = piece.startswith(" ") and piece[1:].isalpha()
        return (
            self[piece[1:]] if is_word else merged_length(piece.encode(), self._merges)
        )

    def __missing__(self, word: str) -> int:
        if word.isalpha():
            count = merged_length(f" {word}".encode(), self._merges)
        elif (stem := word.rstrip(punctuation)).isalpha():
            count = self[stem] + self._count_ending(word[len(stem) :].encode())
        else:
            count = self._count_pieces(f" {word}")
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, including duplicates.

    Texts are never truncated, and null is treated as empty. A special token in the text counts as
    one token; none are added. Other columns are ignored, and empty input gives empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    token_count_udf = make_text_udf(
        lambda: _TokenCounter(*broadcast_vocab.value), "bigint"
    )
    return docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        token_count_udf(text_or_empty()).alias("n_tokens"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary_path: str | None = None,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, load_vocabulary(vocabulary_path))
    return counts.withColumn("over_limit", col("n_tokens") > limit)
