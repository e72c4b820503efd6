"""Count byte-level BPE tokens without materializing them.

Text is pre-tokenized into pieces, roughly words. The bytes of each piece form a linked list, and a
min-heap orders the mergeable adjacent pairs by rank. Each merge removes one symbol, so the token
count is the number of bytes minus the number of merges. A piece of n bytes takes O(n log n), so
even a megabyte without whitespace is counted exactly. No shuffle is required.
"""

import json
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.workers import ship_library

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_PIECE = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_find_pieces = regex.compile(_PIECE).findall
_find_non_latin = regex.compile(r"[^\x00-ͯ]").findall

_MAX_CACHED_PIECES = 800_000
_MAX_CACHED_PIECE_LENGTH = 48


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full ``text``.

    No BOS or EOS tokens are added, and a special token in the text counts as one token. Null and
    empty texts have zero tokens. Rows are counted independently, including duplicates.
    """
    _check_supported(json.loads(tokenizer_json))
    ship_library(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counter = _get_token_counter(tokenizer_broadcast.value)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(sanitize_text()))


class TokenCounter(dict):
    """Token counter with a bounded cache of per-piece counts."""

    def __init__(self, tokenizer_json: str):
        definition = json.loads(tokenizer_json)
        vocab = definition["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in definition["model"]["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._symbol_of_byte = [vocab[char] for char in _bytes_to_unicode()]
        special_tokens = sorted(
            (t["content"] for t in definition["added_tokens"]), key=len, reverse=True
        )
        self._between_special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        ).split

    def count(self, text: str) -> int:
        parts = self._between_special(text)
        return (
            len(parts)
            - 1
            + sum(sum(map(self.__getitem__, _pre_tokenize(part))) for part in parts)
        )

    def __missing__(self, piece: str) -> int:
        symbols = [self._symbol_of_byte[byte] for byte in piece.encode()]
        num_tokens = len(symbols) - self._count_merges(symbols)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = num_tokens
        return num_tokens

    def _count_merges(self, symbols: list[int | None]) -> int:
        get_merge = self._merges.get
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
            if merge
        ]
        heapify(heap)
        # One sentinel terminates both ends of the list, since index -1 is also the last element.
        symbols = [*symbols, None]
        next_links = list(range(1, len(symbols)))
        prev_links = list(range(-1, len(symbols) - 1))
        num_merges = 0
        while heap:
            merge, left = heappop(heap)
            right = next_links[left]
            if get_merge((symbols[left], symbols[right])) is not merge:
                continue
            num_merges += 1
            symbols[left], symbols[right] = merge[1], None
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if new_merge := get_merge((symbols[prev_pos], merge[1])):
                heappush(heap, (new_merge, prev_pos))
            if new_merge := get_merge((merge[1], symbols[next_pos])):
                heappush(heap, (new_merge, left))
        return num_merges


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def _pre_tokenize(text: str) -> list[str]:
    """Split with the faster ``regex`` engine, or with ``tokenizers`` on a Unicode version mismatch."""
    if not text.isascii() and any(
        map(_has_unicode_mismatch, set(_find_non_latin(text)))
    ):
        return _pre_tokenize_reference(text)
    return _find_pieces(text)


@cache
def _has_unicode_mismatch(character: str) -> bool:
    probe = f"a{character}1{character}!{character}"
    return _find_pieces(probe) != _pre_tokenize_reference(probe)


def _pre_tokenize_reference(text: str) -> list[str]:
    return [piece for piece, _ in _get_reference_pre_tokenizer().pre_tokenize_str(text)]


@cache
def _get_reference_pre_tokenizer() -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(_PIECE), "isolated")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(flag)
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers can be counted by merging"
        )
