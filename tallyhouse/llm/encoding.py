"""Turns batches of texts into token ids inside a task."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.workers import split_words

# Ids are little-endian unsigned 32-bit numbers, the layout that training loaders map into memory.
ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 550_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 500
# Any word would do, as long as it is one token and is rare in real texts.
_SEPARATOR = "~"


class Encoder:
    """Gives the same ids as the tokenizer, without added special tokens, truncation or padding.

    A tokenizer that drops white space treats every word on its own. It is then called only for
    words that this process hasn't seen lately, which is a small share of a corpus.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._separator = self._ids(_SEPARATOR)
        probe = " One\ttwo,\r\n3\v\f'll  é "
        by_word = [i for word in probe.split() for i in self._ids(word)]
        self._drops_spaces = self._ids(probe) == by_word and len(self._separator) == 1

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text. Texts must not be null."""
        if not self._drops_spaces:
            return (
                np.array(self._ids(text.as_py()), ID_TYPE).tobytes() for text in texts
            )
        words = split_words(texts)
        spellings = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        table = pa.array(self._look_up(spellings), pa.large_binary())
        _, starts, ids = table.take(words.codes).buffers()
        bounds = np.frombuffer(starts, np.int64)[words.offsets].tolist()
        return (ids[start:end].to_pybytes() for start, end in pairwise(bounds))

    def _look_up(self, words: list[str]) -> list[bytes]:
        found = list(map(self._known.get, words))
        missing = [position for position, ids in enumerate(found) if ids is None]
        # Common words turn up early, so the latest arrivals are the ones to forget.
        for _ in range(len(self._known) - _MAX_CACHED_WORDS):
            self._known.popitem()
        for start in range(0, len(missing), _WORDS_PER_CALL):
            positions = missing[start : start + _WORDS_PER_CALL]
            new = [words[position] for position in positions]
            for position, word, ids in zip(
                positions, new, self._encode_words(new), strict=True
            ):
                found[position] = ids
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[word] = ids
        return found

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """One call for many words, unless one of them yields the separator's id itself."""
        ids = np.array(self._ids(f" {_SEPARATOR} ".join(words)), ID_TYPE)
        separators = np.flatnonzero(ids == self._separator[0]).tolist()
        if len(separators) != len(words) - 1:
            return [np.array(self._ids(word), ID_TYPE).tobytes() for word in words]
        return [
            ids[a + 1 : b].tobytes() for a, b in pairwise([-1, *separators, len(ids)])
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """One encoder per process, so that its memory of words serves task after task."""
    return Encoder(tokenizer_json)
