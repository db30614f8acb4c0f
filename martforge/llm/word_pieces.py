"""Ids of texts by a vocabulary that drops blanks, with each distinct word encoded once.

Such a vocabulary splits texts at blanks and where letters and signs meet before
it merges letters, so the ids of a text are those of its words in a row. Words
repeat far more often than texts, and a process remembers the ids of those it met.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martforge.llm.words import BLANK, ranges, text_bytes

#: A process forgets its words when it knows so many.
KNOWN_WORDS = 2_000_000

_LETTER = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_STOP = np.isin(np.arange(256), [ord(","), ord(".")])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words with the blanks after them, and the number of words by text.

    A comma or stop after a letter begins a word of its own.
    """
    data, at = text_bytes(texts)
    inside = ~BLANK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = inside[1:] & (~inside[:-1] | (_STOP[data[1:]] & _LETTER[data[:-1]]))
    cut[at] = True
    cut[-1] = False
    start = np.flatnonzero(cut)
    buffers = pa.py_buffer(np.append(start, len(data)).astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(start), *buffers), np.diff(np.searchsorted(start, at))


def _same_ids(words: pa.Array) -> pa.Array:
    """Words with equal ids made equal where that is sure: without blanks after them, and plain letters in lower case."""
    words = pc.utf8_rtrim(words, " \t\n\x0b\x0c\r")
    # A special token begins with "<".
    plain = pc.and_(pc.string_is_ascii(words), pc.invert(pc.match_substring(words, "<")))
    return pc.if_else(plain, pc.ascii_lower(words), words)


class PieceEncoder:
    """Ids by a file of the tokenizers library whose pre-tokens hold no blanks."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.largest = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.start, self.count = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Add the ids of new words, and return the words in the order in which they are known."""
        # One run of plain letters is one pre-token, which the merges take as it is.
        letters = pc.and_(pc.string_is_ascii(words), pc.ascii_is_alpha(words))
        merges = self.tokenizer.model.tokenize
        found = [[x.id for x in merges(word)] for word in words.filter(letters).to_pylist()]
        others = words.filter(pc.invert(letters))
        found += [x.ids for x in self.tokenizer.encode_batch_fast(others.to_pylist(), add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        words = pa.concat_arrays([words.filter(letters), others])
        self.known = pa.concat_arrays([self.known, words])
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum()))])
        return words

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row with `end_id` after each text, and their number by text."""
        words, n_words = _words(texts)
        words = words.dictionary_encode()
        distinct = _same_ids(words.dictionary)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        place, before = pc.index_in(distinct, self.known), len(self.known)
        new = distinct.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().copy()
        place[place < 0] = before + pc.index_in(new, self._learn(new.unique())).to_numpy()
        place = place[words.indices.to_numpy()]
        begins = np.concatenate([[0], np.cumsum(self.count[place])])[np.concatenate([[0], np.cumsum(n_words)])]
        ids = self.ids[ranges(self.start[place], self.count[place])]
        return np.insert(ids, begins[1:], np.uint32(end_id)), np.diff(begins) + 1


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(path)
