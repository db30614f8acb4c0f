"""Token ids of texts by a byte-level BPE vocabulary, and places where a text can be cut.

Byte-level BPE splits a text into pre-tokens before it merges bytes. A blank
that a non-blank character follows always begins a pre-token, so the tokens of
a text cut there are those of its parts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from martforge.llm.words import text_bytes

#: How this kind of vocabulary splits texts into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANKS = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: First bytes of characters among which are Unicode's other blanks.
_MAYBE_BLANK = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letters by which the vocabulary file writes bytes: printable ones as they are, others from U+0100 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Ids by a file of the tokenizers library whose merges are in the order of their ids."""

    def __init__(self, path: str):
        self.plain = Tokenizer.from_file(path)
        letters, vocabulary = _byte_letters(), self.plain.get_vocab(with_added_tokens=False)
        special = {token.content: k for k, token in self.plain.get_added_tokens_decoder().items()}
        ranks = {bytes(letters[c] for c in token): k for token, k in vocabulary.items() if token not in special}
        self.fast = tiktoken.Encoding(path, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)
        except ValueError:
            # Millions of blanks in a row are too much for its pattern, but not for the slower library.
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)


def sure_cuts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes in a row, where each text begins, where pre-tokens surely begin, and each text's first such place."""
    data, at = text_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before, here, after = data[:-2], data[1:-1], data[2:]
        cut[1:-2] = (here == 0x20) & ~_BLANKS[after] & (~_MAYBE_BLANK[after] | (~_BLANKS[before] & (before < 0x80)))
    cut[at] = True
    cut[-1] = False
    start = np.flatnonzero(cut)
    return data, at, start, np.searchsorted(start, at)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
