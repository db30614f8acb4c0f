"""Quality rules by labelling the lines of a text as content or boilerplate.

A linear-chain conditional random field weighs how each line looks and which
label the line before has. Viterbi decoding gives the best labels of a whole
text, and the share of words in content lines decides whether it stays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.llm.words import BLANK, BYTE_FACTOR, WORD_FACTOR, Sums, Words, by_slice, mix, span_hashes, split

SYMBOLS = b"#*$%&|<>"
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_UPPER = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_LETTER = _UPPER | ((np.arange(256) >= ord("a")) & (np.arange(256) <= ord("z")))
_MARK = np.isin(np.arange(256), list(b"!?"))
_DIGIT = (np.arange(256) >= ord("0")) & (np.arange(256) <= ord("9"))


@dataclass(frozen=True)
class Rule:
    """Base rules, the content share that keeps a text, and the bounds of training.

    Training takes the `sample` labelled documents whose ids hash lowest, in
    runs of `run` lines.
    """

    least_words: int = 10
    most_repeated_percent: int = 20
    content_share: float = 0.5
    sample: int = 2000
    run: int = 32
    steps: int = 150


@dataclass
class Lines:
    """Lines that hold a word: their features, words, text, and whether an equal one came before."""

    features: np.ndarray
    words: np.ndarray
    text: np.ndarray
    again: np.ndarray


def lines_of(words: Words, at: np.ndarray) -> Lines:
    """The lines of texts that begin at the bytes `at`."""
    data = words.data
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    cut[np.flatnonzero(data == 0x0A) + 1] = True
    start = np.flatnonzero(cut[:-1])
    end = np.append(start[1:], len(data))
    count = np.searchsorted(words.start, end) - np.searchsorted(words.start, start)
    full = count > 0
    start, end, count = start[full], end[full], count[full]
    text = np.searchsorted(at, start, side="right") - 1
    broken = data[end - 1] == 0x0A if len(end) else np.zeros(0, bool)
    keys = mix(span_hashes(data, start, end - broken) ^ (text.astype(np.uint64) * np.uint64(WORD_FACTOR)))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    sums = lambda table: (lambda total: (total[end] - total[start]).astype(float))(np.concatenate([[0], np.cumsum(table[data])]))
    letters, inside = np.maximum(sums(_LETTER), 1), np.maximum(sums(~BLANK), 1)
    features = np.stack(
        [np.ones(len(start)), np.minimum(sums(_SYMBOL) / count, 3), np.minimum(sums(_MARK) / count, 3), sums(_UPPER) / letters, sums(_DIGIT) / inside, again, count < 4, np.minimum(inside / count, 20) / 10], 1
    )
    return Lines(features, count, text, again)


def repeated_words(words: Words, size: int = 5) -> np.ndarray:
    """Words of each text in windows of `size` words that the text holds twice or more."""
    start, counts = words.windows(size)
    of = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = mix(Sums(words.hashes(), WORD_FACTOR).runs(start, size) ^ (of * np.uint64(BYTE_FACTOR)))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    change = np.zeros(len(words.start) + 1, np.int64)
    twice = start[times[which] > 1]
    np.add.at(change, twice, 1)
    np.add.at(change, twice + size, -1)
    return np.diff(np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])[words.first])


class LineField:
    """A conditional random field over lines with the labels 0 (content) and 1 (boilerplate)."""

    def __init__(self, features: int):
        self.state, self.move = np.zeros((features, 2)), np.zeros((2, 2))

    def fit(self, features: np.ndarray, labels: np.ndarray, there: np.ndarray, steps: int) -> None:
        """Gradient ascent on the likelihood of runs of lines (run, line[, feature]); `there` marks real lines."""
        real = there[:, :, None].astype(float)
        truth = np.eye(2)[labels] * real
        pairs = there[:, 1:] & there[:, :-1]
        true_moves = np.einsum("nta,ntb->ab", truth[:, :-1] * pairs[:, :, None], truth[:, 1:])
        total = max(1, there.sum())
        speed = [np.zeros_like(self.state), np.zeros_like(self.move)]
        for _ in range(steps):
            scores = features @ self.state * real
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0]
            for t in range(1, scores.shape[1]):
                step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.move, axis=1) + scores[:, t]
                ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
            for t in range(scores.shape[1] - 2, -1, -1):
                step = np.logaddexp.reduce(self.move + (back[:, t + 1] + scores[:, t + 1])[:, None], axis=2)
                back[:, t] = np.where(there[:, t + 1, None], step, 0)
            whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            chance = np.exp(ahead + back - whole) * real
            moves = np.exp(ahead[:, :-1, :, None] + self.move + (back + scores)[:, 1:, None] - whole[..., None]) * pairs[:, :, None, None]
            slopes = np.einsum("ntf,nta->fa", features, truth - chance) / total - 1e-3 * self.state, (true_moves - moves.sum((0, 1))) / total
            for k, weights in enumerate((self.state, self.move)):
                speed[k] = 0.9 * speed[k] + slopes[k]
                weights += speed[k]

    def decode(self, features: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The most likely labels of all lines, by Viterbi, texts side by side."""
        labels = np.zeros(len(text), np.int64)
        if not len(text):
            return labels
        scores = features @ self.state
        begin = np.flatnonzero(np.diff(text, prepend=-1))
        length = np.diff(np.append(begin, len(text)))
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        from_ = np.zeros((len(text), 2), np.int64)
        for t in range(1, int(length[0])):
            here = begin[: np.searchsorted(-length, -t, side="left")] + t
            ways = scores[here - 1][:, :, None] + self.move
            from_[here] = ways.argmax(1)
            scores[here] += ways.max(1)
        last = begin + length - 1
        labels[last] = scores[last].argmax(1)
        for t in range(int(length[0]) - 1, 0, -1):
            here = begin[: np.searchsorted(-length, -t, side="left")] + t
            labels[here - 1] = from_[here, labels[here]]
        return labels


def train(docs: DataFrame, labels: DataFrame, rule: Rule = Rule()) -> LineField:
    """Fit the field on lines of labelled documents: labels (doc_id, quality), 1 for good.

    All lines of a good document count as content and those of a bad one as
    boilerplate. Without labelled documents every line is content.
    """
    field = LineField(8)
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rule.sample)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    table = rows.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    text = table["text"].combine_chunks()
    if len(table):
        words = split(text)
        lines = lines_of(words, _begins(text))
        bad = (table["quality"].to_numpy() < 1).astype(np.int64)
        first = np.searchsorted(lines.text, lines.text)
        place = np.arange(len(first)) - first
        run = np.unique(lines.text * (1 << 32) + place // rule.run, return_inverse=True)[1]
        shape = (int(run.max(initial=-1)) + 1, rule.run)
        features, truth, there = np.zeros((*shape, 8)), np.zeros(shape, np.int64), np.zeros(shape, bool)
        where = run, place % rule.run
        features[where], truth[where], there[where] = lines.features, bad[lines.text], True
        if shape[0]:
            field.fit(features, truth, there, rule.steps)
    return field


def _begins(texts: pa.Array) -> np.ndarray:
    sizes = pc.binary_length(texts.fill_null("")).to_numpy().astype(np.int64)
    return np.cumsum(sizes) - sizes


def judge(docs: DataFrame, field: LineField, rule: Rule = Rule()) -> DataFrame:
    """Add to `docs` (text, ...) what the rules measure, and the verdict `kept`.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words in five-word windows
    found twice or more), base_failed, content_share and kept; input columns of
    these names are replaced. A null or blank text has no words and fails.
    """
    added = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long", "base_failed": "boolean", "content_share": "double", "kept": "boolean"}

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        words = split(texts)
        at = _begins(texts)
        whole = np.append(at, len(words.data))
        sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[whole])
        lines = lines_of(words, np.unique(at[np.diff(whole) > 0]))
        texts_with = np.flatnonzero(np.diff(whole) > 0)
        of = texts_with[lines.text] if len(lines.text) else lines.text
        content = np.bincount(of, lines.words * (field.decode(lines.features, lines.text) == 0), minlength=len(at))
        n, repeats = words.counts, repeated_words(words)
        failed = (n < rule.least_words) | (100 * repeats > rule.most_repeated_percent * n)
        share = content / np.maximum(n, 1)
        values = n, sums(~BLANK[words.data] & ((words.data & 0xC0) != 0x80)), sums(_SYMBOL[words.data]), np.bincount(of, lines.again, minlength=len(at)).astype(np.int64), repeats, failed, share, ~failed & (share >= rule.content_share)
        kept = {name: batch.column(name) for name in batch.schema.names if name not in added}
        return pa.record_batch(kept | dict(zip(added, map(pa.array, values), strict=True)))

    docs = docs.drop(*added).withColumn("text", F.col("text").cast("string"))
    schema = StructType(list(docs.schema))
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(by_slice(measure), schema)
