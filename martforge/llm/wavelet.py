"""Token files: the ids of a corpus as wavelet matrices, one compressed file a shard.

A wavelet matrix keeps ids as planes of single bits, the highest bits first.
After each plane the ids are dealt anew, those with a 0 bit before those with a
1. Counting bits in the planes then tells the id at a place, how often an id
occurs before a place, and where its k-th occurrence lies, without unpacking
the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.word_pieces import piece_encoder
from martforge.llm.words import packed, slices

#: A shard is closed when it holds so many ids; a longer text makes a longer shard.
SHARD_IDS = 1 << 22

SHARD = "shard long, n_ids long, n_bits int, docs binary, lengths binary, zeros binary, planes binary"


class WaveletMatrix:
    """Ids in planes of bits. `zeros` has each plane's number of 0 bits."""

    def __init__(self, size: int, planes: np.ndarray, zeros: np.ndarray):
        self.size, self.planes, self.zeros = size, planes, zeros
        # 1 bits before each word of 64, and in all.
        self.ones = np.zeros((len(planes), planes.shape[1] + 1), np.int64)
        np.cumsum(np.bitwise_count(planes), axis=1, out=self.ones[:, 1:])

    @classmethod
    def of(cls, ids: np.ndarray, n_bits: int) -> WaveletMatrix:
        planes, zeros = np.zeros((n_bits, len(ids) // 64 + 1), np.uint64), np.zeros(n_bits, np.int64)
        for k in range(n_bits):
            bits = (ids >> (n_bits - 1 - k) & 1).astype(bool)
            raw = np.packbits(bits, bitorder="little")
            planes[k].view(np.uint8)[: len(raw)] = raw
            ids = np.concatenate([ids[~bits], ids[bits]])
            zeros[k] = len(ids) - bits.sum()
        return cls(len(ids), planes, zeros)

    def _bit(self, k: int, at: np.ndarray) -> np.ndarray:
        return (self.planes[k][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def _rank(self, k: int, at: np.ndarray) -> np.ndarray:
        """1 bits of a plane before each place."""
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones[k][at >> 6] + np.bitwise_count(self.planes[k][at >> 6] & below)

    def _select(self, k: int, bit: bool, nth: np.ndarray) -> np.ndarray:
        """Places of the nth (from 0) bits of a plane that equal `bit`."""
        words = np.arange(self.ones.shape[1])
        before = self.ones[k] if bit else words * 64 - self.ones[k]
        word = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self.planes[k][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        return word * 64 + np.argmax(np.cumsum(bits, axis=1) > (nth - before[word])[:, None], axis=1)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        places, ids = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for k in range(len(self.planes)):
            bit, ones = self._bit(k, places), self._rank(k, places)
            ids = ids << 1 | bit
            places = np.where(bit, self.zeros[k] + ones, places - ones)
        return ids

    def _span(self, token: int, upto: int) -> tuple[int, int]:
        """Where the ids equal to `token` among the first `upto` lie below the last plane."""
        span = np.array([0, upto])
        for k in range(len(self.planes)):
            ones = self._rank(k, span)
            span = self.zeros[k] + ones if token >> (len(self.planes) - 1 - k) & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int, upto: int | None = None) -> int:
        """How often an id occurs among the first `upto`, or in all."""
        if not 0 <= token < 1 << len(self.planes):
            return 0
        first, last = self._span(token, self.size if upto is None else upto)
        return last - first

    def places(self, token: int) -> np.ndarray:
        """All places of an id, ascending."""
        if not self.count(token):
            return np.zeros(0, np.int64)
        at = np.arange(*self._span(token, self.size))
        for k in reversed(range(len(self.planes))):
            bit = bool(token >> (len(self.planes) - 1 - k) & 1)
            at = self._select(k, bit, at - self.zeros[k] if bit else at)
        return at

    def all(self) -> np.ndarray:
        """All ids in a row, by undoing the deals from the last plane on."""
        ids = np.zeros(self.size, np.uint32)
        for k in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[k].view(np.uint8), count=self.size, bitorder="little").astype(bool)
            before = np.empty_like(ids)
            before[~bits], before[bits] = ids[: self.zeros[k]], ids[self.zeros[k] :]
            ids = before | bits.astype(np.uint32) << np.uint32(len(self.planes) - 1 - k)
        return ids


def default_tokenizer() -> str:
    """The BPE file with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1, shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of all texts of `docs` (doc_id, text, ...) by ascending doc_id, one file a shard.

    Each text ends with `end_id`; a null text is empty. Texts of rows that share
    a doc_id follow each other in their own order. Rows without doc_id are left
    out. No rows make a folder without shards.

    Texts are dealt to tasks by ranges of doc_id and encoded there, so no task
    holds more than its range and one shard's ids.
    """
    tokenizer = tokenizer or default_tokenizer()

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, made = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0
        n_bits = max(encoder.largest, end_id).bit_length()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            docs, lengths, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            matrix = WaveletMatrix.of(ids, n_bits)
            parts = [packed([x]) for x in (docs, lengths, matrix.zeros, matrix.planes)]
            numbers = [pa.array([task << 32 | made], pa.int64()), pa.array([len(ids)], pa.int64()), pa.array([n_bits], pa.int32())]
            return pa.record_batch([*numbers, *parts], names=["shard", "n_ids", "n_bits", "docs", "lengths", "zeros", "planes"])

        for batch in batches:
            for piece in slices(batch, "text", 1 << 23):
                ids, counts = encoder.encode(piece.column("text"), end_id)
                held.append((piece.column("doc_id").to_numpy(), counts, ids))
                if sum(len(ids) for *_, ids in held) >= shard_ids:
                    yield shard()
                    held, made = [], made + 1
        if held:
            yield shard()

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(build, SHARD).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _opened(batch: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray, np.ndarray, WaveletMatrix]]:
    """Each shard's row, doc_ids, lengths and matrix."""
    for row in batch.to_pylist():
        docs, lengths, zeros = (np.frombuffer(row[name], np.int64) for name in ("docs", "lengths", "zeros"))
        planes = np.frombuffer(row["planes"], np.uint64).reshape(row["n_bits"], -1)
        yield row, docs, lengths, WaveletMatrix(row["n_ids"], planes, zeros)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: (doc_id, start, n_tokens, tokens).

    `start` is the number of ids in all documents before; `tokens` holds the ids
    as little-endian unsigned 32-bit numbers, the end id last.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    # One row a shard, without its ids.
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    starts = shards.select("shard", "n_ids").select("shard", before.alias("before"))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, docs, lengths, matrix in _opened(batch):
                ids, ends = matrix.all(), np.cumsum(lengths)
                for k in range(0, len(docs), 4096):
                    some = slice(k, k + 4096)
                    tokens = [ids[end - n : end] for end, n in zip(ends[some], lengths[some], strict=True)]
                    yield pa.record_batch({"doc_id": docs[some], "start": row["before"] + ends[some] - lengths[some], "n_tokens": lengths[some], "tokens": packed(tokens)})

    return shards.join(starts, "shard").mapInArrow(unpack, "doc_id long, start long, n_tokens long, tokens binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of an id in token files: (doc_id, place), places counted from 0 in the document."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, docs, lengths, matrix in _opened(batch):
                at, ends = matrix.places(token), np.cumsum(lengths)
                doc = np.searchsorted(ends, at, side="right")
                yield pa.record_batch({"doc_id": docs[doc], "place": at - (ends - lengths)[doc]})

    return spark.read.schema(SHARD).parquet(path).mapInArrow(find, "doc_id long, place long")


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often an id occurs in token files, from bit counts alone."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"n": pa.array([matrix.count(token) for *_, matrix in _opened(batch)], pa.int64())})

    return spark.read.schema(SHARD).parquet(path).mapInArrow(count, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
