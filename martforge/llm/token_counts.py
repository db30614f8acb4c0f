"""Token counts of documents that are kept up to date as the documents are edited.

The text of a document is cut into segments of whole pre-tokens. A binary tree
over the segments holds, at each node, the characters and tokens below it. An
edit finds its segments by descending the tree, encodes only these again, with
neighbours as long as the cut between them is in doubt, and corrects the sums
on the way up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tokens import default_tokenizer, encoder, sure_cuts
from martforge.llm.words import by_slice

#: Least bytes of a segment, but for the last one of a text.
SEGMENT = 512


def _tree(leaves: np.ndarray) -> np.ndarray:
    """Sums of a full binary tree: node k has the children 2k and 2k + 1; node 0 is unused."""
    size = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * size, np.int64)
    tree[size : size + len(leaves)] = leaves
    while size > 1:
        tree[size // 2 : size] = tree[size : 2 * size : 2] + tree[size + 1 : 2 * size : 2]
        size //= 2
    return tree


def count_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The trees of the documents (doc_id, text): (doc_id, version, chars, tokens), one row a document.

    `version` is a hash of the text that the trees belong to. Node 1 of `tokens` is the document's count. Null and empty texts have none.
    """
    path = tokenizer or default_tokenizer()

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, at, start, first = sure_cuts(batch.column("text"))
        plain = data.tobytes()
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        trees = []
        for k in range(len(at) - 1):
            begins = start[first[k] : first[k + 1]]
            # The first sure place in each stretch of SEGMENT bytes begins a segment.
            ends = np.append(begins[np.diff((begins - at[k]) // SEGMENT, prepend=-1) > 0], at[k + 1])
            tokens = [len(encoder(path).ids(plain[a:b].decode())) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            trees.append((_tree(np.diff(chars[ends])), _tree(np.array(tokens, np.int64))))
        columns = [pa.array([t[side] for t in trees], pa.list_(pa.int64())) for side in (0, 1)]
        return pa.record_batch([batch.column("doc_id"), batch.column("version"), *columns], ["doc_id", "version", "chars", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.withColumn("version", F.xxhash64("text")).mapInArrow(by_slice(build), "doc_id long, version long, chars array<long>, tokens array<long>")


class EditedText:
    """A text with its trees, to which edits are applied one after the other."""

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray, path: str):
        self.text, self.chars, self.tokens, self.path = text, chars.copy(), tokens.copy(), path
        self.leaves, self.encoded = len(chars) // 2, 0

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds the character `at`, and its first character."""
        node, begin = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= begin + self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node - self.leaves, begin

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.leaves
        more = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def sure(self, at: int) -> bool:
        """Whether a pre-token begins at this character whatever stands around."""
        t = self.text
        return at in (0, len(t)) or (at + 1 < len(t) and t[at] == " " and not t[at + 1].isspace() and not t[at - 1].isspace())

    def replace(self, at: int, length: int, new: str) -> None:
        at = min(max(at, 0), len(self.text))
        length = min(max(length, 0), len(self.text) - at)
        first, begin = self.find(at)
        last, last_begin = self.find(max(at, at + length - 1))
        end = last_begin + int(self.chars[last + self.leaves]) + len(new) - length
        self.text = self.text[:at] + new + self.text[at + length :]
        while not self.sure(begin):
            first, begin = self.find(begin - 1)
        touched = {first, last}
        while not self.sure(end):
            # The segments after the edit still have their sizes; find them from where they were.
            last, last_begin = self.find(end - len(new) + length)
            end = last_begin + int(self.chars[last + self.leaves]) + len(new) - length
            touched.add(last)
        for leaf in range(first + 1, max(touched) + 1):
            self.put(leaf, 0, 0)
        self.put(first, end - begin, len(encoder(self.path).ids(self.text[begin:end])))
        self.encoded += end - begin


def recount(docs: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply `edits` (doc_id, seq, at, length, new) to the documents in the order of seq.

    An edit replaces `length` characters from `at` on by `new`; places beyond
    the text are moved to its end, a null counts as 0 or as empty. Returns one
    row for each edited document: (doc_id, text, chars, tokens, n_before,
    n_tokens, encoded_chars, version), with the trees for the next edits. Edits of
    unknown documents and rows without doc_id are left out. A doc_id names one
    document, so of repeated ones the row with the greatest version is taken, and
    documents whose text isn't that of their trees are left out.
    """
    path = tokenizer or default_tokenizer()
    edit = F.struct(F.coalesce("seq", F.lit(0)).cast("long").alias("seq"), F.coalesce("at", F.lit(0)).cast("long").alias("at"), F.coalesce("length", F.lit(0)).cast("long").alias("length"), F.coalesce("new", F.lit("")).alias("new"))
    edits = edits.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    texts = texts.groupBy("doc_id").agg(F.max(F.struct(F.xxhash64("text").alias("version"), "text")).alias("doc"))
    trees = trees.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.struct("version", "chars", "tokens")).alias("tree"))
    # All three lie by doc_id, so that texts move once; an equality of versions would make them move again.
    rows = texts.join(trees.join(edits, "doc_id"), "doc_id").where(F.col("doc.version").bitwiseXOR(F.col("tree.version")) == 0)
    rows = rows.select("doc_id", "doc.text", "tree.chars", "tree.tokens", "edits")

    def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for row in batch.to_pylist():
            doc = EditedText(row["text"], np.array(row["chars"]), np.array(row["tokens"]), path)
            for e in row["edits"]:
                doc.replace(e["at"], e["length"], e["new"])
            out.append((row["doc_id"], doc.text, doc.chars, doc.tokens, row["tokens"][1], int(doc.tokens[1]), doc.encoded))
        kinds = (pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64())
        names = ("doc_id", "text", "chars", "tokens", "n_before", "n_tokens", "encoded_chars")
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    edited = rows.mapInArrow(by_slice(apply), "doc_id long, text string, chars array<long>, tokens array<long>, n_before long, n_tokens long, encoded_chars long")
    return edited.withColumn("version", F.xxhash64("text"))
