import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from martforge.llm.fixity import audit_replicas, warc_records
from martforge.llm.inner_products import Rule as SearchRule
from martforge.llm.inner_products import top_inner_products
from martforge.llm.line_labels import judge, train
from martforge.llm.packing import Rule as PackRule
from martforge.llm.packing import pack
from martforge.llm.token_counts import count_trees, recount
from martforge.llm.tokens import default_tokenizer, encoder
from tests.llm.plain import word_list

SCHEMA = "doc_id long, text string, kept string, open string"
ODD = ["", None, " ", "  two  blanks ", "a  b  c  　d", "it's 12 345!!\n\n x", "é à ü 中文 字", "x", " lead", "\x1c \x1f y"]


@pytest.fixture(scope="module")
def plain_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def made_rows():
    """Made-up texts of many lengths with odd blanks."""
    rng = random.Random(8)
    word = lambda: rng.choice(["", "é", " ", "don't", "12"]) + "".join(rng.choices("abcdeéß.,", k=rng.randint(1, 9)))
    texts = [rng.choice([" ", " ", "  ", "\n"]).join(word() for _ in range(rng.choice([3, 40, 400, 1500]))) for _ in range(60)]
    return [(k, text, "", "") for k, text in enumerate(ODD + texts)] + [(None, "no id", "", "")]


@pytest.mark.parametrize("windows", [64, 2])
def test_packed_sequences_hold_every_id_once(spark, plain_tokenizer, windows):
    rows = made_rows()
    pieces = pack(spark.createDataFrame(rows, SCHEMA).repartition(4), rule=PackRule(windows=windows)).collect()
    docs, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.tokens, np.uint32).tolist()
        assert len(ids) == p.length
        docs.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text, *_ in rows:
        parts = sorted(docs.pop(doc_id))
        ids = [x for _, part, _ in parts for x in part]
        assert ids == plain_tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [s for s, *_ in parts] == [sum(len(x) for _, x, _ in parts[:k]) for k in range(len(parts))]
        assert {n for *_, n in parts} == {len(ids)}
    assert not docs
    padding = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        length = sum(n for _, n in parts)
        assert length <= 1024
        padding += 0 if length & (length - 1) == 0 else 1024 - length
    assert padding < 0.02 * sum(p.length for p in pieces)


def test_ids_of_odd_texts(plain_tokenizer):
    own = encoder(default_tokenizer())
    for text in ["", " ", "a <|endoftext|> b<|endoftext|>", "\u3000 x\u00a0 y\u2003 z\n\n q", "\u00e9" * 3000, "it's 12ab\t\r\n", " " * 1_200_000 + "a"]:
        assert own.ids(text).tolist() == plain_tokenizer.encode(text, add_special_tokens=False).ids


def test_counts_follow_edits(spark, plain_tokenizer):
    rows = made_rows()
    rng = random.Random(4)
    texts = {r[0]: r[1] or "" for r in rows}
    edits = []
    for doc_id, text in texts.items():
        for seq in range(rng.randint(0, 4)):
            edits.append((doc_id, seq, rng.randint(0, len(text) + 2), rng.choice([0, 1, 5, 900]), rng.choice(["", " ", "x", " new words ", "é" * 30])))
    edits += [(10**6, 0, 0, 0, "unknown"), (0, 9, None, None, None)]
    docs = spark.createDataFrame(rows + rows[12:14], SCHEMA)
    found = recount(docs, count_trees(docs), spark.createDataFrame(edits, "doc_id long, seq long, at long, length long, new string")).collect()
    assert sorted(r.doc_id for r in found) == sorted({e[0] for e in edits} - {None, 10**6})
    for r in found:
        text = texts[r.doc_id]
        assert r.n_before == len(plain_tokenizer.encode(text, add_special_tokens=False).ids)
        for _, _, at, length, new in sorted(e for e in edits if e[0] == r.doc_id and e[2] is not None):
            text = text[:at] + new + text[at + length :]
        assert (r.text, r.n_tokens) == (text, len(plain_tokenizer.encode(text, add_special_tokens=False).ids))


def test_search_like_all_products(spark):
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(0, 30, (700, 12)) * rng.choice([0.2, 1, 1, 3], (700, 1)))
    points[100:140] = points[100]
    points[200:240] = points[200] + rng.integers(0, 2, (40, 12))
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(900, None), (920, [1.0, None]), (940, [float("nan")] * 12), (960, [float("inf")] * 12), (None, [9e3] * 12), (980, []), (1000, [5.0, 6.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), SearchRule(bucket=50, block=8, top=20)).collect()
    full = {**dict(enumerate(points)), 980: np.zeros(12), 1000: np.array([5.0, 6.0] + [0.0] * 10)}
    expected = set()
    for q in (k for k in full if k % 20 == 0):
        best = sorted((-int(full[q] @ p), k) for k, p in full.items() if k != q)[:20]
        expected |= {(q, rank + 1, k, -score) for rank, (score, k) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_audit_finds_the_damaged_records(spark):
    pages = [(k, f"http://site.test/{k}", "<p>" + "x" * (k % 900)) for k in range(800)] + [(None, None, None), (5, "http://site.test/5", "<p>xxxxx")]
    left = warc_records(spark.createDataFrame(pages, "page_id long, url string, html string"), files=3).cache()
    rows = sorted(left.collect())
    for file in {r.file for r in rows}:
        own = [r for r in rows if r.file == file]
        assert [r.at for r in own] == [sum(len(x.record) for x in own[:k]) for k in range(len(own))]
    # Corrupted on purpose: one record changed, one lost, one added.
    bad = [*rows[:50], (rows[50].file, rows[50].at, b"changed"), *rows[51:300], *rows[301:], ("extra.warc", 0, b"new")]
    right = spark.createDataFrame(bad, left.schema)
    found = {(r.file, r.at): (r.left_hash is None, r.right_hash is None) for r in audit_replicas(left, right).collect()}
    assert found == {(rows[50].file, rows[50].at): (False, False), (rows[300].file, rows[300].at): (False, True), ("extra.warc", 0): (True, False)}
    assert audit_replicas(left, left).count() == 0
    assert audit_replicas(left.limit(0), left.limit(0)).count() == 0


def test_measures_and_held_out_verdicts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    field = train(docs, labels.where("doc_id % 2 = 0"))
    found = judge(docs, field).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").select("kept", "quality").collect()
    good, bad = ([r.kept for r in found if r.quality == q] for q in (1, 0))
    assert np.mean(good) >= 0.98 and np.mean(bad) <= 0.2

    texts = ["a b c d e f a b c d e f g h", "same line\nother #1\nsame line\n\n \nsame line \nlast é", None, "", " \n ", "x | y", *ODD]
    rows = {k: text for k, text in enumerate(texts)}
    out = judge(spark.createDataFrame([(k, t, "clash", "x") for k, t in rows.items()], SCHEMA), field).collect()
    for r in out:
        words, lines = word_list(rows[r.doc_id]), [x for x in (rows[r.doc_id] or "").split("\n") if word_list(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        twice = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 5)}
        expected = len(words), sum(map(len, words)), sum((rows[r.doc_id] or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(twice)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(twice) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert judge(docs.limit(0), train(docs.limit(0), labels)).count() == 0
