import random
import zlib
from collections import Counter, defaultdict

import pytest

from martforge.llm.mixing import mix, mixed_words
from martforge.llm.sharding import shard_documents
from tests.llm.plain import word_list

SCHEMA = "doc_id long, text string, source string, size string, target string"


def made_rows():
    """Made-up texts: one source with most rows, one with few words, one without a name, odd rows."""
    rng = random.Random(3)
    text = lambda: " ".join("w" * rng.randint(1, 9) for _ in range(rng.randint(1, 80)))
    rows = [(k, text(), rng.choice(["a"] * 6 + ["b", "c", "é", None]), "clash", "clash") for k in range(400)]
    rows += [(500, None, "b", "", ""), (501, "", "tiny", "", ""), (502, "one  two\\nthree", "small", "", ""), (503, " ", "blank", "", ""), (None, "no id", "c", "", "")]
    return rows + rows[:3] + [(600 + k, "the same text in many rows", "a", "", "") for k in range(150)]


def plain_targets(sizes):
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    total, full = sum(sizes.values()), set()
    while True:
        rest = (total - sum(3 * sizes[s] for s in full)) / max(1, sum(w for s, w in weights.items() if s not in full))
        more = {s for s in sizes if s not in full and weights[s] * rest > 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in full else weights[s] * rest for s in sizes}
        full |= more


def test_targets_and_taken_words(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(word_list(text))
    expected = plain_targets(sizes)
    found = mixed_words(docs).collect()
    assert len(found) == len(rows)
    of = {(r[0], len(word_list(r[1]))): r[2] for r in rows}
    taken = Counter()
    for r in found:
        source = of[r.doc_id, r.size]
        assert r.source_size == sizes[source] and r.target == pytest.approx(expected[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 2 for s in sizes)
    assert sorted(found, key=str) == sorted(mixed_words(docs.repartition(5)).collect(), key=str)

    mixed = mix(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(word_list(r.text))
    assert words == +taken


def test_targets_just_below_a_whole_epoch(spark):
    rows = [(k, " ".join(["word"] * n), source, "", "") for k, (source, n) in enumerate([("a", 10), ("b", 20), ("c", 29)])]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id: r.taken for r in mixed_words(docs).collect()} == {0: 10, 1: 20, 2: 30}
    words = Counter()
    for r in mix(docs).collect():
        words[r.source] += len(word_list(r.text))
    assert words == {"a": 10, "b": 20, "c": 30}


def test_even_shards_keep_equal_texts_together(spark):
    rows = made_rows() + [(1000 + k, f"pair {k // 2}", "a", "", "") for k in range(400)]
    found = shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(s) for s in slots.values()]
    assert max(counts) - min(counts) <= 1
    shard = {r.doc_id: r.shard for r in found}
    together = sum(shard[1000 + k] == shard[1001 + k] for k in range(0, 400, 2))
    assert together >= 150


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [f(empty).count() for f in (mixed_words, mix, shard_documents)] == [0, 0, 0]
