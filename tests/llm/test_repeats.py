import random
from collections import Counter

import numpy as np
import pytest

from martforge.llm import repeated_passages
from martforge.llm.repeated_passages import cut_repeated_passages, first_suffixes
from martforge.llm.repeated_windows import Rule, remove_repeated_windows
from tests.llm.plain import word_list

SCHEMA = "doc_id long, text string, share string, removed string"


def made_rows():
    """Made-up texts that share passages of many lengths, with odd rows among them."""
    rng = random.Random(11)
    words = lambda n: ["".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(n)]
    passages = [words(n) for n in (12, 13, 14, 30, 49, 50, 51, 80, 200)]
    rows = []
    for _ in range(60):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += words(rng.randint(0, 40)) + rng.choice(passages)
        rows.append(rng.choice([" ", "\n", "  \t"]).join(text))
    rows += [None, "", " \r\n ", "a " * 40, "a " * 12, rows[3], rows[3], " x " * 60, "\x1cy z " * 55, "\x1cy z " * 55]
    rng.shuffle(rows)
    return [(k * 7, text, "clash", "clash") for k, text in enumerate(rows)]


def windows_removed(rows, n):
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = word_list(text)
        for k in range(len(words) - n + 1):
            first.setdefault(tuple(words[k : k + n]), doc_id)
    out = {}
    for doc_id, text, *_ in rows:
        words = word_list(text)
        gone = set()
        for k in range(len(words) - n + 1):
            if first[tuple(words[k : k + n])] < doc_id:
                gone |= set(range(k, k + n))
        out[doc_id] = (words, gone)
    return out


@pytest.mark.parametrize("share_bytes", [8 << 20, 4000])
def test_windows_like_a_plain_search(spark, share_bytes):
    rows = made_rows()
    found = remove_repeated_windows(spark.createDataFrame(rows, SCHEMA).repartition(3), Rule(share_bytes=share_bytes)).collect()
    expected = {i: (len(w), len(g), " ".join(x for k, x in enumerate(w) if k not in g)) for i, (w, g) in windows_removed(rows, 13).items()}
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def passages_as_expected(docs, rows):
    found = cut_repeated_passages(docs).collect()
    expected = windows_removed(rows, 50)
    assert len(found) == len(rows)
    for row in found:
        words, gone = expected[row.doc_id]
        assert {k for a, b in row.removed for k in range(a, b)} == gone
        assert word_list(row.text) == [x for k, x in enumerate(words) if k not in gone]
        assert (row.n_words, row.n_removed, row.share) == (len(words), len(gone), "clash")


def test_passages_like_a_plain_search(spark):
    rows = made_rows()
    passages_as_expected(spark.createDataFrame(rows, SCHEMA).repartition(3), rows)


def one_row_a_partition(spark, texts):
    rows = [(k + 1, " ".join(text), "clash", "clash") for k, text in enumerate(texts)]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), SCHEMA), rows


def test_copies_that_quote_an_earlier_passage_keep_their_own_words(spark):
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    quoted = words("quoted", 55)
    copy = words("before", 40) + quoted + words("after", 40)
    passages_as_expected(*one_row_a_partition(spark, [words("a", 30) + quoted + words("b", 30), copy, copy]))


def test_passages_whose_parts_are_frequent(spark):
    rng = random.Random(7)
    words = lambda n: ["".join(rng.choices("abcde", k=9)) for _ in range(n)]
    texts = []
    for _ in range(4):
        passage = words(50)
        for part in [passage] * 2 + [passage[1:], passage[:-1]] * 12:
            texts.append(words(20) + part + words(20))
    rng.shuffle(texts)
    docs, rows = one_row_a_partition(spark, texts)
    passages_as_expected(docs.coalesce(8), rows)


def test_frequent_passage_in_many_surroundings_is_spread(spark, monkeypatch):
    passage = " ".join(f"often{k}" for k in range(50))
    own = lambda k, side: " ".join(f"{side}{k}x{i}" for i in range(30))
    rows = [(k, f"{own(k, 'l')} {passage} {own(k, 'r')}", "", "") for k in range(400)]
    sent, frequent = Counter(), Counter()
    asked = []
    monkeypatch.setattr(repeated_passages, "first_suffixes", lambda *given: asked.append(first_suffixes(*given)) or asked[0])
    cut_repeated_passages(spark.createDataFrame(rows, SCHEMA).coalesce(1), repeated_passages.Rule(share_bytes=20_000))
    for row in asked[0].where("suffixes is not null").collect():
        suffixes = np.frombuffer(row.suffixes, repeated_passages.SUFFIX)
        sent[row.part] += len(suffixes)
        frequent.update((int(s["after"]), int(s["before"])) for s in suffixes)
    assert max(frequent.values()) == 1
    assert max(sent.values()) < sum(sent.values()) / 4


def test_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(None, text, "", ""), (None, text, "", ""), (4, text, "", ""), (4, text, "", ""), (9, text, "", "")]
    for operator in (remove_repeated_windows, cut_repeated_passages):
        found = operator(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("4", 0), ("4", 0), ("9", 60), ("None", 0), ("None", 0)]
        assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
