import random

import pytest

from martforge.llm.near_duplicates import Rule, near_duplicates
from martforge.llm.repeated_windows import remove_repeated_windows
from tests.llm.plain import word_list

SCHEMA = "doc_id long, text string, signature string"


def expected(rows, percent=85):
    sets = {}
    for doc_id, text, *_ in rows:
        words = word_list(text, lower=True)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(sets)
    top = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and top[b] < top[a]:
                    top[a], changed = top[b], True
    return {i: (len(sets[i]), top[i], top[i] == i) for i in ids}


def made_rows():
    """Made-up texts: a group of edited copies, chains of edits, exact copies and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    base = [word() for _ in range(150)]
    rows = []
    for _ in range(90):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = word()
        rows.append(" ".join(copy))
    chain = [word() for _ in range(100)]
    for _ in range(12):
        chain = chain[3:] + [word() for _ in range(3)]
        rows.append(" ".join(chain))
    rows += [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(40)]
    rows += ["one two", "One  TWO", "one two three", "", None, " \n", "Été a b c d", "été a b c d"] + [rows[0].upper()] * 5
    rng.shuffle(rows)
    return [(i * 3 + 1, text, "clash") for i, text in enumerate(rows)]


@pytest.mark.parametrize("block", [512, 16])
def test_same_groups_as_comparing_all_pairs(spark, block):
    rows = made_rows()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), Rule(block=block)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_large_group_just_below_the_threshold(spark):
    """Made-up copies with so many edits that few pairs are near enough, in blocks."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base, rows = [word() for _ in range(120)], []
    for k in range(250):
        copy = list(base)
        for _ in range(rng.choice([2, 2, 3])):
            copy[rng.randrange(len(copy))] = word()
        rows.append((k, " ".join(copy), ""))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(7), Rule(block=20)).collect()
    wanted = expected(rows)
    assert 5 < sum(top for *_, top in wanted.values()) < 245
    assert {r[0]: tuple(r[1:]) for r in found} == wanted


def test_regular_words_are_told_apart(spark):
    """The Thue-Morse sequence and its mirror image cancel out in sums of powers."""
    letters = ["ab"[k.bit_count() % 2] for k in range(1024)]
    one, other = "".join(letters), "".join("ab"[c == "a"] for c in letters)
    rest = " ".join("cdefghijklmn")
    rows = [(1, f"{one} {rest}", ""), (2, f"{other} {rest}", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.kept for r in near_duplicates(docs).collect()] == [True, True]
    assert [r.n_removed for r in remove_repeated_windows(docs).collect()] == [0, 0]


def test_odd_rows(spark):
    rows = [(5, "a b c d e f", ""), (5, "a b c d e f", ""), (None, "a b c d e f", ""), (2, "a b c d e f", None)]
    found = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == [(2, 2, 2, True), (5, 2, 2, False), (5, 2, 2, False), (None, 2, None, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
