import hashlib
import random

import pytest

from martforge.llm.prefix_trie import Rule, prefix_trie, sequences

TURNS = "conv_id long, turn long, role string, text string, steps string"


def plain_trie(conversations):
    """All beginnings by brute force: {(conv_id, depth): the other columns}."""
    members = {}
    for conv, path in conversations.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    out = {}
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        inner = {x[:-1] for x in members if x}
        children = [x for x in below if len(x) == len(node) + 1]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        parent = min(members[node[:-1]]) if node else None
        out[min(convs), len(node)] = (parent, len(convs), len(children), sum(x not in inner for x in below), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def conversations_of(rows):
    """Turns in order, null turn first."""
    out = {}
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


@pytest.mark.parametrize("rule", [Rule(), Rule(conversations=3), Rule(turns=5)])
def test_trie_equals_brute_force(spark, rule):
    # Made-up turns; many conversations are alike, one is long, some turns repeat or are null.
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", None, ""]), rng.choice(["a", "", None, "né中"]), "") for c in range(60) for t in range(rng.randint(1, 4))]
    rows += [(100 + c, t, "user", "hot", "") for c in range(40) for t in range(3)]
    rows += [(500, t, "user", str(t), "") for t in range(300)]
    rows += [(7, None, "user", "null turn", ""), (7, 1, "b", "same turn", ""), (7, 1, "b", "same turn", ""), (7, 1, "a", "z", ""), (None, 0, "", "", "")]
    wanted = plain_trie(conversations_of(rows))
    rng.shuffle(rows)
    got = prefix_trie(sequences(spark.createDataFrame(rows, TURNS).repartition(6)), rule).collect()
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in got} == wanted
    assert len(got) == len(wanted)


def test_turnless_conversations_and_empty_tables(spark):
    turnless = spark.createDataFrame([(1, None), (2, [])], "conv_id long, steps array<struct<turn: binary, chars: long>>")
    (root,) = prefix_trie(turnless).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_leaves) == (1, 0, None, 2, 1)
    assert root.ends_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert prefix_trie(turnless.limit(0)).count() == 0
