import hashlib
import random

import pytest

from tidemark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, block string"


def brute(conversations):
    """Every node by its sequence of turns, in plain dictionaries."""
    members = {}
    for conv, turns, *_ in conversations:
        turns = [((t or ("", ""))[0] or "", (t or ("", ""))[1] or "") for t in turns or []]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((conv, len(turns)))
    out = set()
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = {p for p in below if len(p) == len(path) + 1}
        ends = ",".join(str(c) for c, n in sorted(inside) if n == len(path))
        out.add((
            min(inside)[0],
            len(path),
            min(members[path[:-1]])[0] if path else None,
            len(inside),
            len(children),
            sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def made_conversations(seed, count):
    """Invented conversations over a few turns, with a third of all rows alike."""
    rng = random.Random(seed)
    texts = [("user", "é" * 3), ("user", "b"), ("assistant", "b"), ("", "userb"), ("u", "serb"), (None, None), ("user", "")]
    rows = []
    for conv in rng.sample(range(-50, 5000), count):
        turns = texts[:3] if rng.random() < 0.33 else rng.choices(texts, k=rng.randint(0, 5))
        rows.append((conv, turns, "clash", "clash"))
    return rows


@pytest.mark.parametrize("cells", [1 << 20, 60, 1])
def test_equals_brute_force(spark, cells):
    rows = [*made_conversations(cells, 160), (9000, None, "", ""), (9001, [None, ("user", "b")], "", "")]
    frame = spark.createDataFrame([*rows, (None, [("user", "b")], "", "")], SCHEMA).repartition(3)
    got = [tuple(r) for r in prefix_trie(frame, cells=cells).collect()]
    assert len(got) == len(set(got))
    want = brute(rows)
    assert (sorted(set(got) - want, key=str), sorted(want - set(got), key=str)) == ([], [])


def test_long_conversation_and_repeated_rows(spark):
    long = [("user", str(i % 7)) for i in range(3000)]
    rows = [(1, long, "", ""), (2, long[:2000], "", ""), (3, long[:1], "", ""), (3, long[:1], "", ""), (4, [], "", "")]
    got = {(r.depth, r.conv_id): r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), cells=5000).collect()}
    assert len(got) == 3001
    root = got[0, 1]
    assert (root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (5, 1, 1, 3 + 1999)
    assert got[1, 1].ends_sha256 == hashlib.sha256(b"3,3").hexdigest()
    assert got[2001, 1].n_convs == 1 and got[2000, 1].n_convs == 2


def test_only_empty_conversations_and_empty_table(spark):
    rows = [(5, [], "", ""), (3, None, "", "")]
    assert {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()} == brute(rows)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
