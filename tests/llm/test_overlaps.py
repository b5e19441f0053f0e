"""Repeated lines, repeated passages and benchmark leaks."""

import random

import numpy as np

from tidemark.llm import passages
from tidemark.llm.decontamination import drop_contaminated, find_leaks
from tidemark.llm.line_dedup import aligned_lines, common_blocks, delete_repeated_lines
from tidemark.llm.passages import repeated_passages

SCHEMA = "doc_id long, text string, similarity string"


def sentence(rng, n=12):
    return " ".join("".join(rng.choices("abcdefghijk", k=rng.randint(2, 8))) for _ in range(n))


def test_alignment_is_ordered_and_equal():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randint(0, 8) for _ in range(rng.randint(0, 14))] for _ in range(2))
        pairs = aligned_lines(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert aligned_lines([1, 2, 3, 4], [9, 1, 2, 8, 3, 4]) == [(0, 1), (1, 2), (2, 4), (3, 5)]


def test_no_common_block_is_left_over():
    rng = random.Random(3)
    sizes = [0, 5, 12, 20, 39, 40, 60]
    for _ in range(400):
        a, b = ([rng.randint(0, 6) for _ in range(rng.randint(0, 12))] for _ in range(2))
        chars = [sizes[h] for h in a]
        expected = set()
        for i in range(len(a)):
            for j in range(i + 1, len(a) + 1):
                if sum(chars[i:j]) >= 40 and any(b[k : k + j - i] == a[i:j] for k in range(len(b))):
                    expected.update(k for k in range(i, j) if chars[k])
        found = {k for i, j in common_blocks(a, b, chars, 40) for k in range(i, j + 1) if chars[k]}
        assert found == expected


def test_short_lines_of_several_documents_go_as_a_block(spark):
    one, two, own = "a first short line of text", "another short line of text", "a line of its own"
    texts = [one, two, f"{one}\n{two}", f"{own}\n{one}\n{two}", f"{two}\n{one}"]
    frame = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in delete_repeated_lines(frame).collect()}
    assert got == dict(enumerate([*texts[:3], own, texts[4]]))


def test_later_copies_lose_common_lines(spark):
    rng = random.Random(2)
    lines = [sentence(rng) for _ in range(8)]
    rows = [
        (1, "\n".join(lines[:4]), None),
        (2, "\n".join(lines[:4]), None),
        (3, "\n".join([lines[5], f"  {lines[1]}", lines[2], "ok", lines[6]]), None),
        (4, "ok\n" + lines[7], None),
        (5, None, None),
        (6, "", None),
        (None, lines[0], None),
        (9, lines[7], None),
        (9, lines[7], None),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in delete_repeated_lines(frame).collect():
        got.setdefault(r.doc_id, []).append((r.text, r.lines_deleted))
    assert got[1] == [(rows[0][1], 0)]
    assert got[2] == [("", 4)]
    assert got[3] == [("\n".join([lines[5], "ok", lines[6]]), 2)]
    assert got[4] == [(rows[3][1], 0)]
    assert got[5] == [(None, 0)] and got[6] == [("", 0)] and got[None] == [(lines[0], 0)]
    assert got[9] == [("", 1), ("", 1)]
    assert delete_repeated_lines(frame.limit(0)).count() == 0


def test_passages_in_other_documents_are_found(spark):
    rng = random.Random(3)
    shared = sentence(rng, 60).split()
    changed = [*shared[:30], "changed", *shared[31:]]
    rows = [(i, sentence(rng, 150), None) for i in range(30)]
    rows += [(100 + i, f"{sentence(rng, rng.randint(0, 90))}\n{' '.join(shared)} {sentence(rng, 40)}", None) for i in range(20)]
    rows += [(200, " ".join(changed).upper() + " " + sentence(rng, 70), None), (201, None, None), (202, "", None), (None, " ".join(shared), None)]
    rows += [(203, " ".join(shared[:40]) + " " + sentence(rng, 70), None)]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in got} == {*range(101, 120), 200}
    texts = {i: (t or "").split() for i, t, _ in rows}
    for r in got:
        found = " ".join(texts[r.doc_id][r.first_word : r.last_word + 1]).lower()
        assert " ".join(shared[2:28]) in found and r.similarity >= 0.8 and r.other_id < r.doc_id
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edited_passages_are_found(spark):
    """Against brute force: every pair whose passages share 0.8 or more of their five-word shingles."""
    rng = random.Random(12)
    rows, expected = [], set()

    def words(n):
        return ["%06x" % rng.getrandbits(24) for _ in range(n)]

    def shingles(passage):
        return {tuple(passage[i : i + 5]) for i in range(len(passage) - 4)}

    for i in range(300):
        passage = words(50 + 10 * (i % 2))
        changed = list(passage)
        at = rng.randint(8, len(passage) - 14)
        for place in (at, at + rng.randint(1, 4))[: 1 + i % 2]:
            changed[place] = "changed"
        rows += [(2 * i + j, " ".join(words(60) + p + words(60)), None) for j, p in enumerate((passage, changed))]
        if len(shingles(passage) & shingles(changed)) >= 0.8 * len(shingles(changed)):
            expected.add((2 * i + 1, 2 * i))
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(expected) == 300 and {(r.doc_id, r.other_id) for r in got} == expected


def test_every_similar_holder_counts(spark):
    """Copies of one passage with edits of their own: some are similar to neither the first copy nor the one before."""
    rng = random.Random(21)
    rows, expected = [], set()
    for family in range(12):
        passage = sentence(rng, 60).split()
        copies = []
        for i in range(30):
            copy = list(passage)
            for at in rng.sample([6, 18, 30, 42, 54], 2 if i else 1):
                copy[at] = f"changed{rng.randint(0, 2)}"
            shingles = {tuple(copy[k : k + 5]) for k in range(56)}
            if any(len(shingles & other) >= 0.8 * 56 for other in copies):
                expected.add(100 * family + i)
            copies.append(shingles)
            rows.append((100 * family + i, f"{sentence(rng, 60)} {' '.join(copy)} {sentence(rng, 60)}", None))
    got = {r.doc_id for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(expected) > 200 and len(expected - got) <= 0.01 * len(expected)


def test_a_common_text_pairs_no_documents(spark, monkeypatch):
    """Texts too short for a passage do not make partners of all documents that have them."""
    rng = random.Random(5)
    line, counts, pairs = sentence(rng, 30), [], passages._other_pairs

    def counted(*args):
        found = pairs(*args)
        counts.append(found.count())
        return found

    monkeypatch.setattr(passages, "_other_pairs", counted)
    rows = [(i, f"{sentence(rng, 60)} {line} {sentence(rng, 60)}", None) for i in range(300)]
    assert repeated_passages(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert len(counts) == 1 and counts[0] <= len(rows)


def test_dense_stretches_are_complete():
    """Against brute force: every place of a passage is covered, and nothing else."""
    rng = random.Random(6)
    for _ in range(150):
        edits = {rng.randrange(160) for _ in range(rng.randint(0, 10))}
        at = np.array([i for i in range(160) if not any(i <= e < i + 5 for e in edits)])
        expected = set()
        for i in range(len(at)):
            for j in range(i, len(at)):
                length = at[j] - at[i] + 1
                if length >= 46 and 10 * (j - i + 1) >= 8 * length and max(np.diff(at[i : j + 1])) <= 11:
                    expected.update(range(i, j + 1))
        got = list(zip(*passages.dense_stretches(at)))
        assert {k for i, j in got for k in range(i, j + 1)} == expected
        assert all(10 * (j - i + 1) >= 8 * (at[j] - at[i] + 1) for i, j in got)


def edited(rng, text, edits):
    signs = list(text)
    for _ in range(edits):
        at = rng.randrange(len(signs))
        signs[at : at + 1] = rng.choice([[], ["#"], [signs[at], "#"]])
    return "".join(signs)


def test_leaks_within_the_edit_budget(spark):
    rng = random.Random(4)
    items = [(i, sentence(rng, 16)) for i in range(25)] + [(90, None), (91, "short item"), (92, "")]
    rows = [(i, sentence(rng, 200), None) for i in range(40)]
    leaks = {}
    for n in range(60):
        item, text = items[n % 25]
        copy = edited(rng, text, rng.randint(0, len(text) // 100 * 6)).upper().replace(" ", "\n", 3)
        rows.append((100 + n, f"{sentence(rng, n)} {copy} {sentence(rng, 60 - n)}", None))
        leaks[100 + n] = item
    rows += [(500, None, None), (501, "", None), (502, "short item", None), (None, items[0][1], None)]
    frame, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(frame, benchmark).collect()
    assert {r.doc_id: r.item_id for r in got if r.doc_id is not None} == leaks
    assert len(got) == 61
    assert drop_contaminated(frame, benchmark).where("doc_id >= 100 AND doc_id < 500").count() == 0
    assert find_leaks(frame, benchmark.limit(0)).count() == 0 and find_leaks(frame.limit(0), benchmark).count() == 0


def test_a_passage_split_over_two_documents_is_no_leak(spark):
    item = "The quick brown fox of this made-up question jumps over how many lazy dogs before the seventh evening bell rings?"
    texts = [f"Before it. {item[:56]}", f"{item[56:]} After it.", "", item, None, "x", f"{item[3:]}", f"{item[:40]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.edits, r.end) for r in find_leaks(docs, benchmark).collect()}
    assert found == {3: (0, len(item)), 6: (3, len(item) - 3)}
