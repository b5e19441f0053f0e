import random
import re

import xxhash
from pyspark.sql import Row

from tidemark.llm.simhash import _links_by_variants, drop_near_duplicates, near_duplicate_groups
from tidemark.session import write_shared


def plain_fingerprint(text, width=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [words[i : i + width] for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, max_bits):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def make_texts(seed=5):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(30, 200))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 5)):
            changed = list(words)
            changed[rng.randrange(len(words))] = "other"
            texts.append("\n".join(changed))
    return [*texts, None, "", " \t\n", "one", "ONE", "one two three", texts[0], "x " * 30_000, "\x0bü  ö\tä ß"]


def test_groups_equal_brute_force(spark):
    texts = make_texts()
    rows = [Row(doc_id=i * 3, text=t, component_id="a clashing column") for i, t in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == brute_groups(prints, 4)


def test_wider_distance_equals_brute_force(spark):
    texts = make_texts(9)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(frame, shingle_words=2, max_bits=9).collect()}
    assert got == brute_groups({i: plain_fingerprint(t, 2) for i, t in enumerate(texts)}, 9)


def test_missing_ids_repeats_and_empty_table(spark):
    schema = "doc_id long, text string, n_chars long"
    rows = [(None, "alone here", 1), (7, "same text", 2), (7, "same text", 2), (None, "same text", 3), (9, "same text", 4)]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.component_id or -1) for r in got) == [-1, 7, 7, 7, 7]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    kept = drop_near_duplicates(spark.createDataFrame(rows[1:], schema))
    assert kept.columns == ["doc_id", "text", "n_chars"]
    assert {r.doc_id for r in kept.collect()} == {7}


def test_variants_never_pass_through_the_driver(spark):
    prints = spark.createDataFrame([(1, 1, 0b1011), (2, 2, 0b0011), (3, 3, -1)], "node long, root long, fingerprint long")
    links = _links_by_variants(write_shared(prints, "nodes"), 4)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in links.collect()} == {(2, 1)}
