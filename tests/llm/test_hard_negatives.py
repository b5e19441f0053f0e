import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as module
from tidemark.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, floors string"


def brute(rows, positives, negatives, share=80):
    """Every anchor (id divisible by 5) against every row, without blocks or windows."""
    good = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            good[i] = ([math.floor(256 * x) for x in vector], label)
    found = set()
    for a, (va, la) in good.items():
        if a % 5:
            continue
        scores = {i: sum(x * y for x, y in zip(va, v)) for i, (v, _) in good.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if good[i][1] == la][:positives]:
            fits = [i for i in order if good[i][1] != la and share * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(a, p, r, n, scores[p], scores[n]) for r, n in enumerate(fits[:negatives], 1)}
    return found


def made_rows(seed, count, width=6):
    """Vectors around a few centres, with many exact copies and ties."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(count):
        centre = rng.choice(centres)
        vector = [round(c + rng.gauss(0, 0.2), 2) for c in centre] if rng.random() < 0.7 else [0.5] * width
        rows.append((i, [float(np.float32(x)) for x in vector], rng.randrange(3), "clash", "clash"))
    return rows


@pytest.mark.parametrize("positives, negatives, block", [(5, 5, 10_000), (2, 7, 16), (3, 1, 5)])
def test_equals_brute_force(spark, monkeypatch, positives, negatives, block):
    monkeypatch.setattr(module, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(module, "ANCHORS_PER_BLOCK", 7)
    rows = made_rows(block, 240)
    odd = [
        (1000, None, 1, "", ""),
        (1005, [1.0, float("nan")] + [0.0] * 4, 1, "", ""),
        (1010, [float("inf")] + [0.0] * 5, 1, "", ""),
        (1015, [1.0, None] + [0.0] * 4, 1, "", ""),
        (1020, [1.0] * 6, None, "", ""),
        (None, [1.0] * 6, 1, "", ""),
        (1025, [0.0] * 6, 2, "", ""),
        (1030, [], 2, "", ""),
        (1035, [90_000.0] * 6, 0, "", ""),
    ]
    repeats = rows[:40]
    frame = spark.createDataFrame(rows + odd + repeats, SCHEMA).repartition(5)
    got = hard_negatives(frame, F.col("vec_id") % 5 == 0, positives=positives, negatives=negatives).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute(rows + odd, positives, negatives)


def test_partition_pairs_instead_of_a_broadcast(spark):
    rows = made_rows(3, 90)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {tuple(r) for r in got} == brute(rows, 5, 5)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
