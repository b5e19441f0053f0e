import itertools
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.packing import best_cuts, pack
from tidemark.llm.tokens import encode_all, read_definition


def odd_texts():
    rng = random.Random(2)
    signs = ["word", "Ünï", "don't", "\n", "\n\n", "  ", "\t", " ", "x.", "3,14", "<|endoftext|>", " ", "日本", "é!", "\r\n", "\0"]
    mixed = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(400)]
    spaced = [" ".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(400)]
    return [None, "", " ", "\n", *mixed, *spaced, "a long sentence without an end " * 3000]


def test_ids_equal_the_tokenizers(tokenizer_file):
    texts = odd_texts()
    plain = Tokenizer.from_file(tokenizer_file)
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    got = encode_all(read_definition(tokenizer_file), texts)
    assert [np.frombuffer(b, dtype="<u4").tolist() for b in got] == expected


def test_pieces_hold_every_id_once(spark, tokenizer_file):
    texts = odd_texts()
    plain = Tokenizer.from_file(tokenizer_file)
    rows = [(i if i % 50 else None, t, "clash") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    pieces = pack(frame, tokenizer_file, 256).collect()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256
    whole = {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert sum(p.length for p in pieces) == sum(map(len, whole.values()))
    own = [p for p in pieces if p.doc_id is not None]
    for doc, parts in itertools.groupby(sorted(own, key=lambda p: (p.doc_id, p.start)), lambda p: p.doc_id):
        at = 0
        for p in parts:
            ids = np.array(whole[doc][p.start : p.start + p.length], dtype="<u4")
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(whole[doc]), zlib.crc32(ids.tobytes()))
            at += p.length
        assert at == len(whole[doc])
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in sequences.values())
    assert padding < 0.05 * sum(sequences.values())
    assert pack(frame.limit(0), tokenizer_file).count() == 0


def test_cuts_cost_least(monkeypatch):
    monkeypatch.setattr("tidemark.llm.packing.INNER_STEP", 4)
    monkeypatch.setattr("tidemark.llm.packing.LEAST_BUCKET", 100)
    rng = random.Random(1)
    for _ in range(30):
        total = rng.randint(5, 40)
        ends, sentences = (np.array(sorted(rng.sample(range(1, total), 2))) for _ in range(2))
        fee = {i: 12 for i in range(0, total, 4)} | {int(i): 2 for i in sentences} | {int(i): 0 for i in ends} | {0: 0, total: 0}

        def cost(cuts):
            return sum(10 - (b - a) + fee[b] for a, b in zip(cuts, cuts[1:]))

        inner = sorted(set(fee) - {0, total})
        ways = ([0, *c, total] for n in range(len(inner) + 1) for c in itertools.combinations(inner, n)) if len(inner) <= 13 else []
        ways = [w for w in ways if all(b - a <= 10 for a, b in zip(w, w[1:]))]
        got = best_cuts(ends, sentences, total, 10)
        assert got[0] == 0 and got[-1] == total and all(0 < b - a <= 10 for a, b in zip(got, got[1:]))
        if ways:
            assert cost(got) == min(map(cost, ways))
