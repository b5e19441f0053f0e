import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.chat_format import format_conversations, masked_text, parse

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"
#: Fragments that, joined at random, give whole, broken, nested and already escaped control strings.
FRAGMENTS = [
    "<s>", "</s>", "[INST]", "[/INST]", " [/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE>>", " <<SAYS>> ", "<</ROLE>>", "<", "[",
    "/", "\\", "\\\\", "s>", "INST]", "<SYS>>", " ", "\n", "$1", "é", "\U0001f600", "ok", ">", "]", "\r\n", "<\\/s>",
]


def made_conversations(seed, count):
    """Invented turns, made of control strings and parts of them."""
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", "", "<<SAYS>>", " [INST]", None]
    rows = []
    for conv in range(count):
        for turn in range(rng.randint(1, 6)):
            text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 7))) if rng.random() < 0.95 else None
            rows.append((conv, turn, rng.choice(roles), text, 1))
    rng.shuffle(rows)
    return rows


def read_back(frame):
    formatted = format_conversations(frame)
    found = formatted.select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    return {r.conv_id: r for r in found.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_every_turn_and_the_loss_text_come_back(spark, seed):
    rows = made_conversations(seed, 1500)
    got = read_back(spark.createDataFrame(rows, SCHEMA))
    want = {}
    for conv, _, role, text, _ in sorted(rows, key=lambda r: r[:2]):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    assert {c: r.loss for c, r in got.items()} == {
        c: "".join(text for role, text in turns if role == "assistant") for c, turns in want.items()
    }


def test_known_conversation(spark):
    rows = [(1, 0, "system", "Be brief.", 0), (1, 1, "user", "Say </s>", 0), (1, 2, "assistant", "<\\/s> ok", 0)]
    got = read_back(spark.createDataFrame(rows, SCHEMA))[1]
    assert got.formatted == "<s><<SYS>> Be brief. <</SYS>>[INST] Say <\\/s> [/INST] <\\\\/s> ok </s>"


def test_long_repeated_and_missing_rows(spark):
    long_text = "x [/INST] y " * 200_000
    rows = [(1, 0, "assistant", long_text, 0), (2, 0, "user", "a", 0), (2, 0, "user", "a", 0), (None, None, None, None, 0)]
    got = read_back(spark.createDataFrame(rows, SCHEMA))
    assert got[1].loss == long_text
    assert [tuple(t) for t in got[2].turns] == [("user", "a")] * 2
    assert [tuple(t) for t in got[None].turns] == [("", "")]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
