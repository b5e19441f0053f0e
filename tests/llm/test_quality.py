import random
import re

from tidemark.llm.quality import drop_low_quality, measure, verdicts

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a b c a b c", "x x x x x", "ß#*\x0b$ü\n\nß#*\x0b$ü\n", "\x0clead trail \r"]
    texts += [" ".join(rng.choices(["ab", "c", "é%", "\n", "d\ne"], k=rng.randint(1, 60))) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in measure(frame).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def prose(rng, n=120):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


def test_thresholds_follow_the_group(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng), "en", "prose", None) for i in range(150)]
    rows += [(1000 + i, prose(rng).replace(" ", " # "), "en", "code", None) for i in range(150)]
    rows += [(2000, prose(rng).replace(" ", " # "), "en", "prose", None), (2001, "too short", "en", "prose", None)]
    rows += [(2002, "again and again " * 60, None, None, None), (2003, None, None, "prose", None), (None, prose(rng), "en", "prose", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in verdicts(frame).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in [*range(150), *range(1000, 1150)])
    assert not got[2000].kept and not got[2000].base_failed
    assert all(got[i].base_failed and not got[i].kept for i in (2001, 2002, 2003))
    kept = drop_low_quality(frame)
    assert kept.columns == frame.columns and kept.count() == 300
    assert verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
