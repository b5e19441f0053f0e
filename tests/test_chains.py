"""Canonical chains against a block-by-block walk, including dead branches and gaps."""

import datetime as dt

from tidemark.operators import epochs
from tidemark.sources.schemas import BLOCKS_SCHEMA


def block(asset, height, name, parent, ts, diff=1.0, seen=0):
    return (asset, height, name, parent, ts, diff, 1, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seen))


def walk(rows):
    """Expected chains: follow prev_hash from each asset's tip, one block at a time."""
    out = {}
    for asset in {r[0] for r in rows}:
        mine = {r[2]: r for r in rows if r[0] == asset}
        tip = sorted(mine.values(), key=lambda r: (-r[1], r[7], r[2]))[0]
        chain, cur = set(), tip
        while cur is not None:
            chain.add(cur[2])
            cur = mine.get(cur[3])
        out[asset] = chain
    return out


def sample_blocks():
    rows = []
    for i in range(60):
        rows.append(block("a", i, f"a{i}", f"a{i - 1}" if i else "genesis", 1000 + 600 * i, diff=1.0 + (i // 16)))
    rows.append(block("a", 20, "a20-stale", "a19", 13000))
    for i in range(11, 19):  # long dead branch forking at height 10
        rows.append(block("a", i, f"dead{i}", f"a{i - 1}" if i == 11 else f"dead{i - 1}", 9000 + i))
    rows.append(block("a", 59, "a59-late", "a58", 1000 + 600 * 59, seen=50))  # tie at the tip, seen later
    rows += [rows[5], rows[30]]  # exact repeats
    for i in range(30):  # asset b has a missing block at height 10
        if i != 10:
            rows.append(block("b", i, f"b{i}", f"b{i - 1}", 500 + 600 * i))
    return rows


def test_canonical_chain_matches_walk(spark):
    rows = sample_blocks()
    got = epochs.canonical_blocks(spark.createDataFrame(rows, BLOCKS_SCHEMA)).collect()
    by_asset = {}
    for r in got:
        by_asset.setdefault(r["asset"], set()).add(r["block_hash"])
    assert by_asset == walk(rows)
    assert len(got) == len({(r["asset"], r["height"]) for r in got})


def test_short_stale_leaves_take_the_fast_path(spark):
    rows = [block("c", i, f"c{i}", f"c{i - 1}", 600 * i) for i in range(40)]
    rows.append(block("c", 39, "c39-stale", "c38", 600 * 39, seen=9))
    got = {r["block_hash"] for r in epochs.canonical_blocks(spark.createDataFrame(rows, BLOCKS_SCHEMA)).collect()}
    assert got == walk(rows)["c"]


def test_retarget_history_and_difficulty_change(spark):
    rows = [block("r", h, f"r{h}", f"r{h - 1}", 600 * h, diff=10.0 * (1 + h // 2016)) for h in range(0, 4100, 1)]
    canon = epochs.canonical_blocks(spark.createDataFrame(rows, BLOCKS_SCHEMA))
    hist = {r["height"]: r for r in epochs.retarget_history(canon).collect()}
    assert sorted(hist) == [0, 2016, 4032]
    assert hist[4032]["change_pct"] == 50.0 and hist[4032]["epoch_seconds"] == 2016 * 600
    dc = epochs.difficulty_change(canon).collect()[0]
    assert (dc["height"], dc["prev_height"]) == (4032, 2016)
    assert dc["retarget_ts"] == 4032 * 600 - 600 and dc["prev_ts"] == 2016 * 600
