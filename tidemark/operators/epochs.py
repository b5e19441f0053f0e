"""Canonical chains, difficulty retargets and per-epoch changes.

Difficulty changes only at heights that are multiples of the retarget
period (2016 blocks).  Everything here is keyed by asset, so one job covers
every mined asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    first_midnight_at_or_after,
    round_half_even,
    safe_div,
    utc_day_of_seconds,
)
from tidemark.operators.rolling import rolling_mean_col
from tidemark.operators.timeseries import to_long
from tidemark.session import write_shared
from tidemark.sources.schemas import ONCHAIN_MEASURES

RETARGET_PERIOD = 2016
RETARGET_ANCHOR = 800352
RETARGET_TIME_SHIFT_SECONDS = 600


def _tips(uniq: DataFrame) -> DataFrame:
    """(asset, block_hash) of each asset's tip: greatest height, then earliest seen_at, then smallest hash."""
    order = F.struct(F.negative(F.col("height")).alias("h"), F.col("seen_at"), F.col("block_hash"))
    return uniq.groupBy("asset").agg(F.min_by("block_hash", order).alias("block_hash"))


def _prune_leaves(nodes: DataFrame, tips: DataFrame, rounds: int) -> DataFrame:
    """Drop blocks without a child, except tips, ``rounds`` times."""
    for _ in range(rounds):
        parents = nodes.select("asset", F.col("prev_hash").alias("block_hash")).distinct()
        keep = parents.unionByName(tips).distinct()
        nodes = nodes.join(keep, ["asset", "block_hash"], "left_semi")
    return write_shared(nodes, "chain-nodes")


def _single_leaf(nodes: DataFrame, tips: DataFrame) -> bool:
    """True when every asset's only block without a child is its tip."""
    parents = nodes.select("asset", F.col("prev_hash").alias("block_hash"))
    leaves = nodes.join(parents, ["asset", "block_hash"], "left_anti").select("asset", "block_hash")
    return leaves.join(tips, ["asset", "block_hash"], "left_anti").isEmpty()


def _ancestors_by_doubling(nodes: DataFrame, tips: DataFrame) -> DataFrame:
    """(asset, block_hash) of the tips and all their ancestors, by pointer doubling.

    ``J_k`` maps a block to its 2^k-th ancestor (NULL past the chain's
    start) and ``J_{k+1} = J_k o J_k`` is one self-join; the reached set
    ``S_k`` (distances below 2^k) grows by ``J_k(S_k)`` each round.  The loop
    runs log2(chain length) rounds, each a distributed join, and every round
    is written to the shared folder so the plan stays short.
    """
    present = nodes.select("asset", F.col("block_hash").alias("prev_hash"), F.lit(True).alias("_has_parent"))
    jump = nodes.join(present, ["asset", "prev_hash"], "left").select(
        "asset", "block_hash", F.when(F.col("_has_parent"), F.col("prev_hash")).alias("jump")
    )
    jump = write_shared(jump, "chain-jumps")
    reached = tips
    while True:
        if tips.join(jump, ["asset", "block_hash"]).where(F.col("jump").isNotNull()).isEmpty():
            return reached
        new = reached.join(jump, ["asset", "block_hash"]).where(F.col("jump").isNotNull()).select(
            "asset", F.col("jump").alias("block_hash")
        )
        reached = write_shared(reached.unionByName(new), "chain-reached")
        nxt = jump.alias("a").join(
            jump.alias("b"),
            (F.col("a.asset") == F.col("b.asset")) & (F.col("a.jump") == F.col("b.block_hash")),
            "left",
        ).select(F.col("a.asset").alias("asset"), F.col("a.block_hash").alias("block_hash"),
                 F.col("b.jump").alias("jump"))
        jump = write_shared(nxt, "chain-jumps")


def canonical_blocks(blocks: DataFrame, prune_rounds: int = 2) -> DataFrame:
    """Each asset's canonical chain: the tip and every ancestor reached through prev_hash.

    Stale blocks are leaves or short dead branches, so a few rounds of
    removing non-tip leaves (one semi-join each) usually leave exactly the
    chain.  That is checked exactly: if each asset's only remaining leaf is
    its tip, every remaining block has a descendant path ending at the tip,
    so the remainder is the tip's ancestry.  Otherwise (long dead branches,
    or fragments cut off by a missing block) the remainder is resolved by
    pointer doubling, which needs log2(chain length) distributed rounds.
    No asset's chain is ever walked block by block or gathered into one task.
    """
    uniq = blocks.dropDuplicates(["asset", "block_hash"])
    tips = write_shared(_tips(uniq), "chain-tips")
    nodes = _prune_leaves(uniq.select("asset", "block_hash", "prev_hash"), tips, prune_rounds)
    if _single_leaf(nodes, tips):
        chain = nodes.select("asset", "block_hash")
    else:
        chain = _ancestors_by_doubling(nodes, tips)
    return uniq.join(chain, ["asset", "block_hash"], "left_semi").select(
        "asset",
        "height",
        "block_hash",
        "prev_hash",
        "timestamp",
        F.timestamp_seconds("timestamp").alias("block_time"),
        "difficulty",
        "tx_count",
    )


def chain_tip(canon: DataFrame) -> DataFrame:
    top = canon.groupBy("asset").agg(F.max_by(F.struct("height", "block_hash", "block_time"), "height").alias("_t"))
    return top.select(
        "asset",
        F.col("_t.height").alias("tip_height"),
        F.col("_t.block_hash").alias("tip_hash"),
        F.col("_t.block_time").alias("tip_time"),
    )


def retarget_height(tip: F.Column) -> F.Column:
    """Greatest retarget height at or below ``tip``."""
    period = F.lit(RETARGET_PERIOD)
    return F.lit(RETARGET_ANCHOR) + F.floor((tip - F.lit(RETARGET_ANCHOR)) / period).cast("long") * period


def last_retarget(canon: DataFrame, cutoff: str | None = None) -> DataFrame:
    """(asset, height, retarget_ts, retarget_time, difficulty) of the last retarget block.

    The tip is the greatest canonical height with block_time at or before
    ``cutoff`` (UTC; all blocks if None); the block's time moves back 600 s.
    """
    utc = F.from_utc_timestamp(F.lit(cutoff).cast("timestamp"), F.current_timezone())
    eligible = canon if cutoff is None else canon.where(F.col("block_time") <= utc)
    tips = eligible.groupBy("asset").agg(F.max("height").alias("_tip"))
    targets = tips.select("asset", retarget_height(F.col("_tip")).alias("height"))
    shifted = F.col("timestamp") - F.lit(RETARGET_TIME_SHIFT_SECONDS)
    return targets.join(canon, ["asset", "height"]).select(
        "asset",
        "height",
        shifted.alias("retarget_ts"),
        F.timestamp_seconds(shifted).alias("retarget_time"),
        "difficulty",
    )


def difficulty_change(canon: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Last retarget against the canonical block one period earlier (percent, unrounded)."""
    last = last_retarget(canon, cutoff)
    prev = canon.select(
        "asset",
        (F.col("height") + F.lit(RETARGET_PERIOD)).alias("height"),
        F.col("height").alias("prev_height"),
        F.col("timestamp").alias("prev_ts"),
        F.col("difficulty").alias("prev_difficulty"),
    )
    joined = last.join(prev, ["asset", "height"], "left")
    change = F.lit(100.0) * safe_div(F.col("difficulty") - F.col("prev_difficulty"), F.col("prev_difficulty"))
    return joined.select(
        "asset", "height", "retarget_ts", "difficulty", "prev_height", "prev_ts", "prev_difficulty",
        change.alias("change_pct"),
    )


def _retargets_with_previous(canon: DataFrame) -> DataFrame:
    retargets = canon.where(F.pmod(F.col("height"), F.lit(RETARGET_PERIOD)) == 0)
    prev = canon.select(
        "asset",
        (F.col("height") + F.lit(RETARGET_PERIOD)).alias("height"),
        F.col("timestamp").alias("prev_ts"),
        F.col("difficulty").alias("prev_difficulty"),
    )
    return retargets.join(prev, ["asset", "height"], "left")


def retarget_history(canon: DataFrame) -> DataFrame:
    """Every retarget block with its change from the previous one and the epoch length."""
    rows = _retargets_with_previous(canon)
    change = F.lit(100.0) * safe_div(F.col("difficulty") - F.col("prev_difficulty"), F.col("prev_difficulty"))
    return rows.select(
        "asset",
        "height",
        "block_time",
        "difficulty",
        "prev_difficulty",
        change.alias("change_pct"),
        (F.col("timestamp") - F.col("prev_ts")).alias("epoch_seconds"),
    )


def _epoch_changes(daily: DataFrame, epochs: DataFrame, epoch_keys: list[str]) -> DataFrame:
    """Change of every series over the daily rows whose UTC midnight lies in [start, end].

    ``epochs`` holds (asset, *epoch_keys, start_ts, end_ts).  Each epoch is
    exploded to its candidate days, turning the range join into an equi-join
    on (asset, date) with the long series.
    """
    start_day = first_midnight_at_or_after(F.col("start_ts"))
    end_day = utc_day_of_seconds(F.col("end_ts"))
    days = epochs.select(
        "asset",
        *epoch_keys,
        F.explode(F.when(start_day <= end_day, F.sequence(start_day, end_day))).alias("date"),
    )
    rows = daily.join(days, ["asset", "date"])
    if "series" not in daily.columns:
        rows = to_long(rows, ["asset", *epoch_keys], ONCHAIN_MEASURES)
    agg = rows.groupBy("asset", *epoch_keys, "series").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.min_by("value", "date").alias("first_value"),
        F.max_by("value", "date").alias("last_value"),
    )
    pct = F.lit(100.0) * safe_div(F.col("last_value") - F.col("first_value"), F.col("first_value"))
    return agg.select(
        "asset", *epoch_keys, "series", "start_date", "end_date", "first_value", "last_value",
        round_half_even(pct, 2).alias("change_pct"),
    )


def epoch_change(daily: DataFrame, dchange: DataFrame) -> DataFrame:
    """Percent change of every series across each asset's last difficulty period."""
    epochs = dchange.where(F.col("prev_height").isNotNull()).select(
        "asset", F.col("prev_ts").alias("start_ts"), F.col("retarget_ts").alias("end_ts")
    )
    return _epoch_changes(daily, epochs, [])


def epoch_change_history(daily: DataFrame, canon: DataFrame) -> DataFrame:
    """Percent change of every series across every completed difficulty period."""
    rows = _retargets_with_previous(canon).where(F.col("prev_ts").isNotNull())
    epochs = rows.select(
        "asset",
        "height",
        F.col("prev_ts").alias("start_ts"),
        (F.col("timestamp") - F.lit(RETARGET_TIME_SHIFT_SECONDS)).alias("end_ts"),
    )
    return _epoch_changes(daily, epochs, ["height"])


def next_retarget_forecast(canon: DataFrame) -> DataFrame:
    """When each asset's running difficulty period will end, and the change to expect then.

    The blocks since the last retarget set the pace.  Difficulty then moves by
    the ratio of the block interval that the last retarget aimed at to that
    pace.  Assets without two retargets have no row; a tip that is itself a
    retarget, or header times that run backwards, leave the pace NULL.
    """
    tips = canon.groupBy("asset").agg(F.max("height").alias("tip"), F.max_by("timestamp", "height").alias("tip_ts"))
    last = _retargets_with_previous(canon).where(F.col("prev_ts").isNotNull())
    rows = tips.withColumn("height", retarget_height(F.col("tip"))).join(last, ["asset", "height"])
    period = (F.col("timestamp") - F.col("prev_ts")) / F.lit(RETARGET_PERIOD)
    pace = safe_div((F.col("tip_ts") - F.col("timestamp")).cast("double"), (F.col("tip") - F.col("height")).cast("double"))
    rows = rows.select(
        "asset",
        (F.col("height") + RETARGET_PERIOD).alias("next_height"),
        (F.col("height") + RETARGET_PERIOD - F.col("tip")).alias("blocks_left"),
        safe_div(period * F.col("difficulty"), F.col("prev_difficulty")).alias("target_seconds"),
        F.when(pace > 0, pace).alias("pace_seconds"),
        "tip_ts",
    )
    return rows.select(
        *[c for c in rows.columns if c != "tip_ts"],
        (F.col("tip_ts") + F.col("blocks_left") * F.col("pace_seconds")).alias("expected_ts"),
        (F.lit(100.0) * (safe_div(F.col("target_seconds"), F.col("pace_seconds")) - 1)).alias("expected_change_pct"),
    )


def epoch_summary_history(daily: DataFrame, canon: DataFrame) -> DataFrame:
    """Supply, hash rate, difficulty, price and cap at the end of every completed difficulty period.

    Network values are the latest known on the day the period ended.  A
    period that ended after the asset's last day takes that day's; one
    before its first day has NULLs.
    """
    history = Window.partitionBy("asset").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    values = {"supply": "SplyCur", "hashrate_7d": "_mean", "price": "PriceUSD", "market_cap": "CapMrktCurUSD"}
    filled = daily.withColumn("_mean", rolling_mean_col("HashRate", 7, ["asset"])).select(
        "asset", "date", *[F.last(c, ignorenulls=True).over(history).alias(name) for name, c in values.items()]
    )
    change = F.lit(100.0) * safe_div(F.col("difficulty") - F.col("prev_difficulty"), F.col("prev_difficulty"))
    periods = _retargets_with_previous(canon).where(F.col("prev_ts").isNotNull()).select(
        "asset",
        F.col("height").alias("retarget_height"),
        utc_day_of_seconds(F.col("timestamp") - RETARGET_TIME_SHIFT_SECONDS).alias("report_date"),
        "difficulty",
        change.alias("difficulty_change_pct"),
    )
    ends = daily.groupBy("asset").agg(F.max("date").alias("_last"))
    dated = periods.join(ends, "asset", "left").withColumn("date", F.least("report_date", "_last"))
    prices = daily.select("asset", F.lit("PriceUSD").alias("series"), "date", F.col("PriceUSD").alias("value"))
    moves = epoch_change_history(prices, canon).select(
        "asset", F.col("height").alias("retarget_height"), F.col("change_pct").alias("epoch_price_change_pct")
    )
    return dated.join(filled, ["asset", "date"], "left").join(moves, ["asset", "retarget_height"], "left").select(
        "asset",
        "retarget_height",
        "report_date",
        "supply",
        "hashrate_7d",
        "difficulty",
        "difficulty_change_pct",
        "price",
        "market_cap",
        safe_div(F.lit(1e8), F.col("price")).alias("sats_per_dollar"),
        "epoch_price_change_pct",
    )
