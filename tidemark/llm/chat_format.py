"""Conversations as one training text each, from which every turn can be read back.

Each turn stands between control strings::

    <s><<SYS>> text <</SYS>>[INST] text [/INST] text </s><<ROLE>> tool <<SAYS>> text <</ROLE>>

A deterministic parser reads the rendered text.  A turn that it does not
recover, because the turn itself holds control strings, is escaped: every
control string in it gets a backslash after its first sign, and one more if
it has some already, which the parser takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<s>"
MARKS = {"system": ("<<SYS>> ", " <</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>")}
OTHER, SAYS, OTHER_END = "<<ROLE>> ", " <<SAYS>> ", " <</ROLE>>"

_REST = r"(/?s>|/?INST\]|</?SYS>>|</?ROLE>>|<SAYS>>)"
_CONTROL = r"([<\[])(\\*)" + _REST
_ESCAPED = r"([<\[])\\(\\*)" + _REST
_BARE = r"[<\[]" + _REST
_TURN = r"(?s)\[INST\] .*? \[/INST\]|<<SYS>> .*? <</SYS>>|<<ROLE>> .*? <</ROLE>>| .*? </s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between its marks."""
    out = F.concat(F.lit(OTHER), role, F.lit(SAYS), text, F.lit(OTHER_END))
    for name, (before, after) in MARKS.items():
        out = F.when(role == name, F.concat(F.lit(before), text, F.lit(after))).otherwise(out)
    return out


def _between(text: Column, before: str, after: str) -> Column:
    """The content between two marks, NULL if a control string stands bare in it."""
    inner = F.substring(text, F.lit(len(before) + 1), F.char_length(text) - (len(before) + len(after)))
    return F.when(~inner.rlike(_BARE), unescape(inner))


def _parse_turn(piece: Column) -> Column:
    cut = F.instr(piece, SAYS)
    role = F.substring(piece, F.lit(1), cut - 1)
    text = F.substring(piece, cut, F.char_length(piece))
    out = F.struct(_between(role, OTHER, "").alias("role"), _between(text, SAYS, OTHER_END).alias("text"))
    for name, (before, after) in MARKS.items():
        turn = F.struct(F.lit(name).alias("role"), _between(piece, before, after).alias("text"))
        out = F.when(F.startswith(piece, F.lit(before)), turn).otherwise(out)
    return out


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation; NULL if it is not one."""
    pieces = F.regexp_extract_all(F.substring(formatted, F.lit(len(START) + 1), F.char_length(formatted)), F.lit(_TURN), F.lit(0))
    whole = F.concat(F.lit(START), F.array_join(pieces, "")) == formatted
    return F.when(whole, F.transform(pieces, _parse_turn))


def masked_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask as it was before escaping, spans end to end."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(id_col, formatted, loss_spans): one row per conversation.

    ``formatted`` is the rendered conversation, turns by ``turn_col`` (NULL
    first, ties by their rendered text).  ``loss_spans`` is the loss mask: where
    each assistant text starts in ``formatted``, from 0, and its length, both in
    characters.  ``parse`` gives back the turns exactly; a conversation for
    which it would not ends the job with an error.

    A NULL role or text is empty.  Repeated rows are turns of their own.  Rows
    with a NULL id form one conversation.  Other columns are ignored, and an
    empty table gives an empty result.  A conversation has to fit in one row,
    as its rendered text does.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(F.col(id_col), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    plain = rows.withColumn("plain", render_turn(F.col("role"), F.col("text")))
    alone = parse(F.concat(F.lit(START), F.col("plain")))
    source = F.array(F.struct("role", "text"))
    rendered = plain.select(
        id_col,
        "turn",
        F.when(alone.eqNullSafe(source), F.col("plain"))
        .otherwise(render_turn(escape(F.col("role")), escape(F.col("text"))))
        .alias("piece"),
        F.xxhash64("role", "text").alias("check"),
        (F.col("role") == "assistant").alias("loss"),
    )
    order = Window.partitionBy(id_col).orderBy("turn", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = rendered.withColumn("start", F.coalesce(F.sum(F.char_length("piece").cast("long")).over(order), F.lit(0)) + len(START))
    together = placed.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("start", "piece", "check", "loss"))).alias("parts"))
    before, after = MARKS["assistant"]
    spans = F.transform(
        F.filter("parts", lambda p: p["loss"]),
        lambda p: F.struct(
            (p["start"] + len(before)).cast("int").alias("start"),
            (F.char_length(p["piece"]) - (len(before) + len(after))).alias("length"),
        ),
    )
    whole = together.select(
        id_col,
        F.concat(F.lit(START), F.array_join("parts.piece", "")).alias("formatted"),
        spans.alias("loss_spans"),
        F.col("parts.check").alias("checks"),
    )
    back = F.transform(parse(F.col("formatted")), lambda t: F.xxhash64(t["role"], t["text"]))
    fault = F.raise_error(F.lit("a rendered conversation does not give back its turns"))
    return whole.select(
        id_col, F.when(back.eqNullSafe(F.col("checks")), F.col("formatted")).otherwise(fault).alias("formatted"), "loss_spans"
    )
