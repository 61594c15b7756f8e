"""Renders conversations as training text and reads them back.

The template marks every turn::

    ### assistant : the text
    </turn>

A role or text may hold such control strings itself.  Each turn is therefore
parsed right after it is rendered.  Where the parser doesn't give back what was
put in, control strings get a backslash in front, first those of the text, then
also those of the role, until it does; the parser takes one backslash away.
Everything is column expressions, and a turn is settled before it is sent to
its conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HEAD, _SPLIT, _END = "### ", " : ", "\n</turn>\n"
_TEXT_CONTROLS, _ROLE_CONTROLS = "#{3,}|</turn>", "#{3,}|</turn>|:"
_UNESCAPED = r"(?<![\\#])#{3}|(?<!\\)</turn>"


def _escape(content: Column, controls: str) -> Column:
    return F.regexp_replace(content, rf"(\\*)({controls})", r"\\$1$2")


def _unescape(content: Column, controls: str) -> Column:
    return F.regexp_replace(content, rf"\\(\\*)({controls})", "$1$2")


def _read_turn(turn: Column) -> Column:
    at = F.instr(turn, _SPLIT)
    role = F.substring(turn, F.lit(len(_HEAD) + 1), at - len(_HEAD) - 1)
    text = F.substring(turn, at + len(_SPLIT), F.length(turn))
    return F.when(
        turn.startswith(_HEAD) & (at > 0) & ~role.rlike(_UNESCAPED) & ~text.rlike(_UNESCAPED),
        F.struct(_unescape(role, _ROLE_CONTROLS).alias("role"), _unescape(text, _TEXT_CONTROLS).alias("text")),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, in order;
    null in place of a piece that isn't a turn."""
    pieces = F.split(formatted, _END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), _read_turn)


def _settled(role: Column, text: Column) -> Column:
    """The first way to write a turn that the parser reads as that turn."""
    safe_text = _escape(text, _TEXT_CONTROLS)
    ways = [(role, text), (role, safe_text), (_escape(role, _ROLE_CONTROLS), safe_text)]
    turn = F.array(F.struct(role.alias("role"), text.alias("text")))
    written = []
    for r, t in ways:
        head = F.concat(F.lit(_HEAD), r, F.lit(_SPLIT))
        piece = F.concat(head, t, F.lit(_END))
        one = F.struct(piece.alias("piece"), F.octet_length(head).alias("text_start"), F.octet_length(t).alias("text_size"))
        written.append(F.when(read_turns(piece).eqNullSafe(turn), one))
    return F.coalesce(*written)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``; other columns are ignored).

    Returns ``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans``: where the
    texts of the role ``learn_from`` stand in the UTF-8 bytes of ``formatted``
    (``start``, ``end`` exclusive).  Only there should a model's loss count.

    Turns stand in the order of ``turn``, those without a number last; equal
    numbers are ordered by role and text, and repeated rows are repeated turns.
    A null role or text counts as empty.  Rows without ``conv_id`` are one
    conversation.  Texts of any length are kept whole.  An empty table gives an
    empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = turns.select(
        "conv_id", "turn", role.alias("role"), (role == learn_from).alias("learn"), _settled(role, text).alias("w")
    ).select("conv_id", "turn", "role", "learn", "w.*")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "piece")
    start = F.sum(F.octet_length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(start, F.lit(0)) + F.col("text_start")
    placed = written.select(
        "conv_id", "learn", "piece", F.row_number().over(order).alias("place"),
        F.struct(start.alias("start"), (start + F.col("text_size")).alias("end")).alias("span"),
    )
    joined = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "piece", "learn", "span"))).alias("turns"))
    return joined.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: t["span"]).alias("loss_spans"),
    )


def digest_conversations(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as digests: its
    turns, and the texts under the loss mask."""
    formatted = format_conversations(turns)
    data = F.col("formatted").cast("binary")
    masked = F.transform("loss_spans", lambda s: _unescape(
        F.substring(data, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")).cast("string"), _TEXT_CONTROLS
    ))
    lines = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(
        "conv_id", F.size(lines).cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.array_join(masked, "").alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
