"""Conversations as training text, with a mask of what the model learns from.

A template names the control strings around a turn, the roles that are
learned from, and a table of allowed role changes. Turns are put in order,
run through that table as a finite-state machine, and written as one text
with the spans under the loss mask. Control strings inside roles and texts are
escaped so that reading the text back gives every turn unchanged.

All steps are Spark SQL functions. A conversation becomes one value, so one
row must hold it; nothing larger is gathered. Defined results of odd input:
turns are ordered by turn number, then role, then text, NULL first; repeated
rows stay as repeated turns; a NULL role or text counts as empty; a
conversation whose roles break the table is formatted all the same and has
``valid`` false and ``bad_turn`` set. Other columns are not read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _default_moves() -> dict[tuple[str, str], str]:
    return {("start", "system"): "system", ("start", "user"): "user", ("system", "user"): "user",
            ("user", "assistant"): "assistant", ("assistant", "user"): "user"}


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings begin with ``<|``, which escaped text never holds."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    line_break: str = "<|nl|>"  # stands for a line break inside a role
    learned: tuple[str, ...] = ("assistant",)
    moves: dict[tuple[str, str], str] = field(default_factory=_default_moves)  # (state, role): next state


CHAT = ChatTemplate()
_BROKEN = "broken"


def _escape(text: Column) -> Column:
    # "<", any number of backslashes, "|": one more backslash.
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _walk(turns: Column, template: ChatTemplate) -> Column:
    """The machine over all turns: final state and the place of the first turn it refuses."""
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.moves.items()
                           for x in (f"{state}\n{role}", to)])

    def step(at: Column, turn: Column) -> Column:
        to = F.coalesce(F.element_at(moves, F.concat_ws("\n", at["state"], turn["role"])), F.lit(_BROKEN))
        return F.struct(to.alias("state"), (at["seen"] + 1).alias("seen"), F.coalesce(
            at["bad"], F.when(to == _BROKEN, at["seen"])).alias("bad"))

    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("bad"))
    return F.aggregate(turns, start, step)


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """conv_id, formatted, loss_spans, valid, bad_turn: one row per conversation.

    ``loss_spans`` lists start (from 0) and length, in code points of
    ``formatted``, of the text under the loss mask, in order.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").alias("turn"), text("role").alias("role"), text("text").alias("text")))).alias("turns"))

    def segments(turn: Column) -> Column:
        role = F.regexp_replace(_escape(turn["role"]), "\n", template.line_break)
        learned = turn["role"].isin(*template.learned)
        piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(template.begin), role, F.lit("\n")), F.lit(False)),
                       piece(_escape(turn["text"]), learned),
                       piece(F.lit(template.end + "\n"), F.lit(False)))

    def spans(parts: Column) -> Column:
        none = F.array().cast("array<struct<start:int,length:int>>")
        start = F.struct(F.lit(0).alias("at"), none.alias("found"))

        def step(so_far: Column, part: Column) -> Column:
            size = F.char_length(part["text"])
            span = F.array(F.struct(so_far["at"].alias("start"), size.alias("length")))
            return F.struct((so_far["at"] + size).alias("at"),
                            F.when(part["loss"], F.concat(so_far["found"], span))
                            .otherwise(so_far["found"]).alias("found"))

        return F.aggregate(parts, start, step, lambda x: x["found"])

    out = grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("parts"),
                         _walk(F.col("turns"), template).alias("walk"))
    return out.select("conv_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"),
                      spans(F.col("parts")).alias("loss_spans"),
                      F.col("walk.bad").isNull().alias("valid"), F.col("walk.bad").alias("bad_turn"))


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns of a formatted text: an array of (role, text), as they were written."""
    ended = F.split(formatted, _literal(template.end + "\n"))
    bodies = F.slice(ended, 1, F.greatest(F.size(ended) - 1, F.lit(0)))

    def turn(body: Column) -> Column:
        head = F.substring_index(body, "\n", 1)
        role = F.regexp_replace(F.substring(head, len(template.begin) + 1, 1 << 30),
                                _literal(template.line_break), "\n")
        return F.struct(_unescape(role).alias("role"),
                        _unescape(F.substr(body, F.char_length(head) + 2)).alias("text"))

    return F.transform(bodies, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: _unescape(
        F.substr(formatted, s["start"] + 1, s["length"]))), "")


def _literal(text: str) -> str:
    return "\\Q" + text + "\\E"


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format all conversations and describe what reading them back gives."""
    formatted = format_conversations(turns, template)
    read = formatted.select("conv_id", "valid", "bad_turn", F.char_length("formatted").cast("long")
                            .alias("formatted_chars"), read_turns(F.col("formatted"), template).alias("turns"),
                            learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(listed, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "valid", "bad_turn")
