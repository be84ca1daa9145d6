"""Format conversations for training and mark what the model learns to say.

A template is any function from a list of (role, text) turns to a string.  It is
used as a black box: every prefix of a conversation is rendered, and what each
turn adds to the output is that turn's span.  Two stand-in texts in place of the
turn's own show which part of the span is the text and which is markup.  If a
longer prefix changes what a shorter one gave, the template rewrites history and
its spans can't be trusted; such conversations are marked and get none.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

Turns = list[tuple[str, str]]

MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("[OUT] ", " </s>")}
NAMED_ROLE, ROLE_END, NAMED_END = "[ROLE] ", " [/ROLE] ", " [/TURN]"
CONTROL = r"(?:</?s>|\[/?(?:SYS|INST|OUT|ROLE|TURN)\])"
STAND_INS = ("x", "y")


def escape(text: str) -> str:
    """Put a backslash more before each control string."""
    return re.sub(rf"(?<!\\)(\\*{CONTROL})", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(rf"(?<!\\)\\(\\*{CONTROL})", r"\1", text)


def instruction_template(turns: Turns) -> str:
    """Each turn between marks of its role; a role without marks of its own is named.

    A blank stands before each closing mark, so a text that ends in a backslash
    doesn't escape it.
    """
    out = []
    for role, text in turns:
        start, end = MARKS.get(role, (NAMED_ROLE + escape(role) + ROLE_END, NAMED_END))
        out.append(start + escape(text) + end)
    return "".join(out)


def read_turns(formatted: str) -> Turns:
    """The turns of a conversation formatted with ``instruction_template``."""
    turns, place = [], 0
    opening = {start: (role, end) for role, (start, end) in MARKS.items()}
    while place < len(formatted):
        mark = formatted[place:formatted.index(" ", place) + 1]
        place += len(mark)
        role, end = opening.get(mark, (None, NAMED_END))
        if role is None:
            stop = formatted.index(ROLE_END, place)
            role, place = unescape(formatted[place:stop]), stop + len(ROLE_END)
        stop = formatted.index(end, place)
        turns.append((role, unescape(formatted[place:stop])))
        place = stop + len(end)
    return turns


def render(turns: Turns, template: Callable[[Turns], str], wanted: str | None = None) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted conversation and where each turn's text stands in it, or None if history is rewritten.

    With a ``wanted`` role, only the spans of its turns are looked for.
    """
    spans, before = [], template([])
    for i, (role, text) in enumerate(turns):
        now = template(turns[:i + 1])
        tried = [template([*turns[:i], (role, s)]) for s in STAND_INS] if wanted in (None, role) else []
        if not all(t.startswith(before) for t in (now, *tried)):
            return template(turns), None
        if tried:
            x, y = (t[len(before):] for t in tried)
            start = len(commonprefix([x, y]))
            end = len(now) - len(commonprefix([x[start:][::-1], y[start:][::-1]]))
            spans.append((len(before) + start, end))
        before = now
    return before, spans


def format_conversations(rows: DataFrame, template: Callable[[Turns], str] = instruction_template,
                         learned_role: str = "assistant") -> DataFrame:
    """(conv_id, text, loss, rewrites_history) per conversation from rows of (conv_id, turn, role, text).

    ``loss`` lists the spans (start, end in characters) of the texts of
    ``learned_role``.  Rows go by turn, then role and text; repeated rows stay.
    A null role or text counts as empty.  No rows give no conversations.
    """
    @arrow_udf("text string, loss array<struct<start:int,end:int>>, rewrites_history boolean")
    def formatted(conversations: pa.Array) -> pa.Array:
        out = []
        for conversation in conversations.to_pylist():
            turns = [(t["role"], t["text"]) for t in conversation]
            text, spans = render(turns, template, learned_role)
            learned = [{"start": a, "end": b} for a, b in spans or ()]
            out.append({"text": text, "loss": learned, "rewrites_history": spans is None})
        return pa.array(out, pa.struct([("text", pa.string()), ("loss", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32())]))), ("rewrites_history", pa.bool_())]))

    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    conversations = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return conversations.select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.*")


def read_back(text: Column, loss: Column) -> Column:
    """Struct of ``turns`` and the ``learned`` text, both read from the formatted conversation alone."""
    @arrow_udf("turns array<struct<role:string,text:string>>, learned string")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([{"turns": [{"role": r, "text": t} for r, t in read_turns(text)],
                          "learned": "".join(unescape(text[s["start"]:s["end"]]) for s in loss)}
                         for text, loss in zip(texts.to_pylist(), spans.to_pylist())],
                        pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                                   ("learned", pa.string())]))

    return read(text, loss)
