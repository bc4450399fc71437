"""Render conversations with a chat template and find each turn in the output."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    role: str
    text: str


#: Where a control string of this or another common template would begin or end.
CONTROL = re.compile(r"<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\])")
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escaped(text: str) -> str:
    """The text with a backslash inside each control string and each backslash doubled."""
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render_turns(turns: list[Turn]) -> str:
    """The default template: each turn between a line with its role and an end mark."""
    return "".join(f"<|{escaped(t.role)}|>\n{escaped(t.text)}<|end|>\n" for t in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that :func:`render_turns` made."""
    return [Turn(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def common_length(a: str, b: str) -> int:
    """How many characters two texts have in common from the start, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def locate_turns(render: Callable[[list[Turn]], str], turns: list[Turn]) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The output for all turns, each turn's span and that of its text, and if history changed.

    ``render`` is a black box.  It is given ever longer beginnings of the conversation; what
    one output adds to the one before is the new turn.  Two one-letter texts in its place
    show where the template puts the text.  If a longer beginning changes what earlier turns
    gave, the template rewrites history: spans found so far don't hold, so none is returned.
    """
    before, spans = render([]) if turns else "", []
    for i, turn in enumerate(turns):
        now = render(turns[: i + 1])
        closing = 0 if now.startswith(before) else len(before) - common_length(before, now)
        # A closing mark that moves to the new end is no change of history.
        if closing and (spans and len(before) - closing < spans[-1][3] or not now.endswith(before[len(before) - closing :])):
            return render(turns), [], True
        one, other = (render([*turns[:i], Turn(turn.role, letter)]) for letter in "xy")
        start = common_length(one, other)
        spans.append((len(before) - closing, len(now), start, len(now) - (len(one) - start - 1)))
        before = now
    return before, spans, False


SPAN = "struct<role:string,start:long,end:long,text_start:long,text_end:long>"


def format_conversations(
    rows: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    render: Callable[[list[Turn]], str] = render_turns,
) -> DataFrame:
    """One row for each conversation: ``id_col``, formatted, turns and rewrites_history.

    ``turns`` has each turn's role, its span in ``formatted`` and that of its text, in code
    points; the texts' spans of the roles to be learned are the loss mask.  It is empty if
    the template rewrites history.

    Turns are put in order of ``turn_col`` (nulls first), then role and text, so ties and
    repeated rows have a fixed place and are all rendered.  A null role or text is empty.
    Rows with a null ``id_col`` are one conversation.  Rendering every beginning takes time
    that grows with the square of a conversation's turns.  Other columns are not used; an
    empty table gives an empty result.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    whole = rows.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.arrow_udf(f"formatted string, turns array<{SPAN}>, rewrites_history boolean")
    def formatted(conversations: pa.Array) -> pa.Array:
        out = []
        for conversation in conversations.to_pylist():
            turns = [Turn(t["role"], t["text"]) for t in conversation]
            text, spans, rewrites = locate_turns(render, turns)
            names = ("role", "start", "end", "text_start", "text_end")
            out.append({"formatted": text, "turns": [dict(zip(names, (t.role, *s))) for t, s in zip(turns, spans)], "rewrites_history": rewrites})
        span = pa.struct([("role", pa.string()), *[(n, pa.int64()) for n in ("start", "end", "text_start", "text_end")]])
        return pa.array(out, pa.struct([("formatted", pa.string()), ("turns", pa.list_(span)), ("rewrites_history", pa.bool_())]))

    return whole.select(id_col, formatted.asNondeterministic()("turns").alias("of")).select(id_col, "of.*")
