"""Formatting conversations as training text that can be read back without loss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Opening and closing marker of each role's turns; any other role is named in its opening marker.
MARKS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[ANS] ", "</s>"),
}
OTHER = ("[TURN] ", " [/TURN]")
ROLE_END = ": "
START = "<s>"
_CONTROL = ("[SYS]", "[/SYS]", "[INST]", "[/INST]", "[ANS]", "[TURN]", "[/TURN]", "<s>", "</s>")
_BODIES = "|".join(re.escape(c[1:]) for c in _CONTROL)
_PLAIN = re.compile(rf"([\[<])(\\*)({_BODIES})")
_ESCAPED = re.compile(rf"([\[<])\\(\\*)({_BODIES})")


def escape(text: str) -> str:
    """Put one more backslash after the first character of every control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]], escaped: set[int] = frozenset()) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as text, and the spans (in code points) of its assistant texts."""
    parts, length, spans = [START], len(START), []
    for i, (role, text) in enumerate(turns):
        opening, closing = MARKS.get(role, OTHER)
        if role not in MARKS:
            opening += escape(role).replace("%", "%25").replace(":", "%3A") + ROLE_END
        text = escape(text) if i in escaped else text
        if role == "assistant":
            spans.append((length + len(opening), length + len(opening) + len(text)))
        parts += (opening, text, closing)
        length += len(opening) + len(text) + len(closing)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """Read rendered text back into ``(role, text)`` turns; stops at the first place that fits no turn."""
    turns, at = [], len(START)
    while at < len(text):
        for role, (opening, closing) in (*MARKS.items(), (None, OTHER)):
            if text.startswith(opening, at):
                break
        else:
            break
        at += len(opening)
        if role is None:
            end = text.find(ROLE_END, at)
            if end < 0:
                break
            role = unescape(text[at:end].replace("%3A", ":").replace("%25", "%"))
            at = end + len(ROLE_END)
        end = text.find(closing, at)
        if end < 0:
            break
        turns.append((role, unescape(text[at:end])))
        at = end + len(closing)
    return turns


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render, read back and escape the texts that came back changed, until all turns are the source's."""
    escaped: set[int] = set()
    while True:
        text, spans = render(turns, escaped)
        found = parse(text)
        if found == turns:
            return text, spans
        # A conflict can hide the turns after it, so only the first changed turn is certain.
        first = next((i for i, pair in enumerate(zip(found, turns)) if pair[0] != pair[1]), min(len(found), len(turns) - 1))
        conflicts = {i for i in range(first, len(turns)) if _PLAIN.search(turns[i][1])} or {first}
        if conflicts <= escaped:
            raise ValueError("the conversation cannot be read back from its formatted text")
        escaped |= conflicts


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    Takes ``conv_id, turn, role, text``; other columns are ignored. Rows are
    ordered by ``turn`` (nulls first; ties by role, then text), and repeated
    rows are repeated turns. Null texts and roles count as empty. Rows with a
    null ``conv_id`` form one conversation. ``loss_spans`` are the places of
    the assistant's texts in ``formatted``, the text that training learns from.
    Rows stream through each task in order, one conversation at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["id"], b["role"], b["text"]))
        out, size = [], 0
        for conv, turns in groupby(rows, key=lambda r: r[0]):
            text, spans = format_turns([(role, said) for _, role, said in turns])
            out.append((conv, text, [{"start": a, "end": b} for a, b in spans]))
            size += len(text)
            if size > 1 << 22:
                yield pd.DataFrame(out, columns=["id", "formatted", "loss_spans"])
                out, size = [], 0
        yield pd.DataFrame(out, columns=["id", "formatted", "loss_spans"])

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        # As text, a null id stays apart from every number in pandas.
        .select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("id"), "role", "text")
        .mapInPandas(run, "id string, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")
        .select(F.expr("try_cast(id as bigint)").alias("conv_id"), "formatted", "loss_spans")
    )

