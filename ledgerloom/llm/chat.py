"""Formats conversations for chat training, with a grammar that reads them back unchanged.

User turns are ``[INST] text [/INST]``, assistant turns `` text </s>``, and any other role is named:
``<|role|>name<|text|> text <|end|>``. A turn is rendered as it is, parsed, and compared with its
source. Where a text holds a control string, or what looks like an escaped one, the parser finds
something else than was written; those strings are then escaped, and the turn is compared again.
The escape is a backslash after the first character, one more than the text itself has there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<|role|>", "<|text|>", "<|end|>"]
_ESCAPABLE = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS))
_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))


def escape(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


def _layout(role: str, text: str, protect) -> tuple[str, int, int]:
    """The rendered turn and where its text lies in it."""
    if role == "user":
        head, tail = "[INST] ", " [/INST]"
    elif role == "assistant":
        head, tail = " ", " </s>"
    else:
        head, tail = f"<|role|>{protect(role)}<|text|> ", " <|end|>"
    body = protect(text)
    return head + body + tail, len(head), len(head) + len(body)


def parse(rendered: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) of rendered text. Raises ValueError where it isn't of the grammar."""
    at = 0

    def upto(control: str) -> str:
        nonlocal at
        found = _CONTROL.search(rendered, at)
        if not found or found[0] != control:
            raise ValueError(f"expected {control} after character {at}")
        part, at = rendered[at : found.start()], found.end()
        return part

    def body(control: str) -> str:
        part = upto(control)
        if len(part) < 2 or part[0] != " " or part[-1] != " ":
            raise ValueError(f"expected a text between spaces before character {at}")
        return unescape(part[1:-1])

    while at < len(rendered):
        if rendered.startswith("[INST]", at):
            at += len("[INST]")
            yield "user", body("[/INST]")
        elif rendered.startswith("<|role|>", at):
            at += len("<|role|>")
            role = unescape(upto("<|text|>"))
            yield role, body("<|end|>")
        else:
            yield "assistant", body("</s>")


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn that ``parse`` reads back as it was, and the range of its text."""
    for protect in (str, escape):
        rendered, start, end = _layout(role, text, protect)
        try:
            if list(parse(rendered)) == [(role, text)]:
                return rendered, start, end
        except ValueError:
            pass
    raise ValueError(f"a turn of role {role!r} doesn't survive its round trip")


PARTS = "part long, text string, loss array<struct<start: long, stop: long>>"
DIGEST = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(turns: DataFrame, part_chars: int = 4_000_000, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Returns the conversations' formatted text: conv_id, part, text and loss.

    loss: ranges of code points in ``text`` that training learns from, the assistants' texts as
    they are written there, escapes included. A conversation is one row, part 0, unless it is
    longer than ``part_chars``; then it goes on in further parts, cut between turns. Tasks hold one
    part at a time, however long a conversation is.

    Turns go by ``turn_col``, nulls first, then role and text. A null role or text counts as empty.
    Rows with a null id form one conversation. Repeated rows are turns of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars, part, loss, current = [], 0, 0, [], None

        def out() -> pa.RecordBatch:
            row = {"conv_id": current[0], "part": part, "text": "".join(held), "loss": loss}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([pa.field("conv_id", kind), *arrow]))

        arrow = [("part", pa.int64()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]
        arrow = [pa.field(*f) for f in arrow]
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if current is not None and (current[0] != key or chars >= part_chars):
                    yield out()
                    part = part + 1 if current[0] == key else 0
                    held, chars, loss = [], 0, []
                current = (key,)
                rendered, start, stop = render(role, text)
                if role == "assistant":
                    loss.append({"start": chars + start, "stop": chars + stop})
                held.append(rendered)
                chars += len(rendered)
        if current is not None:
            yield out()

    rows = turns.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(run, StructType([rows.schema["conv_id"], *StructType.fromDDL(PARTS).fields]))


def read_back(parts: DataFrame) -> DataFrame:
    """Parses formatted conversations and returns a digest of each.

    conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (of the texts under the loss ranges, unescaped and joined) and
    formatted_chars. Lengths are in code points.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, loss, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def out() -> pa.RecordBatch:
            values = [current[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names=["conv_id", *names])

        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for key, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss"))):
                if current is not None and current[0] != key:
                    yield out()
                    turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                current = (key,)
                for role, said in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for r in ranges:
                    learned = unescape(text[r["start"] : r["stop"]])
                    loss.update(learned.encode())
                    counts[1] += len(learned)
                counts[2] += len(text)
        if current is not None:
            yield out()

    names = StructType.fromDDL(DIGEST).names
    rows = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return rows.mapInArrow(run, StructType([rows.schema["conv_id"], *StructType.fromDDL(DIGEST).fields]))
