"""Conversations as training text, with a mask over what the assistant wrote.

A turn's content is a list of typed parts: text, images, audio and documents.  A visitor
flattens the parts in order.  Each attachment becomes a numbered placeholder in the text, and
its reference is recorded with the number of tokens that the model will expand it to.

Control strings stand between ``<|`` and ``|>``.  Every ``|`` of a text is escaped, whatever is
beside it.  So no text can imitate the template, not even one cut into several parts, and the
conversation can be read back.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import batched, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.turns import numbered_turns

#: Tokens that attachments expand to.
PIXELS_PER_TOKEN_SIDE = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024

#: Turns of one segment.  Only longer conversations are cut, so that none outgrows a row.
SEGMENT_TURNS = 256

PART_TYPE = "struct<type:string, text:string, ref:string, width:int, height:int, seconds:double, pages:int>"
SEGMENT_SCHEMA = """
    conv_id long, segment long, text string, loss_spans array<struct<start:int, end:int>>,
    attachments array<struct<number:int, type:string, ref:string, n_tokens:long>>, attachment_tokens long
"""

_MARK = re.compile(r"[\\|]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<\|turn ((?:\\.|[^\\|])*)\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _MARK.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of a segment's turns into one text."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[int, str, str | None, int]] = []

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, part, learned: bool) -> None:
        """Visit a part by its type.  An unknown or missing type counts as text."""
        if part["type"] in ("image", "audio", "document"):
            self.attach(part, getattr(self, f"{part['type']}_tokens")(part))
        else:
            start = self.length
            self.write(escape(part["text"] or ""))
            if learned and self.length > start:
                self.loss_spans.append((start, self.length))

    def attach(self, part, n_tokens: int) -> None:
        self.attachments.append((len(self.attachments) + 1, part["type"], part["ref"], n_tokens))
        self.write(f"<|{part['type']} {len(self.attachments)}|>")

    def image_tokens(self, part) -> int:
        sides = (math.ceil((part[side] or 0) / PIXELS_PER_TOKEN_SIDE) for side in ("width", "height"))
        return max(1, math.prod(sides))

    def audio_tokens(self, part) -> int:
        return max(1, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND))

    def document_tokens(self, part) -> int:
        return max(1, part["pages"] or 0) * DOCUMENT_TOKENS_PER_PAGE


def format_turns(turns: list[tuple[str | None, list]]) -> PartVisitor:
    """The formatted text of turns, each a role and its parts."""
    visitor = PartVisitor()
    for role, parts in turns:
        visitor.write(f"<|turn {escape(role or '')}|>")
        for part in parts:
            visitor.visit(part, learned=role == "assistant")
        visitor.write("<|end|>\n")
    return visitor


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text; placeholders stay as they are."""
    return [(unescape(role), unescape(content)) for role, content in _TURN.findall(text)]


def text_parts(text: Column) -> Column:
    """Plain text as a content of one part; a null text counts as empty."""
    nothing = [F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), *nothing)).cast(f"array<{PART_TYPE}>")


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
    rows = (row for batch in batches for row in zip(*(batch[x] for x in ("conv_id", "segment", "role", "parts"))))
    for (conv_id, segment), turns in groupby(rows, key=lambda row: (None if pd.isna(row[0]) else int(row[0]), row[1])):
        done = format_turns([(role, [] if parts is None else parts) for *_, role, parts in turns])
        yield {
            "conv_id": conv_id, "segment": segment, "text": "".join(done.pieces),
            "loss_spans": [{"start": a, "end": b} for a, b in done.loss_spans],
            "attachments": [dict(zip(("number", "type", "ref", "n_tokens"), x)) for x in done.attachments],
            "attachment_tokens": sum(x[-1] for x in done.attachments),
        }


def _format(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for some in batched(_segments(batches), 500):
        yield pd.DataFrame(some).astype({"conv_id": "Int64"})


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as text, one row each: see ``SEGMENT_SCHEMA``.

    ``turns`` has ``conv_id, turn, role, parts`` with ``parts`` an array of ``PART_TYPE``.  Turns
    are ordered by number, nulls first; repeated numbers are ordered by role and content, and
    repeated rows stay.  A conversation of more than 256 turns has a row for each ``segment`` of
    256, in order.  ``loss_spans`` cover the assistant's text parts, in
    characters of ``text``.  Null parts count as none, a null role as an empty one, and rows with
    a null ``conv_id`` as one conversation.  Other columns are ignored.
    """
    typed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "parts")
    placed = numbered_turns(typed).withColumn("segment", F.floor(F.col("at") / SEGMENT_TURNS))
    return (
        placed.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "at")
        .select("conv_id", "segment", "role", "parts").mapInPandas(_format, SEGMENT_SCHEMA)
    )
