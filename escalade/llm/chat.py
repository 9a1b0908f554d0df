"""Conversations as training text.

A turn's content is text, or a list of typed parts.  A visitor flattens the parts
in order: text as it is, attachments as placeholders whose reference and expanded
token count are recorded.  The template marks every turn, and control strings that
occur inside a text are escaped, so the turns can be read back exactly.  The loss
mask covers what assistants say and nothing else.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
TRAINED_ROLE = "assistant"
PARTS = "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
ATTACHMENTS = "array<struct<type: string, ref: string, at: long, tokens: long>>"


def escaped(text: str) -> str:
    """Break up every ``<|`` by a backslash; one that has some already gets one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    """The inverse of ``escaped``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class PartVisitor:
    """Flattens typed parts into text with placeholders and a list of attachments."""

    tile_pixels: int = 512
    tokens_per_tile: int = 170
    tokens_per_second: float = 25.0
    tokens_per_page: int = 800
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        handle = getattr(self, f"visit_{part.get('type') or 'text'}", None)
        if handle is None:
            raise ValueError(f"unknown content part type: {part.get('type')!r}")
        handle(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escaped(part.get("text") or ""))

    def visit_image(self, part: dict) -> None:
        tiles = math.ceil((part.get("width") or 1) / self.tile_pixels) * math.ceil((part.get("height") or 1) / self.tile_pixels)
        self._attach(part, tiles * self.tokens_per_tile)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("seconds") or 0) * self.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 1) * self.tokens_per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        at = sum(map(len, self.pieces))
        self.attachments.append({"type": part["type"], "ref": part.get("ref"), "at": at, "tokens": tokens})
        self.pieces.append(f"<|{part['type']}|>")


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, turn, segment, loss_from, loss_to, attachments``.

    ``conversations`` has ``conv_id, turn, role`` and ``text``, and may have ``parts``
    (of type ``PARTS``), which count instead of the text where they are not null.
    A conversation's training text is its segments in order.  The loss mask of a
    segment is a range of its code points, empty for all but assistant turns.
    ``at`` of an attachment counts from the start of the turn's content.  Null roles
    and texts are empty.
    """
    parts = F.col("parts").cast(PARTS) if "parts" in conversations.columns else F.lit(None).cast(PARTS)

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            segments, starts, stops, attached = [], [], [], []
            for role, text, parts in zip(batch.role, batch.text, batch.parts):
                visitor = PartVisitor()
                for part in [{"text": text}] if parts is None else parts:
                    visitor.visit(part)
                content = "".join(visitor.pieces)
                head = START + escaped(role).replace("\n", NEWLINE) + "\n"
                segments.append(head + content + END + "\n")
                starts.append(len(head))
                stops.append(len(head) + (len(content) if role == TRAINED_ROLE else 0))
                attached.append(visitor.attachments)
            ids = batch[["conv_id", "turn"]].astype("Int64")  # null ids make pandas use floats
            yield ids.assign(segment=segments, loss_from=starts, loss_to=stops, attachments=attached)

    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")], parts.alias("parts")
    )
    return rows.mapInPandas(of_batches, f"conv_id long, turn long, segment string, loss_from long, loss_to long, attachments {ATTACHMENTS}")


class ConversationReader:
    """Reads turns back from training text, segment by segment, and keeps running digests only."""

    def __init__(self) -> None:
        self.turns = self.chars = self.loss_chars = 0
        self.all_text, self.loss_text = hashlib.sha256(), hashlib.sha256()

    def read(self, segment: str, loss_from: int, loss_to: int) -> None:
        self.chars += len(segment)
        for turn in segment.split(START)[1:]:
            head, _, rest = turn.partition("\n")
            role, text = unescaped(head.replace(NEWLINE, "\n")), unescaped(rest[: rest.index(END)])
            self.all_text.update(f"{role}\n{text}\n".encode())
            self.turns += 1
        trained = unescaped(segment[loss_from:loss_to])
        self.loss_text.update(trained.encode())
        self.loss_chars += len(trained)

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.turns, self.all_text.hexdigest(), self.loss_chars, self.loss_text.hexdigest(), self.chars


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read them back: sizes and digests of the turns and of the text under the loss mask.

    Rows are taken by turn, then by their formatted text where turns are equal;
    repeated rows count each time.  Rows stream through in order, so a conversation
    of any length needs the memory of one turn.  Rows with a null ``conv_id`` form
    one conversation.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, current = None, None
        for batch in batches:
            done = []
            for conv_id, named, *segment in zip(batch.conv_id, batch.named, batch.segment, batch.loss_from, batch.loss_to):
                conv_id = int(conv_id) if named else None
                if reader is None or conv_id != current:
                    if reader is not None:
                        done.append(reader.row(current))
                    reader, current = ConversationReader(), conv_id
                reader.read(*segment)
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if reader is not None:
            yield pd.DataFrame([reader.row(current)], columns=columns).astype({"conv_id": "Int64"})

    turns = format_turns(conversations).drop("attachments").withColumn("named", F.col("conv_id").isNotNull()).withColumn("conv_id", F.coalesce("conv_id", F.lit(0)))
    ordered = turns.repartition("named", "conv_id").sortWithinPartitions("named", "conv_id", F.col("turn").asc_nulls_last(), "segment")
    return ordered.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
