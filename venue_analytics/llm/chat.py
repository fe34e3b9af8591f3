"""Format conversations of typed parts for training, reversibly.

A turn is a list of parts: text, image, audio or document.  A visitor flattens
them in order into one string; anything but text becomes a placeholder, and
its reference and the number of tokens it expands to are recorded beside the
string.  A turn is laid out as ``<|turn|>role``, a line break, its content and
``<|end|>``.

Strings that control a chat template may also occur inside texts.  A backslash
after their first character makes them harmless there (one more if there are
some already) and is taken out again on reading.

The output has one row per turn, in the conversation's order with its place in
it, so a long conversation never has to fit into memory.

Rows: a part of an unknown kind is an attachment of one token; a NULL role or text counts as empty, a NULL turn comes first; turns with
the same number are ordered by role and content, repeated ones are kept; rows
with a NULL conversation id form one conversation; no turns give no rows.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

TURN, END = "<|turn|>", "<|end|>"
# Control strings of this and other common templates, without their first character.
_CONTROL_ENDS = r"(?:\||/?s>|/?INST\])"
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_CONTROL_ENDS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL_ENDS})")

# Type of a turn's parts; turns of plain text may leave out the fields after ``text``.
PARTS = ("array<struct<kind: string, text: string, reference: string, width: int, height: int, "
         "seconds: double, pages: int>>")
_ATTACHMENT = pa.struct([("kind", pa.string()), ("reference", pa.string()), ("position", pa.int64()), ("tokens", pa.int64())])
_TURN_FIELDS = [("position", pa.int64()), ("start", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()),
                ("loss_end", pa.int64()), ("attachments", pa.list_(_ATTACHMENT)), ("attachment_tokens", pa.int64())]


def escape(text: str) -> str:
    """Make control strings inside a text harmless."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


class Flattener:
    """Visits the parts of one turn and gathers its text and attachments."""

    IMAGE_PATCH, AUDIO_TOKENS_A_SECOND, PAGE_TOKENS = 14, 25, 512

    def __init__(self) -> None:
        self._done, self._open, self.attachments = "", "", []

    @property
    def text(self) -> str:
        """All parts so far.  Neighbouring texts are escaped as one, as control strings may form where they meet."""
        return self._done + escape(self._open)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self._open += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        patches = [math.ceil((part[side] or 0) / self.IMAGE_PATCH) for side in ("width", "height")]
        self._attach(part, patches[0] * patches[1])

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.AUDIO_TOKENS_A_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.PAGE_TOKENS)

    def visit_other(self, part: dict) -> None:
        self._attach(part, 1, "attachment")

    def _attach(self, part: dict, tokens: int, name: str | None = None) -> None:
        self._done, self._open = self.text, ""
        self.attachments.append({"kind": part["kind"], "reference": part["reference"], "position": len(self._done),
                                 "tokens": max(1, tokens)})
        self._done += f"<|{name or part['kind']}|>"


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content (placeholders included) of a formatted turn."""
    role, content = formatted[len(TURN):-len(END)].split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(content)


def _by_conversation(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby((row for batch in rows for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def _streamed(rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: pa.Schema, at_once: int = 1000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for row in rows(batches):
            ready.append(row)
            if len(ready) == at_once:
                yield pa.RecordBatch.from_pylist(ready, schema)
                ready = []
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema)

    return run


def text_parts(text: Column) -> Column:
    """A turn's parts when it is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text")))


def format_turns(turns: DataFrame, parts: Column, trained_role: str = "assistant") -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role), formatted.

    ``start`` counts the characters of the conversation before the turn, and
    ``loss_start`` to ``loss_end`` are the characters to train on: the content
    of turns of ``trained_role``.
    """
    schema = pa.schema([("conv_id", pa.int64()), *_TURN_FIELDS])

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in _by_conversation(batches):
            start = 0
            for position, row in enumerate(rows):
                content = Flattener()
                for part in row["parts"] or []:
                    content.visit(part)
                head = f"{TURN}{_role_line(row['role'])}\n"
                formatted = head + content.text + END
                first = start + len(head)
                last = first + len(content.text) if row["role"] == trained_role else first
                for a in content.attachments:
                    a["position"] += first
                yield {"conv_id": conv_id, "position": position, "start": start, "formatted": formatted,
                       "loss_start": first, "loss_end": last, "attachments": content.attachments,
                       "attachment_tokens": sum(a["tokens"] for a in content.attachments)}
                start += len(formatted)

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts")
            .mapInArrow(_streamed(lay_out, schema), from_arrow_schema(schema)))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back, one row per conversation.

    turns_sha256 covers role, line break, text and line break of every turn;
    loss_chars and loss_sha256 cover the original text under the loss mask.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in _by_conversation(batches):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for row in rows:
                role, text = read_turn(row["formatted"])
                turns.update(f"{role}\n{text}\n".encode())
                trained = unescape(row["formatted"][row["loss_start"] - row["start"]:row["loss_end"] - row["start"]])
                loss.update(trained.encode())
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(trained), chars + len(row["formatted"])
            yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    return (formatted.select("conv_id", "position", "start", "formatted", "loss_start", "loss_end")
            .repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(_streamed(read_back, schema), from_arrow_schema(schema)))
