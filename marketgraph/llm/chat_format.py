"""Chat formatting with a declarative template, checked turn order and a loss mask.

A :class:`ChatTemplate` says which strings open, head and close a turn and for
which roles the model learns the text. A finite-state machine over the roles
walks each conversation's turns in order; every turn becomes segments with a
loss flag: only the texts of trained roles carry it, never the markers.

Markers inside texts are made harmless: every first character of a marker is
followed by an escape character, which is doubled where the text has it. No
marker can then occur inside a formatted text, and :func:`read_turns` restores
every text exactly.

Conversations are streamed in sorted order within Spark's partitions, so no
task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ChatTemplate:
    """Markers of a turn, trained roles, and the role transitions that make a valid conversation."""

    opening: str = "<|turn|>"
    heading: str = "<|text|>"
    closing: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained: frozenset[str] = frozenset({"assistant"})
    # State (last role, "" at the start) -> roles that may follow.
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })
    final: frozenset[str] = frozenset({"assistant"})
    escape: str = "\\"

    @cached_property
    def _starts(self) -> str:
        markers = (self.opening, self.heading, self.closing, *self.reserved)
        return "".join(sorted({re.escape(m[0]) for m in markers}))

    @cached_property
    def _to_escape(self) -> re.Pattern:
        return re.compile(f"[{self._starts}{re.escape(self.escape)}]")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(f"([{self._starts}{re.escape(self.escape)}]){re.escape(self.escape)}")

    def escaped(self, text: str) -> str:
        """The text with markers broken up."""
        return self._to_escape.sub(lambda m: m[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        """The text that :meth:`escaped` was given."""
        return self._escaped.sub(r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's segments with their loss flags."""
        return [(self.opening + self.escaped(role) + self.heading, False),
                (self.escaped(text), role in self.trained), (self.closing, False)]

    def accepts(self, state: str | None, role: str) -> str | None:
        """Next state after ``role``, or None once the turn order is broken."""
        return role if state is not None and role in self.follows.get(state, ()) else None


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Segments of every conversation: ``conv, turn_no, part, segment, loss, order_ok``.

    ``turn_no`` numbers a conversation's turns from 0 by turn, role and text
    (nulls first), so repeated turn numbers have one order; a null role or
    text is empty. ``order_ok`` is false from the first turn that the
    template's transitions forbid. Nothing is dropped. The rows are
    partitioned by conversation and sorted within each partition.
    """
    rows = (
        turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("_turn"),
                     F.coalesce(F.col(role_col), F.lit("")).alias("_role"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .repartition("conv").sortWithinPartitions("conv", "_turn", "_role", "_text")
    )
    schema = StructType([rows.schema["conv"], *StructType.fromDDL(
        "turn_no long, part int, segment string, loss boolean, order_ok boolean").fields])

    def run(batches):
        arrow = to_arrow_schema(schema)
        conv, number, state = object(), 0, ""
        for batch in batches:
            out = []
            for own, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if own != conv:
                    conv, number, state = own, 0, ""
                state = template.accepts(state, role)
                for part, (segment, loss) in enumerate(template.segments(role, text)):
                    out.append((own, number, part, segment, loss, state is not None))
                number += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), arrow.types)], schema=arrow)

    return rows.mapInArrow(run, schema)


class _Reader:
    """Reads the formatted stream of one conversation back, a segment at a time.

    The markers are searched in the text itself, not taken from the segment
    borders: what is digested is what the formatted string says.
    """

    def __init__(self, template: ChatTemplate):
        self.template, self.pending = template, ""
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.order_ok, self.last_role = True, ""

    def add(self, segment: str, loss: bool, order_ok: bool) -> None:
        t = self.template
        self.chars += len(segment)
        self.order_ok &= order_ok
        if loss:
            text = t.unescaped(segment)
            self.loss_chars += len(text)
            self.learned.update(text.encode())
        self.pending += segment
        while (end := self.pending.find(t.closing)) >= 0:
            turn, self.pending = self.pending[:end], self.pending[end + len(t.closing):]
            role, _, text = turn[len(t.opening):].partition(t.heading)
            self.last_role = t.unescaped(role)
            self.turns.update(f"{self.last_role}\n{t.unescaped(text)}\n".encode())
            self.n_turns += 1


def read_turns(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation, digests of what its formatted text says, read back from :func:`format_turns`' rows in place.

    ``turns_sha256`` covers role and text of each turn (each followed by a
    line feed), ``loss_sha256`` and ``loss_chars`` the unescaped text under the
    loss mask, ``formatted_chars`` counts the whole formatted text, and
    ``valid`` says whether the turn order was allowed and ended in a final role.
    """
    schema = StructType([segments.schema["conv"], *StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"
    ).fields])

    def run(batches):
        arrow = to_arrow_schema(schema)
        conv, reader = None, None

        def result():
            return (conv, reader.n_turns, reader.turns.hexdigest(), reader.loss_chars, reader.learned.hexdigest(),
                    reader.chars, reader.order_ok and reader.last_role in template.final)

        for batch in batches:
            out = []
            for own, segment, loss, ok in zip(*(batch.column(i).to_pylist() for i in (0, 3, 4, 5))):
                if reader is None or own != conv:
                    if reader is not None:
                        out.append(result())
                    conv, reader = own, _Reader(template)
                reader.add(segment, loss, ok)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), arrow.types)], schema=arrow)
        if reader is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(result(), arrow.types)], schema=arrow)

    return segments.mapInArrow(run, schema)
