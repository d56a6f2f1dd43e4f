"""Format conversations for training: text segments, each with a flag that says whether it is learned.

A declarative template names the marks around a turn, the roles that may follow each other and the roles
whose texts are learned. A finite-state machine walks over the turns in order. Marks that occur inside a text
are escaped reversibly, so a text can never open or close a turn.

Turns are sorted by conversation and streamed, so a conversation may be longer than a task's memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import require_columns


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` + role + ``separator`` + text + ``closing`` for every turn."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    learned: frozenset = frozenset({"assistant"})
    #: For each state (the last role, at first "") the roles that may come next.
    follows: Mapping[str, frozenset] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def escape(self, text: str) -> str:
        """Double every backslash and break every mark by a backslash after its first character."""
        text = text.replace("\\", "\\\\")
        for mark in (self.opening.strip(), self.separator.strip(), self.closing.strip()):
            if mark in text:
                text = re.sub(f"({re.escape(mark[0])})(?={re.escape(mark[1:])})", r"\1\\", text) if len(mark) > 1 else text
        return text

    def escape_role(self, role: str) -> str:
        return re.sub(re.escape(self.separator[0]), lambda m: "\\" + m[0], self.escape(role))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def _format(template: ChatTemplate):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv", "turn_no", "part", "text", "loss", "valid"]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_())
        current, state, turn_no, begun = None, "", 0, False
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text"))):
                if not begun or conv != current:
                    current, state, turn_no, begun = conv, "", 0, True
                role, text = role or "", text or ""
                valid = role in template.follows.get(state, ())
                opening = template.opening + template.escape_role(role) + template.separator
                rows += [(conv, turn_no, 0, opening, False, valid),
                         (conv, turn_no, 1, template.escape(text), role in template.learned, valid),
                         (conv, turn_no, 2, template.closing, False, valid)]
                state, turn_no = role, turn_no + 1
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    return run


def format_conversations(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str,
                         template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv, turn_no, part, text, loss, valid)``: the segments of every conversation.

    A conversation's formatted text is its segments' texts in the order of ``turn_no`` and ``part``; only
    segments with ``loss`` are learned. ``valid`` is false for a turn whose role may not come there; such
    turns are formatted all the same. Turns are ordered by ``turn_col``, nulls first, and equal ones by role
    and text; repeated rows stay repeated. Null roles and texts count as empty, and rows with a null
    conversation form one. Other columns are ignored.
    """
    require_columns(turns, [conv_col, turn_col, role_col, text_col], "conversations")
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return (rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text")
                .mapInArrow(_format(template), "conv long, turn_no long, part int, text string, loss boolean, valid boolean"))


class _Reader:
    """Reads one conversation back from its formatted text and keeps digests, not texts."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self.header = re.compile(re.escape(template.opening) + r"((?:\\.|[^\\" + re.escape(template.separator[0]) + r"])*)"
                                 + re.escape(template.separator), re.DOTALL)
        self.open, self.turns, self.chars, self.loss_chars = [], 0, 0, 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: bool) -> None:
        self.chars += len(text)
        if loss:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.learned.update(plain.encode("utf-8"))
        self.open.append(text)
        if text.endswith(self.template.closing):
            whole, at = "".join(self.open), 0
            while (header := self.header.match(whole, at)) and (end := whole.find(self.template.closing, header.end())) >= 0:
                self.all.update(f"{unescape(header[1])}\n{unescape(whole[header.end() : end])}\n".encode("utf-8"))
                self.turns, at = self.turns + 1, end + len(self.template.closing)
            self.open = [whole[at:]]

    def row(self, conv) -> tuple:
        return conv, self.turns, self.all.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars


def _read(template: ChatTemplate):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        table = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        reader, current = None, None
        for batch in batches:
            done = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv", "text", "loss"))):
                if reader is None or conv != current:
                    if reader:
                        done.append(reader.row(current))
                    reader, current = _Reader(template), conv
                reader.add(text, loss)
            if done:
                yield table(done)
        if reader:
            yield table([reader.row(current)])
    return run


def read_conversations(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back from their text alone, one row of counts and digests for each.

    ``turns_sha256`` covers role, line break, text, line break of every turn; ``loss_sha256`` covers the
    unescaped text of the learned segments.
    """
    return (segments.repartition("conv").sortWithinPartitions("conv", "turn_no", "part").select("conv", "text", "loss")
                    .mapInArrow(_read(template), "conv long, n_turns long, turns_sha256 string, loss_chars long, "
                                                 "loss_sha256 string, formatted_chars long"))
