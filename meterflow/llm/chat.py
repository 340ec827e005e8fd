"""Chat formatting that can be read back exactly.

A turn is rendered as ``<|im_start|>role``, a line break, its text,
``<|im_end|>`` and a line break. Each rendered turn is parsed again and compared
with its source. Where they differ, or where text would put a control string
into the output, the turn is rendered with escapes: every ``<`` followed by any
backslashes and ``|`` gets one more backslash. The parser takes one away.

Missing roles and texts are empty ones. Turns with the same number follow in the
order of their rendered text; repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.DOTALL)
_CONTROL = re.compile(r"<\|[^<>|\s]*\|>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turn(rendered: str) -> tuple[str, str] | None:
    """Role and text of one rendered turn, or None if it isn't exactly one turn."""
    turn = _TURN.fullmatch(rendered)
    if not turn or any(map(_CONTROL.search, turn.groups())):
        return None
    role, text = map(unescape, turn.groups())
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role), text


def render_turn(role: str, text: str) -> str:
    """The turn as plain as it can be read back."""
    plain = f"{START}{role}\n{text}{END}\n"
    if parse_turn(plain) == (role, text):
        return plain
    role_line = role.replace("\\", "\\\\").replace("\n", "\\n")
    escaped = f"{START}{escape(role_line)}\n{escape(text)}{END}\n"
    if parse_turn(escaped) != (role, text):
        raise ValueError(f"a turn can't be read back: {escaped[:200]!r}")
    return escaped


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted``; a conversation's turns in order, joined, are its formatted text."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [render_turn(r, t) for r, t in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], pa.array(turns, pa.string())], ["conv_id", "turn", "formatted"])

    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    return rows.mapInArrow(render, "conv_id long, turn long, formatted string")


class _Digest:
    """What is read back from one conversation, turn by turn, in constant memory."""

    def __init__(self):
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        role, text = parse_turn(formatted)
        self.turns += 1
        self.chars += len(formatted)
        self.all.update(f"{role}\n{text}\n".encode())
        if role == "assistant":
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def values(self) -> list:
        return [self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars]


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss mask, parsed from ``format_turns``.

    The loss mask covers the texts of assistant turns. Turns stream through in
    order, so a conversation of any length takes constant memory.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, text in zip(batch["conv_id"].to_pylist(), batch["formatted"], strict=True):
                if state is None or conv_id != current:
                    if state:
                        done.append([current, *state.values()])
                    current, state = conv_id, _Digest()
                state.add(text.as_py())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip([current, *state.values()], schema, strict=True)], schema=schema)

    in_order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return in_order.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
