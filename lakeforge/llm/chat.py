"""Conversations as training text in turn-aligned windows under a token budget.

A turn is written ``### role: text</turn>`` and a line break.  Backslashes in
front of control strings inside roles and texts keep the marks unambiguous and
can be taken back.  A window starts with the conversation's system turn and a
limited stretch of the turns before it, then takes new turns while the budget
lasts.  Only assistant texts that are new in a window are learning targets, so
each is learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tokens import encoder
from lakeforge.session import ship_package

TARGET = "assistant"
END = "</turn>"
_CONTROL = re.compile(r"\\|</turn>|##")
_TURN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)
_WINDOW = pa.schema({"conv_id": pa.int64(), "window": pa.int64(), "text": pa.string(), "n_tokens": pa.int64(), "n_repeated": pa.int64(),
                     "targets": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))})
WINDOW = ("conv_id long, window long, text string, n_tokens long, n_repeated long, "
          "targets array<struct<start: long, end: long>>")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:] if m[0] != "\\" else "\\\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: ":" if m[1] == "c" else m[1], text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn's line and where its text lies in it."""
    head = f"### {escape(role).replace(':', chr(92) + 'c')}: "
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def read_turns(window: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(window)]


def _windows(conv_id: int | None, turns: Iterable[tuple[str, str, int]], budget: int, history: int) -> Iterator[dict]:
    """Windows over ``turns`` (role, text, tokens).  Holds no more turns than a window does."""
    system, recent, new = None, deque(), []
    sum_recent = sum_new = number = 0

    def window() -> dict:
        repeated = ([system] if number and system else []) + (list(recent) if number else [])
        text, targets = [], []
        at = 0
        for i, (role, body, _) in enumerate(repeated + new):
            line, start, end = format_turn(role, body)
            if i >= len(repeated) and role == TARGET:
                targets.append({"start": at + start, "end": at + end})
            text.append(line)
            at += len(line)
        return {"conv_id": conv_id, "window": number, "text": "".join(text), "n_repeated": len(repeated), "targets": targets,
                "n_tokens": sum(t[2] for t in repeated + new)}

    for turn in turns:
        held = (system[2] if number and system else 0) + (sum_recent if number else 0)
        if new and held + sum_new + turn[2] > budget:
            yield window()
            recent.extend(t for t in new if t is not system)
            sum_recent = sum(t[2] for t in recent)
            while recent and sum_recent > history:
                sum_recent -= recent.popleft()[2]
            new, sum_new, number = [], 0, number + 1
            while recent and (system[2] if system else 0) + sum_recent + turn[2] > budget:
                sum_recent -= recent.popleft()[2]
        if system is None and not number and not new and turn[0] == "system":
            system = turn
        new.append(turn)
        sum_new += turn[2]
    if new:
        yield window()


def _format(batches: Iterator[pa.RecordBatch], path: str, budget: int, history: int) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            roles = [r or "" for r in batch.column("role").to_pylist()]
            # Marks and escapes count too, so the line is encoded as it will be written.
            lines = encoder(path).encode([format_turn(role, text)[0] for role, text in zip(roles, texts, strict=True)])
            for conv_id, role, text, ids in zip(batch.column("conv_id").to_pylist(), roles, texts, lines, strict=True):
                yield conv_id, (role, text, len(ids) // 4)

    waiting = []
    for conv_id, turns in groupby(rows(), key=lambda row: row[0]):
        for window in _windows(conv_id, (turn for _, turn in turns), budget, history):
            waiting.append(window)
            if len(waiting) == 500:
                yield pa.RecordBatch.from_pylist(waiting, schema=_WINDOW)
                waiting = []
    yield pa.RecordBatch.from_pylist(waiting, schema=_WINDOW)


def chat_windows(conversations: DataFrame, path: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as windows of at most ``budget`` tokens.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``n_tokens``,
    ``n_repeated`` (leading turns that an earlier window held) and ``targets``
    (code points of the texts to learn).  A turn longer than the budget has a
    window of its own with the system turn.  Null roles and texts are empty;
    turns with the same number come by role, then text; repeated rows are
    repeated turns; rows without ``conv_id`` form one conversation.  A
    conversation is streamed through one task, however long it is.
    """
    ship_package(conversations.sparkSession)
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .mapInArrow(lambda b: _format(b, path, budget, history), WINDOW)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    windows = (row for batch in batches for row in batch.to_pylist())
    rows = []
    for conv_id, own in groupby(windows, key=lambda w: w["conv_id"]):
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted = 0
        for window in own:
            for role, text in read_turns(window["text"])[window["n_repeated"]:]:
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for target in window["targets"]:
                text = unescape(window["text"][target["start"]:target["end"]])
                learned.update(text.encode())
                loss_chars += len(text)
            formatted += len(window["text"])
        rows.append({"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                     "loss_sha256": learned.hexdigest(), "formatted_chars": formatted})
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What ``chat_windows`` output holds of each conversation, read back from its text and targets.

    Needs the windows in the order and partitions that ``chat_windows`` gives.
    """
    return windows.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
