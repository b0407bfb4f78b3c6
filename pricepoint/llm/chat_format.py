"""Conversations of several record layouts as one training text with a loss mask."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

# Control strings that common chat templates give a meaning, this one's included.
CONTROL = re.compile(r"\\|</?s>|\[/?INST\]|<\|")
TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: Any, at: str = "") -> set[str]:
    """Paths of all leaves below ``value``; the items of a list share one path."""
    if isinstance(value, dict):
        return {path for key, below in value.items() for path in field_paths(below, f"{at}.{key}" if at else key)}
    if isinstance(value, list):
        return {path for below in value for path in field_paths(below, at + "[]")}
    return {at}


def fingerprint(paths: set[str]) -> str:
    """A short hash of a record's layout."""
    return xxhash.xxh64_hexdigest("\n".join(sorted(paths)))


def _listed(turns: str, role: str, text: str) -> tuple[str, dict]:
    return fingerprint({f"{turns}[].{role}", f"{turns}[].{text}"}), {"turns": turns, "role": role, "text": text}


def _fields(**roles: str) -> tuple[str, dict]:
    return fingerprint(set(roles)), {"fields": roles}


# How to read each known layout: a list of turns, or one field for each turn with its role.
LAYOUTS = dict([
    _listed("messages", "role", "content"),
    _listed("conversations", "from", "value"),
    _listed("turns", "speaker", "text"),
    _fields(prompt="user", response="assistant"),
    _fields(prompt="user", completion="assistant"),
    _fields(question="user", answer="assistant"),
    _fields(instruction="user", output="assistant"),
    _fields(system="system", prompt="user", response="assistant"),
    _fields(instruction="system", input="user", output="assistant"),
])


TOP_FIELDS = {name for layout in LAYOUTS.values() for name in layout.get("fields", [layout.get("turns")])}


def layout_paths(record: dict) -> set[str]:
    """The field paths that tell the layout: those of fields that no layout has, such as an id, don't count."""
    return field_paths({name: value for name, value in record.items() if name in TOP_FIELDS}) if TOP_FIELDS & record.keys() \
        else field_paths(record)


def as_text(value: Any) -> str:
    """Null is empty; numbers and other values are written as JSON."""
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def canonical_turns(record: dict, layout: dict) -> list[tuple[str, str]] | None:
    """``(role, text)`` of each turn in order, or None if a turn is no object."""
    if "fields" in layout:
        return [(role, as_text(record[field])) for field, role in layout["fields"].items()]
    turns = record[layout["turns"]]
    if not all(isinstance(turn, dict) for turn in turns):
        return None
    turns = [(as_text(turn.get(layout["role"])), as_text(turn.get(layout["text"]))) for turn in turns]
    return [(ROLE_NAMES.get(role, role), text) for role, text in turns]


def escape(text: str) -> str:
    """``text`` with a backslash inside each control string."""
    return CONTROL.sub(lambda found: f"{found[0][0]}\\{found[0][1:]}", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of a conversation, and the character spans of what the assistant says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        before, said = f"<|role|>{escape(role)}<|text|>", escape(text)
        at += len(before)
        if role == "assistant":
            spans.append((at, at + len(said)))
        parts += [before, said, "<|end|>\n"]
        at += len(said) + len(parts[-1])
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`format_turns` wrote."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_chats(records: DataFrame) -> DataFrame:
    """Training texts of conversations whose JSON records differ in layout.

    ``records`` has ``conv_id`` and ``record``.  The hash of a record's nested
    field paths picks its layout from ``LAYOUTS``; fields that no layout has
    don't count.  Null texts are empty, and other values are written as JSON.

    Returns ``conv_id``, ``layout`` (the hash), ``formatted`` and ``loss_spans``
    (``start``, ``end`` in characters of ``formatted``), one row for each
    record.  A record that is null, no JSON object, of an unknown layout or with a turn that is no object has
    null ``formatted`` and no spans, so that it can be found by its hash.  An
    object with an empty list of turns gives an empty text.
    """

    def convert(text: str | None) -> tuple[str | None, str | None, list]:
        try:
            record = json.loads(text or "null")
        except ValueError:
            return None, None, []
        if not isinstance(record, dict):
            return None, None, []
        for name in ("messages", "conversations", "turns"):
            if record.get(name) == [] and layout_paths(record) == set():
                return fingerprint({name}), "", []
        key = fingerprint(layout_paths(record))
        turns = canonical_turns(record, LAYOUTS[key]) if key in LAYOUTS else None
        return (key, None, []) if turns is None else (key, *format_turns(turns))

    def batches(of: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in of:
            keys, texts, masks = zip(*(convert(text.as_py()) for text in batch.column(1))) if batch.num_rows else ((),) * 3
            masks = [[{"start": a, "end": b} for a, b in mask] for mask in masks]
            yield pa.record_batch([batch.column(0), pa.array(keys, pa.string()), pa.array(texts, pa.string()),
                                   pa.array(masks, spans)], ["conv_id", "layout", "formatted", "loss_spans"])

    return records.select(F.col("conv_id").cast("long"), "record").mapInArrow(
        batches, "conv_id long, layout string, formatted string, loss_spans array<struct<start:int,end:int>>")
