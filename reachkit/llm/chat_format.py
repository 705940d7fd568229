"""Chat formatting: conversations become training text with the spans that the loss is taken on."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from reachkit.llm.templates import Render, compile_template

TEMPLATE = ("{% for turn in turns %}<|im_start|>{{ turn.role | line }}\n{% if turn.role == 'assistant' %}"
            "{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}"
            "<|im_end|>\n{% endfor %}")
#: A conversation's text is cut between turns into parts of about so many characters.
PART_CHARS = 1 << 20
_PARTS = "part int, text string, trained array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """Breaks up ``<|`` with a backslash, so that no text can hold a control token."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def line(text: str) -> str:
    """Escapes a text that has to stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unline(text: str) -> str:
    """Undoes ``line``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from batch.slice(at, 1000).to_pylist()


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Formats each conversation (``conv_id``; ``turn``, ``role``, ``text``) with a template.

    Turns are taken in the order of ``turn`` (nulls first), equal ones by role and text; null roles and texts
    are empty. Returns ``conv_id``, ``part``, ``text`` and ``trained``, the ranges of characters written inside
    generation blocks. Long conversations are read and written as a stream, in several parts. Other columns
    are left out. Output is sorted by conversation and part within partitions, each conversation in one.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template, {"escape": escape, "line": line})
        for conv, rows in groupby(_rows(batches), lambda r: r["conv_id"]):
            yield from _parts(run, conv, ({"role": r["role"] or "", "text": r["text"] or ""} for r in rows), schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    schema = pa.schema([("conv_id", pa.int64() if kind == "bigint" else pa.string() if kind == "string" else pa.int32()),
                        ("part", pa.int32()), ("text", pa.string()),
                        ("trained", pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))])
    return ordered.mapInArrow(render, f"conv_id {kind}, {_PARTS}")


def _parts(run: Render, conv: object, turns: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Renders one conversation, holding one part of it at a time."""
    texts: list[str] = []
    spans: list[dict] = []
    size = part = 0

    def write(text: str, trained: bool) -> None:
        nonlocal size
        if trained and text:
            spans.append({"start": size, "end": size + len(text)})
        texts.append(text)
        size += len(text)

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": conv, "part": part, "text": "".join(texts), "trained": spans}], schema)

    for _ in run({"turns": turns}, write):
        if size >= PART_CHARS:
            yield row()
            texts.clear(), spans.clear()
            size, part = 0, part + 1
    if texts or not part:
        yield row()


def read_back(formatted: DataFrame) -> DataFrame:
    """Reads conversations back from text in the default format: turns, trained text and their digests.

    ``formatted`` must come straight from ``format_conversations``, whose order it relies on.
    """
    turn = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv, parts in groupby(_rows(batches), lambda r: r["conv_id"]):
            turns, loss, n_turns, n_loss, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for part in parts:
                n_chars += len(part["text"])
                for m in turn.finditer(part["text"]):
                    turns.update(f"{unline(m[1])}\n{unescape(m[2])}\n".encode())
                    n_turns += 1
                for span in part["trained"]:
                    text = unescape(part["text"][span["start"]:span["end"]])
                    loss.update(text.encode())
                    n_loss += len(text)
            rows.append((conv, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars))
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def check_formatting(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reports what can be read back from the text."""
    return read_back(format_conversations(turns))
