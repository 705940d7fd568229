"""Arrow helpers shared by the text operators: bounded slices of a batch and exact word splitting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
WHITE_SPACE = b"\x09\x0a\x0b\x0c\x0d"
#: ASCII characters other than digits and letters.
ASCII_MARKS = bytes(c for c in range(128) if not chr(c).isalnum())
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SLICE_BYTES = 8 << 20


def separators(marks: bytes, lower: bool) -> bytes:
    """A byte table that turns every byte of ``marks`` into a space and, if asked, A-Z into a-z."""
    return bytes(SPACE if c in marks else LOWER[c] if lower else c for c in range(256))


class Words(NamedTuple):
    """The words of a run of texts: ``first[i]`` is the index of the first word of text ``i``."""

    values: pa.LargeBinaryArray
    first: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Byte offsets of the texts (from 0) and their UTF-8 bytes on end; a null text is empty."""
    flat = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(flat):
        return np.zeros(1, np.int64), b""
    at = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    return at - at[0], bytes(memoryview(data)[at[0]:at[-1]]) if data is not None else b""


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Splits texts at the bytes that ``table`` maps to a space; words never span two texts."""
    at, data = utf8(texts)
    raw = np.frombuffer(data.translate(table), np.uint8)
    inside = raw != SPACE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < raw.size]
    begins[heads] = inside[heads]
    letters = raw[inside]
    offsets = np.append(np.flatnonzero(begins[inside]), letters.size).astype(np.int64)
    values = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), offsets.size - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return Words(values, np.searchsorted(np.flatnonzero(begins), at))


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with at most ``most`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            done = size[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(size, done + most, side="right")))
            yield batch.slice(row, end - row)
            row = end


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i], starts[i] + 1, ...`` of ``lengths[i]`` places each, on end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
