"""Token ids of whole texts, with each distinct word encoded once and remembered."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reachkit.llm.texts import WHITE_SPACE, spread, utf8

#: Words that a worker remembers, about 200 bytes each; a full memory is emptied.
REMEMBERED = 400_000
#: Bytes of text encoded at once. Encoding takes up to 30 times as much memory.
SLICE_BYTES = 2 << 20


def _kind(c: int) -> int:
    """Kinds of bytes between which a text may be cut: white space, letters, digits, marks.

    Bytes of other alphabets, apostrophes and the marks of control tokens are 4: what touches them stays whole.
    """
    if c == 32 or c in WHITE_SPACE:
        return 0
    if c >= 128 or chr(c) in "'<|>":
        return 4
    return 1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3


_KINDS = bytes(map(_kind, range(256)))
_SPACE = re.compile(rb"[\x09-\x0d ]")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes words with a tokenizer that drops white space and case and keeps letters, digits and marks apart."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        merge, rest = self.tokenizer.model.tokenize, []
        for word in words:
            text = word.decode()
            if text.isascii() and text.isalpha() and text.islower():  # needs no normalising or splitting
                self.known[word] = np.array([t.id for t in merge(text)], "<u4").tobytes()
            else:
                rest.append(text)
        for text, coded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[text.encode()] = np.array(coded.ids, "<u4").tobytes()

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit numbers."""
        if new := [w for w in words if w not in self.known]:
            self.learn(new)
            if any(w not in self.known for w in words):  # the memory was emptied
                self.learn([w for w in words if w not in self.known])
        return [self.known[w] for w in words]


encoder = functools.lru_cache(maxsize=1)(WordEncoder)


def split(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Cuts texts where no token can span; returns the parts and the index of each text's first part."""
    at, data = utf8(texts)
    kind = np.frombuffer(data.translate(_KINDS), np.uint8)
    # Control tokens are matched before case is dropped.
    raw = np.frombuffer(data if b"<|" in data else data.lower(), np.uint8)
    inside = kind != 0
    begins = inside.copy()
    before, after = kind[:-1], kind[1:]
    begins[1:] &= (before == 0) | ((before != after) & (before != 4) & (after != 4))
    heads = at[:-1][at[:-1] < raw.size]
    begins[heads] = inside[heads]
    letters = raw[inside]
    offsets = np.append(np.flatnonzero(begins[inside]), letters.size).astype(np.int64)
    parts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), offsets.size - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return parts, np.searchsorted(np.flatnonzero(begins), at)


def pieces(text: bytes, most: int) -> list[bytes]:
    """Cuts a text before white space into pieces of about ``most`` bytes; a longer run without any stays whole."""
    found, begin = [], 0
    while len(text) - begin > most and (cut := _SPACE.search(text, begin + most)):
        found.append(text[begin:cut.start()])
        begin = cut.start()
    return [*found, text[begin:]]


def encode(texts: pa.Array, definition: str, most: int = SLICE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts on end, and the offset of each text's first id; a null text has none.

    ``definition`` is the JSON text of a tokenizer as ``WordEncoder`` needs it. A single text of over ``most``
    bytes is encoded piece by piece.
    """
    if len(texts) == 1 and texts[0].is_valid and len(cut := pieces(texts[0].as_buffer().to_pybytes(), most)) > 1:
        ids = np.concatenate([encode(pa.array([piece.decode()]), definition, len(piece))[0] for piece in cut])
        return ids, np.array([0, ids.size])
    words, first = split(texts)
    coded = words.dictionary_encode()
    ids = encoder(definition).encode(coded.dictionary.to_pylist())
    size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat, at = np.frombuffer(b"".join(ids), "<u4"), coded.indices.to_numpy()
    total = np.append(0, np.cumsum(size[at]))
    return flat[spread((np.cumsum(size) - size)[at], size[at])], total[first]
