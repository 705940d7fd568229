"""Removed bytes against a plain search with a dictionary of all 100-byte strings."""

import random

from reachkit.llm import suffix_dedup
from reachkit.llm.suffix_dedup import remove_repeated_strings


def plain(docs):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        out[doc] = (len(raw), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(raw, gone) if not g))
    return out


def made(rng):
    draw = lambda n: "".join(rng.choice("ab é") for _ in range(n))
    shared = [draw(n) for n in (90, 100, 130, 400)]
    texts = [draw(rng.randrange(200)) + rng.choice(shared)[:rng.choice([99, 100, 500])] + draw(rng.randrange(200)) for _ in range(120)]
    return texts + [None, "", "x" * 99, "x" * 100, "y" * 5000, shared[3], shared[3], shared[3] * 3]


def test_removed_bytes_equal_plain_search(spark, monkeypatch):
    texts = made(random.Random(3))
    ids = list(range(len(texts)))
    random.Random(4).shuffle(ids)
    docs = list(zip(ids, texts))
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, piece int").repartition(3)
    want = plain(docs)
    get = lambda: {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(frame).collect()}
    assert get() == want
    assert remove_repeated_strings(frame.limit(0)).count() == 0


def test_small_shards_find_the_same(monkeypatch):
    import pyarrow as pa
    rng = random.Random(5)
    base = [bytes(rng.choices(b"ab", k=120)) for _ in range(3)]
    rows = [{"key": 1, "doc_id": i, "start": 0, "n": 21, "bytes": rng.choice(base)} for i in range(50)]
    batch = pa.RecordBatch.from_pylist(rows)
    names = ["doc_id", "start", "length"]
    read = lambda: sorted(tuple(r.values()) for b in suffix_dedup._repeats(iter([batch]), names) for r in b.to_pylist())
    whole = read()
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 500)
    assert read() == whole and len(whole) == 47


def test_stored_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert got == plain(rows)


def test_texts_without_id_stay_whole(spark):
    docs = spark.createDataFrame([(None, "ab" * 90 + "c"), (None, "x" * 150), (7, "x" * 150)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeated_strings(docs).collect())
    assert rows == [(0, 150, 0), (0, 181, 0), (7, 150, 149)]
