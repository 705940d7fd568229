"""Benchmark windows found in documents, against a plain search of every window in every text."""

import hashlib
import random
import re

import numpy as np

from reachkit.llm.decontamination import benchmark_overlap, find_benchmark_text, remove_contaminated, suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, window):
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(window, len(p))
            probes = {tuple(p[i:i + size]) for i in range(len(p) - size + 1)} if p else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in probes:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(5)
    for _ in range(50):
        seq = np.array([rng.randrange(3) for _ in range(rng.randrange(1, 60))])
        got = suffix_array(seq, seq.size)
        assert got.tolist() == sorted(range(seq.size), key=lambda i: seq[i:].tolist())


def test_hits_equal_plain_search(spark):
    rng = random.Random(1)
    draw = lambda n: " ".join(rng.choice(["a", "B", "c3", "É", "ab"]) + rng.choice(["", "", ",", "\n"]) for _ in range(n))
    items = [(i, draw(rng.randrange(1, 12))) for i in range(12)] + [(3, draw(6)), (40, ""), (41, None), (42, "--")]
    docs = [(i, draw(rng.randrange(0, 60))) for i in range(80)] + [(100, None), (101, ""), (102, "..."), (103, items[5][1])]
    frame, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = plain(docs, items, 5)
    for block_bytes in (1 << 20, 60):
        rows = find_benchmark_text(frame, bench, window=5, block_bytes=block_bytes).collect()
        got = {r.doc_id: (r.n_words, sum(s.length for s in r.spans), r["items"]) for r in rows}
        assert got == want
        clean = remove_contaminated(frame.withColumn("items", frame.doc_id), bench, window=5, block_bytes=block_bytes)
        assert sorted(r.doc_id for r in clean.collect()) == sorted(d for d, (_, hit, _) in want.items() if not hit)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted(map(tuple, find_benchmark_text(docs, none).collect())) == [(1, 2, [], []), (2, 0, [], [])]
    assert find_benchmark_text(docs.limit(0), docs.selectExpr("doc_id item_id", "text")).count() == 0
    assert remove_contaminated(docs, none).count() == 2


def test_report_on_stored_tables(spark, odd):
    rows = {r.doc_id: r for r in benchmark_overlap(spark, odd).collect()}
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{odd}/{name}.parquet").select(
        "doc_id" if name == "documents" else "item_id", "text").collect()]
    want = plain(read("documents")[:300], read("benchmark"), 10)
    assert any(hit for _, hit, _ in want.values())
    for doc, (n, hit, found) in want.items():
        r = rows[doc]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(found), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
