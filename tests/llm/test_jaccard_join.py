"""Near-duplicate groups against all pairs compared directly."""

import random
import re

from reachkit.llm.components import components
from reachkit.llm.jaccard_join import near_duplicate_groups, near_duplicates, one_of_each


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain(docs):
    sets, root = {d: shingles(t) for d, t in docs}, {d: d for d, _ in docs}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    where = {}
    for d, s in sets.items():
        for x in s:
            where.setdefault(x, []).append(d)
    for d, s in sets.items():
        for e in {e for x in s for e in where[x] if e > d}:
            if 180 * len(s & sets[e]) >= 80 * (len(s) + len(sets[e])):
                a, b = sorted((find(d), find(e)))
                root[b] = a
    return {d: (len(s), find(d)) for d, s in sets.items()}


def made(rng):
    draw = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(n)]
    docs = []
    for size in (1, 3, 5, 12, 40, 90):
        base = draw(size)
        for _ in range(40):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                text[rng.randrange(len(text))] = rng.choice(draw(3))
            docs.append(" ".join(text[:rng.choice([size, size, size - 1, size * 9 // 10])]).upper())
    return docs + [None, "", " \n", *(" ".join(draw(30)) for _ in range(60))]


def test_components(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    label = {n: n for link in links for n in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: c for n, c in label.items() if n in linked}


def test_groups_equal_all_pairs(spark):
    texts = made(random.Random(6))
    order = list(range(len(texts)))
    random.Random(7).shuffle(order)
    docs = list(zip(order, texts))
    frame = spark.createDataFrame([(d, t, "clash") for d, t in docs], "doc_id long, text string, node string").repartition(3)
    rows = near_duplicates(frame).collect()
    want = plain(docs)
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    kept = one_of_each(frame).collect()
    assert sorted(r.doc_id for r in kept) == sorted({c for _, c in want.values()})


def test_long_sets_on_both_sides_of_a_bitmap_size(spark):
    rng = random.Random(9)
    base = [str(rng.randrange(10**6)) for _ in range(1080)]
    docs = [(i, " ".join(base[:n])) for i, n in enumerate((1080, 1000, 870, 860, 700, 690, 560))]
    docs += [(9, " ".join(base[:600] + [w + "x" for w in base[600:]])), (10, " ".join(base[:1000] + base[:1000]))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame).collect()} == plain(docs)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark, odd).collect()}
    assert got == plain(docs)
