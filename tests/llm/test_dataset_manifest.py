"""Roots and proofs against a plain tree in Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reachkit.llm import dataset_manifest
from reachkit.llm.dataset_manifest import FIELDS, verify_copy

digest = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(nodes):
    """The root, and for each leaf its siblings up to there, as (before, after)."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, where):
            run = at // 8 * 8
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 8])))
        nodes, where = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)], [at // 8 for at in where]
    return nodes[0], paths


def plain(rows, changed):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees[name] = plain_tree([plain_leaf(r) for r in groups[name]])
    root, tops = plain_tree([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        for row, path in zip(groups[name], trees[name][1]):
            fold = plain_leaf(changed(row))
            for before, after in path + top:
                fold = digest(before, fold, after)
            out.append((row[0], plain_leaf(row), trees[name][0], root, digest(*[b + a for b, a in path + top]), fold, fold == root))
    return sorted(out, key=str)


def rows(n, langs, seed):
    rng = random.Random(seed)
    return [(k, rng.choice([None, "web", ""]), rng.choice(langs), rng.choice([None, k]), rng.choice([None, "", "Été 🙂", f"Text {k}"]))
            for k in rng.sample(range(-50, 5000), n)]


@pytest.mark.parametrize("made", [
    rows(1, ["en"], 1), rows(9, [None, "en"], 2), rows(700, [None, "", "en", "de", "é"], 3), rows(600, ["en"], 4),
    rows(40, [f"l{k}" for k in range(30)], 5), [*rows(20, ["en"], 6), *rows(20, ["en"], 6), (None, None, None, None, None)]])
def test_equal_to_a_plain_tree(spark, made):
    docs = spark.createDataFrame(made, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    odd = F.pmod("doc_id", F.lit(2)) == 1
    got = verify_copy(docs.withColumn("tree", F.lit("clash")), {"text": F.when(odd, F.lower("text")).otherwise(F.col("text"))})
    lowered = lambda r: (*r[:4], r[4].lower() if r[0] is not None and r[0] % 2 and r[4] else r[4])
    assert sorted(map(tuple, got.collect()), key=str) == plain(made, lowered)


def test_many_stored_levels(spark, monkeypatch):
    monkeypatch.setattr(dataset_manifest, "STEP", 1)
    monkeypatch.setattr(dataset_manifest, "SPAN", 8)
    made = rows(600, ["en", "de", None], 7) + [(9999, None, "fr", 1, "alone")]
    docs = spark.createDataFrame(made, "doc_id long, source string, lang string, n_chars long, text string")
    assert sorted(map(tuple, verify_copy(docs, {}).collect()), key=str) == plain(made, lambda r: r)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert verify_copy(docs, {}).count() == 0 and len(FIELDS) == 5
