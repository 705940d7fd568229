"""The recursion and its expected counts against a plain pass over single words, and scores against plain counts."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reachkit.llm import language_model as lm


def random_model(rng):
    part = lambda *shape: (w := rng.random(shape) + 0.05) / w.sum(-1, keepdims=True)
    return lm.Model(part(lm.STATES), part(lm.STATES, lm.STATES), rng.random((lm.CLASSES + 1, lm.STATES)) * 3 + 0.01)


def plain_pass(kinds, model):
    """Log likelihood and expected counts of one text, word by word."""
    forward, logs = [model.start], 0.0
    for kind in kinds:
        now = forward[-1] @ model.move * model.factor[kind]
        logs += math.log(now.sum())
        forward.append(now / now.sum())
    later, move, uses = np.ones(lm.STATES), np.zeros((lm.STATES, lm.STATES)), np.zeros((lm.CLASSES + 1, lm.STATES))
    for at in range(len(kinds) - 1, -1, -1):
        here = forward[at + 1] * later
        uses[kinds[at]] += here / here.sum()
        pairs = forward[at][:, None] * model.move * (model.factor[kinds[at]] * later)
        move += pairs / pairs.sum()
        later = model.move @ (model.factor[kinds[at]] * later)
        later /= later.sum()
    start = model.start * later
    return logs, lm.Counts(start / start.sum(), move, uses)


def test_runs_give_the_exact_recursion():
    rng = np.random.default_rng(5)
    model = random_model(rng)
    size = np.array([1, 64, 65, 700, 3, 128, 1])
    kinds = rng.integers(0, lm.CLASSES + 1, size.sum())
    texts = np.split(kinds, np.cumsum(size)[:-1])
    want = [plain_pass(text, model) for text in texts]
    assert np.allclose(lm.log_gain(kinds, size, model), [logs for logs, _ in want])
    for got, *parts in zip(lm.expected(kinds, size, model), *[counts for _, counts in want]):
        assert np.allclose(got, sum(parts), rtol=1e-4, atol=1e-6)


def test_passes_raise_the_likelihood():
    rng = np.random.default_rng(6)
    size = np.full(80, 100)
    kinds = np.concatenate([rng.integers(1, 40, 100) + 40 * (k % 4) for k in range(80)])
    share = np.bincount(kinds, minlength=lm.CLASSES) / kinds.size
    model, last = random_model(rng), -math.inf
    for _ in range(6):
        model = lm.fitted(lm.expected(kinds, size, model), share)
        total = lm.log_gain(kinds, size, model).sum()
        assert total > last
        last = total
    assert np.allclose(share @ model.factor[:-1], 1)
    assert last > 0


def texts():
    rng = np.random.default_rng(2)
    words = [[f"{a}{b}{end}" for a in "bcdfg" for b in "aeiou"] for end in ("ing", "ung", "ent", "ado")]
    made = [" ".join(rng.choice(words[k % 4], 1 + k * 7 % 200)) for k in range(300)]
    return [*made, None, "", " \n\t ", "BING bing\x0bBinG", "unseen words only", "é" * 400, *made[:2]]


def test_scores_equal_plain_counts(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").withColumn("block", F.lit("clash"))
    rows = {r.doc_id: r for r in lm.score(docs.repartition(3), F.col("doc_id") % 5 != 4).collect()}
    tokens = {k: [*(w for w in re.split(r"[\x20\x09-\x0D]+", (t or "").lower()) if w), " "] for k, t in enumerate(texts())}
    counts = Counter(w for k, ws in tokens.items() if k % 5 != 4 for w in ws)
    n, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(tokens)
    for k, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (distinct + 1))) for w in ws)
        got = rows[k]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert math.isclose(got.base_score, base, rel_tol=1e-9)
    held_out = [r for k, r in rows.items() if k % 5 == 4 and k < 300]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.3 * sum(r.n_tokens for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    assert sorted((r.n_tokens, r.n_known, r.score) for r in lm.score(docs, F.lit(False)).collect()) == [(1, 0, 0), (1, 0, 0), (3, 0, 0)]
    assert lm.score(docs.limit(0), F.lit(True)).count() == 0


def test_long_texts_are_split_piece_by_piece(spark, monkeypatch):
    text = "some words of a long text " * 400
    import pyarrow as pa
    whole = lm._coded(pa.array([text]))
    monkeypatch.setattr(lm, "SPLIT_BYTES", 100)
    cut = lm._coded(pa.array([text]))
    assert whole[0].take(pa.array(whole[1])).to_pylist() == cut[0].take(pa.array(cut[1])).to_pylist()
    assert whole[2].tolist() == cut[2].tolist()
