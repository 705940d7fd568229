"""Measurements against a plain count in Python, and policies over the ledger."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reachkit.llm.quality_rules import POLICIES, ablation, kept, ledger, mask, passing, quality_report


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_measurements_equal_plain_counts(spark, odd):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "b", "🙂", "é#", " ", " ", "\n", "\t", "\x0b", " ", "\r", "<"], k=rng.randrange(60)))
             for _ in range(500)] + [None, "", " \n\n ", "a a a a", "x " * 5000]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    stored = spark.read.parquet(f"{odd}/documents.parquet")
    for docs in (made, stored):
        want = {r.doc_id: plain(r.text) for r in docs.select("doc_id", "text").collect()}
        got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in ledger(docs).collect()}
        assert got == want
    for r in quality_report(spark, odd).collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_policies_and_ablation(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    entries = ledger(docs).cache()
    rows = entries.select("failed", kept(1).alias("one"), kept(2).alias("two")).collect()
    assert all(r.one == (r.failed & mask(POLICIES[1]) == 0) and r.two <= r.one for r in rows)
    costs = {r.rule: (r.n_failed, r.n_only_this) for r in ablation(entries, 2).collect()}
    for rule in POLICIES[2]:
        others = mask(POLICIES[2]) & ~mask((rule,))
        failing = [r.failed for r in rows if r.failed & mask((rule,))]
        assert costs[rule] == (len(failing), sum(f & others == 0 for f in failing))
    left = passing(docs, 2)
    assert left.columns == docs.columns and left.count() == sum(r.two for r in rows)
    assert passing(docs.limit(0)).count() == 0


def test_long_texts_and_unspaced_scripts_pass(spark):
    rng = random.Random(3)
    word = lambda letters, n: "".join(rng.choices(letters, k=n))
    book = "\n".join(" ".join(word("abcdefghijklmnop", 6) for _ in range(12)) for _ in range(9000))
    chinese = "\n".join(word([chr(c) for c in range(0x4E00, 0x5E00)], 40) + "。" for _ in range(20))
    thai = "\n".join(" ".join(word([chr(c) for c in range(0x0E01, 0x0E2F)], 35) for _ in range(4)) for _ in range(20))
    mixed = " ".join(word("abcdefgh", 5) for _ in range(60)) + "\n" + chinese
    unbroken = " ".join(word("abcdefgh", 40) for _ in range(80))
    docs = spark.createDataFrame(list(enumerate([book, chinese, thai, mixed, unbroken, chinese[:30]])), "doc_id long, text string")
    assert {r.doc_id for r in passing(docs).collect()} == {0, 1, 2, 3}
    failed = {r.doc_id: r.failed for r in ledger(docs).collect()}
    assert failed[0] == mask(("too_many_words",)) and failed[4] == mask(("word_length",))


def test_report_counts_words_by_white_space_alone(spark, scratch):
    chinese = "".join(chr(0x4E00 + k * 7 % 3000) for k in range(400))
    text = " ".join(chinese[k:k + 20] for k in range(0, 400, 20))
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    row = quality_report(spark, scratch).first()
    assert (row.n_words, row.base_failed, row.kept) == (20, True, False)
    assert passing(spark.read.parquet(f"{scratch}/documents.parquet")).count() == 1
