"""Removed passages against a plain pass over the documents in order."""

import random

from pyspark.sql import functions as F

from reachkit.llm.line_dedup import line_dedup_report, remove_repeated_passages


def texts(rng):
    line = lambda: " ".join(rng.choice("abcdefgh") * 3 for _ in range(6))
    shared = [[line() for _ in range(12)] for _ in range(3)]
    out = []
    for i in range(60):
        body = [line() for _ in range(rng.randrange(1, 8))]
        if i % 2:
            at = rng.randrange(len(body) + 1)
            body[at:at] = shared[i % 3]
        out.append("\n".join(body))
    return out + [out[1], None, "", "\n\n\n\n", "same\nsame\nsame\nsame\nsame\nsame"]


def plain(docs):
    """The lines left of each text, by a plain pass over all windows in order."""
    seen, left = set(), {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        full = [i for i, s in enumerate(lines) if s.strip(" \t\n\x0b\f\r")]
        letters = [sum(c.isalpha() for c in lines[i]) for i in full]
        spans = set()
        for k in range(len(full)):
            ends = [e for e in range(k, min(k + 8, len(full))) if sum(letters[k:e + 1]) >= 50]
            begins = [s for s in range(k, max(k - 8, -1), -1) if sum(letters[s:k + 1]) >= 50]
            spans |= {(k, e) for e in ends[:1]} | {(s, k) for s in begins[:1]}
        gone = set()
        for k, e in sorted(spans):
            window = tuple(lines[full[k]:full[e] + 1])
            if window in seen:
                gone |= set(range(full[k] if k else 0, full[e + 1] if e + 1 < len(full) else len(lines)))
            seen.add(window)
        left[doc] = [s for i, s in enumerate(lines) if i not in gone]
    return left


def test_first_occurrence_stays(spark):
    made = list(enumerate(texts(random.Random(9))))
    docs = spark.createDataFrame(made, "doc_id long, text string")
    docs = docs.withColumn("_text", F.lit("clash")).withColumn("_at", F.col("doc_id") * 2)
    want = plain(made)
    got = {r.doc_id: r for r in remove_repeated_passages(docs, count="removed").collect()}
    assert len(got) == docs.count()
    for doc, text in made:
        removed = len((text or "").split("\n")) - len(want[doc])
        left = "\n".join(want[doc]) if removed else text
        assert (got[doc].text, got[doc].removed, got[doc]._at) == (left, removed, doc * 2)
    # Of the thirty passages of twelve lines, all but the first of each kind are gone whole.
    assert sum(r.removed >= 12 for r in got.values()) >= 27
    assert got[60].text == ""


def test_short_passages_are_removed_whole(spark):
    rng = random.Random(4)
    line = lambda: " ".join("".join(rng.choices("abcdefghijkl", k=5)) for _ in range(12))
    docs, want = [], {}
    for n in range(1, 6):
        for blank in ("\n", "\n\n"):
            passage = blank.join(line() for _ in range(n))
            for copy in range(4):
                before, after = line(), line()
                want[len(docs)] = f"{before}\n{after}" if copy else f"{before}\n{passage}\n{after}"
                docs.append((len(docs), f"{before}\n{passage}\n{after}"))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_passages(frame).collect()} == want


def test_short_lines_that_texts_share_stay(spark):
    # Code and dialogue made up for the test.
    texts = ["def root(r):\n    if r < 0:\n        return None\n    return r ** 0.5",
             "def half(r):\n    if r < 0:\n        return None\n    return r / 2",
             "Are you coming?\nYes.\nNo.\nPerhaps later.", "Did it rain?\nYes.\nNo.\nWho can say?",
             "Home\nNews\nAbout us\nWeather", "Home\nNews\nAbout us\nSports", "1\n2\n3\n4\n5", "1\n2\n3\n4\n5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()} == dict(enumerate(texts))


def test_repeated_rows_and_null_ids(spark):
    text = "\n".join(f"line {i} of a passage" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (2, "other\ntext")], "doc_id long, text string")
    rows = [(r.doc_id, r.text) for r in remove_repeated_passages(docs).collect()]
    assert len(rows) == 5 and rows.count((2, "other\ntext")) == 1
    assert sum(t == text for _, t in rows) in (1, 2)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_report(spark, odd):
    rows = line_dedup_report(spark, odd).collect()
    assert len(rows) == 1000 and sum(r.n_removed_lines for r in rows) > 0
