"""Line de-duplication: passages that occur more than once in the corpus are removed.

A passage is a run of lines with enough letters in it, so short lines that many texts share, as in code, menus or
dialogue, stay. It is found by windows: from each line on, and from each line back, the fewest lines that hold
enough letters. A longer passage is the union of its windows, so it is found whole, wherever it stands and whatever
lines are around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
#: Letters that a passage has at least, about ten words; letters also count where no spaces part words.
PASSAGE_LETTERS = 50
#: Lines within which a passage has so many letters.
WINDOW_LINES = 8
_ENOUGH = rf"^(?:[^\p{{L}}]*+\p{{L}}){{{PASSAGE_LETTERS}}}"


def _letters(line: Column) -> Column:
    """The letters of a line, counted no further than a passage needs."""
    return F.when(line.rlike(_ENOUGH), PASSAGE_LETTERS).otherwise(F.length(F.regexp_replace(line, r"\P{L}+", "")))


def _reach(letters: Column) -> Column:
    """How many of the first elements it takes to get enough letters; 0 where they are too few."""
    add = lambda s, x: F.when(s["n"] < PASSAGE_LETTERS, F.struct((s["n"] + x).alias("n"), (s["lines"] + 1).alias("lines"))).otherwise(s)
    return F.aggregate(letters, F.struct(F.lit(0).alias("n"), F.lit(0).alias("lines")), add,
                       lambda s: F.when(s["n"] >= PASSAGE_LETTERS, s["lines"]).otherwise(0))


def _windows(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """One row for each window: ``_at`` and ``_size``, the lines that go with it, and ``_key``, a digest of its text.

    Blank lines go with the line before them, those at the start of a text with the first line. Between the lines
    of a window they are part of its text.
    """
    rows = docs.select(F.col(doc).alias("_doc"), F.xxhash64(text).alias("_version"), F.split(text, "\n").alias("_lines"))
    rows = (rows.withColumn("_marks", F.transform("_lines", lambda s: F.sha2(s, 256)))
            .withColumn("_full", F.filter(F.transform("_lines", lambda s, i: F.when(F.trim(s, F.lit(WHITE_SPACE)) != "", i)),
                                          lambda i: i.isNotNull()))
            .withColumn("_letters", F.transform("_full", lambda i: _letters(F.get("_lines", i)))))

    def both_ways(_, k: Column) -> Column:
        """Windows from line ``k`` on and back, each as ``16 * its first line + its lines``."""
        first = F.greatest(k - (WINDOW_LINES - 1), F.lit(0))
        on = F.transform(F.array(_reach(F.slice("_letters", k + 1, WINDOW_LINES))), lambda n: F.when(n > 0, k * 16 + n))
        back = F.transform(F.array(_reach(F.reverse(F.slice("_letters", first + 1, k - first + 1)))),
                           lambda n: F.when(n > 0, (k - n + 1) * 16 + n))
        # A line with enough letters is its own window, both ways.
        return F.when(F.get("_letters", k) >= PASSAGE_LETTERS, F.array(k * 16 + 1)).otherwise(F.concat(on, back))

    def window(code: Column) -> Column:
        k, lines = F.floor(code / 16).cast("int"), code % 16
        at = F.get("_full", k)
        start = F.when(k == 0, 0).otherwise(at)
        marks = F.slice("_marks", at + 1, F.get("_full", k + lines - 1) - at + 1)
        return F.struct(start.alias("_at"), (F.coalesce(F.get("_full", k + lines), F.size("_lines")) - start).alias("_size"),
                        F.unhex(F.sha2(F.array_join(marks, ""), 256)).alias("_key"))

    found = F.array_distinct(F.array_compact(F.flatten(F.transform("_full", both_ways))))
    # The outer form, as Spark would filter on the windows below their steps and digest each text once more.
    return rows.select("_doc", "_version", F.inline_outer(F.transform(found, window))).where("_key is not null")


def repeated_passages(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document with repeats, ``_repeats``: first line and number of lines of the windows that occur earlier.

    The first occurrence (smallest id, then place) stays. SHA-256 digests stand for the windows' bytes.
    """
    rows = _windows(docs, doc, text)
    known = rows.groupBy("_key").agg(F.count("*").alias("n"), F.min(F.struct("_doc", "_version", "_at")).alias("_first")).where("n > 1")
    # As a new value, the key is dealt once more before the join, and Spark can then split a very common one over tasks.
    known = known.select(F.concat("_key", F.lit(b"")).alias("_known"), "_first")
    again = rows.join(known, F.col("_key") == F.col("_known")).where(~F.struct("_doc", "_version", "_at").eqNullSafe(F.col("_first")))
    return again.groupBy("_doc", "_version").agg(F.collect_set(F.struct("_at", "_size")).alias("_repeats"))


def remove_repeated_passages(docs: DataFrame, doc: str = "doc_id", text: str = "text", count: str | None = None) -> DataFrame:
    """Removes passages that occur earlier in the corpus or in the same text; keeps every row and its columns.

    The first occurrence of every passage stays. A document whose passages are all repeats ends up with an empty
    text. Null and empty texts stay as they are, and so do repeated lines with few letters around them. Repeated
    rows (same id and text) count as one document. ``count`` names an added column with the number of lines removed.
    """
    repeats = repeated_passages(docs, doc, text)
    joined = docs.join(repeats, docs[doc].eqNullSafe(repeats["_doc"]) & (F.xxhash64(docs[text]) == repeats["_version"]), "left")
    rows = joined.withColumn("_lines", F.when(F.col("_repeats").isNotNull(), F.split(docs[text], "\n")))
    gone = F.flatten(F.transform("_repeats", lambda w: F.sequence(w["_at"], w["_at"] + w["_size"] - 1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone)
    rows = rows.withColumn("_left", F.when(F.col("_lines").isNotNull(), F.transform(left, lambda i: F.get("_lines", i))))
    changed = F.col("_repeats").isNotNull()
    # A generator of one row: filters on the new text stay above it and don't cut the text once more.
    new = F.struct(F.when(changed, F.array_join("_left", "\n")).otherwise(F.col(text)).alias("_new"),
                   F.when(changed, F.size("_lines") - F.size("_left")).otherwise(0).cast("long").alias("_count"))
    rows = rows.select(*[docs[c] for c in docs.columns if c != text], F.inline(F.array(new)))
    columns = [F.col("_new").alias(text) if c == text else docs[c] for c in docs.columns]
    return rows.select(*columns, *([F.col("_count").alias(count)] if count else []))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from all documents; report the lines removed and a digest of the text left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    left = remove_repeated_passages(docs, count="n_removed_lines")
    return left.select("doc_id", "n_removed_lines", F.length("text").cast("long").alias("n_chars_left"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
