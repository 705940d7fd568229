"""Quality rules as a ledger: every rule is evaluated once and leaves a bit; policies are masks over the bits.

Changing a policy, comparing two or asking what a single rule costs reads the ledger, never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

#: Characters of scripts that put no spaces between words, and how many of them make a word on average. The range
#: passes over most other characters before the slower look at their script.
UNSPACED = r"[\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]]"
UNSPACED_WORD = 2
#: Words by white space, and those that unspaced scripts hold besides.
_ALL_WORDS = f"(n_words + n_unspaced / {UNSPACED_WORD})"

#: Rules by name, in the order of their bits; each is true for a document that fails it.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "word_length": "word_chars < 2 * n_words or word_chars - n_unspaced > 15 * n_words",
    "symbols": f"2 * n_symbols > {_ALL_WORDS}",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "too_short": f"{_ALL_WORDS} < 50",
}
BASE = ("too_few_words", "repeated_words")
_SHAPE = ("repeated_words", "word_length", "symbols", "repeated_lines")
#: Versions of the policy: the rules that reject a document. Length alone rejects none, as books are long;
#: ``too_many_words`` is only recorded. The third also keeps texts in scripts without spaces between words.
POLICIES = {1: BASE, 2: ("too_few_words", *_SHAPE), 3: ("too_short", *_SHAPE)}
SPACED = 2
LATEST = max(POLICIES)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


#: Three-word windows of an array column by hash; null for fewer than three words.
_WINDOW = "xxhash64(get(_words, {0}), get(_words, {0} + 1), get(_words, {0} + 2))"


def _with_repeated_windows(rows: DataFrame) -> DataFrame:
    """Adds ``_repeated``: the starts, in order, of the three-word windows that a text has twice or more.

    Half of each window's hash and its place share one number, as plain numbers sort much faster than pairs.
    Neighbours with equal halves are then compared by their whole hashes.
    """
    half = F.expr(f"""sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) ->
        shiftleft(shiftright({_WINDOW.format("i")}, 32), 32) | i))""")
    near = F.expr(f"""sort_array(transform(filter(_half, (w, i) -> shiftright(w, 32) = shiftright(get(_half, i + 1), 32)
        or shiftright(w, 32) = shiftright(get(_half, i - 1), 32)),
        w -> struct({_WINDOW.format("cast(w & 4294967295 as int)")} as window, cast(w & 4294967295 as int) as at)))""")
    repeated = F.expr("""sort_array(transform(filter(_near, (w, i) -> w.window = get(_near, i - 1).window
        or w.window = get(_near, i + 1).window), w -> w.at))""")
    return (rows.withColumn("_half", half).withColumn("_near", near).drop("_half", "_words")
            .withColumn("_repeated", repeated).drop("_near"))


def measure(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and its measurements, all taken from the whole text.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` the words inside three-word windows found twice or more, ``n_unspaced`` the
    characters of scripts without spaces between words. A null text has no words and no lines; other columns are
    left out.
    """
    rows = docs.select(F.col(doc).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.select("doc_id", "_text", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), "").alias("_words"),
                       F.filter(F.split("_text", "\n"), lambda s: F.trim(s, F.lit(WHITE_SPACE)) != "").alias("_lines"))
    rows = rows.select("doc_id", F.size("_words").cast("long").alias("n_words"),
                       F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                       F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       F.regexp_count("_text", F.lit(UNSPACED)).cast("long").alias("n_unspaced"),
                       F.size("_lines").cast("long").alias("n_lines"),
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), "_words")
    rows = _with_repeated_windows(rows)
    covered = F.expr("""aggregate(_repeated, struct(0L as n, -3 as last),
        (s, at) -> struct(s.n + least(3, at - s.last) as n, at as last), s -> s.n)""")
    rows = rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_repeated")
    # A generator of one row: filters on measurements stay above it and don't compute them once more.
    return rows.select("doc_id", F.inline(F.array(F.struct(*rows.columns[1:]))))


def ledger(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements of each document and ``failed``, with a bit for every rule that it fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measure(docs, doc, text).withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def kept(policy: int = LATEST) -> Column:
    """True where a ledger row passes every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: int = LATEST) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and those that fail no other rule of it."""
    rules = spark_rules(entries.sparkSession, policy)
    within = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    patterns = entries.groupBy(within.alias("pattern")).count()
    hit = F.col("pattern").bitwiseAND(F.col("bit")) != 0
    # At most one pattern for each combination of rules, and one row for each rule.
    return (rules.join(F.broadcast(patterns), hit, "left").groupBy("rule")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only_this")))


def spark_rules(spark: SparkSession, policy: int) -> DataFrame:
    return spark.createDataFrame([(r, mask((r,))) for r in POLICIES[policy]], "rule string, bit long")


def passing(docs: DataFrame, policy: int = LATEST, text: str = "text") -> DataFrame:
    """The documents that pass the policy, with all their columns; measured in place, without a join."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), F.col(text).alias("text"))
    return ledger(row).where(kept(policy)).select("doc_id.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents and say which to keep, counting words by white space alone."""
    entries = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (F.col("failed").bitwiseAND(F.lit(mask(BASE))) != 0).alias("base_failed"),
                          kept(SPACED).alias("kept"), "failed", "n_lines")
