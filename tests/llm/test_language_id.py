"""Held-out accuracy of the language model, and texts without a language."""

from pyspark.sql import functions as F

from reachkit.llm.language_id import fit, identify_languages, predict


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = identify_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    right, n = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 250 and right > 0.97


def test_backoff_and_odd_texts(spark):
    known = spark.createDataFrame([(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"), (3, None, "fr"),
                                   (4, "x", None)], "doc_id long, text string, lang string")
    texts = [(1, "THE garden"), (2, "häuser gartens undder"), (3, None), (4, ""), (5, "12 + 3 = …"), (6, "漢字"), (7, "the " * 50000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("lang_pred", F.lit("clash"))
    got = {r.doc_id: r for r in predict(docs, fit(known)).collect()}
    assert [got[i].lang_pred for i in (1, 3, 4, 5, 7)] == ["en", "und", "und", "und", "en"]
    assert got[2].lang_pred == "de" and got[6].lang_pred in ("de", "en")
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == 0
    assert {r.lang_pred for r in predict(docs, fit(known.limit(0))).collect()} == {"und"}


def test_rare_language_beside_a_very_frequent_one(spark):
    # Made-up words: every "aa" text has words of its own, which would fill the model if entries were ranked together.
    many = spark.range(30_000).selectExpr("id", "concat('ka', id, 'x tolo mera') text", "'aa' lang")
    few = spark.createDataFrame([(-k, "tolo vunu sipi", "bb") for k in range(1, 6)], many.schema)
    model = fit(many.union(few), "id", most=100)
    docs = spark.createDataFrame([(1, "vunu sipi"), (2, "mera tolo")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in predict(docs, model).collect()} == {1: "bb", 2: "aa"}
