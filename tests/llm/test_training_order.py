"""The keyed permutation, and an exact round trip of token sequences through written shards."""

import numpy as np
from pyspark.sql import functions as F

from reachkit.llm.tokens import tokenizer_file
from reachkit.llm.training_order import (permuted, read_shards, token_sequences, with_slots, write_shards,
                                         write_training_order)


def test_permutation():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        got = permuted(np.arange(size), size, 7)
        assert sorted(got.tolist()) == list(range(size))
    assert permuted(np.arange(1000), 1000, 7).tolist() != permuted(np.arange(1000), 1000, 8).tolist()
    assert abs(np.corrcoef(np.arange(4096), permuted(np.arange(4096), 4096, 1))[0, 1]) < 0.1


def test_round_trip(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(60).repartition(3, "doc_id").withColumn("part", F.lit("clash"))
    sequences = token_sequences(docs, tokenizer_file("word_bpe_49k.json"), length=64).cache()
    placed, size = with_slots(sequences, 5)
    want = {r.slot: bytes(r.tokens) for r in placed.collect()}
    assert sorted(want) == list(range(size)) and size > 100
    write_shards(placed, size, f"{scratch}/out", per_shard=50)
    assert {r.slot: bytes(r.tokens) for r in read_shards(spark, f"{scratch}/out", 64, per_shard=50).collect()} == want
    assert sorted(r.slot for r in read_shards(spark, f"{scratch}/out", 64, first=77, per_shard=50).collect()) == list(range(77, size))
    assert sequences.where("n_tokens < 64").count() <= 3


def test_report(spark, odd):
    rows = write_training_order(spark, odd).collect()
    assert len({d for r in rows for d in r.doc_ids}) == 1000
    assert all(r.offset == r.slot % 4096 * 4097 for r in rows)


def test_no_documents(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("false")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert write_training_order(spark, scratch).count() == 0
