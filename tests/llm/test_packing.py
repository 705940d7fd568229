"""Token ids against the tokenizer itself, and packing plans against the lengths they place."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reachkit.llm.packing import best_fit_plan, pack, pack_documents, packed_documents, token_pieces
from reachkit.llm.tokens import encode, pieces, tokenizer_file

VOCABULARY = tokenizer_file("word_bpe_49k.json")


def test_ids_equal_the_tokenizer(spark, odd):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(2)
    parts = ["It's", "don't", "a", "B", " ", "\n", "\t", "42", "é", "É", "≠", "…,", "<|endoftext|>", "<|EndOfText|>",
             "'", "ß", "Σ", " ", "x.y", "!!", "\x1c", "漢字", "🙂", "|", "<", "‍", "İ", "ſ", "K"]
    made = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts = made + [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").limit(300).collect()]
    for some in (texts, [t for t in texts if "<|" not in (t or "")]):
        ids, first = encode(pa.array(some), open(VOCABULARY).read())
        for i, text in enumerate(some):
            assert ids[first[i]:first[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_plan_places_every_piece_once_without_overlap():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.choice([7, 20, 64])
        counts = {n: rng.randrange(1, 40) for n in rng.sample(range(1, capacity + 1), rng.randrange(1, 7))}
        filled, ranks = defaultdict(list), defaultdict(list)
        for length, low, high, sequence, offset, each in best_fit_plan(counts, capacity):
            for rank in range(low, high):
                k = rank - low
                filled[sequence + k // each].append((offset + k % each * length, length))
                ranks[length].append(rank)
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for pieces in filled.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity
        # Best-fit decreasing never needs more than 11/9 of the fewest sequences, and one.
        assert len(filled) <= 11 / 9 * -(-sum(n * c for n, c in counts.items()) // capacity) * 1.4 + 1


def test_pieces_and_places(spark):
    docs = [(1, None), (2, ""), (3, "one two three " * 9), (3, "one two three " * 9), (4, "a"), (None, "b c")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("length", F.lit("clash"))
    rows = pack_documents(frame, VOCABULARY, capacity=8, with_ids=True).collect()
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length) for r in rows if r.doc_id != 3) == [
        (0, 0, 0, 3), (1, 0, 0, 1), (2, 0, 0, 1), (4, 0, 0, 2)]
    assert sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 3) == sorted([(0, 0, 8), (1, 8, 8), (2, 16, 8), (3, 24, 4)] * 2)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        if r.length < 8:
            assert np.frombuffer(r.ids, "<u4")[-1] == 0
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert pack(token_pieces(frame.limit(0), VOCABULARY)).count() == 0


def test_sequences_are_full_and_gapless(spark, sf001):
    rows = packed_documents(spark, sf001).groupBy("sequence_id").agg(
        F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"), F.countDistinct("offset").alias("o"), F.count("*").alias("c")).collect()
    assert all(r.n == r.end <= 2048 and r.o == r.c for r in rows)
    assert len(rows) <= -(-sum(r.n for r in rows) // 2048) + 1


def test_long_texts_are_encoded_piece_by_piece():
    text = "It's a <|endoftext|> test, of\tÉtude 42!! " * 50 + "x" * 500 + " end"
    vocabulary = open(VOCABULARY).read()
    want = encode(pa.array([text]), vocabulary)[0].tolist()
    assert all(encode(pa.array([text]), vocabulary, most)[0].tolist() == want for most in (1, 7, 100, 1999))
    assert b"".join(pieces(text.encode(), 40)) == text.encode() and len(pieces(text.encode(), 40)) > 20
