"""Token sequences written in training order: shards of fixed-size records that can be read from any place.

A keyed permutation gives every sequence its slot in the training order without a shuffle key to sort by or a
list of slots to keep. Slots are dealt out in ranges, one shard each, so record ``s`` stands at a computed place.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from reachkit.llm.storage import stored
from reachkit.llm.texts import slices
from reachkit.llm.tokens import SLICE_BYTES, encode, tokenizer_file
from reachkit.session import new_run_dir

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
#: Records handed on at a time while shards are read.
READ_RECORDS = 512
ROUNDS = 6


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each index (below ``size``) in a permutation of ``range(size)`` that ``key`` chooses.

    A Feistel network permutes the next larger square of a power of two; places past the end are permuted
    again until they fall inside.
    """
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in range(ROUNDS):
            mixed = (right + np.uint64((key + k * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32)) & low
        return left << half | right

    out = once(index.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def id_type(tokenizer: str) -> np.dtype:
    """The narrowest unsigned type that holds every id of a vocabulary file."""
    size = Tokenizer.from_file(tokenizer).get_vocab_size()
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def token_sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Joins the tokens of each partition's documents, each closed by ``end_id``, and cuts them into sequences.

    Returns ``part`` and ``nth`` (the partition and the place in it), ``tokens`` (little-endian ids of ``id_type``),
    ``n_tokens`` and ``doc_ids``. Only a partition's last sequence is shorter; ``end_id`` fills it up. A null
    or empty text is just its end.
    """
    kind = id_type(tokenizer)
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth = TaskContext.get().partitionId(), 0
        ids, owners = np.empty(0, kind), np.empty(0, np.int64)

        def rows(ids: np.ndarray, owners: np.ndarray, count: int) -> pa.RecordBatch:
            texts = [ids[k * length:(k + 1) * length] for k in range(count)]
            held = [np.unique(owners[k * length:(k + 1) * length]) for k in range(count)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * count, pa.int32()), pa.array(range(nth, nth + count), pa.int64()),
                 pa.array([np.append(t, np.full(length - t.size, end_id, kind)).astype(kind).tobytes() for t in texts], pa.binary()),
                 pa.array([t.size for t in texts], pa.int32()), pa.array(held, pa.list_(pa.int64()))],
                ["part", "nth", "tokens", "n_tokens", "doc_ids"])

        for batch in slices(batches, "text", SLICE_BYTES):
            new, first = encode(batch.column("text"), definition.value)
            size = np.diff(first) + 1
            ids = np.append(ids, np.insert(new, first[1:], end_id).astype(kind))
            owners = np.append(owners, np.repeat(batch.column("doc_id").fill_null(-1).to_numpy(), size))
            if count := ids.size // length:
                yield rows(ids, owners, count)
                nth += count
                ids, owners = ids[count * length:], owners[count * length:]
        if ids.size:
            yield rows(ids, owners, 1)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "part int, nth long, tokens binary, n_tokens int, doc_ids array<long>")


def with_slots(sequences: DataFrame, key: int) -> tuple[DataFrame, int]:
    """Adds each stored sequence's ``slot`` in the training order; also returns how many there are."""
    counts = dict(map(tuple, sequences.groupBy("part").count().collect()))  # a number for each partition
    before = np.zeros(max(counts, default=0) + 2, np.int64)
    for part, count in counts.items():
        before[part + 1] = count
    before = np.cumsum(before)
    size = int(before[-1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = before[batch.column("part").to_numpy()] + batch.column("nth").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(permuted(index, size, key))], [*batch.schema.names, "slot"])

    return sequences.mapInArrow(place, StructType([*sequences.schema, StructField("slot", LongType())])), size


def write_shards(placed: DataFrame, size: int, path: str, per_shard: int = SHARD_SEQUENCES) -> None:
    """Writes sequences to ``path``, a file for each range of ``per_shard`` slots, in order of their slots.

    A record is a sequence's tokens and a line feed, so all records of a table have the same length. Spark's
    writer commits each file whole, however often a task is repeated.
    """
    shards = -(-size // per_shard) or 1
    (placed.select(F.col("tokens").cast("string").alias("value"), F.expr(f"cast(slot div {per_shard} as int)").alias("shard"), "slot")
     .repartition(shards, "shard").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").text(path, lineSep="\n"))


def read_shards(spark: SparkSession, path: str, length: int = SEQUENCE_TOKENS, first: int = 0,
                per_shard: int = SHARD_SEQUENCES, token_bytes: int = 2) -> DataFrame:
    """Reads written sequences from slot ``first`` on: ``slot``, ``shard``, ``offset`` in its file and ``tokens``."""
    stride = token_bytes * length + 1

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch.column("shard").to_pylist(), batch.column("content")):
                raw = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, stride)[:, :-1]
                for begin in range(max(0, first - shard * per_shard), len(raw), READ_RECORDS):
                    some = raw[begin:begin + READ_RECORDS]
                    nth = np.arange(begin, begin + len(some))
                    tokens = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(stride - 1), len(some), [None, pa.py_buffer(np.ascontiguousarray(some))])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard * per_shard + nth), pa.array(np.full(nth.size, shard, np.int32)),
                         pa.array(nth * stride), tokens.cast(pa.binary())], ["slot", "shard", "offset", "tokens"])

    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # nothing was written
        files = files.withColumn("shard", F.lit(None).cast("int"))
    return (files.where(F.col("shard") >= first // per_shard).select("shard", "content")
            .mapInArrow(unpack, "slot long, shard int, offset long, tokens binary"))


def write_training_order(spark: SparkSession, data_dir: str, key: int = 20_240_229) -> DataFrame:
    """Write all documents as token sequences in training order; report what each written record holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = tokenizer_file("word_bpe_49k.json")
    sequences = stored(token_sequences(docs, tokenizer), "sequences", "zstd")
    placed, size = with_slots(sequences, key)
    path = new_run_dir(spark, "training_order")
    write_shards(placed, size, path)
    found = read_shards(spark, path, token_bytes=id_type(tokenizer).itemsize).select("slot", "shard", "offset", F.crc32("tokens").alias("tokens_crc32"))
    held = with_slots(sequences.select("part", "nth", "n_tokens", "doc_ids"), key)[0]
    return found.join(held.select("slot", "n_tokens", "doc_ids"), "slot")
