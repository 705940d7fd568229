"""Best-fit packing of tokenised documents into training sequences, planned on the length histogram.

The plan needs only how many pieces there are of each length, at most one number per possible length, so
best-fit runs over counts on Spark's driver whatever the size of the corpus. Documents then take their
places by a join on length and rank within length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachkit.llm.storage import stored
from reachkit.llm.texts import slices
from reachkit.llm.tokens import SLICE_BYTES, encode, tokenizer_file

SEQUENCE_TOKENS = 2048
#: Pieces of one length that are ranked together in a task.
RANKED_TOGETHER = 20_000
_PLAN = "length long, first_rank long, last_rank long, first_sequence long, first_offset long, per_sequence long"


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, end_id: int = 0, with_ids: bool = False,
                 doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenises documents, ends each with ``end_id`` and cuts those over ``most`` ids into pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``, the checksum of the ids as
    little-endian 32-bit numbers; ``with_ids`` adds those bytes as ``ids``. A null or empty text is just its end.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, first = encode(batch.column("text"), definition.value)
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            first = first + np.arange(first.size)
            rows, columns = [], [[] for _ in names[1:]]
            for row, (begin, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                for piece, at in enumerate(range(begin, end, most)):
                    raw = ids[at:min(at + most, end)].tobytes()
                    rows.append(row)
                    for column, value in zip(columns, (piece, at - begin, len(raw) // 4, zlib.crc32(raw), raw)):
                        column.append(value)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], names)

    rows = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places pieces of given lengths into as few sequences of ``capacity`` as best-fit decreasing needs.

    A row ``(length, first_rank, last_rank, first_sequence, first_offset, per_sequence)`` places the pieces of
    one length with these ranks (from 0, last excluded): ``per_sequence`` of them on end in each sequence.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {capacity: []}  # by tokens left: first sequence, how many
    left, used = [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            need = counts[length] - rank
            k = bisect.bisect_left(left, length)
            free = left[k] if k < len(left) else capacity
            each = free // length
            if k < len(left):
                first, many = room[free].pop()
                if not room[free]:
                    del room[free], left[k]
            else:
                first, many = used, -(-need // each)
                used += many
            full = min(many, need // each)
            # All sequences of a group take the same number of pieces; one more takes what remains.
            take, each = (full, each) if full else (1, need)
            if full < many and many > take:
                _leave(room, left, free, first + take, many - take)
            plan.append((length, rank, rank + take * each, first, capacity - free, each))
            _leave(room, left, free - each * length, first, take)
            rank += take * each
    return plan


def _leave(room: dict[int, list[tuple[int, int]]], left: list[int], free: int, first: int, many: int) -> None:
    if free:
        if not room.get(free):
            room[free] = []
            bisect.insort(left, free)
        room[free].append((first, many))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to token pieces (see ``token_pieces``) of 1 to ``capacity`` tokens.

    ``pieces`` is read several times and should be stored. Sequences have no gaps. Repeated rows get a place each.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), _PLAN)
    groups = -(-sum(counts.values()) // RANKED_TOGETHER) or 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = (dealt.groupBy("length", "_group").count()
              .select("length", "_group", F.sum("count").over(Window.partitionBy("length").orderBy("_group")).alias("_up_to"), "count")
              .select("length", "_group", (F.col("_up_to") - F.col("count")).alias("_before")))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (dealt.withColumn("_place", F.row_number().over(order) - 1).join(before, ["length", "_group"])
              .withColumn("_rank", F.col("_before") + F.col("_place")))
    # The plan has a few rows for each possible length, whatever the size of the corpus.
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("_rank") >= F.col("first_rank"))
                         & (F.col("_rank") < F.col("last_rank"))).drop(plan["length"])
    nth = F.col("_rank") - F.col("first_rank")
    return placed.select(*pieces.columns, (F.col("first_sequence") + F.expr("(_rank - first_rank) div per_sequence")).alias("sequence_id"),
                         (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenises documents and packs them into sequences: one row per piece with its place."""
    return pack(stored(token_pieces(docs, tokenizer, capacity, with_ids=with_ids), "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
