"""Hard negatives for embedding training: rows of other labels that score almost as high as a true match.

Every vector is rotated and coded by its signs, one bit for each dimension; what a code leaves over is coded again.
Each code is stored with its vector's alignment to it, so counting the bits in which two codes differ estimates an
inner product. What no code covers bounds the error, by the Cauchy-Schwarz inequality. Only rows whose interval
reaches the scores in question are scored exactly, in integers.

Anchors go out in blocks of a fixed size, and every row meets every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachkit.llm.storage import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Components of this size and more have no exact scores.
LARGEST = 1 << 20
#: Sign codes of each vector; another one leaves about 0.6 of the error.
CODES = 5
#: Anchors sent to all tasks at once, with about 1 kB each at 64 dimensions.
ANCHORS_AT_ONCE = 8192
#: Anchors and rows compared at once in a task.
ANCHORS_TOGETHER = 64
ROWS_TOGETHER = 2048
#: Pairs scored at once.
PAIRS_TOGETHER = 1 << 13


class Vectors(NamedTuple):
    """Vectors of whole numbers with their codes: signs by vector, code and 64-bit word, and alignments by code.

    ``rest`` is the length of what the codes leave over, ``size`` the length of the vector.
    """

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    bits: np.ndarray
    weight: np.ndarray
    rest: np.ndarray
    size: np.ndarray

    def part(self, some: slice) -> Vectors:
        return Vectors(*[column[some] for column in self])


def coded(values: np.ndarray, codes: int = CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``bits``, ``weight``, ``rest`` and ``size`` of vectors (see ``Vectors``)."""
    dims = values.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))
    left = values @ turn
    size = np.sqrt((left ** 2).sum(1))
    signs = np.zeros((len(left), codes, -(-dims // 64) * 64), bool)
    weight = np.empty((len(left), codes))
    for k in range(codes):
        signs[:, k, :dims] = left > 0
        weight[:, k] = np.abs(left).mean(1)
        left -= np.where(left > 0, 1.0, -1.0) * weight[:, k, None]
    return np.packbits(signs, axis=2).view(np.uint64), weight, np.sqrt((left ** 2).sum(1)), size


def estimated(anchors: Vectors, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of all inner products, by anchor and row, and how far from them the true ones can be."""
    dims, found = rows.values.shape[1], np.zeros((anchors.size.size, rows.size.size))
    for i in range(anchors.weight.shape[1]):
        for j in range(rows.weight.shape[1]):
            apart = sum(np.bitwise_count(anchors.bits[:, i, word, None] ^ rows.bits[:, j, word]).astype(np.int32)
                        for word in range(rows.bits.shape[2]))
            found += (dims - 2 * apart) * (anchors.weight[:, i, None] * rows.weight[:, j])
    # With a = coded a + rest a, the part of <a, r> that codes miss is <a, rest r> + <rest a, r> - <rest a, rest r>.
    error = anchors.size[:, None] * rows.rest + anchors.rest[:, None] * (rows.size + rows.rest)
    return found, error * (1 + 1e-9) + 1e-3


class Best:
    """For each slot (an anchor with a range of scores) the best rows so far: highest score, then smallest id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int) -> None:
        self.low, self.high, self.most = low, high, most
        self.slot, self.score, self.ids = (np.empty(0, np.int64) for _ in range(3))
        self.least = low.astype(float)  # a row below this can't enter any more

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = np.append(self.slot, slot), np.append(self.score, score), np.append(self.ids, ids)
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        nth = np.arange(slot.size) - np.searchsorted(slot, slot)
        kept = order[nth < self.most]
        self.slot, self.score, self.ids = slot[nth < self.most], score[kept], ids[kept]
        full = slot[nth == self.most - 1]
        self.least.reshape(-1)[full] = np.maximum(self.low.reshape(-1)[full], score[order[nth == self.most - 1]])


def compare(anchors: Vectors, rows: Vectors, best: Best, same: bool) -> int:
    """Enters the rows of the same (or of another) label that are among the best for a slot; returns those scored."""
    scored, slots = 0, best.low.shape[1]
    for begin in range(0, anchors.ids.size, ANCHORS_TOGETHER):
        some = anchors.part(slice(begin, begin + ANCHORS_TOGETHER))
        found, error = estimated(some, rows)
        right = (some.labels[:, None] == rows.labels) == same
        if same:
            right &= some.ids[:, None] != rows.ids
        bounds = slice(begin, begin + some.ids.size)
        reached = np.zeros_like(right)
        for k in range(slots):
            reached |= (found + error >= best.least[bounds, k, None]) & (found - error <= best.high[bounds, k, None])
        a, r = np.nonzero(right & reached)
        score = np.empty(a.size, np.int64)
        for k in range(0, a.size, PAIRS_TOGETHER):
            pairs = slice(k, k + PAIRS_TOGETHER)
            score[pairs] = np.einsum("ij,ij->i", some.values[a[pairs]], rows.values[r[pairs]])
        scored += a.size
        for k in range(slots):
            inside = (score >= best.low[begin + a, k]) & (score <= best.high[begin + a, k])
            best.add((begin + a[inside]) * slots + k, score[inside], rows.ids[r[inside]])
    return scored


def _unpacked(batch: pa.RecordBatch) -> Vectors:
    read = lambda name, kind, *shape: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(batch.num_rows, *shape)
    bits = read("bits", np.uint64, -1)
    weight = read("weight", np.float64, -1)
    values = read("values", np.int32, -1).astype(np.int64)
    return Vectors(batch.column("id").to_numpy(), batch.column("label").to_numpy(), values, bits.reshape(batch.num_rows, weight.shape[1], -1),
                   weight, batch.column("rest").to_numpy(), batch.column("size").to_numpy())


def index(vectors: DataFrame, anchor: Column, codes: int = CODES, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """The rows that can be compared, as whole numbers with their codes; ``anchor`` says which are anchors.

    Left out are rows with a null label or id, without a vector, with a null, endless or huge component, or with
    another number of dimensions than most rows have.
    """
    fits = lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)) & ~F.isnan(x)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", fits))
    common = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = common.dims if common else 1

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("values").flatten().to_numpy().reshape(-1, dims)
                bits, weight, rest, size = coded(values.astype(float), codes)
                packed = [pa.array([row.tobytes() for row in part], pa.binary()) for part in (values, bits, weight)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *packed, pa.array(rest), pa.array(size)],
                                                 ["id", "label", "anchor", "values", "bits", "weight", "rest", "size"])

    whole = F.transform("v", lambda x: F.floor(x * SCALE).cast("int")).alias("values")
    return rows.where(F.size("v") == dims).select("id", "label", "anchor", whole).mapInArrow(
        code, "id long, label long, anchor boolean, values binary, bits binary, weight binary, rest double, size double")


def _best_rows(rows: DataFrame, anchors: Vectors, low: np.ndarray, high: np.ndarray, most: int, same: bool) -> DataFrame:
    """The best ``most`` rows of each slot over the whole table: ``slot``, ``score``, ``id`` and ``rank`` from 1."""
    known = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, *bounds = known.value
        best = Best(*bounds, most)
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS_TOGETHER):
                compare(mine, _unpacked(batch.slice(begin, ROWS_TOGETHER)), best, same)
        yield pa.RecordBatch.from_arrays([pa.array(best.slot), pa.array(best.score), pa.array(best.ids)], ["slot", "score", "id"])

    found = rows.mapInArrow(search, "slot long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine(vectors: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 5, least: int = 80,
         vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its best matches, the best rows of other labels that score a little less.

    ``anchor`` is true for the rows to use as anchors. A score is the inner product of the vectors in 256ths, rounded down. An
    anchor's positives are its best other rows of its label; negatives score from ``least`` percent of the positive's
    score up to that score. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. See ``index`` for rows left out. An id that stands in
    several rows is one anchor, but each of its rows can be a match.
    """
    spark = vectors.sparkSession
    rows = stored(index(vectors, anchor, vec_id=vec_id, label=label, vector=vector), "index")
    asked = stored(rows.where("anchor").dropDuplicates(["id"]), "anchors")
    blocks = -(-asked.count() // ANCHORS_AT_ONCE)
    found = []
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow().combine_chunks()
        if not some.num_rows:
            continue
        anchors = _unpacked(some.to_batches()[0])
        ends = np.iinfo(np.int64)
        every = np.full((anchors.ids.size, 1), ends.max)
        # A few rows for each anchor of the block.
        matches = _best_rows(rows, anchors, -every, every, n_positives, True).toPandas()
        low, high = (np.full((anchors.ids.size, n_positives), end) for end in (ends.max, ends.min))  # empty ranges
        at = matches["slot"].to_numpy(), matches["rank"].to_numpy() - 1
        score = matches["score"].to_numpy()
        low[at], high[at] = -(-least * score // 100), score
        negatives = _best_rows(rows, anchors, low, high, n_negatives, False)
        pairs = spark.createDataFrame(pa.table({
            "slot": pa.array(at[0] * n_positives + at[1], pa.int64()), "anchor_id": pa.array(anchors.ids[at[0]], pa.int64()),
            "positive_id": pa.array(matches["id"], pa.int64()), "positive_score": pa.array(score, pa.int64())}))
        found.append(stored(negatives.join(pairs, "slot").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives"))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, found)
