"""Benchmark decontamination: find benchmark passages in training documents with suffix arrays.

Every task turns a bounded run of documents into a suffix array over words and binary-searches all
suffixes of the benchmark items in it. A benchmark too large for one lookup table is searched in blocks,
one narrow step after the other, so documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachkit.llm.texts import ASCII_MARKS, separators, slices, split_words, spread

WINDOW = 10
#: Text of the benchmark that a task holds at a time.
BLOCK_BYTES = 16 << 20
_TABLE = separators(ASCII_MARKS, lower=True)
_FOUND = "doc_id {id}, n_words long, spans array<struct<start: long, length: long>>, items array<string>"


class Probes(NamedTuple):
    """Benchmark windows: ``starts[i]`` and ``lengths[i]`` place window ``i`` of item ``items[i]`` in ``words``."""

    words: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str]


def suffix_array(seq: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``seq`` ordered by the ``depth`` or more symbols from each on (prefix doubling).

    ``seq`` holds small non-negative integers; behind its end counts as smallest. After each doubling only
    the groups that are still tied are sorted again.
    """
    n = seq.size
    order = np.argsort(seq, kind="stable")
    tied, rank, known = np.arange(n), np.empty(n + 1, np.int64), 0
    rank[n] = -1
    keys = seq[order]
    while True:
        head = np.ones(tied.size, bool)
        head[1:] = keys[1:] != keys[:-1]
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(head, np.arange(tied.size), 0))]
        alone = head & np.append(head[1:], True)
        tied = tied[~alone]
        known = max(1, known * 2)
        if known >= depth or not tied.size:
            return order
        at = order[tied]
        keys = rank[at] * (n + 1) + rank[np.minimum(at + known, n)] + 1
        again = np.argsort(keys)
        order[tied], keys = at[again], keys[again]


def _bounds(order: np.ndarray, seq: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int,
            word: np.ndarray) -> np.ndarray:
    """For each range of the suffix array, its first suffix whose symbol at ``depth`` is ``word`` or more."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        less = seq[np.minimum(order[np.minimum(middle, order.size - 1)] + depth, seq.size - 1)] < word
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def _search(words: pa.Array, first: np.ndarray, probes: Probes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word positions and lengths of all windows found, and each (text, item) pair once."""
    coded = words.dictionary_encode()
    n_texts, count = first.size - 1, np.diff(first)
    text_of = np.repeat(np.arange(n_texts), count)
    # Symbol 0 closes every text, so that no match crosses into the next one.
    seq = np.zeros(len(words) + n_texts + 1, np.int64)
    seq[np.arange(len(words)) + text_of] = coded.indices.to_numpy() + 1
    order = suffix_array(seq, int(probes.lengths.max()))
    known = pc.fill_null(pc.index_in(probes.words, value_set=coded.dictionary), -1).to_numpy() + 1
    low, high = np.zeros(probes.starts.size, np.int64), np.full(probes.starts.size, order.size)
    live = np.arange(probes.starts.size)
    for depth in range(int(probes.lengths.max())):
        live = live[(depth >= probes.lengths[live]) | (high[live] > low[live])]
        more = live[depth < probes.lengths[live]]
        word = known[probes.starts[more] + depth]
        start = _bounds(order, seq, low[more], high[more], depth, word)
        end = _bounds(order, seq, start, high[more], depth, word + 1)
        low[more], high[more] = start, np.where(word > 0, end, start)
    live = live[high[live] > low[live]]
    # Equal windows have equal ranges: each range is expanded once, then joined with all its items.
    _, one, group = np.unique(low[live] * (probes.lengths.max() + 1) + probes.lengths[live],
                              return_index=True, return_inverse=True)
    size = (high - low)[live][one]
    at = order[spread(low[live][one], size)]
    lengths = np.repeat(probes.lengths[live][one], size)
    text = np.searchsorted(first[:-1] + np.arange(n_texts), at, side="right") - 1
    pair = np.unique(text * max(1, one.size) + np.repeat(np.arange(one.size), size))
    item_order = np.argsort(group, kind="stable")
    per_group = np.bincount(group, minlength=one.size)
    seen, window = pair // max(1, one.size), pair % max(1, one.size)
    items = probes.items[live][item_order][spread((np.cumsum(per_group) - per_group)[window], per_group[window])]
    both = np.unique(np.repeat(seen, per_group[window]) * len(probes.names) + items)
    return at - text, lengths, both // len(probes.names), both % len(probes.names)


def _find(batch: pa.RecordBatch, text: str, probes: Probes) -> tuple[np.ndarray, np.ndarray, list, list]:
    """Words per text, and for each text the word ranges covered by windows and the items found."""
    words, first = split_words(batch.column(text), _TABLE)
    spans, items = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
    if len(words) and probes.starts.size:
        at, lengths, seen, item = _search(words, first, probes)
        change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + lengths, minlength=len(words) + 1)
        covered = np.cumsum(change)[:-1] > 0
        edge = covered.copy()
        edge[1:] &= ~covered[:-1]
        heads = first[:-1][first[:-1] < len(words)]
        edge[heads] = covered[heads]
        starts = np.flatnonzero(edge)
        total = np.append(0, np.cumsum(covered))
        ends = np.append(starts[1:], len(words))
        sizes = total[ends] - total[starts]
        where = np.searchsorted(first, starts, side="right") - 1
        for t, s, n in zip(where.tolist(), (starts - first[where]).tolist(), sizes.tolist()):
            spans[t].append((s, n))
        for t, i in zip(seen.tolist(), item.tolist()):
            items[t].append(probes.names[i])
    return np.diff(first), spans, items


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, length in sorted(spans):
        if out and start <= out[-1]["start"] + out[-1]["length"]:
            out[-1]["length"] = max(out[-1]["length"], start + length - out[-1]["start"])
        else:
            out.append({"start": start, "length": length})
    return out


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW, item: str = "item_id", text: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> Iterator[Probes]:
    """The windows of all benchmark items, in blocks of about ``block_bytes`` of text.

    Items without an id or without words have no window.
    """
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where(
        "item is not null and text is not null").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    for k in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow()
        words, first = split_words(part.column("text").combine_chunks(), _TABLE)
        count = np.diff(first)
        windows = np.where(count >= window, count - window + 1, np.minimum(count, 1))
        names, index = np.unique(np.array(part.column("item").to_pylist(), object), return_inverse=True)
        yield Probes(words, spread(first[:-1], windows), np.repeat(np.minimum(count, window), windows),
                     np.repeat(index, windows), names.tolist())


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, doc: str = "doc_id",
                        text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where each document repeats benchmark text.

    A window is ``window`` consecutive words of an item (all words of a shorter item). Words are lower-cased
    runs of letters and digits. Returns one row per input row: ``doc_id``, ``n_words``, ``spans`` (the longest
    stretches of words covered by windows, each with its first word and length) and ``items`` (ids, as text,
    of the items found). Null and empty texts have no words; an empty benchmark finds nothing; further
    columns of ``docs`` are left out.
    """
    spark = docs.sparkSession
    found = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"), F.lit(None).cast("long").alias("n_words"),
                        F.expr("cast(null as array<struct<start: long, length: long>>)").alias("spans"),
                        F.expr("cast(null as array<string>)").alias("items"))
    schema = _FOUND.format(id=found.schema["doc_id"].dataType.simpleString()) + ", text string"
    for probes in benchmark_blocks(benchmark, window, text="text", block_bytes=block_bytes) or ():
        shared = spark.sparkContext.broadcast(probes)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                count, spans, items = _find(batch, "text", shared.value)
                before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                rows = [(_merged(s + [(x["start"], x["length"]) for x in old or ()]), sorted({*i, *(was or ())}))
                        for s, i, (old, was) in zip(spans, items, before)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(count, pa.int64()),
                    pa.array([s for s, _ in rows], pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))),
                    pa.array([i for _, i in rows], pa.list_(pa.string())), batch.column("text")],
                    ["doc_id", "n_words", "spans", "items", "text"])

        found = found.mapInArrow(search, schema)
    words = F.size(F.filter(F.split(F.regexp_replace("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "), " "),
                            lambda w: w != ""))
    return found.select("doc_id", F.coalesce("n_words", F.when(F.col("text").isNull(), 0).otherwise(words)).cast("long").alias("n_words"),
                        F.coalesce("spans", F.expr("cast(array() as array<struct<start: long, length: long>>)")).alias("spans"),
                        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.

    Documents with a null or empty text are kept.
    """
    for probes in benchmark_blocks(benchmark, window, block_bytes=block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(probes)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                yield batch.filter(pa.array([not s for s in _find(batch, text, shared.value)[1]], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document how much benchmark text it holds, with a digest of the items found."""
    found = find_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
