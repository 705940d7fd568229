"""Removal of repeated byte strings: what a text shares with an earlier one, 100 bytes or more at a time.

Equal strings must meet in one task, but shipping every suffix of the corpus is out of the question. Each
100-byte string is therefore filed under its lowest-hashed 48-byte piece, which equal strings have in common.
Neighbouring strings with one piece form a snippet. Snippets whose piece occurs once are dropped, and equal
snippets are found by their hashes alone. Only snippets that differ around a common piece go to shards, where
suffix arrays find equal strings as neighbours with a common prefix of 100 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reachkit.llm.few_ids import matching, with_maybe
from reachkit.llm.storage import stored
from reachkit.llm.suffix_arrays import common_prefixes, induced_suffix_array
from reachkit.llm.texts import slices, spread, utf8

LEAST_BYTES = 100
PIECE_BYTES = 48
#: Strings with their piece at up to so many places go to a shard together; they have all other bytes in common.
PART_STARTS = 8
#: Text in one suffix array.
SHARD_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on."""
    value = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)
    value ^= value >> np.uint64(31)
    value, length, out, at = value, 1, None, 0
    while length <= size:  # doubles the length covered; the binary digits of size say which to join
        if size & length:
            part = value[at:]
            out = part if out is None else (out[:part.size] * np.uint64(0xD6E8FEB86659FD93)) ^ part[:out.size]
            at += length
        following = value[length:]
        value = (value[:following.size] * np.uint64(_BASE)) ^ (following >> np.uint64(7)) ^ (following << np.uint64(57))
        length *= 2
    return out ^ (out >> np.uint64(29))


def _snippets(texts: pa.Array) -> list[np.ndarray]:
    """Runs of neighbouring 100-byte strings filed under one piece.

    Returns each run's text, first start, number of starts, the place of the piece behind the first start, and
    hashes of the piece and of all bytes of the run.
    """
    at, data = utf8(texts)
    count = np.maximum(0, np.diff(at) - LEAST_BYTES + 1)
    if not count.sum():
        return [np.empty(0, np.int64)] * 6
    hashes = _piece_hashes(np.frombuffer(data, np.uint8), PIECE_BYTES)
    low = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(hashes.size, dtype=np.uint64)
    reach, width = LEAST_BYTES - PIECE_BYTES + 1, 1
    while 2 * width <= reach:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if reach > width:
        low = np.minimum(low[:width - reach], low[reach - width:])
    starts = spread(at[:-1], count)
    piece = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(count.size), count)
    first = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])))
    n = np.diff(np.append(first, starts.size))
    begin, piece, text, view = starts[first], piece[first], text[first], memoryview(data)
    whole = [xxh64_intdigest(view[a:b]) for a, b in zip(begin.tolist(), (begin + n + LEAST_BYTES - 1).tolist())]
    return [text, begin - at[text], n, piece - begin, hashes[piece].view(np.int64), np.array(whole, np.uint64).view(np.int64)]


def _parts(doc_id: int, raw: bytes, places: list[dict]) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Cuts a document's snippets so that all strings of a part, here and elsewhere, have the bytes of its key."""
    for place in places:
        start, n, behind = place["start"], place["n"], place["behind"]
        for part in range((behind - n + 1) // PART_STARTS, behind // PART_STARTS + 1):
            last = start + behind - part * PART_STARTS
            first = last - PART_STARTS + 1
            key = xxh64_intdigest(raw[last:first + LEAST_BYTES], part) - 2**63
            first, last = max(first, start), min(last, start + n - 1)
            yield doc_id, first, last - first + 1, key, raw[first:last + LEAST_BYTES]


def _equal_strings(data: bytes, starts: np.ndarray) -> np.ndarray:
    """For each start, in order, whether the 100 bytes from it also stand at an earlier start."""
    text = np.frombuffer(data, np.uint8)
    order = induced_suffix_array(text)
    group = np.cumsum(common_prefixes(text, order, LEAST_BYTES) < LEAST_BYTES)
    nth = np.full(text.size, starts.size)
    nth[starts] = np.arange(starts.size)
    first = np.full(text.size + 1, starts.size)
    np.minimum.at(first, group, nth[order])
    group_of = np.empty(text.size, np.int64)
    group_of[order] = group
    return first[group_of[starts]] < np.arange(starts.size)


def _repeats(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among parts that come sorted by key, document and start.

    Of a key with more text than one shard holds, only parts with a string not seen before are kept for
    comparison with the next ones.
    """
    def judge(rows: list[dict], old: int) -> tuple[pa.RecordBatch, list[dict]]:
        data = b"".join(r["bytes"] for r in rows)
        count = np.array([r["n"] for r in rows])
        size = np.array([len(r["bytes"]) for r in rows])
        owner = np.repeat(np.arange(len(rows)), count)
        begin = np.cumsum(size) - size
        starts = spread(begin, count)
        repeated = _equal_strings(data, starts)
        fresh = np.bincount(owner[~repeated], minlength=len(rows)) > 0
        hit = np.flatnonzero(repeated & (owner >= old))
        edge = np.append(True, (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0))[:hit.size]
        first = hit[edge]
        length = np.diff(np.append(np.flatnonzero(edge), hit.size))
        out = pa.RecordBatch.from_arrays([
            pa.array([rows[k]["doc_id"] for k in owner[first].tolist()], pa.int64()),
            pa.array(np.array([r["start"] for r in rows], np.int64)[owner[first]] + starts[first] - begin[owner[first]]),
            pa.array(length + LEAST_BYTES - 1)], names)
        return out, [r for r, new in zip(rows, fresh.tolist()) if new and r["key"] == rows[-1]["key"]]

    rows: list[dict] = []
    old = held = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            for row in batch.slice(at, 1000).to_pylist():
                rows.append(row)
                held += len(row["bytes"])
                if held >= SHARD_BYTES:
                    out, rows = judge(rows, old)
                    old, held = len(rows), 0
                    yield out
    if len(rows) > old:
        yield judge(rows, old)[0]


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``length``) covered by 100-byte strings that also start earlier.

    Earlier is in a document with a smaller id, or before in the same one. Ranges may overlap.
    """
    columns = ["doc_id", "start", "n", "behind", "piece", "snippet", "known"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            text, start, n, behind, piece, snippet = _snippets(batch.column("text"))
            doc = batch.column("doc_id").to_numpy()[text]
            # Copies of a snippet in this very batch are known for what they are; they need not meet at its piece.
            order = np.lexsort((start, doc, snippet, piece))
            known = np.zeros(text.size, bool)
            known[order[1:]] = (piece[order[1:]] == piece[order[:-1]]) & (snippet[order[1:]] == snippet[order[:-1]])
            piece = np.where(known, doc * 1_000_003 + start, piece)
            values = (doc, start, n, behind, piece, snippet, known)
            yield pa.RecordBatch.from_arrays([pa.array(v.astype(k.to_pandas_dtype()), k) for v, k in zip(values, kinds)], columns)

    filed = docs.where("doc_id is not null").mapInArrow(file, "doc_id long, start long, n int, behind int, piece long, snippet long, known boolean")
    order = Window.partitionBy("piece", "known").orderBy("snippet", "doc_id", "start")
    all_of = Window.partitionBy("piece", "known")
    again = (filed.withColumn("_before", F.lag("snippet").over(order)).withColumn("_after", F.lead("snippet").over(order))
             .where("known or _before is not null or _after is not null")
             .withColumn("copy", F.expr("known or coalesce(_before = snippet, false)"))
             .withColumn("differ", F.min("snippet").over(all_of) != F.max("snippet").over(all_of)))
    again = stored(again.where("copy or differ").drop("_before", "_after", "piece", "snippet", "known", "differ"), "pieces")
    copies = again.where("copy").select("doc_id", "start", F.expr(f"cast(n + {LEAST_BYTES - 1} as long)").alias("length"))

    # A copy's strings all start in the first of its kind too, so only the first ones are compared.
    places = again.where("not copy").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "behind")).alias("places"))
    places = stored(places, "places")
    texts = matching(docs, places.select("doc_id"), "doc_id").join(places, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                parts = zip(*_parts(one["doc_id"], one["text"].encode(), one["places"]))
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(
                    parts, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))], ["doc_id", "start", "n", "key", "bytes"])

    dealt = texts.select("doc_id", "text", "places").mapInArrow(cut, "doc_id long, start long, n int, key long, bytes binary")
    order = Window.partitionBy("key").orderBy("doc_id", "start")
    met = (dealt.withColumn("_next", F.lead("start").over(order)).withColumn("_last", F.lag("start").over(order))
           .where("_next is not null or _last is not null").drop("_next", "_last").sortWithinPartitions("key", "doc_id", "start"))
    names = ["doc_id", "start", "length"]
    return copies.union(met.mapInArrow(lambda batches: _repeats(batches, names), "doc_id long, start long, length long"))


def remove_repeated_strings(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes every byte covered by a 100-byte string that starts earlier in the corpus.

    Strings are compared on the whole input, not on what is left of it, and never cross documents. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes, which
    may break a character at a cut. A null text is empty. Ids must be unique; texts without an id
    stay whole and count for no other text. Other columns are left out.
    """
    docs = docs.select(F.col(doc).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    ranges = stored(repeated_ranges(docs), "ranges")
    flagged = with_maybe(docs, ranges.select("doc_id").distinct(), "doc_id")
    whole = flagged.where("not _maybe").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    found = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("ranges"))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges"))):
                raw = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(raw.size + 1, np.int64)
                for span in spans or ():
                    change[span["start"]] += 1
                    change[span["start"] + span["length"]] -= 1
                gone = np.cumsum(change)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (gone.size and gone[0]))
                rows.append((doc_id, raw.size, int(gone.sum()), spans, raw[~gone].tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])

    part = flagged.where("_maybe").join(found, "doc_id", "left").select("doc_id", "text", "ranges")
    return whole.union(part.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated strings from all documents; report sizes and a digest of what is left."""
    left = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
