"""Exact similarity join of documents on their word shingles, and the groups that the links form.

Two sets with a Jaccard similarity of at least t share a shingle among the first few of each (their prefixes)
in any common order. Documents with the same prefix and size form a group; groups that share a prefix shingle
are compared by size, position and a bitmap of each set, and only then are their members' whole sets intersected.

Large groups of near copies would still give a number of pairs that grows with the square of their size. So
each list of groups with a common shingle is first linked to one centre. Pairs are then needed only between
documents that those links have not joined yet, and everything else is already in one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reachkit.llm.components import components
from reachkit.llm.few_ids import matching, without
from reachkit.llm.storage import stored
from reachkit.llm.texts import WHITE_SPACE, separators, slices, split_words

SHINGLE_WORDS = 5
#: Links need a similarity of so many hundredths.
SIMILAR = 80
#: Shingles found so often go last in the common order, but no more of them than are quickly sent to every task.
FREQUENT = 8
MOST_FREQUENT = 1_000_000
#: Shingles that a task sorts at once to count them, 64 MB.
COUNTED_AT_ONCE = 8_000_000
#: Bits that sum up a whole set, at least; larger sets have the next power of two.
BITS = 1024
#: 64-bit numbers of the short bitmap that goes along while groups are compared.
BRIEF = 8
_TABLE = separators(WHITE_SPACE, lower=True)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(columns: list[np.ndarray], seed: int) -> np.ndarray:
    value = np.full(columns[0].size, seed, np.uint64)
    for column in columns:
        value = (value ^ column) * _FACTOR
        value ^= value >> np.uint64(29)
    return value


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a text with fewer words has one for all of them."""
    parts, first = split_words(texts, _TABLE)
    coded = parts.dictionary_encode()
    known = np.fromiter(map(xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashed = known[coded.indices.to_numpy()]
    shingles = _mixed([hashed[k:max(k, hashed.size - words + 1 + k)] for k in range(words)], words)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(shingles[a:b - words + 1]))
        else:
            out.append(_mixed([hashed[k:k + 1] for k in range(a, b)], b - a) if b > a else np.empty(0, np.uint64))
    return out


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of the shingles in many documents, from rare to frequent; at most ``MOST_FREQUENT`` of them.

    The least frequency rises as far as that takes. They only set the order of shingles: any choice gives the
    same links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Shingles found once in a run of texts are left out, so runs are long.
        held: list[np.ndarray] = []
        for batch in chain(slices(batches, "text"), [None]):
            held += shingle_sets(batch.column("text")) if batch else []
            if held and (batch is None or sum(s.size for s in held) > COUNTED_AT_ONCE):
                shingle, n = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingle[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])
                held = []

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("n") >= FREQUENT), "frequent")
    level = F.floor(F.log2("n") * 4)
    least = total = 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > MOST_FREQUENT:
            least = row["level"] + 1
            break
    rows = counts.where(level >= least).toArrow()
    shingles = rows.column("shingle").to_numpy().view(np.uint64)
    return shingles[np.lexsort((shingles, rows.column("n").to_numpy()))]


def set_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of a set: whether an odd number of its shingles fall on each bit.

    Two sets differ in at least as many shingles as their bitmaps do in bits.
    """
    bits = max(BITS, 1 << (shingles.size - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Size of each document's set, a key for the set, a key for its prefix and size, the prefix itself, and its bitmaps."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(shared.value)
        frequent = np.append(shared.value[order], np.uint64(2**64 - 1))
        rank = np.append(order + 1, 0)
        for batch in slices(batches, "text"):
            columns: list[list] = [[], [], [], [], [], []]
            for shingles in shingle_sets(batch.column("text")):
                size = shingles.size
                place = np.searchsorted(frequent, shingles)
                late = np.where(frequent[place] == shingles, rank[place], 0)
                reach = size - -(-similar * size // 100) + 1 if size else 0
                prefix = shingles[np.argsort(late, kind="stable")[:reach]] if late.any() else shingles[:reach]
                bits = set_bits(shingles)
                for column, value in zip(columns, (
                        size, blake2b(shingles.tobytes(), digest_size=16).digest(),
                        blake2b(prefix.tobytes() + size.to_bytes(8, "little"), digest_size=16).digest(), prefix.view(np.int64),
                        bits, np.bitwise_xor.reduce(bits.reshape(-1, BRIEF)))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, (pa.int64(), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 3))],
                ["doc_id", "n_shingles", "set_key", "group_key", "prefix", "bits", "brief"])

    return docs.mapInArrow(sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, "
                                 "set_key binary, group_key binary, prefix array<long>, bits array<long>, brief array<long>")


def _can_link(x: str, y: str, similar: int) -> Column:
    """Whether two lists' rows may have enough in common, from their sizes and what follows the shared shingle."""
    return F.expr(f"{100 + similar} * least({x}.size - {x}.at, {y}.size - {y}.at) >= {similar} * ({x}.size + {y}.size)")


def _alike(x: str, y: str, similar: int) -> Column:
    """Whether two groups' short bitmaps allow a link; groups of several sets have none and always pass."""
    differ = " + ".join(f"bit_count({x}.brief[{k}] ^ {y}.brief[{k}])" for k in range(BRIEF))
    return F.expr(f"coalesce({100 + similar} * ({x}.size + {y}.size - ({differ})) >= {2 * similar} * ({x}.size + {y}.size), true)")


def _folded(bits: Column, longs: Column) -> Column:
    """The bitmap with half as many bits if it has more than ``longs`` numbers."""
    half = F.zip_with(F.slice(bits, F.lit(1), longs), F.slice(bits, longs + 1, longs), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(bits) > longs, half).otherwise(bits)


def _possible(pairs: DataFrame, signed: DataFrame, similar: int) -> DataFrame:
    """The pairs whose sets may have enough in common, from the least number of shingles in which they differ."""
    ids = stored(pairs.select("a").union(pairs.select("b")).distinct(), "ids")
    few = matching(signed.select("doc_id", "n_shingles", "bits"), ids, "doc_id")
    both = pairs.join(few.toDF("a", "n", "p"), "a").join(few.toDF("b", "m", "q"), "b")
    # Sets of which one is over twice as large have no count here, and cannot link.
    longs = F.least(F.size("p"), F.size("q"))
    differ = F.aggregate(F.zip_with(_folded(F.col("p"), longs), _folded(F.col("q"), longs), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    return both.where((100 + similar) * (F.col("n") + F.col("m") - differ) >= 2 * similar * (F.col("n") + F.col("m"))).select("a", "b")


def _linked(pairs: DataFrame, docs: DataFrame, signed: DataFrame, members: DataFrame, similar: int) -> DataFrame:
    """The pairs of documents (``a``, ``b``) whose whole sets are similar enough; stored."""
    pairs = stored(_possible(pairs, signed, similar).distinct(), "possible")
    wanted = stored(pairs.select("a").union(pairs.select("b")).distinct().toDF("node").join(members, "node").select("node", "set_key"), "wanted")
    sets = stored(_whole_sets(matching(docs, wanted.select("node"), "doc_id"), wanted), "sets")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return stored(both.where((100 + similar) * common >= similar * (F.size("x") + F.size("y"))).select("a", "b"), "linked")


def near_duplicates(docs: DataFrame, similar: int = SIMILAR, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents by links: two link when their shingle sets have a Jaccard similarity of 0.8 or more.

    Shingles are five words on end, words anything between ASCII white space, with A-Z in lower case. Returns
    one row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach. Null and empty texts have no shingles and stand alone; copies always share a component. Ids must
    not be null. Rows that repeat an id are treated as versions of one document: they share a component.
    """
    docs = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))
    signed = stored(signatures(docs, similar), "signatures")
    some = signed.where("n_shingles > 0")
    # Equal sets collapse into the smallest id that has them; groups hold the sets with one prefix and size, and
    # are named by their smallest id, whose row brings the prefix.
    members = some.groupBy("group_key", "set_key").agg(F.min("doc_id").alias("node"))
    leaders = members.groupBy("group_key").agg(F.min("node").alias("group"), F.count("*").alias("n_sets"))
    members = stored(members.join(leaders, "group_key").select("group", "n_sets", "node", "set_key"), "members")
    others = some.join(leaders, "group_key").where("doc_id != group").select("doc_id")
    groups = without(some.select("doc_id", "n_shingles", "prefix"), stored(others, "others"), "doc_id")
    places = groups.select(F.col("doc_id").alias("group"), F.col("n_shingles").cast("int").alias("size"), F.posexplode("prefix").alias("at", "shingle"))
    # Lists of the groups with a common shingle; the centre has the fewest shingles before it.
    order = Window.partitionBy("shingle").orderBy("at", "group")
    lists = (places.withColumn("centre", F.first(F.struct("at", "group", "size")).over(order))
             .withColumn("next", F.lead("group").over(order)).where("next is not null or centre.group != group").drop("next"))
    lists = stored(lists, "lists")

    # First links: every group of a list to the list's centre, and the sets within a group to one of them.
    star = (lists.alias("x").where(F.col("group") != F.col("centre.group")).where(_can_link("x", "centre", similar))
            .select("group", F.col("centre.group").alias("b")).distinct())
    pairs = star.join(members, "group").select(F.col("node").alias("a"), "b").union(
        members.where("n_sets > 1 and node != group").select("node", "group"))
    links = _linked(stored(pairs, "star"), docs, signed, members, similar)
    joined = components(links)

    # All other pairs that the sizes and positions allow, unless both are in one component by now.
    labels = members.join(joined, "node", "left").select("group", "node", F.coalesce("component", "node").alias("component"))
    labels = stored(labels, "labels")
    spans = labels.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n_sets"))
    briefs = spans.join(signed.select(F.col("doc_id").alias("group"), "brief"), "group").withColumn("brief", F.when(F.col("n_sets") == 1, F.col("brief")))
    # Every list holds its centre, so the centre's component needs no join on a group that leads many lists.
    main = F.max(F.when(F.col("group") == F.col("centre.group"), F.col("low"))).over(Window.partitionBy("shingle"))
    rows = lists.join(briefs, "group").select("shingle", "group", "size", "at", "low", "high", "brief", main.alias("main"))
    apart = rows.where("low != high or low != main")
    near = (apart.alias("x").join(rows.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") != F.col("y.group"))
                                  & F.expr("x.low != y.low or x.low != x.high or y.low != y.high") & _can_link("x", "y", similar) & _alike("x", "y", similar))
            .select(F.col("x.group").alias("g"), F.col("y.group").alias("h")).distinct())
    near = near.union(spans.where("low != high").select("group", "group"))
    rest = (near.join(labels.toDF("g", "a", "p"), "g").join(labels.toDF("h", "b", "q"), "h").where("p != q")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = links.union(_linked(stored(rest, "rest"), docs, signed, members, similar))

    # Copies hang on the document that stands for their set.
    first = some.select("doc_id", "set_key").join(members.select("set_key", "node"), "set_key")
    found = components(links.union(first.where("doc_id != node").select("doc_id", "node")))
    return signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the wanted documents; a repeated row gives a repeated set."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            same = [blake2b(s.tobytes(), digest_size=16).digest() == k for s, k in zip(sets, batch.column("set_key").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["node", "shingles"]).filter(pa.array(same, pa.bool_()))

    rows = wanted.join(docs, wanted["node"] == docs["doc_id"]).select("node", "set_key", "text")
    return rows.mapInArrow(whole, f"node {kind}, shingles array<long>")


def one_of_each(docs: DataFrame, similar: int = SIMILAR, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are the smallest id of their group of near duplicates, with all their columns."""
    others = near_duplicates(docs, similar, doc, text).where("doc_id != component_id").select("doc_id")
    return without(docs, stored(others, "removed"), doc)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of near-duplicate documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
