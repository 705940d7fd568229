"""A manifest of hashes over a dataset: one root vouches for every row, and a short proof ties a row to it.

Rows are the leaves of one tree for each group (such as a language); runs of eight nodes become one node above them.
Only every third level is stored, as rows of up to 512 nodes that share the node three levels up. Proofs go down from
the root: each such row computes the levels between once more, gives its nodes their siblings, and drops those levels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachkit.llm.storage import stored

RUN = 8
#: Levels from one stored level to the next.
STEP = 3
SPAN = RUN ** STEP
#: More levels than any table needs.
_MOST_LEVELS = 20
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of texts on end, as lower-case hex digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf(values: Sequence[Column]) -> Column:
    """The hash of a row: each value after its number of UTF-8 bytes and a colon, or ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _above(nodes: Column) -> Column:
    """The nodes one level up: the hash of every eight neighbours; the last run may be shorter."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(nodes, i * RUN + 1, RUN), "")))


def placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each row's ``place`` in its ``tree`` by the columns of ``order``, and the ``height`` of the tree.

    Rows are sorted over many partitions; a table with a row for each tree and partition then gives the places.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    tree = Window.partitionBy("tree")
    parts = ranged.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    parts = parts.select("tree", "_part", (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(tree).alias("_size"))
    height = sum(((F.col("_size") > RUN ** k).cast("int") for k in range(_MOST_LEVELS)), F.lit(0))
    return (ranged.join(stored(parts.withColumn("height", height), "parts"), ["tree", "_part"])
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift", "_size"))


def _levels_in_group(groups: DataFrame, level: int) -> DataFrame:
    """Adds ``_0`` to ``_3``: the group's nodes and those on the levels above them, up to the root of the tree."""
    rows = groups.withColumn("_0", F.col("nodes.node"))
    for k in range(STEP):
        rows = rows.withColumn(f"_{k + 1}", F.when(F.col("height") > level + k, _above(F.col(f"_{k}"))).otherwise(F.col(f"_{k}")))
    return rows


def build(nodes: DataFrame, more: Sequence[str] = ()) -> tuple[list[DataFrame], DataFrame]:
    """Builds trees over ``nodes`` (``tree``, ``height``, ``place``, ``node``); ``more`` columns stay with the leaves.

    Returns the stored levels, lowest first, and the roots (``tree``, ``root``).
    """
    levels: list[DataFrame] = []
    while True:
        entry = F.struct("place", "node", *(more if not levels else ()))
        groups = nodes.groupBy("tree", "height", F.floor(F.col("place") / SPAN).alias("group")).agg(F.sort_array(F.collect_list(entry)).alias("nodes"))
        levels.append(stored(groups, "level"))
        level = STEP * (len(levels) - 1)
        tops = _levels_in_group(levels[-1], level)
        nodes = tops.select("tree", "height", F.col("group").alias("place"), F.get(f"_{STEP}", F.lit(0)).alias("node"))
        if (levels[-1].agg(F.max("height")).first()[0] or 0) <= level + STEP:
            return levels, nodes.select("tree", F.col("node").alias("root"))


def paths(levels: list[DataFrame], above: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """For each leaf its ``path``: on every level up, the siblings ``before`` and ``after`` it in its run.

    ``above`` has a ``path`` from the root of each ``tree`` on. The result also has ``tree``, ``node`` and ``more``.
    """
    path = above.select("tree", F.lit(0).cast("long").alias("group"), F.col("path").alias("_path"))
    for k, groups in reversed(list(enumerate(levels))):
        rows = _levels_in_group(groups, STEP * k).join(path, ["tree", "group"])

        def siblings(place: Column, up: int) -> Column:
            at = F.floor(F.pmod(place, F.lit(SPAN)) / RUN ** up).cast("int")
            nth = at % RUN
            return F.struct(F.array_join(F.slice(f"_{up}", at - nth + 1, nth), "").alias("before"),
                            F.array_join(F.slice(f"_{up}", at + 2, RUN - 1 - nth), "").alias("after"))

        def entry(node: Column) -> Column:
            within = F.slice(F.array(*[siblings(node["place"], up) for up in range(STEP)]), 1,
                             F.greatest(F.lit(0), F.least(F.lit(STEP), F.col("height") - STEP * k)))
            kept = [node[c].alias(c) for c in (more if k == 0 else ())]
            return F.struct(node["place"].alias("group"), node["node"].alias("node"), F.concat(within, F.col("_path")).alias("_path"), *kept)

        path = rows.select("tree", F.inline(F.transform("nodes", entry)))
    return path.withColumnRenamed("_path", "path").drop("group")


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, node, lambda below, s: digest(s["before"], below, s["after"]))


def verify_copy(docs: DataFrame, received: Mapping[str, Column], fields: Sequence[str] = FIELDS, group: str = "lang",
                order: str = "doc_id") -> DataFrame:
    """Builds the manifest of ``docs`` and checks a received copy of every row against it.

    ``received`` gives the copy's value of each column that may differ. Returns ``order``, ``leaf``, ``subroot`` (of
    the row's group), ``root``, ``proof_sha256`` (of the row's siblings up to the root), ``folded_root`` (what the copy
    leads to) and ``verified``. Null groups are a group of their own, the first. Rows of one id stand next to each
    other by their hashes, so the root doesn't depend on how the table is stored; an empty table gives no rows.
    """
    mine = leaf([F.col(f) for f in fields])
    copy = leaf([received.get(f, F.col(f)) for f in fields])
    # The mark puts the null group before all others, and keeps it apart from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(order).alias("id"), mine.alias("node"), copy.alias("copy"))
    levels, roots = build(placed(leaves, ["id", "node"]), ["id", "copy"])
    tops = roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("node"))
    top_levels, top = build(placed(tops, ["id"]), ["id"])
    root = top.select(F.col("tree").alias("_all"), F.col("root").alias("_root"))
    start = top.select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    subroots = (paths(top_levels, start, ["id"]).join(root, F.col("tree") == F.col("_all"))
                .select(F.col("id").alias("tree"), F.col("node").alias("subroot"), F.col("_root").alias("root"), "path"))
    subroots = stored(subroots, "subroots")
    rows = paths(levels, subroots, ["id", "copy"]).join(subroots.select("tree", "subroot", "root"), "tree")
    siblings = F.transform("path", lambda s: F.concat(s["before"], s["after"]))
    rows = rows.select(F.col("id").alias(order), F.col("node").alias("leaf"), "subroot", "root",
                       digest(F.array_join(siblings, "")).alias("proof_sha256"), folded(F.col("copy"), F.col("path")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
