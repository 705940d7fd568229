"""Text likelihood under a hidden Markov model whose states prefer some words over others.

A state multiplies the plain probability of a word by a factor for the word's class: its last letters, so that rare
words share what is learned. The states' factors and changes are learned from all training texts by Baum-Welch
passes; each pass sums expected counts over the partitions. Word counts cover the whole vocabulary, however large;
they meet the texts in a join, not in a broadcast.

Texts are scored and learned from as a whole. To work on many places at once, a text is cut into runs of words; the
product of a run's step matrices carries the exact recursion from run to run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachkit.llm.storage import stored
from reachkit.llm.texts import WHITE_SPACE, separators, slices, split_words
from reachkit.llm.tokens import pieces

STATES = 8
#: Classes of words; the first is the end of a text. One more class stands for words not seen in training.
CLASSES = 1 << 14
#: Texts that share one list of distinct words: bytes at most, unless a single text is longer.
BLOCK_BYTES = 4 << 20
#: Bytes of text split into words at once.
SPLIT_BYTES = 1 << 20
#: Words that one run holds.
RUN = 64
#: Runs worked on at once.
RUNS_AT_ONCE = 1024
#: Training words that the plain frequencies weigh in every state.
PRIOR = 100.0
#: Runs drawn to find a starting point, and passes over them; the passes after that read all training texts.
FIRST_RUNS = 4000
FIRST_PASSES = 20
PASSES = 2
_TABLE = separators(WHITE_SPACE, lower=True)


class Model(NamedTuple):
    """``start`` and ``move``: chances of the first and of the next state; ``factor``: by class and state."""

    start: np.ndarray
    move: np.ndarray
    factor: np.ndarray


def classes_of(words: pa.LargeBinaryArray) -> np.ndarray:
    """The class of each word, from its last four bytes."""
    at = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    mixed = np.zeros(len(words), np.uint64)
    for back in range(1, 5):
        inside = at[1:] - back >= at[:-1]
        mixed = mixed << np.uint64(8) | np.where(inside, data[np.where(inside, at[1:] - back, 0)] if data.size else 0, 0).astype(np.uint64)
    return ((mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(CLASSES - 1) + np.uint64(1)).astype(np.uint16)


def _coded(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """Distinct words, the index of the word at each place, and the place where each text begins."""
    if len(texts) == 1 and texts[0].is_valid:
        parts = [pa.array([part.decode()]) for part in pieces(texts[0].as_buffer().to_pybytes(), SPLIT_BYTES)]
    else:
        parts = [some.column(0) for some in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", SPLIT_BYTES)]
    words = [split_words(part, _TABLE) for part in parts]
    size = np.concatenate([np.diff(w.first) for w in words])
    first = np.append(0, np.cumsum(size if len(texts) > 1 else size.sum()))
    if not first[-1]:
        return pa.array([], pa.large_binary()), np.empty(0, np.int32), first
    coded = pa.chunked_array([w.values for w in words], pa.large_binary()).dictionary_encode().unify_dictionaries().combine_chunks()
    return coded.dictionary, coded.indices.to_numpy(), first


def word_blocks(docs: DataFrame, train: Column, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts as numbers: one row for every few megabytes of text, with the distinct words in it.

    Returns ``block``, ``doc_ids``, ``train``, ``size`` (words of each text and its end), ``words``, ``uses`` (in
    training texts), ``classes`` and ``places`` (the index of each word, with a text's end as the index past all).
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", BLOCK_BYTES):
            words, at, first = _coded(batch.column("text"))
            end = len(words)
            places = np.insert(at, first[1:], end)
            size = np.diff(first) + 1
            learned = np.repeat(batch.column("train").to_numpy(zero_copy_only=False), size)
            uses = np.bincount(places[learned], minlength=end + 1)
            kinds = np.append(classes_of(words), 0).astype(np.int32)
            width = "<u2" if end < 1 << 16 else "<u4"
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(batch.schema.field("doc_id").type)),
                 pa.array([batch.column("train").to_pylist()]), pa.array([size.astype("<i8").tobytes()]),
                 pa.ListArray.from_arrays([0, end + 1], pa.concat_arrays([words.cast(pa.binary()), pa.array([b" "])])),
                 pa.array([uses], pa.list_(pa.int64())), pa.array([kinds], pa.list_(pa.int32())), pa.array([places.astype(width).tobytes()])],
                ["block", "doc_ids", "train", "size", "words", "uses", "classes", "places"])
            block += 1

    rows = docs.select(F.col(doc).alias("doc_id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(code, f"block long, doc_ids array<{kind}>, train array<boolean>, size binary, words array<binary>, "
                                 "uses array<long>, classes array<int>, places binary")


def word_counts(blocks: DataFrame) -> DataFrame:
    """For each distinct word of each block its uses in all training texts, ``n``; ``first`` marks one row for each word."""
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "uses", "classes")).alias("at", "w"))
    words = words.select("block", "at", F.col("w.classes").alias("class"), F.col("w.words").alias("word"), F.col("w.uses").alias("uses"))
    # A word has one row in a block at most, so even the commonest one has a small share of the rows.
    same = Window.partitionBy("word")
    return words.select("block", "at", "class", F.sum("uses").over(same).alias("n"),
                        (F.min("block").over(same) == F.col("block")).alias("first"))


def _runs(size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts into runs: where each begins, its words, and the index of each text's first run."""
    many = -(-size // RUN)
    first = np.append(0, np.cumsum(many))
    nth = np.arange(first[-1]) - np.repeat(first[:-1], many)
    begin = np.repeat(np.cumsum(size) - size, many) + nth * RUN
    return begin, np.minimum(RUN, np.repeat(size, many) - nth * RUN), first


def _products(kinds: np.ndarray, begin: np.ndarray, size: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The scaled product of each run's step matrices, and the logarithm of what it was divided by."""
    number = model.move.dtype
    out, scale = np.empty((size.size, STATES, STATES), number), np.zeros(size.size)
    order = np.argsort(-size, kind="stable")
    for some in np.array_split(order, -(-order.size // RUNS_AT_ONCE) or 1):
        product, divided = np.tile(np.eye(STATES, dtype=number), (some.size, 1, 1)), np.zeros(some.size)
        for step in range(size[some[0]] if some.size else 0):
            n = np.searchsorted(-size[some], -step, side="left")
            now = (product[:n].reshape(-1, STATES) @ model.move).reshape(n, STATES, STATES)
            now *= model.factor[kinds[begin[some[:n]] + step]][:, None, :]
            if step % 8 == 7:
                most = now.max((1, 2))
                now /= most[:, None, None]
                divided[:n] += np.log(most)
            product[:n] = now
        out[some], scale[some] = product, divided
    return out, scale


def _chained(products: np.ndarray, scale: np.ndarray, first: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """State chances before each run, and the logarithm of each text's likelihood."""
    before, total = np.empty((scale.size, STATES), model.move.dtype), np.zeros(first.size - 1)
    many = np.diff(first)
    order = np.argsort(-many, kind="stable")
    now = np.tile(model.start, (order.size, 1))
    for nth in range(many.max(initial=0)):
        texts = order[:np.searchsorted(-many[order], -nth, side="left")]
        run = first[texts] + nth
        before[run] = now[:texts.size]
        after = np.einsum("ni,nij->nj", now[:texts.size], products[run])
        weight = after.sum(1)
        now[:texts.size] = after / weight[:, None]
        total[texts] += np.log(weight) + scale[run]
    return before, total


def log_gain(kinds: np.ndarray, size: np.ndarray, model: Model) -> np.ndarray:
    """Natural logarithm of how much likelier the states make each text than plain word frequencies do."""
    begin, length, first = _runs(size)
    return _chained(*_products(kinds, begin, length, model), first, model)[1]


class Counts(NamedTuple):
    """Expected uses of the states: at the start, from state to state, and by class."""

    start: np.ndarray
    move: np.ndarray
    uses: np.ndarray


def expected(kinds: np.ndarray, size: np.ndarray, model: Model) -> Counts:
    """Baum-Welch counts over whole texts; ``size`` has the words of each."""
    begin, length, first = _runs(size)
    model = Model(*[part.astype(np.float32) for part in model])  # precise enough for counts
    products, scale = _products(kinds, begin, length, model)
    before, _ = _chained(products, scale, first, model)
    after = np.ones_like(before)  # what follows each run says about the state at its end
    many = np.diff(first)
    for nth in range(many.max(initial=0) - 2, -1, -1):
        run = first[:-1][many > nth + 1] + nth
        back = np.einsum("nij,nj->ni", products[run + 1], after[run + 1])
        after[run] = back / back.sum(1)[:, None]
    del products
    found = Counts(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES + 1, STATES)))
    head = np.zeros(length.size, bool)
    head[first[:-1]] = True
    order = np.argsort(-length, kind="stable")
    for some in np.array_split(order, -(-order.size // RUNS_AT_ONCE) or 1):
        steps = length[some[0]] if some.size else 0
        active = [int(np.searchsorted(-length[some], -step, side="left")) for step in range(steps)]
        forward, seen = [before[some]], []
        for step, n in enumerate(active):
            seen.append(kinds[begin[some[:n]] + step])
            now = forward[-1][:n] @ model.move * model.factor[seen[-1]]
            forward.append(now / now.sum(1)[:, None])
        later, chances = after[some].copy(), []
        for step in range(steps - 1, -1, -1):
            n = active[step]
            here = forward[step + 1] * later[:n]
            chances.append(here / here.sum(1)[:, None])
            said = model.factor[seen[step]] * later[:n]
            back = said @ model.move.T
            weight = (forward[step][:n] * back).sum(1)
            found.move[:] += model.move * (forward[step][:n].T @ (said / weight[:, None]))
            later[:n] = back / back.sum(1)[:, None]
        if steps:
            first_state = before[some] * later
            found.start[:] += (first_state / first_state.sum(1)[:, None])[head[some]].sum(0)
            words, weights = np.concatenate(seen[::-1]), np.concatenate(chances)
            for state in range(STATES):
                found.uses[:, state] += np.bincount(words, weights[:, state], CLASSES + 1)
    return found


def fitted(found: Counts, share: np.ndarray) -> Model:
    """The model that the counts make likeliest, drawn a little towards plain frequencies.

    ``share`` is the part of each class in all training words.
    """
    uses = np.divide(found.uses[:-1], share[:, None], out=np.zeros((CLASSES, STATES)), where=share[:, None] > 0)
    factor = (uses + PRIOR) / (found.uses[:-1].sum(0) + PRIOR)
    move = found.move + 0.1
    start = found.start + 0.1
    return Model(start / start.sum(), move / move.sum(1)[:, None], np.vstack([factor, np.ones(STATES)]))


def starting_point(runs: list[np.ndarray], share: np.ndarray, passes: int = FIRST_PASSES) -> Model:
    """A model fitted to a few runs of words, from states that differ by chance."""
    rng = np.random.default_rng(11)
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    factor = np.exp(rng.normal(0, 0.5, (CLASSES + 1, STATES)))
    factor[:-1] /= np.maximum(share @ factor[:-1], 1e-9)
    factor[-1] = 1
    model = Model(np.full(STATES, 1 / STATES), move, factor)
    kinds, size = np.concatenate(runs), np.array([r.size for r in runs])
    for _ in range(passes):
        model = fitted(expected(kinds, size, model), share)
    return model


def _texts(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's places, classes of words, sizes of texts, and which texts are for training."""
    kinds = batch.column("classes")[row].values.to_numpy()
    raw = batch.column("places")[row].as_buffer()
    places = np.frombuffer(raw, "<u2" if kinds.size <= 1 << 16 else "<u4")
    return places, kinds, np.frombuffer(batch.column("size")[row].as_buffer(), "<i8"), np.array(batch.column("train")[row].as_py(), bool)


_STATE_COLUMNS = [f"s{k}" for k in range(STATES)]


def _state_rows(found: Counts) -> pa.RecordBatch:
    """Counts as rows: classes from 0 on, then below 0 the moves from each state and, last, the start."""
    used = np.flatnonzero(found.uses.any(1))
    values = np.vstack([found.uses[used], found.move, found.start])
    names = np.append(used, -1 - np.arange(STATES + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, values.T.copy())], ["row", *_STATE_COLUMNS])


def _from_rows(rows: list) -> Counts:
    found = Counts(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES + 1, STATES)))
    for name, *values in rows:
        (found.uses[name] if name >= 0 else found.start if name == -1 - STATES else found.move[-1 - name])[:] = values
    return found


def train(blocks: DataFrame, share: np.ndarray, n_words: int, passes: int = PASSES) -> Model:
    """Fits the model to all training texts of stored ``blocks``, which hold ``n_words`` words and ends.

    The first states come from about ``FIRST_RUNS`` runs drawn by chance from all over the training texts.
    """
    spark = blocks.sparkSession
    columns = blocks.select("block", "train", "size", "classes", "places")
    chance = min(1.0, FIRST_RUNS * RUN / n_words)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                places, kinds, size, learned = _texts(batch, row)
                begin, length, first = _runs(size)
                taken = np.random.default_rng(batch.column("block")[row].as_py()).random(begin.size) < chance
                taken &= np.repeat(learned, np.diff(first))
                runs = [kinds[places[b:b + n]].astype("<u2").tobytes() for b, n in zip(begin[taken], length[taken])]
                yield pa.RecordBatch.from_arrays([pa.array(runs, pa.binary())], ["run"])

    def begin_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [np.frombuffer(r, "<u2") for batch in batches for r in batch.column("run").to_pylist()]
        if runs:
            model = starting_point(runs, share)
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in model], ["start", "move", "factor"])

    drawn = columns.mapInArrow(draw, "run binary").repartition(1)
    found = drawn.mapInArrow(begin_with, "start binary, move binary, factor binary").first()
    if found is None:
        return Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 1 / STATES), np.ones((CLASSES + 1, STATES)))
    model = Model(np.frombuffer(found.start), np.frombuffer(found.move).reshape(STATES, STATES), np.frombuffer(found.factor).reshape(-1, STATES))
    for _ in range(passes):
        known = spark.sparkContext.broadcast(model)  # a fixed size, whatever the vocabulary

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = Counts(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES + 1, STATES)))
            for batch in batches:
                for row in range(batch.num_rows):
                    places, kinds, size, learned = _texts(batch, row)
                    if learned.any():
                        for part, new in zip(total, expected(kinds[places[np.repeat(learned, size)]], size[learned], known.value)):
                            part += new
            yield _state_rows(total)

        sums = columns.mapInArrow(count, "row int, " + ", ".join(f"{c} double" for c in _STATE_COLUMNS))
        rows = sums.groupBy("row").agg(*[F.sum(c) for c in _STATE_COLUMNS]).collect()  # a row for each class
        model = fitted(_from_rows(rows), share)
    return model


def score(docs: DataFrame, train_on: Column, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores whole texts with a model learned from the documents where ``train_on`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 likelihood by word frequencies alone) and ``score`` (by the model). Words are lower-cased
    (A-Z) and parted by ASCII white space. A null or empty text is just its end. Repeated rows are scored each, and
    count each in training. Without training texts both scores are 0.
    """
    blocks = stored(word_blocks(docs, train_on, doc, text), "blocks")
    counts = stored(word_counts(blocks), "counts")
    sums = counts.where("first and n > 0").groupBy("class").agg(F.sum("n"), F.count("*")).collect()  # a row for each class
    n_words, n_distinct = sum(r[1] for r in sums), sum(r[2] for r in sums)
    whole = n_words + 0.5 * (n_distinct + 1)
    share = np.zeros(CLASSES)
    for kind, n, distinct in sums:
        share[kind] = (n + 0.5 * distinct) / (whole - 0.5)
    model = train(blocks, share, n_words) if n_words else None
    known = docs.sparkSession.sparkContext.broadcast(model)

    def likelihood(texts: pa.Table, words: pa.Table) -> pa.Table:
        places, kinds, size, _ = _texts(texts.combine_chunks().to_batches()[0], 0)
        n = np.empty(kinds.size, np.int64)
        n[words.column("at").to_numpy()] = words.column("n").to_numpy()
        heads = np.cumsum(size) - size
        plain = np.add.reduceat(np.log10((n + 0.5) / whole)[places], heads)
        seen = np.add.reduceat((n > 0)[places].astype(np.int64), heads)
        gain = log_gain(np.where(n > 0, kinds, CLASSES)[places], size, known.value) if known.value else np.zeros(size.size)
        return pa.table([texts.column("doc_ids").combine_chunks().flatten(), pa.array(size), pa.array(seen),
                         pa.array(np.full(size.size, n_words)), pa.array(plain), pa.array(plain + gain / np.log(10))],
                        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[doc].dataType.simpleString()
    return (blocks.select("block", "doc_ids", "train", "size", "classes", "places").groupBy("block")
            .cogroup(counts.select("block", "at", "n").groupBy("block"))
            .applyInArrow(likelihood, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from four fifths of them; the rest are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
