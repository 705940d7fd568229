"""Language identification by known words first, then by ever shorter character n-grams.

The model is fitted on a bounded number of labelled documents and has a bounded number of entries, so every
task can hold all of it. Languages share both equally: a rare one keeps its words beside one with most of the
documents. Each word adds its log frequency in each language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachkit.llm.texts import separators, slices, split_words

#: Labelled documents that a model is fitted on (about so many, as they are drawn by hash), and its entries per kind.
FIT_DOCS = 20_000
#: The most frequent languages that a model tells apart.
MOST_LANGUAGES = 1_000
MOST_WORDS = 200_000
MOST_GRAMS = 200_000
LONGEST_GRAM = 4
UNKNOWN = "und"
#: One text gives evidence of at most so many independent words; words of one text are not independent.
EVIDENCE_WORDS = 10
_LETTERS = separators(bytes(c for c in range(128) if not chr(c).isalpha()), lower=True)


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word with its ends marked; single letters go without the marks."""
    text = word if size == 1 else f"^{word}$"
    return [text[i:i + size] for i in range(len(text) - size + 1)]


class Model:
    """Log frequencies by language of known words and of the n-grams inside them."""

    def __init__(self, words: pa.Table, pieces: pa.Table) -> None:
        self.languages = sorted({*words.column("lang").to_pylist()})
        self.words, self.scores = self._table(words)
        keys, scores = self._table(pieces)
        self.grams = dict(zip(keys.to_pylist(), scores))

    def _table(self, counts: pa.Table) -> tuple[pa.Array, np.ndarray]:
        coded = counts.column("key").combine_chunks().dictionary_encode()
        table = np.full((len(coded.dictionary), len(self.languages)), 0.5)
        lang = pc.index_in(counts.column("lang"), value_set=pa.array(self.languages)).to_numpy()
        np.add.at(table, (coded.indices.to_numpy(), lang), counts.column("n").to_numpy())
        return coded.dictionary, np.log(table / table.sum(axis=0))

    def unseen(self, word: str) -> np.ndarray:
        """The mean over the word's longest n-grams of which the model knows any; zeros if it knows none."""
        for size in range(LONGEST_GRAM, 0, -1):
            if known := [self.grams[g] for g in grams(word, size) if g in self.grams]:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each text, and its share of the evidence."""
        words, first = split_words(pc.utf8_lower(pc.fill_null(texts, "")), _LETTERS)
        coded = words.dictionary_encode()
        vocabulary = coded.dictionary.cast(pa.large_string())
        known = pc.fill_null(pc.index_in(vocabulary, value_set=self.words.cast(pa.large_string())), -1).to_numpy()
        table = self.scores[known] if len(self.scores) else np.zeros((known.size, len(self.languages)))
        for row in np.flatnonzero(known < 0).tolist():
            table[row] = self.unseen(vocabulary[row].as_py())
        at = coded.indices.to_numpy()
        sums = np.stack([np.diff(np.append(0, np.cumsum(column[at]))[first]) for column in table.T], axis=1)
        sums *= (np.minimum(np.diff(first), EVIDENCE_WORDS) / np.maximum(1, np.diff(first)))[:, None]
        share = np.exp(sums - sums.max(axis=1, keepdims=True))
        return sums.argmax(axis=1), 1 / share.sum(axis=1)


def _drawn(rows: DataFrame, most: int) -> tuple[DataFrame, int]:
    """About ``most`` rows, the same number for each language that has enough, and the number of languages.

    Rows are chosen where they are read, by the hash of their id, so no task gathers texts to rank them.
    """
    found = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    shares = [(r["lang"], most / len(found) / r["count"]) for r in found]
    shares = F.broadcast(rows.sparkSession.createDataFrame(shares, "lang string, share double"))
    place = F.pmod(F.xxhash64("doc"), F.lit(1 << 30)) / (1 << 30)
    return rows.join(shares, "lang").where(place < F.col("share")).select("doc", "text", "lang"), len(found)


def fit(labelled: DataFrame, doc: str = "doc_id", text: str = "text", lang: str = "lang", most: int = FIT_DOCS) -> Model | None:
    """Fits a model on about ``most`` documents with a text and a language; None if there are none."""
    rows = labelled.select(F.col(doc).alias("doc"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows, languages = _drawn(rows.where("text is not null and lang is not null"), most)
    if not languages:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, first = split_words(pc.utf8_lower(batch.column("text")), _LETTERS)
            lang = batch.column("lang").take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(first))))
            table = pa.table({"key": words.cast(pa.large_string()).cast(pa.string()), "lang": lang}).group_by(["key", "lang"]).aggregate([([], "count_all")])
            yield from table.rename_columns(["key", "lang", "n"]).combine_chunks().to_batches()

    counts = rows.mapInArrow(count, "key string, lang string, n long").groupBy("key", "lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    words = counts.withColumn("place", place).where(F.col("place") <= MOST_WORDS // languages).drop("place").toArrow()
    if not words.num_rows:
        return None
    pieces: dict[str, Counter[str]] = defaultdict(Counter)
    for key, language, n in zip(*(words.column(c).to_pylist() for c in ("key", "lang", "n"))):
        for size in range(1, LONGEST_GRAM + 1):
            for gram in grams(key, size):
                pieces[language][gram] += n
    top = [(gram, language, n) for language, found in pieces.items()
           for gram, n in sorted(found.items(), key=lambda x: (-x[1], x[0]))[:MOST_GRAMS // languages]]
    return Model(words, pa.table(dict(zip(("key", "lang", "n"), map(list, zip(*top))))))


def predict(docs: DataFrame, model: Model | None, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of each text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or have no letter are ``und`` with score 0, and so is every text without a model.
    Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, model = batch.column("text"), shared.value
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            best, share = model.score(texts) if model else (np.zeros(batch.num_rows, int), np.zeros(batch.num_rows))
            names = [model.languages[k] if model and ok else UNKNOWN for k, ok in zip(best.tolist(), letters.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(np.where(letters, share, 0.0))],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(guess, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents from a model of two thirds of them; the rest is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = predict(docs.select("doc_id", "text"), fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
