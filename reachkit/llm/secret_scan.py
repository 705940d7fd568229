"""Secret scanning: strings that look like credentials, with a random forest that drops the false positives."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A candidate anywhere in a text is this long and holds a digit; one that a credential word or a URL names may be shorter.
LEAST_CHARS = 20
_LONG = rf"[A-Za-z0-9_+/.%~-]{{{LEAST_CHARS},}}(?<!\.)(?:={{1,2}}(?![A-Za-z0-9=]))?"
#: Names of credentials, with what may follow them in longer names.
_NAME = (r"(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|bearer|(?:api|access|private)[_-]?key"
         r"|(?<![a-z])(?:pass|key|auth))[\w-]*")
_SET = r"[\"'`\\)\]]*\s*(?:=>|:=|[:=]{1,3})"
#: What is set: all up to the closing quote, or up to a mark that ends a value without quotes.
_SET_VALUE = r"[\"'`\\(\[{]*((?<=[\"'`])[^\"'`\\\s]+|(?<![\"'`])[^\"'`\\\s,;(){}\[\]<>]*[^\"'`\\\s,;(){}\[\]<>.:?])"
_NAMED = rf"{_NAME}{_SET}{_SET_VALUE}"
_URL_PASSWORD = r"://[^\s/@:]*:([^\s/@]+)@"
#: Words with the parts of a URL or a query string, and the marks between the parts.
_URL, _URL_MARKS = r"://|[?&][\w.-]+=", r"(?<![:/])/(?!/)|[?&#]"
#: Words that names and placeholders are made of, and credentials are not.
DICTIONARY = ["changeme", "commit", "config", "data", "default", "dummy", "example", "file", "goes", "here", "image",
              "insert", "key", "name", "password", "placeholder", "release", "sample", "secret", "test", "token",
              "user", "value", "version", "your"]
#: Labelled findings that a forest is fitted on at most, its trees and their depth.
FIT_FINDINGS = 50_000
TREES = 30
DEPTH = 8
NUMBERS = ["length", "digit_share", "upper_share", "transitions", "dictionary", "hex"]
WORDS = ["path", "name", "before", "before_that", "after"]


def _values(w: Column) -> Column:
    """The candidates inside a word ``w.word``, given the words before it."""
    parts = F.when(w["word"].rlike(_URL), F.regexp_replace(w["word"], _URL_MARKS, " ")).otherwise(w["word"])
    lead = F.concat_ws(" ", w["before_that"], w["before"], F.lit(""))
    whole = F.regexp_extract(w["word"], "^" + _SET_VALUE, 1)
    named = F.when(lead.rlike(rf"{_NAME}{_SET}\s$") | lead.rlike(rf"{_NAME}\s$") & whole.rlike("[0-9]") & whole.rlike("[A-Za-z]"), F.array(whole))
    inside = [F.regexp_extract_all(parts, F.lit(pattern), F.lit(1)) for pattern in (_NAMED, _URL_PASSWORD)]
    long = F.filter(F.regexp_extract_all(parts, F.lit(_LONG), F.lit(0)), lambda v: v.rlike("[0-9]"))
    return F.array_remove(F.array_distinct(F.concat(F.coalesce(named, F.array().cast("array<string>")), *inside, long)), "")


def candidates(docs: DataFrame, doc: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """All strings in the texts that may be credentials: ``doc_id``, ``at`` (index of the word), ``value`` and features.

    Values are found inside words too, as in code, JSON and URLs, and come without the names and marks around
    them. ``name`` is the last name before the value. ``transitions`` is the share of neighbouring characters of
    different kinds (digit, upper or lower case), ``dictionary`` the share of characters inside dictionary words.
    A null text has no candidates.
    """
    words = docs.select(F.col(doc).alias("doc_id"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    near = lambda i, k: F.coalesce(F.get("words", i + k), F.lit(""))
    # Most words are short and stand behind no name; they are passed over before the costlier patterns.
    worth = lambda w, i: (F.length(w) >= LEAST_CHARS) | w.rlike("[:=].") | near(i, -1).rlike(rf"^[:=>]+$|{_NAME}")
    found = F.filter(F.transform("words", lambda w, i: F.when(worth(w, i), F.struct(
        i.alias("at"), w.alias("word"), near(i, -1).alias("before"), near(i, -2).alias("before_that"), near(i, 1).alias("after")))),
        lambda w: w.isNotNull())
    rows = words.select("doc_id", "path", F.explode_outer(found).alias("w")).where("w is not null")
    rows = rows.select("doc_id", "path", "w", F.explode_outer(_values(F.col("w"))).alias("value")).where("value is not null")
    front = F.expr("substring_index(w.word, value, 1)")
    name = F.when(front.rlike(r"://[^\s/@:]*:$"), "://").otherwise(
        F.regexp_extract(F.concat_ws(" ", "w.before_that", "w.before", front), r"([\w.-]+)[^\w.-]*$", 1))
    rows = rows.select("doc_id", "path", F.col("w.at").alias("at"), "value", F.lower(name).alias("name"),
                       *[F.lower(F.col(f"w.{c}")).alias(c) for c in ("before", "before_that", "after")])
    size = F.length("value")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    known = F.length(F.regexp_replace(F.lower("value"), "|".join(DICTIONARY), ""))
    return rows.select("*", size.cast("double").alias("length"), share("[0-9]").alias("digit_share"), share("[A-Z]").alias("upper_share"),
                       share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])").alias("transitions"),
                       ((size - known) / size).alias("dictionary"), F.col("value").rlike("^[0-9a-fA-F]+$").cast("double").alias("hex"))


def train(findings: DataFrame, labels: DataFrame, most: int = FIT_FINDINGS, seed: int = 1) -> PipelineModel:
    """Fits the forest on candidates that ``labels`` (``doc_id``, ``value``, ``is_secret``) tells true or false.

    At most ``most`` of them are used, chosen by a hash. Rows with a null label are left out.
    """
    known = (findings.join(labels.where("is_secret is not null").dropDuplicates(["doc_id", "value"]), ["doc_id", "value"])
             .withColumn("label", F.col("is_secret").cast("double")).orderBy(F.xxhash64("doc_id", "value", "at")).limit(most))
    return Pipeline(stages=[
        FeatureHasher(inputCols=WORDS, outputCol="context", numFeatures=256),
        VectorAssembler(inputCols=[*NUMBERS, "context"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="onethird"),
    ]).fit(known)


def scan(docs: DataFrame, labels: DataFrame, doc: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """All candidates in the texts with the forest's ``probability`` and verdict ``is_secret``.

    Returns ``doc_id``, ``at``, ``value``, ``probability`` and ``is_secret``. Without labelled findings of both
    kinds there is nothing to tell them by, and every candidate is reported with a null probability.
    """
    found = candidates(docs, doc, text, path)
    kinds = found.join(labels, ["doc_id", "value"]).agg(F.countDistinct("is_secret")).first()[0]
    if kinds < 2:
        return found.select("doc_id", "at", "value", F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    judged = train(found, labels).transform(found)
    chance = vector_to_array("probability")[1]
    return judged.select("doc_id", "at", "value", chance.alias("probability"), (chance >= 0.5).alias("is_secret"))
