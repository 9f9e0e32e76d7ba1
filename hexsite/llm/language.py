"""Tell the language of documents by weighing their text against what their source says.

Four kinds of evidence meet in one Bayesian sum: byte trigrams of the whole
text, the language that the markup declares, the suffix of the address, and how
often its host writes in each language.  Host figures lean on those of the
site, and these on all documents, the more the fewer documents a host has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsite.llm.words import blocks, text_buffer
from hexsite.session import scratch_folder

UNKNOWN = "und"
#: About so many documents of each language train its model, each with so many of its first characters.
TRAINING_DOCS, TRAINING_CHARS = 1000, 32 << 10
FEATURE_BITS = 16
#: Neighbouring trigrams share two bytes of three, so each counts for a third.
TRIGRAM_WEIGHT = 1 / 3
#: Documents' worth of trust in the wider group's figures.
PRIOR_WEIGHT = 10.0
UNKNOWN_SHARE = 1e-3

_CLASSES = np.arange(256, dtype=np.uint32)
_CLASSES[65:91] += 32
_CLASSES[48:58] = 48
_CLASSES[[9, 10, 11, 12, 13]] = 32


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A hashed feature for every three neighbouring bytes."""
    x = _CLASSES[data]
    return ((x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D))
            >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)


@dataclass
class TrigramModel:
    """Log probabilities of each feature in each language; the last row is text in no language, where all are equal."""

    languages: list[str]
    log_p: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log likelihood of each text in each language."""
        data, offsets = text_buffer(texts)
        out = np.zeros((len(texts), len(self.log_p)))
        if len(data) < 3:
            return out
        features = _trigrams(data)
        start = np.minimum(offsets[:-1], len(features))
        end = np.maximum(start, np.minimum(offsets[1:] - 2, len(features)))
        for k, log_p in enumerate(self.log_p):
            sums = np.append(0, np.cumsum(log_p[features], dtype=np.float64))
            out[:, k] = sums[end] - sums[start]
        return out * TRIGRAM_WEIGHT


def _count_trigrams(texts: Iterable[str]) -> np.ndarray:
    """How often each feature occurs in the texts."""
    counts = np.zeros(1 << FEATURE_BITS, dtype=np.int64)
    for text in texts:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        if len(data) > 2:
            counts += np.bincount(_trigrams(data), minlength=len(counts))
    return counts


def _count_language(table: pa.Table) -> pa.Table:
    """The feature counts of one language's documents."""
    counts = _count_trigrams(x.as_py() for x in table["text"])
    return pa.table({"declared": table["declared"][:1], "counts": pa.array([counts.tobytes()], type=pa.binary())})


def train_model(sample: list[tuple[str, str]]) -> TrigramModel:
    """A model of the labelled texts ``(language, text)``."""
    texts: dict[str, list[str]] = {}
    for language, text in sample:
        texts.setdefault(language, []).append(text)
    return _model({language: _count_trigrams(own) for language, own in texts.items()})


def _model(counts: dict[str, np.ndarray]) -> TrigramModel:
    """A model of the languages that have any feature."""
    n = 1 << FEATURE_BITS
    languages = sorted(x for x in counts if counts[x].any())
    rows = [np.log((counts[x] + 0.01) / (counts[x].sum() + 0.01 * n)) for x in languages]
    return TrigramModel([*languages, UNKNOWN], np.array([*rows, np.full(n, -np.log(n))], dtype=np.float32))


def _top_probability(log_weights: Column) -> Column:
    """The largest of the probabilities in proportion to the exponentials of an array, read in one go."""
    start = F.struct(F.lit(float("-inf")).alias("top"), F.lit(0.0).alias("total"))

    def add(so_far: Column, x: Column) -> Column:
        top = F.greatest(so_far["top"], x)
        return F.struct(top.alias("top"), (so_far["total"] * F.exp(so_far["top"] - top) + F.exp(x - top)).alias("total"))

    return F.aggregate(log_weights, start, add, lambda end: 1 / end["total"])


def _declared_language(tag: Column) -> Column:
    """The primary part of a language tag in lower case."""
    code = F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))
    return F.when(code != "", code)


def _training_documents(labelled: DataFrame) -> DataFrame:
    """About ``TRAINING_DOCS`` of each declared language, or all where it has fewer, picked by hash.

    The document with the least hash is always among them, so no language is left out.
    """
    chance = F.xxhash64(F.lit("sample"), "row_key") / F.lit(2.0 ** 64) + 0.5
    picked = labelled.groupBy("declared").agg(F.greatest(F.min(chance), F.lit(TRAINING_DOCS) / F.count("*")).alias("share"))
    return (labelled.join(F.broadcast(picked), "declared").where(chance <= F.col("share"))
            .select("declared", "row_key", F.substring("text", 1, TRAINING_CHARS).alias("text"))
            .dropDuplicates(["declared", "row_key"]))


def identify_languages(docs: DataFrame, declared: str | None = "lang", address: str | None = "source") -> DataFrame:
    """``doc_id, row_key, has_text, language, probability`` for every row of ``docs (doc_id, text)``.

    ``declared`` names the column with the markup's language tag, ``address``
    that with a URL or host; either may be None, and nulls are no evidence.
    Every language that a document of three bytes or more declares is known,
    however rare.  The trigram model learns each from the beginnings of about
    ``TRAINING_DOCS`` of its documents.  All other figures cover every
    document.  Text in none of the languages is ``und``.
    Without any declared language, or without text, ``language`` is null.
    ``row_key`` is the hash of ``doc_id`` and ``text``.
    """
    spark = docs.sparkSession
    tag = _declared_language(F.col(declared)) if declared else F.lit(None).cast("string")
    place = F.lower(F.col(address)) if address else F.lit(None).cast("string")
    host = F.regexp_extract(place, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@]*@)?([^/:?#]+)", 1)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row_key"),
                       tag.alias("declared"), F.when(host != "", host).alias("host"))
    labelled = rows.where(F.col("declared").isNotNull() & (F.octet_length("text") > 2))
    counts = (_training_documents(labelled).select("declared", "text").groupBy("declared")
              .applyInArrow(_count_language, "declared string, counts binary").collect())
    model = _model({r.declared: np.frombuffer(r.counts, dtype=np.int64) for r in counts})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=4 << 20):
            scores = model.scores(block.column("text"))
            by_text = np.exp(scores - scores.max(axis=1, keepdims=True))
            by_text /= by_text.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in ("doc_id", "row_key", "declared", "host")),
                 *(pa.array(list(x), type=pa.list_(pa.float64())) for x in (scores, by_text)),
                 pa.array(np.diff(text_buffer(block.column("text"))[1]) > 0)],
                names=["doc_id", "row_key", "declared", "host", "scores", "by_text", "has_text"])

    folder = scratch_folder(spark, "language-scores")
    (rows.mapInArrow(score, "doc_id long, row_key long, declared string, host string, scores array<double>, "
                            "by_text array<double>, has_text boolean")
     .withColumn("site", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
     .withColumn("suffix", F.regexp_extract("host", r"\.([a-z]+)$", 1)).write.parquet(folder))
    scored = spark.read.parquet(folder)

    # Sources speak for and against known languages only.
    n = len(model.languages) - 1
    written = scored.where("has_text").select("host", "site", "suffix", "declared", array_to_vector("by_text").alias("by_text"),
                                              (1 - F.get("by_text", F.lit(n))).alias("known"))
    sums, size = F.slice(vector_to_array(Summarizer.sum(F.col("by_text"))), 1, n), F.sum("known")
    total = written.groupBy().agg(sums).first()[0] if written.take(1) else [0.0] * n
    weight = np.array(total) + 1.0
    everywhere = F.array(*map(F.lit, (weight / weight.sum()).tolist())).cast("array<double>")

    def leaning(counts: Column, size: Column, wider: Column) -> Column:
        """Shares of the languages, drawn towards those of the wider group."""
        return F.zip_with(counts, wider, lambda x, w: (x + PRIOR_WEIGHT * w) / (size + PRIOR_WEIGHT))

    def likelihoods(column: str) -> DataFrame:
        """How likely each language's documents have a value, in proportion to its share of all documents."""
        counts = written.where(F.col(column) != "").groupBy(column).agg(sums.alias("counts"), size.alias("size"))
        fit = F.zip_with(leaning(F.col("counts"), F.col("size"), everywhere), everywhere, lambda x, w: F.log(x / w))
        return counts.select(column, fit.alias(f"{column}_fit"))

    sites = written.where("site <> ''").groupBy("site").agg(sums.alias("site_counts"), size.alias("site_size"))
    hosts = written.where("host is not null").groupBy("host").agg(F.first("site").alias("site"), sums.alias("counts"), size.alias("size"))
    hosts = hosts.join(sites, "site", "left").select("host", leaning(
        F.col("counts"), F.col("size"), F.coalesce(leaning(F.col("site_counts"), F.col("site_size"), everywhere), everywhere)).alias("host_share"))
    fused = F.transform(F.coalesce("host_share", everywhere), lambda x: F.log(x))
    for part in ("declared_fit", "suffix_fit"):
        fused = F.zip_with(fused, F.coalesce(part, F.array_repeat(F.lit(0.0), n)), lambda a, b: a + b)
    fused = F.zip_with(F.concat(fused, F.array(F.lit(float(np.log(UNKNOWN_SHARE))))), "scores", lambda a, b: a + b)
    told = F.col("has_text") & F.lit(n > 0)
    return (scored.join(hosts, "host", "left").join(likelihoods("declared"), "declared", "left")
            .join(likelihoods("suffix"), "suffix", "left").withColumn("fused", fused)
            .withColumn("probability", F.when(told, _top_probability(F.col("fused"))))
            .select("doc_id", "row_key", "has_text", F.when(told, F.get(F.array(*map(F.lit, model.languages)), (
                F.array_position("fused", F.array_max("fused")) - 1).cast("int"))).alias("language"), "probability"))
