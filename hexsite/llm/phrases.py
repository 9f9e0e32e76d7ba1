"""Find phrases whose words keep company, by dynamic itemset counting.

The corpus lies in shards that are scanned one after another, round and round.
Counting starts with single words.  A longer phrase is counted from the next
scan on, once the phrases without its last and without its first word have both
reached the threshold, be it in one scan or in a full cycle of them, and until it
has been counted in every shard once.  So lengths are counted side by side, and
few rare phrases are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexsite.llm.words import blocks, text_buffer
from hexsite.session import release_shuffles, scratch_folder

SHARDS = 3
BLOCK_BYTES = 4 << 20
#: Places of the table that tells from when on a phrase is known to be frequent.  Phrases may
#: share a place, which costs needless counting at worst, so its size is fixed.
TABLE_SIZE = 1 << 24
_NEVER = 255

_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-cased words of a text column, the number of each word in order, and whether it goes on the piece of the word before."""
    data, offsets = text_buffer(texts)
    data, kind = _LOWER[data], _KIND[data]
    inside = kind == 2
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])))
    end = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True))) + 1
    breaks = np.append(0, np.cumsum(kind == 0))[start] + np.searchsorted(offsets, start, side="right")
    goes_on = np.append(False, breaks[1:] == breaks[:-1])[:len(start)]
    # Words and what lies between them take turns, so the bytes stay where they are.
    bounds = np.append(np.column_stack([start, end]).ravel(), len(data)).astype(np.int64)
    both = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    words = both.take(pa.array(np.arange(0, len(bounds) - 1, 2))).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), goes_on


def _places(keys: pa.Array, size: int) -> np.ndarray:
    """Places of phrases in the table of frequent ones."""
    return np.fromiter(map(zlib.crc32, keys.to_numpy(zero_copy_only=False)), dtype=np.int64, count=len(keys)) % size


def _frequent_places(places: DataFrame) -> np.ndarray:
    """The distinct values of the column ``place``; rows sent hold 64 places, so the table bounds their number."""
    rows = (places.select(F.shiftright("place", 6).alias("row"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit"))
            .groupBy("row").agg(F.bit_or("bit").alias("bits")).toArrow())
    which, bit = np.nonzero((rows["bits"].to_numpy()[:, None] >> np.arange(64)) & 1)
    return rows["row"].to_numpy()[which] * 64 + bit


def count_due(table: np.ndarray, scan: int, shards: int, longest: int):
    """Phrases of each block that are due in this scan, with their counts.

    ``table`` tells in which scan the phrases of a place reached the threshold.
    A phrase is due in the ``shards`` scans after both its parts have.
    """
    # Most places are alike, so little is sent to the tasks.
    packed = zlib.compress(table.tobytes(), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
        for block in blocks(batches, limit=BLOCK_BYTES):
            langs, counted = block.column("lang").dictionary_encode(), [pa.array([], type=pa.large_binary())]
            numbers = [np.zeros(0, dtype=np.int64)]
            for n, lang in enumerate(langs.dictionary.to_pylist()):
                words, word, goes_on = split_pieces(block.column("text").filter(pc.equal(langs.indices, n)))
                head = pa.scalar(lang.encode() + b"\n", type=pa.large_binary())
                phrases, at, phrase = words, np.arange(len(word)), word
                starts = np.zeros(len(words), dtype=np.int64)
                for length in range(1, longest + 1):
                    keys = pc.binary_join_element_wise(head, phrases, pa.scalar(b"", type=pa.large_binary()))
                    due = (starts <= scan) & (scan < starts + shards)
                    counted.append(keys.filter(pa.array(due)))
                    numbers.append(np.bincount(phrase, minlength=len(phrases))[due])
                    if length == longest or not len(phrase):
                        break
                    # Where two frequent phrases overlap in all but one word stands a longer one.
                    # No phrase reached the threshold before its own start; others at its place may have.
                    known = np.maximum(since[_places(keys, len(since))], starts)
                    frequent = known[phrase] != _NEVER
                    follows = np.flatnonzero((at[1:] == at[:-1] + 1) & goes_on[at[1:] + length - 1] & frequent[1:] & frequent[:-1])
                    pairs, first, phrase_of = np.unique(phrase[follows] * len(words) + word[at[follows] + length],
                                                        return_index=True, return_inverse=True)
                    left = phrase[follows][first]
                    starts = np.maximum(known[left], known[phrase[follows + 1][first]]) + 1
                    phrases = pc.binary_join_element_wise(phrases.take(pa.array(left)), words.take(pa.array(pairs % len(words))),
                                                          pa.scalar(b" ", type=pa.large_binary()))
                    at, phrase = at[follows], phrase_of
            keys = pa.concat_arrays(counted).cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.concatenate(numbers))], names=["key", "n"])

    return count


def frequent_phrases(docs: DataFrame, longest: int, threshold: int, shards: int = SHARDS,
                     table_size: int = TABLE_SIZE) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, length, n`` for every phrase that occurs ``threshold`` times, and ``lang, n`` with the number of words.

    Phrases have up to ``longest`` words of one piece of a text.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "phrases")
    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                 F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))
     .write.partitionBy("shard").parquet(f"{folder}/shards"))
    corpus = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")
    words = F.substring_index("key", "\n", -1)
    length = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit(""))) + 1
    place = (F.crc32("key") % table_size).alias("place")

    def total(complete: int) -> DataFrame:
        """Frequent phrases of a length that has been counted in every shard."""
        (spark.read.parquet(f"{folder}/counts").where(F.col("length") == complete)
         .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold).write.parquet(f"{folder}/frequent/length={complete}"))
        return spark.read.parquet(f"{folder}/frequent/length={complete}")

    since = np.full(table_size, _NEVER, dtype=np.uint8)
    scan, last = 0, -1
    while scan <= last + shards:
        (corpus.where(F.col("shard") == scan % shards).select("lang", "text")
         .mapInArrow(count_due(since, scan, shards, longest), "key string, n long")
         .groupBy("key").agg(F.sum("n").alias("n")).withColumn("length", length)
         .write.option("compression", "zstd").parquet(f"{folder}/counts/scan={scan}"))
        reached = spark.read.parquet(f"{folder}/counts/scan={scan}").where((F.col("length") < longest) & (F.col("n") >= threshold))
        places = [_frequent_places(reached.select(place))]
        complete, rest = divmod(scan + 1, shards)
        if not rest and complete < longest:
            places.append(_frequent_places(total(complete).select(place)))
        release_shuffles(spark)
        places = np.concatenate(places)
        new = places[since[places] == _NEVER]
        since[new] = scan
        if len(new):
            last = scan
        scan += 1
    for complete in range(1, longest + 1):
        if complete * shards > scan or complete == longest:
            total(complete)
    release_shuffles(spark)
    lang, phrase = F.expr("left(key, length(key) - length(substring_index(key, '\\n', -1)) - 1)"), F.substring_index("key", "\n", -1)
    n_words = (spark.read.parquet(f"{folder}/counts").where("length = 1").groupBy(lang.alias("lang")).agg(F.sum("n").alias("n")))
    frequent = spark.read.schema("key string, n long, length int").parquet(f"{folder}/frequent")
    return frequent.select(lang.alias("lang"), phrase.alias("phrase"), "length", "n"), n_words


def collocations(docs: DataFrame, longest: int = 3, threshold: int = 10, top: int = 2000, contained_percent: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language whose words keep company.

    Texts of ``docs (lang, text)`` are cut into pieces at punctuation and line
    ends, and those into lower-cased words.  A phrase has 2 to ``longest`` words
    of one piece and occurs ``a`` times, at least ``threshold``.  Cut in two, its
    parts occur ``l`` and ``r`` times; ``score`` is the millionth parts of
    ``a * a / (l * r)`` at the cut where that is least, the first of equals.
    A phrase goes if a longer one that holds it occurs ``contained_percent`` as
    often.  ``n`` counts the words of the language.  Null languages are ``und``,
    null and empty texts have no words, and repeated rows count again.  Other
    columns are ignored.
    """
    frequent, n_words = frequent_phrases(docs, longest, threshold)
    candidates = frequent.where("length > 1").withColumnRenamed("n", "a")
    cuts = (candidates.withColumn("cut", F.explode(F.expr("sequence(1, length - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    part = lambda side, n: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    score = F.expr("(1000000 * (cast(a as decimal(19,0)) * cast(a as decimal(19,0)))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")))

    inner = F.expr("""flatten(transform(sequence(2, length - 1), m -> transform(sequence(1, length - m + 1),
                      s -> array_join(slice(split(phrase, ' '), s, m), ' '))))""")
    holders = (candidates.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("in_longer"))
               .groupBy("lang", "phrase").agg(F.max("in_longer").alias("in_longer")))
    kept = (scored.join(holders, ["lang", "phrase"], "left")
            .where(F.col("in_longer").isNull() | (100 * F.col("in_longer") < contained_percent * F.col("a"))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top).join(n_words, "lang")
            .select("lang", "rank", "phrase", "a", "least.l", "least.r", "n", "least.score"))
