"""Group documents whose sets of word n-grams are similar, as a blocked product of the document by n-gram matrix.

Size-derived bounds first rule out documents that share too few n-grams with
any other.  The others fall into neighbourhoods around one document with which
they share a rare n-gram, as every similar pair must.  Neighbourhoods overlap
but do not merge, so they stay small however long the chains of documents are
that share a phrase.  Inside a neighbourhood the product of one row with all
others counts overlaps exactly.  Rows already tied to one another are not
multiplied again, so a large group of near copies costs little more than a
product for each document outside it, and no list of pairs ever forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsite.operators.components import connected_components
from hexsite.llm.shared_keys import POSTINGS, n_ranges, postings, shared_places
from hexsite.llm.words import Words, blocks, remix, split_words, window_hashes
from hexsite.session import release_shuffles, scratch_folder

BYTES_PER_WORD = 5
#: N-gram bytes of one block of rows in a product.
BLOCK_BYTES = 16 << 20
#: The order of rarity knows at most so many n-grams, each in such a share of documents; it bears on speed alone.
KNOWN_COMMON = 20_000
COMMON_SHARE = 1e-4


def ngram_sets(words: Words, width: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each document; one with fewer words has its whole sequence."""
    hashes = window_hashes(words.hashes, width)
    sets = []
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - first >= width:
            sets.append(np.unique(hashes[first:end - width + 1]))
        else:
            sets.append(window_hashes(words.hashes[first:end], end - first) if end > first else hashes[:0])
    return sets


def _least_overlap(n, percent: int):
    """What a set of ``n`` must share with any similar one."""
    return -(-n * percent // 100)


def size_band(n: int, percent: int) -> int:
    """A band of set sizes, so wide that similar sets lie in the same band or in neighbouring ones."""
    return int(np.log(n) / np.log(100.001 / percent)) if percent < 100 else n


def _probe(width: int, percent: int, ranges: int):
    """Of each set the first n-grams by hash, enough to hold a fixed part of what any similar pair shares."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            heads = [s[:len(s) - _least_overlap(len(s), percent) + max(1, len(s) * (100 - percent) // percent)]
                     for s in ngram_sets(split_words(block.column("text"), fold_case=True), width)]
            owner = np.repeat(block.column("row_key").to_numpy(), [len(h) for h in heads])
            yield from postings(owner, np.zeros(len(owner), dtype=np.int32), remix(np.concatenate(heads)), ranges, wide=False)

    return probe


def _describe(width: int, percent: int):
    """Number of n-grams of each document, and the n-grams themselves where another may be similar."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = ngram_sets(split_words(block.column("text"), fold_case=True), width)
            shared = block.column("n_shared").fill_null(0).to_pylist()
            kept = [s.tobytes() if k and k >= len(s) * (100 - percent) // 100 else None for s, k in zip(sets, shared)]
            bands = [size_band(len(s), percent) if k else None for s, k in zip(sets, kept)]
            yield pa.RecordBatch.from_arrays(
                [block.column("row_key"), block.column("doc_id"), pa.array([len(s) for s in sets], type=pa.int64()),
                 pa.array(kept, type=pa.binary()), pa.array(bands, type=pa.int32())],
                names=["row_key", "doc_id", "n_shingles", "ngrams", "band"])

    return describe


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent n-grams of each batch with their counts."""
    for block in blocks(batches, "ngrams"):
        ngrams, n = np.unique(np.frombuffer(b"".join(block.column("ngrams").to_pylist()), dtype=np.int64), return_counts=True)
        top = np.argsort(-n, kind="stable")[:KNOWN_COMMON]
        top = top[n[top] > 1]
        yield pa.RecordBatch.from_arrays([pa.array(ngrams[top]), pa.array(n[top])], names=["ngram", "n"])


def _rare_ngrams(common: np.ndarray, percent: int):
    """The rarest n-grams of each set, one of which any similar set has among its own rarest.

    ``common`` lists the known n-grams from the most frequent down; all others count as equally rare.
    """
    order = np.argsort(common)
    known, places = common[order], len(common) - order

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "ngrams"):
            found, bands = [], []
            for packed in block.column("ngrams").to_pylist():
                ngrams = np.frombuffer(packed, dtype=np.int64)
                commonness = np.zeros(len(ngrams), dtype=np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, ngrams), len(known) - 1)
                    commonness = np.where(known[at] == ngrams, places[at], 0)
                order = np.lexsort((ngrams, commonness))
                found.append(ngrams[order[:len(ngrams) - _least_overlap(len(ngrams), percent) + 1]])
                bands.append(size_band(len(ngrams), percent))
            length = [len(f) for f in found]
            node, band = np.repeat(block.column("node").to_numpy(), length), np.repeat(np.array(bands, dtype=np.int32), length)
            for step in (0, 1):
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(band + np.int32(step)), pa.array([step == 0] * len(node)),
                                                  pa.array(np.concatenate(found))], names=["node", "band", "native", "ngram"])

    return rarest


def similar_rows(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that tie together all that belong together, but not every similar pair.

    A row is multiplied with all others until those left over are tied already.
    """
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = row[np.argsort(column, kind="stable")]
    start = np.cumsum(count) - count
    first = np.cumsum(size) - size
    shared = np.bincount(row, weights=count[column] > 1, minlength=len(sets))
    spread = np.bincount(row, weights=count[column], minlength=len(sets)) / size
    left = np.argsort(-spread, kind="stable")
    # Whatever a row shares with anyone must reach the bound.
    left = left[shared[left] >= _least_overlap(size[left], percent)]
    group = np.arange(len(sets))
    links = []
    while len(left) > 1:
        n_of_group = np.bincount(group[left], minlength=len(sets))
        largest = n_of_group.argmax()
        if n_of_group[largest] == len(left):
            break
        at = int(np.argmax(group[left] != largest)) if n_of_group[largest] > 1 else 0
        one = left[at]
        left = np.delete(left, at)
        own = column[first[one]:first[one] + size[one]]
        own = own[count[own] > 1]
        overlap = np.bincount(np.concatenate([holders[a:b] for a, b in zip(start[own], start[own] + count[own])]),
                              minlength=len(sets))
        similar = left[(100 * overlap[left] >= percent * (size[one] + size[left] - overlap[left])) & (group[left] != group[one])]
        groups, which = np.unique(group[similar], return_index=True)
        links += [(int(one), int(other)) for other in similar[which]]
        group[np.isin(group, groups)] = group[one]
    return links


def _multiply(percent: int):
    def multiply(table: pa.Table) -> pa.Table:
        """Links inside each neighbourhood of a block."""
        table = table.select(["root", "node", "ngrams"]).sort_by("root")
        node = table["node"].to_numpy()
        _, start = np.unique(table["root"].to_numpy(), return_index=True)
        links = []
        for a, b in zip(start, [*start[1:], len(node)]):
            if b - a > 1:
                sets = [np.frombuffer(x.as_py(), dtype=np.int64) for x in table["ngrams"].slice(a, b - a)]
                links += [(node[a + i], node[a + j]) for i, j in similar_rows(sets, percent)]
        return pa.table({"a": pa.array([x for x, _ in links], type=pa.int64()),
                         "b": pa.array([x for _, x in links], type=pa.int64())})

    return multiply


def neighbourhoods(nodes: DataFrame, percent: int) -> DataFrame:
    """``root, node``: neighbourhoods of ``nodes (node, ngrams, size, band)``, one of which holds both nodes of any similar pair.

    All holders of a rare n-gram join the neighbourhood of the smallest of them.
    """
    spread = nodes.mapInArrow(_common, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    top = (spread.where(F.col("n") > COMMON_SHARE * nodes.count()).orderBy(F.desc("n"), "ngram").limit(KNOWN_COMMON)
           .agg(F.collect_list(F.struct("n", "ngram")).alias("top")).first()["top"])
    common = np.array([ngram for _, ngram in sorted(top, reverse=True)], dtype=np.int64)
    rare = (nodes.mapInArrow(_rare_ngrams(common, percent), "node long, band int, native boolean, ngram long")
            .select("node", "band", "native", F.xxhash64("ngram", "band").alias("ngram")))
    # Nodes that have all come from the band below meet there already.
    hubs = (rare.groupBy("ngram").agg(F.min("node").alias("hub"), F.max("node").alias("last"), F.min("band").alias("band"),
                                      F.bool_or("native").alias("native"))
            .where("hub <> last and native").select("ngram", F.xxhash64("hub", "band").alias("root")))
    return rare.select("node", "ngram").join(hubs, "ngram").select("root", "node").distinct()


def _links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links between similar ``nodes (node, ngrams, size, band)``, enough to connect every component."""
    # A neighbourhood beyond one block is cut into parts, and every two parts meet in a block.
    sized = neighbourhoods(nodes, percent).join(nodes.select("node", "size"), "node").checkpoint()
    release_shuffles(nodes.sparkSession)
    total = sized.agg(F.sum("size")).first()[0] or 0
    parts = (sized.groupBy("root").agg(F.sum("size").alias("size"))
             .select("root", F.ceil(2 * F.col("size") / BLOCK_BYTES).cast("int").alias("parts")))
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.col("other")
    whole = F.struct(F.pmod(F.xxhash64("root"), F.lit(1 + int(2 * total / BLOCK_BYTES))).alias("block"),
                     F.lit(-1).alias("low"), F.lit(-1).alias("high"))
    pair = F.struct(F.col("root").alias("block"), F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))
    others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))
    places = (sized.join(parts, "root").withColumn("own", own)
              .withColumn("other", F.explode(F.when(F.col("parts") <= 2, F.array(F.lit(-1))).otherwise(others)))
              .select("root", "node", F.when(other < 0, whole).otherwise(pair).alias("block")))
    return nodes.select("node", "ngrams").join(places, "node").groupBy("block").applyInArrow(_multiply(percent), "a long, b long")


def group_near_copies(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs (doc_id, text)``.

    Two documents link when their sets of distinct ``width``-word n-grams
    have a Jaccard similarity of ``percent`` / 100 or more, with A-Z read as
    a-z.  A document with fewer words has its whole sequence as one n-gram.
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included.  A null or blank text has no n-grams and no links; repeated rows
    link as copies do; a null ``doc_id`` gives way to any other.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "near-copies")
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    n_words = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BYTES_PER_WORD
    ranges = n_ranges(n_words / 2)
    (shared_places(texts.mapInArrow(_probe(width, percent, ranges), POSTINGS), ranges)
     .select(F.col("owner").alias("row_key"), "n_shared").write.parquet(f"{folder}/shared"))
    release_shuffles(spark)  # Before the texts take their place.
    (texts.join(spark.read.parquet(f"{folder}/shared"), "row_key", "left")
     .mapInArrow(_describe(width, percent), "row_key long, doc_id long, n_shingles long, ngrams binary, band int")
     .withColumn("content", F.md5("ngrams")).write.parquet(f"{folder}/documents"))
    release_shuffles(spark)
    described = spark.read.parquet(f"{folder}/documents")

    # Equal sets are one node.
    members = described.where("ngrams is not null").select("row_key", "doc_id", "content").distinct()
    first = members.groupBy("content").agg(F.min("row_key").alias("node"))
    (described.select("row_key", "ngrams", "band").join(first.select(F.col("node").alias("row_key")), "row_key")
     .dropDuplicates(["row_key"]).select(F.col("row_key").alias("node"), "ngrams", "band", F.octet_length("ngrams").alias("size"))
     .write.parquet(f"{folder}/nodes"))
    release_shuffles(spark)
    tied = connected_components(_links(spark.read.parquet(f"{folder}/nodes"), percent))
    rooted = (members.join(first, "content").join(tied, "node", "left")
              .select("row_key", "doc_id", F.coalesce("root", "node").alias("root")))
    named = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = rooted.join(named, "root").select("row_key", "component_id")
    return (described.select("row_key", "doc_id", "n_shingles").join(found, "row_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
