"""Where the tokens of two tokenizers end at the same byte, and which of them overlap.

Both tokenizers cut the same bytes.  A galloping search of the shorter list of
token ends in the longer one yields the common ends, which cut the tokens into
groups, and the range of tokens that each token overlaps.  How often two ids
overlap is counted over the whole corpus; a block of documents sends each pair
of ids once, however often its documents hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexsite.llm.pieces import PieceTable
from hexsite.llm.token_files import BYTE_CHARACTERS, token_table
from hexsite.llm.words import blocks
from hexsite.session import scratch_folder

BLOCK_BYTES = 2 << 20
#: A pair of ids as one number: the first tokenizer's id above these bits, the other's below.
PAIR_BITS = 24
BLOCK = ("block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups array<string>, "
         "ends array<int>, links array<int>, times array<int>, pairs array<long>, n_docs array<int>")


def gallop(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of ``values`` the place of the first of ``ends`` that is not below it; both ascend to the same last item.

    Coarse steps through the values come first.  Each value then starts where
    its neighbour on the left was found, leaps ahead by doubling and halves the
    last leap, all values of a step at once.
    """
    places = np.zeros(len(values), dtype=np.int64)
    places[:1] = _leap(values[:1], ends, places[:1])
    step = 1 << len(values).bit_length()
    while step := step >> 1:
        at = np.arange(step, len(values), 2 * step)
        places[at] = _leap(values[at], ends, places[at - step])
    return places


def _leap(values: np.ndarray, ends: np.ndarray, low: np.ndarray) -> np.ndarray:
    """As ``gallop``, each value from its own place ``low`` on."""
    low, high = low.copy(), low.copy()
    left, leap = np.arange(len(values)), 1
    while len(left):
        probe = np.minimum(low[left] + leap - 1, len(ends) - 1)
        below = ends[probe] < values[left]
        high[left[~below]] = probe[~below]
        left, probe = left[below], probe[below]
        low[left] = high[left] = probe + 1
        leap *= 2
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        below = ends[middle] < values[left]
        low[left[below]] = middle[below] + 1
        high[left[~below]] = middle[~below]
        left = left[low[left] < high[left]]
    return low


@dataclass
class Overlap:
    """Tokens ``a`` and ``b`` of each link, and the last token of each group on either side."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Overlap:
    """Links between tokens whose bytes overlap, given where the tokens of both sides end."""
    if len(ends_a) > len(ends_b):
        other = align(ends_b, ends_a)
        return Overlap(other.b, other.a, other.last_b, other.last_a)
    places = gallop(ends_a, ends_b)
    meets = ends_b[places] == ends_a
    first = np.append(0, places[:-1] + meets[:-1])
    n = places - first + 1
    return Overlap(np.repeat(np.arange(len(ends_a)), n), np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n),
                   np.flatnonzero(meets), places[meets])


class Side:
    """One tokenizer: packed ids of whole texts, and the bytes of each id."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(len(tokens))]

    def spells(self, ids: np.ndarray, data: bytes) -> bool:
        """Whether the bytes of ``ids`` are ``data``."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == data


@lru_cache(maxsize=1)
def byte_level_side(definition: str) -> Side:
    """A byte-level tokenizer by its JSON definition; a worker keeps it between tasks."""
    ids = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    byte = {BYTE_CHARACTERS.get(b, b): b for b in range(256)}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(byte[ord(c)] for c in token)
    table = token_table(definition)
    return Side(lambda texts: [np.frombuffer(table.encode(t), dtype=np.int32) for t in texts], tokens)


@lru_cache(maxsize=1)
def piece_side(model: bytes) -> Side:
    """A sentencepiece model that puts a space before each text; its pieces hold spaces at their start only."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(texts: list[str]) -> Iterator[bytes]:
        return (np.array(ids, dtype=np.int32).tobytes() for ids in processor.encode([t[1:] for t in texts], num_threads=1))

    return Side(PieceTable(encode).encode, tokens)


def _align_block(a: Side, b: Side, doc_ids: pa.Array, texts: list[str], block: int) -> dict:
    """One row of ``BLOCK``: the groups of each document and its links as numbers of ``pairs``."""
    data = [" " + t if t else "" for t in texts]
    ids_a, ids_b = list(a.encode(data)), list(b.encode(data))
    for k, text in enumerate(data):
        if not (text and a.spells(ids_a[k], text.encode()) and b.spells(ids_b[k], text.encode())):
            ids_a[k] = ids_b[k] = np.empty(0, dtype=np.int32)
    n_a, n_b = (np.array([len(x) for x in ids], dtype=np.int64) for ids in (ids_a, ids_b))
    ids_a, ids_b = np.concatenate(ids_a), np.concatenate(ids_b)
    found = align(np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b]))
    first_a, first_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
    group_of_doc = np.searchsorted(found.last_a, first_a)

    # Tokens in reading order of the groups: those of the first tokenizer, then those of the other.
    size_a, size_b = np.diff(np.append(-1, found.last_a)), np.diff(np.append(-1, found.last_b))
    mark_a, mark_b = np.zeros(len(ids_a), dtype=np.int64), np.zeros(len(ids_b), dtype=np.int64)
    mark_a[found.last_a], mark_b[found.last_b] = 1, 2
    order = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
    order[np.arange(len(ids_a)) + np.repeat(np.append(0, found.last_b[:-1] + 1)[:len(size_a)], size_a)] = ids_a + len(a.tokens) * mark_a
    order[np.arange(len(ids_b)) + np.repeat(found.last_a + 1, size_b)] = 3 * len(a.tokens) + ids_b + len(b.tokens) * mark_b
    names = a.written + b.written
    groups = ["".join(map(names.__getitem__, order[x:y].tolist()))[:-1] for x, y in zip((first_a + first_b), (first_a + first_b)[1:])]

    pairs, link = np.unique((ids_a[found.a].astype(np.int64) << PAIR_BITS) | ids_b[found.b], return_inverse=True)
    doc = np.repeat(np.arange(len(texts)), n_a)[found.a]
    own, times = np.unique(doc * len(pairs) + link, return_counts=True)
    links = own % max(len(pairs), 1)
    return {"block": [block], "doc_ids": [doc_ids], "n_a": [n_a], "n_b": [n_b], "n_groups": [np.diff(group_of_doc)],
            "groups": [[hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]],
            "ends": [np.searchsorted(own, np.arange(1, len(texts) + 1) * len(pairs)).astype(np.int32)],
            "links": [links.astype(np.int32)], "times": [times.astype(np.int32)], "pairs": [pairs],
            "n_docs": [np.bincount(links, minlength=len(pairs)).astype(np.int32)]}


def align_tokenizers(docs: DataFrame, definition_path: str, model_path: str) -> DataFrame:
    """How two tokenizers cut every text of ``docs (doc_id, text)``, and how usual its pairs of ids are.

    ``definition_path`` names a byte-level tokenizer (A), ``model_path`` a
    sentencepiece model (B).  Both read a space and then the text; strings of
    special tokens are ordinary text.  The columns are ``doc_id, n_a, n_b``
    (tokens), ``n_groups`` (stretches between common ends), ``n_links``
    (overlapping tokens), ``n_best`` (links whose ids overlap in as many
    documents as any other pair of the A id), ``count_sum`` (documents with the
    pair of ids, summed over the links) and ``groups_sha256``, the digest of the ids of all
    groups.  Null and empty texts, and those that a tokenizer does not give
    back byte by byte, have no tokens.  Each row is a document, repeated or
    not; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "token-alignment")
    with open(definition_path, encoding="utf-8") as file:
        definition = file.read()
    with open(model_path, "rb") as file:
        model = file.read()
    shape = spark.createDataFrame([], BLOCK).toArrow().schema

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_side(definition), piece_side(model)
        at = TaskContext.get().partitionId() << 32
        for k, block in enumerate(blocks(batches, limit=BLOCK_BYTES)):
            row = _align_block(a, b, block.column("doc_id"), [t or "" for t in block.column("text").to_pylist()], at + k)
            yield pa.RecordBatch.from_pydict(row, schema=shape)

    docs.select("doc_id", "text").mapInArrow(aligned, BLOCK).write.parquet(f"{folder}/blocks")
    rows = spark.read.parquet(f"{folder}/blocks")

    sent = rows.select("block", F.explode(F.arrays_zip("pairs", "n_docs")).alias("x")).select("block", "x.pairs", "x.n_docs")
    (sent.groupBy("pairs").agg(F.sum("n_docs").alias("n")).write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    a_id = F.shiftright("pairs", PAIR_BITS)
    # At most one row for each id of the vocabulary.
    highest = counts.groupBy(a_id.alias("a_id")).agg(F.max("n").alias("highest"))
    rated = counts.withColumn("a_id", a_id).join(F.broadcast(highest), "a_id").select("pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = (sent.select("block", "pairs").join(rated, "pairs").groupBy("block")
               .agg(F.sort_array(F.collect_list(F.struct("pairs", "n", "best"))).alias("rated"))
               .select("block", F.col("rated.n").alias("n"), F.col("rated.best").alias("best")))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].values for c in batch.schema.names if c != "block"}
                times, ends = one["times"].to_numpy(), np.append(0, one["ends"].to_numpy())
                links = one["links"].to_numpy()
                total = lambda x: np.diff(np.append(0, np.cumsum(x * times, dtype=np.int64))[ends])
                n, best = (np.zeros(0, dtype=np.int64) if one[c] is None else one[c].to_numpy(zero_copy_only=False) for c in ("n", "best"))
                yield pa.RecordBatch.from_arrays(
                    [one["doc_ids"], one["n_a"], one["n_b"], one["n_groups"], total(np.ones(len(links), dtype=np.int64)),
                     total(best[links].astype(np.int64)), total(n[links]), one["groups"]],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return (rows.drop("pairs", "n_docs").join(answers, "block", "left")
            .mapInArrow(summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                "groups_sha256 string"))
