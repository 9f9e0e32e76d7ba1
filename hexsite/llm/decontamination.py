"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Texts are normalised to words joined by single spaces, so the automaton reads
each document once however many items there are.  Places of hits are mapped
back to the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsite.llm.words import blocks

#: A word: digits, letters and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))
AUTOMATON_BYTES = 256 << 10
HITS = ("n_words long, hits array<struct<word:int,start:int,end:int>>, item_ids array<string>")


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def _sequence(words: list[bytes]) -> str:
    """Words between single spaces; one character stands for one byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """Every window of the items' words, each with its length and the items that hold it."""
    owners = defaultdict(set)
    for item_id, text in items:
        words = _words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part = words[at:at + window]
            owners[_sequence(part), len(part)].add(item_id)
    found = ahocorasick.Automaton()
    for (sequence, n), ids in owners.items():
        found.add_word(sequence, (len(sequence), n, tuple(ids)))
    if owners:
        found.make_automaton()
    return found


def _scan(items: list[tuple[str, str]], window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = automaton(items, window)
        for block in blocks(batches):
            total, hits, ids = [], [], []
            for text in block.column("text").to_pylist():
                words = _words(text)
                sequence = _sequence(words)
                matches = list(windows.iter(sequence)) if len(windows) and words else []
                total.append(len(words))
                hit, own = [], set()
                if matches:
                    spaces = np.flatnonzero(np.frombuffer(sequence.encode("latin-1"), dtype=np.uint8) == 32)
                    inside = np.zeros(len(words) + 1, dtype=np.int64)
                    for end, (length, n, item_ids) in matches:
                        first = int(np.searchsorted(spaces, end - length + 1))
                        inside[first] += 1
                        inside[first + n] -= 1
                        own.update(item_ids)
                    inside = np.cumsum(inside)
                    hit = [{"word": k, "start": m.start(), "end": m.end()}
                           for k, m in enumerate(WORD.finditer(text.translate(_LOWER))) if inside[k]]
                hits.append(hit)
                ids.append(sorted(own))
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), pa.array(total, type=pa.int64()), pa.array(hits, type=_HIT_TYPE),
                 pa.array(ids, type=pa.list_(pa.string()))], names=["row", "n_words", "hits", "item_ids"])

    return scan


_LOWER = {c: c + 32 for c in range(65, 91)}
_HIT_TYPE = pa.list_(pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``n_words, hits, item_ids``.

    ``hits`` lists the words inside any occurrence of ``window`` consecutive
    words of an item of ``benchmark (item_id, text)``, each with its place
    among the words and its characters in the original text; ``item_ids`` lists
    the items found, as sorted strings.  An item with fewer words is one window.
    A null text has no words, an item without an id counts under the empty id.

    An automaton holds at most ``AUTOMATON_BYTES`` of item text, or one item.
    A larger benchmark is searched in that many passes, whose hits are united
    for each row.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(size / AUTOMATON_BYTES)
    rows = docs.select(F.struct("*").alias("row"), "text")
    shape = f"row {rows.schema['row'].dataType.simpleString()}, {HITS}"

    def search(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        return rows.mapInArrow(_scan([tuple(x) for x in own], window), shape)

    found = search(0)
    if parts == 1:
        return found
    # Hits depend on the text alone, so those of later passes are kept once for each text and reach all its rows.
    more = reduce(DataFrame.unionByName, (
        search(part).where(F.size("hits") > 0).select(F.md5("row.text").alias("text_key"), "hits", "item_ids")
        .dropDuplicates(["text_key"]) for part in range(1, parts)))
    more = more.groupBy("text_key").agg(F.flatten(F.collect_list("hits")).alias("more_hits"),
                                        F.flatten(F.collect_list("item_ids")).alias("more_ids"))

    def united(own: str, others: str) -> Column:
        return F.when(F.col(others).isNull(), F.col(own)).otherwise(F.array_sort(F.array_union(own, others))).alias(own)

    return (found.withColumn("text_key", F.md5("row.text")).join(more, "text_key", "left")
            .select("row", "n_words", united("hits", "more_hits"), united("item_ids", "more_ids")))
