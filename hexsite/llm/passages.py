"""Remove word passages that occur more than once in a corpus.

Two equal passages of ``width`` words share an aligned anchor.  Anchors are
shorter windows hashed only at places of a difference cover: for any two
starting places some equal shift brings both onto the cover.  An anchor that
occurs once rules out every window around it.  Around the others the search
extends to all whole windows, and only windows that themselves occur again
count.  No pairs of places are formed at any point.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsite.llm.shared_keys import POSTINGS, n_ranges, postings, shared_places
from hexsite.llm.words import Words, blocks, split_words, window_hashes

#: Perfect difference sets by period: every residue is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
BYTES_PER_WORD = 5


def cover_for(width: int) -> tuple[int, tuple[int, ...]]:
    """Period and members of the cover for windows of ``width`` words; anchors keep two fifths of the width or more."""
    period = max(p for p in COVERS if p == 1 or p <= 0.6 * width + 1)
    return period, COVERS[period]


def _layout(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its document, its place there, and the document's number of words."""
    n = np.diff(words.first)
    doc = np.repeat(np.arange(len(n)), n)
    return doc, np.arange(len(doc)) - words.first[doc], n[doc]


def _marked(words: Words, places: list, before: int, after: int) -> np.ndarray:
    """Words from ``before`` ahead of a listed place up to ``after`` words from it, within its document."""
    change = np.zeros(len(words.start) + 1, dtype=np.int64)
    for d, packed in enumerate(places):
        if packed:
            at = np.frombuffer(packed, dtype=np.int32) + words.first[d]
            np.add.at(change, np.maximum(at - before, words.first[d]), 1)
            np.add.at(change, np.minimum(at + after, words.first[d + 1]), -1)
    return np.cumsum(change[:-1]) > 0


def _anchors(width: int, ranges: int):
    period, members = cover_for(width)
    length = width - period + 1
    on_cover = np.isin(np.arange(period), members)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.column("text"))
            hashes = window_hashes(words.hashes, length)
            doc, place, n = (x[:len(hashes)] for x in _layout(words))
            use = on_cover[place % period] & (place + length <= n) & (n >= width)
            yield from postings(block.column("row_key").to_numpy()[doc[use]], place[use], hashes[use], ranges, wide=False)

    return search


def _windows(width: int, ranges: int):
    period, _ = cover_for(width)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.column("text"))
            hashes = window_hashes(words.hashes, width)
            near = _marked(words, block.column("places").to_pylist(), period - 1, 1)[:len(hashes)]
            doc, place, n = (x[:len(hashes)] for x in _layout(words))
            use = near & (place + width <= n)
            yield from postings(block.column("row_key").to_numpy()[doc[use]], place[use], hashes[use], ranges, wide=True)

    return extend


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            total, removed, kept = [], [], []
            for text, places in zip(block.column("text"), block.column("places").to_pylist()):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                if places:
                    change = np.zeros(n + 1, dtype=np.int64)
                    at = np.frombuffer(places, dtype=np.int32)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + width, -1)
                    words = list(compress(words, np.cumsum(change[:n]) == 0))
                total.append(n)
                removed.append(n - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(total, type=pa.int64()), pa.array(removed, type=pa.int64()),
                 pa.array(kept, type=pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return cut


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs (doc_id, text)``.

    A word goes when a window of ``width`` words covers it whose words also
    start anywhere else, in the same document or another.  Windows are judged
    on the input, so every copy of a passage goes.  Kept words are joined by
    one space.  A null or empty text has no words; repeated rows are copies of
    one another; a null ``doc_id`` is kept as it is; other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    n_words = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BYTES_PER_WORD
    period, members = cover_for(width)
    ranges = n_ranges(n_words * len(members) / period)
    anchors = texts.mapInArrow(_anchors(width, ranges), POSTINGS)
    near = texts.join(shared_places(anchors, ranges).withColumnRenamed("owner", "row_key"), "row_key")
    ranges = n_ranges(n_words / 2)
    windows = near.mapInArrow(_windows(width, ranges), POSTINGS)
    marked = texts.join(shared_places(windows, ranges).withColumnRenamed("owner", "row_key"), "row_key", "left")
    return marked.mapInArrow(_cut(width), "doc_id long, n_words long, n_removed long, kept_text string")
