"""Token ids in compressed files that give up a single short document without reading its neighbours.

Every document is its own zstandard frame.  All frames share one dictionary,
trained on serialised ids, so that short documents compress well too.  A row
of the files is a run of frames with the dictionary's hash and the offset of
each document.
"""

from __future__ import annotations

import hashlib
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexsite.llm.sample import pick_rows
from hexsite.llm.words import blocks

DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCS, SAMPLE_DOC_BYTES = 1000, 16 << 10
RUN = ("part int, start long, n_tokens long, dictionary_sha256 string, doc_ids array<long>, counts array<long>, "
       "offsets array<long>, frames binary")


#: Byte-level vocabularies write a byte as a character: its own if that is printable, else the next one from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {byte: 0x100 + n for n, byte in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}


class TokenTable(dict):
    """Packed 32-bit token ids of the pieces seen so far, each as it reads after a space.

    The split pattern takes one space together with what follows it, so a
    text may be cut before every space, unless blanks stand on both sides.
    Such a piece has None for its ids, and its text is encoded as a whole.
    The strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, limit: int = 1_000_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._merge, self._limit = self._tokenizer.model.tokenize, limit
        self._marks = lru_cache(maxsize=10_000)(self._whole)

    def _part(self, text: str) -> bytes:
        """Ids of a printable text that the split pattern leaves in one part."""
        if text.isascii():
            written = text.replace(" ", chr(BYTE_CHARACTERS[0x20]))
        else:
            written = text.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("i", [token.id for token in self._merge(written)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("i", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, before: str, text: str) -> bytes:
        """Ids of ``text`` after ``before``, a space or nothing: letters and then punctuation are two parts."""
        word = text.rstrip(string.punctuation)
        if not word.isalpha() or max(word) > "\u052f":  # Beyond Cyrillic, libraries may differ on what a letter is.
            return self._whole(before + text)
        return self._part(before + word) + (self._marks(text[len(word):]) if len(word) < len(text) else b"")

    def __missing__(self, piece: str) -> bytes | None:
        first, line_end, second = piece.partition("\n")
        if not piece or piece[0].isspace():
            ids = None
        elif not line_end:
            ids = self._word(" ", piece)
        elif first[-1].isspace() or not second or second[0].isspace():
            ids = self._whole(" " + piece)
        else:
            ids = self[first] + self._marks(line_end) + self._word("", second)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed token ids of a whole text."""
        if len(self) > self._limit:
            self.clear()
        head, *tail = text.split(" ")
        try:
            return self._whole(head) + b"".join(map(self.__getitem__, tail))
        except TypeError:
            return self._whole(text)


@lru_cache(maxsize=1)
def token_table(definition: str) -> TokenTable:
    """The table of a tokenizer; a worker keeps it between tasks."""
    return TokenTable(definition)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary; samples too few to train on serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _zstd_dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode ``docs (doc_id, text)`` and write the ids to ``folder`` in ascending order of ``doc_id``.

    ``end_id`` follows every document.  A null text counts as empty, a null
    ``doc_id`` comes first, and rows with equal ids lie next to each other in
    any order.  The dictionary is trained on ``SAMPLE_DOCS`` documents of at
    most ``SAMPLE_DOC_BYTES``, picked by hash; it bears on size alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], dtype=np.int32).tobytes()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.octet_length("text") <= SAMPLE_DOC_BYTES).withColumn("row_key", F.xxhash64("doc_id", "text"))
    sample = pick_rows(short, "row_key", SAMPLE_DOCS).select("text").collect()
    dictionary = train_dictionary([token_table(definition).encode(r.text) + end for r in sample])
    digest = hashlib.sha256(dictionary).hexdigest()
    docs.sparkSession.range(1).select(F.lit(digest).alias("sha256"), F.lit(dictionary).alias("data")).write.parquet(
        f"{folder}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, start = token_table(definition), 0
        compressor = zstandard.ZstdCompressor(level=1, dict_data=_zstd_dictionary(dictionary))
        for block in blocks(batches):
            counts, frames = [], []
            for text in block.column("text").to_pylist():
                ids = table.encode(text) + end
                counts.append(len(ids) // 4)
                frames.append(compressor.compress(ids))
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            yield pa.RecordBatch.from_pylist(
                [{"part": TaskContext.get().partitionId(), "start": start, "n_tokens": sum(counts),
                  "dictionary_sha256": digest, "doc_ids": block.column("doc_id").to_pylist(), "counts": counts,
                  "offsets": offsets, "frames": b"".join(frames)}], schema=_RUN_TYPE)
            start += sum(counts)

    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(compress, RUN)
     .write.parquet(f"{folder}/runs"))


_RUN_TYPE = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                       ("dictionary_sha256", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                       ("counts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])


def read_token_files(spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents in ``folder``, or of ``doc_ids``.

    ``start`` counts the ids of all documents before, ``ids`` holds unsigned
    32-bit integers, low byte first.  Only frames asked for are decompressed.
    """
    sha256, dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    wanted = None if doc_ids is None else set(doc_ids)
    runs = spark.read.parquet(f"{folder}/runs")
    if wanted is not None:
        runs = runs.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, sorted(wanted))).cast("array<long>")))
    # One row for each task that wrote.
    parts = spark.read.parquet(f"{folder}/runs").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_zstd_dictionary(bytes(dictionary)))
        for batch in batches:
            for run in batch.to_pylist():
                if run["dictionary_sha256"] != sha256:
                    raise ValueError("a run was written with another dictionary")
                starts = run["before"] + run["start"] + np.cumsum([0, *run["counts"]])
                rows = [(d, int(s), n, decompressor.decompress(run["frames"][a:b])) for d, s, n, a, b in
                        zip(run["doc_ids"], starts, run["counts"], run["offsets"], run["offsets"][1:])
                        if wanted is None or d in wanted]
                for at in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, type=t) for x, t in zip(zip(*rows[at:at + 1000]),
                                                             (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return runs.join(F.broadcast(before), "part").mapInArrow(expand, "doc_id long, start long, n_tokens long, ids binary")
