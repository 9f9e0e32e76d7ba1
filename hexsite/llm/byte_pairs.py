"""Byte-level BPE encoding and decoding that replays the merges over all distinct words of a block at once.

An inverted index from token pair to the places where it stands yields, in rank
order, every place that the next merge changes; only the pairs beside those
places are looked up again.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hexsite.llm.pieces import PieceTable
from hexsite.llm.words import blocks

#: The published split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 4 << 20


class MergeRanks:
    """A vocabulary whose ids are ranks: of all neighbours, those that form the lowest id merge first."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.size = max(ids.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ids.items():
            self.tokens[rank] = token
        self._byte_ids = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int32)
        keys, merged = [], []
        self._one_by_one = np.zeros(self.size, dtype=bool)
        for token, rank in ids.items():
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.size + right)
                    merged.append(rank)
                    if rank < max(left, right):
                        # Once the higher-ranked side exists, this merge precedes more of its kind.
                        self._one_by_one[max(left, right)] = True
        order = np.argsort(np.array(keys, dtype=np.int64))
        self._keys = np.append(np.array(keys, dtype=np.int64)[order], np.iinfo(np.int64).max)
        self._merged = np.append(np.array(merged, dtype=np.int32)[order], -1)

    def _pair_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair merges into, or -1."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self._keys, key)
        return np.where((self._keys[at] == key) & (right >= 0), self._merged[at], -1)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Packed 32-bit token ids of each word; merges never cross from one word to the next."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        n = len(data)
        length = np.array([len(w) for w in words])
        end = np.cumsum(length)
        word = np.repeat(np.arange(len(words)), length)
        # Place n stands for "no neighbour" and holds no token.
        token = np.append(self._byte_ids[data], np.int32(-1))
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[end[length > 0] - 1] = n
        before[(end - length)[length > 0]] = n
        pair = np.append(self._pair_ids(token[:n], token[after[:n]]), -1)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def enter(places: np.ndarray, push) -> None:
            """Put places into the index under the token that their pair forms."""
            places = places[pair[places] >= 0]
            if not len(places):
                return
            rank = pair[places]
            order = np.argsort(rank, kind="stable")
            rank, places = rank[order], places[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, part in zip(rank[np.append(0, cuts)].tolist(), np.split(places, cuts)):
                if r not in index:
                    push(r)
                index[r].append(part)

        enter(np.arange(n), queue.append)
        heapify(queue)
        while queue:
            rank = heappop(queue)
            parts = index.pop(rank)
            at = np.unique(np.concatenate(parts)) if len(parts) > 1 else parts[0]
            at = at[pair[at] == rank]
            if not len(at):
                continue
            if self._one_by_one[rank]:
                first = np.ones(len(at), dtype=bool)
                first[1:] = word[at[1:]] != word[at[:-1]]
                if not first.all():
                    index[rank].append(at[~first])
                    heappush(queue, rank)
                    at = at[first]
            elif len(at) > 1:
                # Of places that overlap, every other one merges, from the left.
                follows = np.append(False, after[at[:-1]] == at[1:])
                if follows.any():
                    k = np.arange(len(at))
                    at = at[(k - np.maximum.accumulate(np.where(follows, 0, k))) % 2 == 0]
            gone = after[at]
            beyond = after[gone]
            token[at], token[gone] = rank, -1
            after[at], before[beyond] = beyond, at
            pair[gone] = -1
            left = before[at]
            touched = np.concatenate([at, left[left < n]])
            pair[touched] = self._pair_ids(token[touched], token[after[touched]])
            enter(touched, lambda r: heappush(queue, r))
        kept = token[:n] >= 0
        ids = token[:n][kept].tobytes()
        ends = (4 * np.append(0, np.cumsum(kept))[end]).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _merge_ranks(ranks: bytes) -> MergeRanks:
    return MergeRanks(ranks)


def _slices(words: list[str]) -> Iterator[list[str]]:
    """Cut ``words`` so that a part has at most ``BLOCK_BYTES`` characters, or one word."""
    size = np.cumsum([len(w) for w in words])
    at = 0
    while at < len(words):
        to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + BLOCK_BYTES, side="right")))
        yield words[at:to]
        at = to


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> PieceTable:
    """An encoder of whole texts that replays the merges over the new words of each call; a worker keeps it between tasks."""
    vocabulary, pattern = _merge_ranks(ranks), regex.compile(PATTERN)

    def encode(pieces: list[str]) -> Iterator[bytes]:
        words = set()
        for piece in pieces:
            words.update(pattern.findall(piece))
        ids = {}
        for some in _slices(list(words)):
            ids.update(zip(some, vocabulary.encode_words([w.encode() for w in some])))
        return (b"".join(map(ids.__getitem__, pattern.findall(piece))) for piece in pieces)

    return PieceTable(encode)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs (doc_id, text)``, without special tokens.

    ``ranks_path`` is a vocabulary file on the driver, one base64 token and rank
    per line.  A null or empty text has no ids.
    """
    ranks = _read(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder(ranks)
        for block in blocks(batches, limit=BLOCK_BYTES):
            texts = [x or "" for x in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(list(table.encode(texts)), type=pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, data`` with the bytes that the ids of ``encoded (doc_id, ids)`` stand for; null ids give none."""
    ranks = _read(ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _merge_ranks(ranks)
        for batch in batches:
            data = [vocabulary.decode(np.array(ids or [], dtype=np.int32)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, type=pa.binary())],
                                             names=["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, data binary")


def check_round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs (doc_id, text)``.

    The digests are of the decimal ids joined by one space and of the bytes
    that the ids decode to.  Ids are digested where they are made, so none move.
    """
    ranks = _read(ranks_path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, vocabulary = encoder(ranks), _merge_ranks(ranks)
        decimal = [str(i) for i in range(vocabulary.size)]
        for block in blocks(batches, limit=BLOCK_BYTES):
            n, written, decoded = [], [], []
            for ids in table.encode([x or "" for x in block.column("text").to_pylist()]):
                n.append(len(ids))
                written.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                decoded.append(hashlib.sha256(vocabulary.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n, type=pa.int64()), pa.array(written), pa.array(decoded)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
