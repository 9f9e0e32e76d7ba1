"""Find which 64-bit keys of a corpus occur more than once, without bringing a hot key to one task.

Each task sends its keys as packed arrays, one row for every range of the key
space.  A key that a block of documents holds several times is known to be
shared there and then: its places skip the search, and a single witness tells
the other blocks.  A range therefore receives a key at most once from a block,
however frequent the key is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

KEYS_PER_RANGE = 2_000_000
POSTINGS = ("range int, owners array<long>, counts array<int>, places binary, keys binary, witnesses binary, "
            "wide boolean")
REPLIES = "bucket int, owners array<long>, counts array<int>, places binary"
SHARED = "owner long, places binary, n_shared long"


def n_ranges(n_keys: float) -> int:
    """Ranges of the key space, so that each holds about ``KEYS_PER_RANGE`` keys whatever the size of the corpus."""
    return 1 + int(n_keys / KEYS_PER_RANGE)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose item ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _runs(owner: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of equal owner and group, and the length of each."""
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (group[1:] != group[:-1])
    start = np.flatnonzero(new)
    return start, np.diff(np.append(start, len(owner))).astype(np.int32)


def postings(owner: np.ndarray, places: np.ndarray, keys: np.ndarray, ranges: int, wide: bool) -> Iterator[pa.RecordBatch]:
    """Rows of ``POSTINGS`` for one block of documents.

    ``owner`` names the document of each key, ``places`` where in it the key
    lies.  ``wide`` sends whole keys; otherwise 32 bits beside the range, which
    may report a few keys too many but never misses one.
    """
    if not len(keys):
        return
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = True
    again = repeated.copy()
    repeated[order[:-1][same]] = True
    witness = keys[repeated & ~again]
    alone = ~repeated
    place = lambda k: ((k >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    kind = np.uint64 if wide else np.uint32

    at = place(keys[alone]).astype(np.int32)
    by = np.argsort(at, kind="stable")
    at, own, where, key = at[by], owner[alone][by], places[alone][by], keys[alone][by].astype(kind)
    told = place(witness).astype(np.int32)
    by = np.argsort(told, kind="stable")
    told, witness = told[by], witness[by].astype(kind)
    used = np.union1d(at, told)
    if len(used):
        edge = lambda x: np.append(np.searchsorted(x, used), len(x))
        start, counts = _runs(own, at)
        lists = pa.array(edge(at[start]) if len(start) else np.zeros(len(used) + 1), type=pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, type=pa.int32()), pa.ListArray.from_arrays(lists, pa.array(own[start], type=pa.int64())),
             pa.ListArray.from_arrays(lists, pa.array(counts)), _packed(where.astype(np.int32), edge(at)),
             _packed(key, edge(at)), _packed(witness, edge(told)), pa.array([wide] * len(used))],
            names=["range", "owners", "counts", "places", "keys", "witnesses", "wide"])
    if repeated.any():
        own, where = owner[repeated], places[repeated].astype(np.int32)
        start, counts = _runs(own, np.zeros(len(own), dtype=np.int8))
        whole = np.array([0, len(own)])
        lists = pa.array([0, len(start)], type=pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(own[0]) % ranges], type=pa.int32()),
             pa.ListArray.from_arrays(lists, pa.array(own[start], type=pa.int64())),
             pa.ListArray.from_arrays(lists, pa.array(counts)), _packed(where, whole),
             pa.array([None], type=pa.binary()), pa.array([None], type=pa.binary()), pa.array([wide])],
            names=["range", "owners", "counts", "places", "keys", "witnesses", "wide"])


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype=kind)


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def _places_of(runs: np.ndarray, counts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Places of the given runs, in that order, where run ``i`` owns the next ``counts[i]`` places."""
    first = np.cumsum(counts) - counts
    n = counts[runs]
    return places[np.repeat(first[runs] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def _shared_in_range(buckets: int):
    def search(table: pa.Table) -> pa.Table:
        """Places of one range whose key some other place of the corpus holds too, dealt to buckets of owners."""
        kind = np.uint64 if table["wide"][0].as_py() else np.uint32
        known = table.filter(pc.is_null(table["keys"]))
        table = table.filter(pc.is_valid(table["keys"]))
        keys = _joined(table["keys"], kind)
        every = np.sort(np.concatenate([keys, _joined(table["witnesses"], kind)]))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        at = np.searchsorted(shared, keys)
        hit = np.zeros(len(keys), dtype=bool)
        hit[at < len(shared)] = shared[at[at < len(shared)]] == keys[at < len(shared)]
        length = _flat(table["counts"])
        n = np.bincount(np.repeat(np.arange(len(length)), length)[hit], minlength=len(length))
        owner = np.concatenate([_flat(table["owners"])[n > 0], _flat(known["owners"])])
        counts = np.concatenate([n[n > 0], _flat(known["counts"])]).astype(np.int32)
        places = np.concatenate([_joined(table["places"], np.int32)[hit], _joined(known["places"], np.int32)])

        bucket = (owner % buckets).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        used, start = np.unique(bucket[order], return_index=True)
        edge = np.append(start, len(order))
        lists = pa.array(edge, type=pa.int32())
        ends = np.append(0, np.cumsum(counts[order]))
        return pa.table({"bucket": pa.array(used, type=pa.int32()),
                         "owners": pa.ListArray.from_arrays(lists, pa.array(owner[order], type=pa.int64())),
                         "counts": pa.ListArray.from_arrays(lists, pa.array(counts[order], type=pa.int32())),
                         "places": _packed(_places_of(order, counts, places), ends[edge])})

    return search


def _by_owner(table: pa.Table) -> pa.Table:
    """One row for each owner of a bucket, with its places from all ranges."""
    owner, counts = _flat(table["owners"]), _flat(table["counts"])
    order = np.argsort(owner, kind="stable")
    owners, start = np.unique(owner[order], return_index=True)
    ends = np.append(0, np.cumsum(counts[order]))[np.append(start, len(order))]
    return pa.table({"owner": pa.array(owners, type=pa.int64()),
                     "places": _packed(_places_of(order, counts, _joined(table["places"], np.int32)), ends),
                     "n_shared": pa.array(np.diff(ends), type=pa.int64())})


def shared_places(found: DataFrame, ranges: int) -> DataFrame:
    """``owner, places, n_shared``: per document the places of keys that occur elsewhere too.

    ``found`` has the rows of ``postings`` from all blocks.  ``places`` packs
    32-bit integers in no order, ``n_shared`` is their number.  Ranges answer
    in one row for each bucket of documents, not one for each document.
    """
    return (found.groupBy("range").applyInArrow(_shared_in_range(ranges), REPLIES)
            .groupBy("bucket").applyInArrow(_by_owner, SHARED))
