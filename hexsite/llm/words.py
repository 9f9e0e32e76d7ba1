"""Words of whole Arrow text columns as NumPy arrays: where they lie and 64-bit hashes of them.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  These are single bytes in UTF-8, so the column's
own buffer is read as it is, without decoding or copying texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20
_PIECE_BYTES = 1 << 20

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES_FOLDED = _BYTE_VALUES.copy()
_BYTE_VALUES_FOLDED[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, _PIECE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def remix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some documents, in order; document ``d`` owns words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a part holds at most ``limit`` text bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; a null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """All words of a text column; ``fold_case`` makes A-Z hash like a-z."""
    data, offsets = text_buffer(texts)
    inside = _IN_WORD[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = _BYTE_VALUES_FOLDED if fold_case else _BYTE_VALUES
    hashes = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + _PIECE_BYTES, side="right")))
        s, e = start[at:to] - base, end[at:to] - base
        sums = np.zeros(e[-1] + 1, dtype=np.uint64)
        np.cumsum(values[data[base:base + e[-1]]] * _power_table(_BASE, e[-1]), out=sums[1:])
        hashes[at:to] = remix((sums[e] - sums[s]) * _power_table(_BASE_INVERSE, e[-1])[s])
        at = to
    return Words(data, start, end, np.searchsorted(start, offsets), hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive items; item ``i`` of the result starts at item ``i``."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    if width <= 8:
        for k in range(width):
            out = (out + hashes[k:k + n]) * np.uint64(_BASE)
        return remix(out)
    step = _PIECE_BYTES
    for at in range(0, n, step):
        part = hashes[at:min(n, at + step) + width - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _power_table(_BASE, len(part)), out=sums[1:])
        m = len(part) - width + 1
        out[at:at + m] = (sums[width:] - sums[:m]) * _power_table(_BASE_INVERSE, m)
    return remix(out)
