"""Cut texts at spaces where a byte-level tokeniser cuts them anyway, to encode each distinct piece once.

The tokeniser's split pattern takes one space together with what follows it.
So a text may be cut before every space, unless blanks stand on both sides.
Texts with such a space are one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Packed 32-bit token ids for each of some strings.
Encode = Callable[[list[str]], Iterable[bytes]]


#: What the table takes for a piece besides its characters and ids.
_ENTRY_BYTES = 120


class PieceTable:
    """Packed token ids of the pieces seen so far; it forgets them once they take more than ``limit`` bytes."""

    def __init__(self, encode: Encode, limit: int = 80 << 20):
        self._encode, self._limit, self._ids, self._bytes = encode, limit, {}, 0

    def _learn(self, texts: list[str]) -> None:
        pieces = set()
        for text in texts:
            pieces.update(text.split(" ")[1:])
        new = pieces - self._ids.keys()
        if self._bytes > self._limit:
            self._ids.clear()
            new, self._bytes = pieces, 0
        # No ids: a blank stands after the space, and perhaps one before it.
        tangled = {p for p in new if not p or p[0].isspace()}
        self._ids.update(dict.fromkeys(tangled))
        new = list(new - tangled)
        self._ids.update(zip(new, self._encode([" " + p for p in new])))
        self._bytes += sum(len(p) + len(self._ids[p]) + _ENTRY_BYTES for p in new)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, in order."""
        self._learn(texts)
        heads, tails = [], []
        for text in texts:
            head, *tail = text.split(" ")
            try:
                tails.append(b"".join(map(self._ids.__getitem__, tail)))
                heads.append(head)
            except TypeError:
                tails.append(b"")
                heads.append(text)
        for head, tail in zip(self._encode(heads), tails):
            yield np.frombuffer(head + tail, dtype=np.int32)
