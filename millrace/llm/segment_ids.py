"""Token ids of texts from the ids of their distinct pieces.

Running text repeats its words, so a task encodes each distinct piece once and puts the ids
of a whole text together by array lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from millrace.llm.words import spans


class SegmentIds:
    """Ids of the pieces met so far, by code.

    Everything lies in arrays, some 30 bytes a piece: a worker keeps them after its task, beside whatever it runs next.
    ``encode`` turns byte strings into a sequence of id lists. Beyond ``limit`` pieces, those that only one
    block has used since the last time are forgotten, which bounds the memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self._keep(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int64))

    def _keep(self, codes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Hold these pieces alone."""
        self.codes, self.ids = codes, ids
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.uses = np.zeros(len(codes), np.int32)
        order = np.argsort(codes)
        self.ascending, self.number = codes[order], order.astype(np.int32)

    def _forget(self) -> None:
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > self.limit // 2:
            kept = kept[:0]
        sizes = self.first[kept + 1] - self.first[kept]
        self._keep(self.codes[kept], self.ids[spans(self.first[kept], sizes)], sizes)

    def _add(self, codes: np.ndarray, pieces: list[bytes]) -> None:
        encoded = self.encode(pieces)
        sizes = np.fromiter(map(len, encoded), np.int64, len(pieces))
        at = np.searchsorted(self.ascending, codes)
        self.ascending = np.insert(self.ascending, at, codes)
        self.number = np.insert(self.number, at, np.arange(len(self.codes), len(self.codes) + len(codes)))
        self.codes = np.concatenate([self.codes, codes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum()))])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        self.uses = np.concatenate([self.uses, np.zeros(len(codes), np.int32)])

    def _numbers(self, codes: np.ndarray) -> np.ndarray:
        """The place of each code's piece, -1 if it is new."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.ascending, codes), len(self.codes) - 1)
        return np.where(self.ascending[at] == codes, self.number[at], -1).astype(np.int64)

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces ``data[start[i]:end[i]]`` in order, and the number of ids of each."""
        if len(self.codes) > self.limit:
            self._forget()
        distinct, at, member = np.unique(code, return_index=True, return_inverse=True)
        number = self._numbers(distinct)
        new = np.flatnonzero(number < 0)
        if len(new):
            number[new] = np.arange(len(self.codes), len(self.codes) + len(new))
            text = data.tobytes()
            self._add(distinct[new], [text[a:b] for a, b in zip(start[at[new]].tolist(), end[at[new]].tolist(), strict=True)])
        self.uses[number] += 1
        number = number[member]
        sizes = self.first[number + 1] - self.first[number]
        return self.ids[spans(self.first[number], sizes)], sizes
