"""Canonical length-limited Huffman codes for token ids, in numpy.

The bits of each text start at a byte of their own. Every ``EVERY`` ids the bit offset is noted,
so that all stretches between checkpoints decode side by side from one table.
"""

from __future__ import annotations

import numpy as np

LONGEST = 20
EVERY = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each id's code, at most ``longest``; 0 for ids that don't occur.

    Package-merge: each round pairs the cheapest items and merges the pairs with the ids. Going
    back from the last round, an id's length is the number of rounds whose cheapest items hold it.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit codes of {longest} bits")
    weights = counts[used].astype(np.float64)
    items, rounds = weights, []
    for _ in range(longest):
        own = np.arange(len(items)) < len(weights) if not rounds else own_next
        rounds.append(own)
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        items, own_next = both[order], order < len(weights)
    need = 2 * len(used) - 2
    for own in reversed(rounds):
        ids = int(own[:need].sum())
        lengths[used[:ids]] += 1
        need = 2 * (need - ids)
    return lengths


class Codes:
    """Codes and decoding table that follow from the lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.flatnonzero(lengths)
        order = order[np.argsort(lengths[order], kind="stable")]
        self.longest = int(lengths.max(initial=1))
        room = 1 << (self.longest - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = ((np.cumsum(room) - room) >> (self.longest - self.lengths[order])).astype(np.uint64)
        self.table = np.zeros(1 << self.longest, np.int32)
        self.table[: room.sum()] = np.repeat(order, room)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all texts, the offset of each text's bytes, and the bit offset of each id in its text."""
        length = self.lengths[ids]
        total = np.concatenate([[0], np.cumsum(length)])
        first = np.concatenate([[0], np.cumsum(sizes)])
        bits = np.diff(total[first])
        offsets = np.concatenate([[0], np.cumsum(-(-bits // 8))])
        own = total[:-1] - np.repeat(total[first[:-1]], sizes)
        at = own + np.repeat(8 * offsets[:-1], sizes)
        words = np.zeros(int(offsets[-1]) // 8 + 2, np.uint64)
        if len(ids):
            word, room = at >> 6, 64 - (at & 63) - length
            code = self.codes[ids]
            high = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
            begin = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[begin]] = np.bitwise_or.reduceat(high, begin)
            over = np.flatnonzero(room < 0)
            words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        return words.byteswap().view(np.uint8)[: offsets[-1]], offsets, own

    def decode(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of stretches that start at the bit offsets ``starts`` and hold ``sizes`` ids each."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        out = np.zeros(int(sizes.sum()), np.int32)
        order = np.argsort(-sizes, kind="stable")
        place, at = (np.cumsum(sizes) - sizes)[order], starts[order].astype(np.int64)
        live = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
        for step, n in enumerate(live):
            at = at[:n]
            ids = self.table[(window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)]
            out[place[:n] + step] = ids
            at += self.lengths[ids]
        return out
