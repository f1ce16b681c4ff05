"""Words and shingles of many texts at once, as 64-bit codes in numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Working on the bytes of a whole Arrow column avoids one
Python object per word, which would dominate the time of every operator on words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

MARK = np.zeros(256, bool)
MARK[list(b",.;:!?")] = True
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True

BLOCK_BYTES = 1 << 19
_STEP = 0x9E3779B97F4A7C15
_RATIO = 0xD1342543DE82EF95
_LETTER = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64)
_FOLDED = _LETTER.copy()
_FOLDED[65:91] = _LETTER[97:123]
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive texts: byte ranges in ``data``, codes, and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd ratio and of its inverse modulo 2**64, at least n of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, ratio in (("up", _RATIO), ("down", pow(_RATIO, -1, 2**64))):
            table = np.full(size, ratio, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and the offset of each value; null is empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i+1]]``; a text's end also ends its word."""
    black = ~WHITE[data]
    begins, stops = black.copy(), black.copy()
    begins[1:] &= ~black[:-1]
    stops[:-1] &= ~black[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[filled] |= black[filled]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    stops[last] |= black[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, start, end, range_codes(data, start, end, fold), np.searchsorted(start, offsets))


def cut_at_marks(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words cut once more between an ASCII letter and a punctuation mark after it.

    Tokenizers that split letters from punctuation see no difference, and "word," needs no
    entry beside "word".
    """
    at = np.flatnonzero(MARK[data[1:]] & LETTER[data[:-1]]) + 1
    return np.sort(np.concatenate([start, at]), kind="stable"), np.sort(np.concatenate([end, at]), kind="stable")


def range_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool) -> np.ndarray:
    """Codes of byte ranges; with ``fold``, A-Z count as a-z."""
    up, down = _power(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _LETTER)[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A column in blocks of about ``BLOCK_BYTES`` (one longer text makes a block of its own):
    the index of the first text, the bytes and the offset of each text."""
    data, offsets = column_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_blocks(texts: pa.Array, fold: bool = True) -> Iterator[tuple[int, Words]]:
    """The words of each block of ``text_blocks``, with the index of its first text."""
    for at, data, offsets in text_blocks(texts):
        yield at, find_words(data, offsets, fold)


def spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices ``first[i] .. first[i] + size[i]`` of all i, one after another."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``size`` words, and each text's first run.

    A text with fewer words has one run of all its words; one without words has none.
    """
    count = np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    n = len(words.code)
    full = np.zeros(max(n - size + 1, 0), np.uint64)
    for k in range(size):
        full += words.code[k : k + len(full)] * np.uint64((_STEP * (2 * k + 1)) % 2**64 | 1)
    text = np.repeat(np.arange(len(count)), runs)
    at = words.first[text] + np.arange(len(text)) - first[text]
    short = count[text] < size
    codes = np.zeros(len(text), np.uint64)
    codes[~short] = full[at[~short]]
    for i in np.flatnonzero(short):
        own = words.code[words.first[text[i]] : words.first[text[i] + 1]]
        codes[i] = sum(int(c) * ((_STEP * (2 * k + 1)) % 2**64 | 1) for k, c in enumerate(own)) + len(own) & 2**64 - 1
    return mix(codes), first
