"""Byte-level BPE: texts to token ids by ranked merges, and back.

A text is cut by the vocabulary's pattern; each distinct piece starts as single bytes, and the
adjacent pair of lowest rank merges, leftmost first, until no pair has a rank. The pieces of a
block fold side by side as rows of an array. Decoding puts the tokens' bytes one after another.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from millrace.llm.segment_ids import SegmentIds
from millrace.llm.words import cut_at_marks, find_words, range_codes, spans, text_blocks

#: White space by Unicode's property; regex's own \s would add four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
NO_RANK = np.iinfo(np.int32).max
#: Longer pieces merge one by one from a heap, whose time grows little faster than their length.
LONG_PIECE = 128

_cache: dict[int, tuple[RankedMerges, SegmentIds]] = {}


class RankedMerges:
    """The merges of a vocabulary given as lines of base64 token and rank."""

    def __init__(self, ranks: str):
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        size = max(self.rank.values()) + 1
        self.tokens = [b""] * size
        pairs = {}
        for token, rank in self.rank.items():
            self.tokens[rank] = token
            for i in range(1, len(token)):
                left, right = self.rank.get(token[:i]), self.rank.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, ``NO_RANK`` if they don't merge or one is missing (-1)."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.values[at], NO_RANK)

    def fold(self, ids: np.ndarray) -> list[list[int]]:
        """Merge all rows of byte tokens side by side; -1 fills up short rows."""
        done: list[list[int]] = [[]] * len(ids)
        row = np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(ids)), at]
            for i in np.flatnonzero(best == NO_RANK):
                done[row[i]] = ids[i][ids[i] >= 0].tolist()
            live = best != NO_RANK
            ids, ranks, row, at, best = ids[live], ranks[live], row[live], at[live], best[live]
            if not len(ids):
                break
            line, column = np.arange(len(ids)), np.arange(ids.shape[1])
            ids = np.hstack([ids, np.full((len(ids), 1), -1, np.int32)])[line[:, None], column + (column > at[:, None])]
            ids[line, at] = best
            column = column[:-1]
            ranks = np.hstack([ranks, np.full((len(ids), 1), NO_RANK, np.int32)])[line[:, None], column + (column > at[:, None])]
            wide = np.hstack([np.full((len(ids), 1), -1, np.int32), ids, np.full((len(ids), 1), -1, np.int32)])
            after = at < ranks.shape[1]
            ranks[line[after], at[after]] = self.pair_ranks(wide[line, at + 1], wide[line, at + 2])[after]
            before = at > 0
            ranks[line[before], at[before] - 1] = self.pair_ranks(wide[line, at], wide[line, at + 1])[before]
        return done

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, the next pair taken from a heap."""
        ids: list[int] = self.byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:], strict=False)) if (r := self.pairs.get(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (r := self.pairs.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, list[int]]:
        """The ids of distinct pieces; a piece that is a token itself is that token."""
        ids = {p: [self.rank[p]] for p in pieces if p in self.rank}
        by_width: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece not in ids:
                if len(piece) > LONG_PIECE:
                    ids[piece] = self.merge_long(piece)
                else:
                    by_width.setdefault(-(-len(piece) // 8) * 8, []).append(piece)
        for width, own in by_width.items():
            filled = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in own), np.uint8).reshape(-1, width)
            length = np.fromiter(map(len, own), np.int64, len(own))[:, None]
            ids.update(zip(own, self.fold(np.where(np.arange(width) < length, self.byte[filled], -1)), strict=True))
        return ids

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        """The ids of texts, each cut by the pattern."""
        cut = [[p.encode() for p in PIECE.findall(text.decode())] for text in texts]
        ids = self.encode_pieces(list({p for pieces in cut for p in pieces}))
        return [[i for p in pieces for i in ids[p]] for pieces in cut]


def vocabulary(ranks: str) -> tuple[RankedMerges, SegmentIds]:
    """Merges and remembered pieces, kept for later tasks of the same worker."""
    if hash(ranks) not in _cache:
        merges = RankedMerges(ranks)
        _cache[hash(ranks)] = merges, SegmentIds(merges.encode)
    return _cache[hash(ranks)]


def has_wide_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold white space beyond ASCII."""
    at = np.flatnonzero((data == 0xC2) | (data >= 0xE1) & (data <= 0xE3))
    padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.int64)
    two, three = padded[at] << 8 | padded[at + 1], padded[at] << 16 | padded[at + 1] << 8 | padded[at + 2]
    odd = np.isin(two, (0xC285, 0xC2A0)) | np.isin(three, (0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080))
    odd |= (three >= 0xE28080) & (three <= 0xE2808A)
    found = np.zeros(len(offsets) - 1, bool)
    found[np.searchsorted(offsets, at[odd], "right") - 1] = True
    return found


def cut_at_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of stretches that the pattern never matches across, covering all texts.

    A word takes along one space before it. Of the white space left over before a word, the
    pattern matches the last character alone if it is no space. Texts with white space beyond ASCII
    stay whole.
    """
    words = find_words(data, offsets)
    text = np.searchsorted(offsets, words.start, "right") - 1
    gap = np.concatenate([[0], words.end[:-1]])
    gap = np.maximum(gap, offsets[text]) if len(text) else gap[:0]
    spaced = (words.start > gap) & (data[words.start - 1] == 32)
    begin = words.start - spaced
    # What is left of the gap before a word: all but the last character, and the last one.
    last = np.where(spaced, begin, np.maximum(words.start - 1, gap))
    count = np.diff(words.first)
    filled = offsets[1:] > offsets[:-1]
    tail = offsets[:-1].copy()
    tail[count > 0] = words.end[words.first[1:][count > 0] - 1]
    whole = has_wide_space(data, offsets)
    inside = ~whole[text]
    start = np.concatenate([begin[inside], gap[inside], last[inside], tail[~whole], offsets[:-1][whole & filled]])
    end = np.concatenate([words.end[inside], last[inside], begin[inside], offsets[1:][~whole], offsets[1:][whole & filled]])
    kept = end > start
    start, end = start[kept], end[kept]
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    return (start, end) if whole.any() else cut_at_marks(data, start, end)


def encode_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ids (array of int) of each document; ``ranks`` is the text of a rank file.

    Null and empty texts have no ids. Repeated rows are encoded each.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, ids_of = vocabulary(ranks)
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(1)):
                start, end = cut_at_spaces(data, offsets)
                ids, sizes = ids_of(data, start, end, range_codes(data, start, end, fold=False))
                total = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(start, offsets)]
                own = pa.ListArray.from_arrays(pa.array(total, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch({"doc_id": batch.column(0).slice(at, len(own)), "ids": own})

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add the bytes that the ids stand for, as column ``decoded``, to doc_id and ids."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(ranks)[0].tokens
        size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        first, data = np.cumsum(size) - size, np.frombuffer(b"".join(tokens), np.uint8)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = batch.column(1)
                ids, ends = rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
                total = np.concatenate([[0], np.cumsum(size[ids])])[np.concatenate([[0], ends])]
                text = data[spans(first[ids], size[ids])].tobytes()
                decoded = pa.array([text[a:b] for a, b in zip(total[:-1], total[1:], strict=True)], pa.binary())
                yield pa.record_batch([batch.column(0), rows, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary")
