"""Passages that repeat across documents, exactly or with small edits.

Documents are sampled at seeds, runs of ``SEED`` words whose code is the smallest of ``WINDOW``
neighbouring ones, so equal passages of ``SEED + WINDOW - 1`` words share one. Each seed's occurrences are matched
with its first one, and so are those of each two neighbouring seeds, which lead to the first document that holds
both. The matches of two documents are chained in order, and chains of two seeds or more count. The words in and around each chain are
aligned, and every run of them that stays alike is a passage by itself.

Seeds are many and most occur once, so they travel packed: a task sends those of many documents to buckets of codes, one row per
bucket, and a bucket holds the seeds of some ``BUCKET_BYTES`` of text.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain as chain_iterators
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import if_small, small_batches, stored
from millrace.llm.words import Words, column_bytes, find_words, mix, word_blocks

SEED = 5
WINDOW = 8
#: Words between two matches at which going on costs as much as a match gains.
GAP = 40
#: What an equal word gains and a different one costs: passages gain from 70 percent equal words on.
EQUAL, DIFFERENT = 3, 7
#: A passage ends where it would lose more than this: eight different words in a row.
DROP = 8 * DIFFERENT
#: Runs of so many words that occur once on both sides tie two texts together.
ANCHOR = 4
#: Words on both sides of a chain that are aligned with it, at least.
REACH = 64
#: Chains of two documents that are at most so many words apart on both sides are aligned together.
NEAR = 256
#: A found passage makes a chain inside it redundant, if it goes on for so many words: the next seed is no further.
MARGIN = SEED + WINDOW
BUCKET_BYTES = 8 << 20
#: Seeds that a task packs at once.
PACKED_SEEDS = 1 << 20
#: Of more equal seeds in one pack, those of the first document go to the bucket, and the others are matched with it at once.
EQUAL_SEEDS = 8


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of each ``width`` (a power of 2) neighbouring values, from each place on."""
    step = 1
    while step < width:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word place and code of the seeds of all texts."""
    n = len(words.code) - SEED + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    codes = np.zeros(n, np.uint64)
    for k in range(SEED):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + words.code[k : k + n]
        codes ^= codes >> np.uint64(29)
    text = np.searchsorted(words.first, np.arange(n), "right") - 1
    most = np.uint64(2**64 - 1)
    codes[np.arange(n) + SEED > words.first[text + 1]] = most
    wide = np.concatenate([np.full(WINDOW - 1, most), codes, np.full(WINDOW - 1, most)])
    chosen = np.flatnonzero((sliding(sliding(wide, WINDOW, np.minimum), WINDOW, np.maximum) == codes) & (codes != most))
    return text[chosen], chosen - words.first[text[chosen]], codes[chosen]


def with_neighbours(text: np.ndarray, place: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seeds with even codes, and each two neighbouring ones of a text as one with an odd code."""
    two = np.flatnonzero(text[1:] == text[:-1])
    both = mix(code[two] * np.uint64(0x9E3779B97F4A7C15) + code[two + 1])
    codes = np.concatenate([code & ~np.uint64(1), both | np.uint64(1)])
    return np.concatenate([text, text[two]]), np.concatenate([place, place[two]]), codes


def chains(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """Chains of matches that move forward in both documents: indices of first and last match.

    ``x`` is ascending. A match gains 1 and a gap costs its mean length over ``GAP``. The best
    predecessor comes from a Fenwick tree of prefix maxima over the order of ``y``.
    """
    forward = (np.diff(x) > 0) & (np.diff(y) > 0) & (np.diff(x) + np.diff(y) < 2 * GAP)
    if forward.all():
        return [(0, len(x) - 1)]
    order = np.unique(y, return_inverse=True)[1] + 1
    tree = [(-1.0, -1)] * (int(order.max()) + 1)
    gains, before = [], []
    waiting: list[tuple[int, tuple[float, int]]] = []
    for i, (a, b, place) in enumerate(zip(x.tolist(), y.tolist(), order.tolist(), strict=True)):
        if i and a > x[i - 1]:
            for at, entry in waiting:
                while at < len(tree):
                    tree[at] = max(tree[at], entry)
                    at += at & -at
            waiting = []
        at, best = place - 1, (-1.0, -1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        cost = (a + b) / (2 * GAP)
        gains.append(1 + max(0.0, best[0] - cost))
        before.append(best[1] if best[0] > cost else -1)
        waiting.append((place, (gains[-1] + cost, i)))
    found, used = [], [False] * len(gains)
    for last in sorted(range(len(gains)), key=lambda i: -gains[i]):
        first = at = last
        while at >= 0 and not used[at]:
            used[at], first = True, at
            at = before[at]
        if first != last or at < 0 or not found:
            found.append((first, last))
    return found


def once(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur once, ascending, and their places."""
    order = np.argsort(values, kind="stable")
    ascending = values[order]
    edge = np.ones(len(values) + 1, bool)
    edge[1:-1] = ascending[1:] != ascending[:-1]
    single = edge[1:] & edge[:-1]
    return ascending[single], order[single]


def anchors(a: np.ndarray, b: np.ndarray, sure: list[tuple[int, int]]) -> np.ndarray:
    """Places (rows: a, b) of equal runs of words, ascending on both sides: those that occur once in each, and ``sure`` ones."""
    found = []
    for codes in (a, b):
        runs = np.zeros(max(len(codes) - ANCHOR + 1, 0), np.uint64)
        for k in range(ANCHOR):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(runs)]
        found.append(once(runs))
    (one, i), (two, j) = found
    at = np.searchsorted(two, one)
    both = np.flatnonzero(at < len(two))
    both = both[two[at[both]] == one[both]]
    # Pairs of places as single numbers sort fast.
    pairs = np.unique(np.append(i[both] << 32 | j[at[both]], [x << 32 | y for x, y in sure]))
    places = np.stack([pairs >> 32, pairs & 0xFFFFFFFF])
    if (places[:, 1:] > places[:, :-1]).all():
        return places
    # The longest sequence that ascends on both sides; of equal places in a, the last in b comes first.
    places = places[:, np.lexsort((-places[1], places[0]))]
    ends: list[int] = []
    last, before = [], []
    for at, y in enumerate(places[1].tolist()):
        k = bisect_left(ends, y)
        ends[k : k + 1], last[k : k + 1] = [y], [at]
        before.append(last[k - 1] if k else -1)
    chosen, at = [], last[-1]
    while at >= 0:
        chosen.append(at)
        at = before[at]
    return places[:, chosen[::-1]]


def may_hold(held: np.ndarray, start: int, end: int, least: int) -> bool:
    """Whether some ``least`` words or more that touch those from ``start`` to ``end`` could gain anything.

    ``held`` tells which words the other side has at all, so no alignment gains more.
    """
    gains = np.append(0, np.cumsum(np.where(held, EQUAL, -DIFFERENT)))
    best_after = np.maximum.accumulate(gains[::-1])[::-1]
    ends = np.maximum(np.arange(end) + least, start + 1)
    ends = ends[ends < len(gains)]
    return bool((best_after[ends] > gains[: len(ends)]).any())


def word_runs(codes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """A code for the ``ANCHOR`` words from each place on and the row they belong to."""
    runs = row.astype(np.uint64)
    for k in range(ANCHOR):
        runs = mix(runs ^ np.append(codes[k:], np.zeros(min(k, len(codes)), codes.dtype)))
    return runs


def straight(a: np.ndarray, b: np.ndarray, shift: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """What ``aligned`` gives if word i of a can only stand beside word i + shift of b, and else None.

    That is so if all runs of ``ANCHOR`` words that b has too, which start where ``shared`` says, are equal there.
    """
    place = np.arange(len(a)) + shift
    equal = np.zeros(len(a), bool)
    low, high = max(-shift, 0), min(len(b) - shift, len(a))
    equal[low:high] = a[low:high] == b[low + shift : high + shift]
    runs = equal[: len(a) - ANCHOR + 1].copy()
    for k in range(1, ANCHOR):
        runs &= equal[k : k + len(runs)]
    return None if (shared[: len(runs)] > runs).any() else (place, equal, np.zeros(len(a), np.int64))


def aligned(a: np.ndarray, b: np.ndarray, sure: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a its place in b, whether the two are equal, and how many words of b are skipped before it.

    Between two anchors at different distances, words follow the first up to the place that leaves most words
    equal, and the second from there on.
    """
    x, y = anchors(a, b, sure)
    turns = np.flatnonzero(np.diff(y - x)) + 1
    firsts, lasts = [0, *turns.tolist()], [*(turns - 1).tolist(), len(x) - 1]
    place, skipped = np.arange(len(a)) + (y[0] - x[0]), np.zeros(len(a), np.int64)
    for one, two in zip(lasts[:-1], firsts[1:], strict=True):
        shift, other = int(y[one] - x[one]), int(y[two] - x[two])
        low, high = int(x[one]) + 1, int(x[two])
        # Words of a that b lacks; they stand between the two parts.
        back = max(shift - other, 0)
        k = np.arange(low, high)
        left = np.concatenate([[0], np.cumsum(a[k] == b[np.minimum(k + shift, len(b) - 1)])])
        right = np.concatenate([[0], np.cumsum(a[k] == b[np.maximum(k + other, 0)])])
        split = low + int(np.argmax(left[: len(left) - back] - right[back:]))
        place[split:] = np.arange(split, len(a)) + other
        place[split : split + back] = -1
        skipped[split] = max(other - shift, 0)
    inside = (place >= 0) & (place < len(b))
    return place, inside & (a == b[np.where(inside, place, 0)]), skipped


def alike_runs(equal: np.ndarray, skipped: np.ndarray) -> list[tuple[int, int]]:
    """Runs of aligned words that start and end with equal ones and nowhere lose more than ``DROP``."""
    gains = np.where(equal, EQUAL, -DIFFERENT)
    starts = np.flatnonzero(np.concatenate([[True], (equal[1:] != equal[:-1]) | (skipped[1:] > 0)]))
    sums = np.add.reduceat(gains, starts)
    found, first, end, total, best = [], -1, 0, 0, 0
    for start, stop, gain, lost in zip(
        starts.tolist(), [*starts[1:].tolist(), len(equal)], sums.tolist(), (DIFFERENT * skipped[starts]).tolist(), strict=True
    ):
        total -= lost
        if first >= 0 and (total + min(gain, 0) <= 0 or total + min(gain, 0) < best - DROP):
            found.append((first, end))
            first = -1
        if first < 0:
            if gain < 0:
                continue
            first, total, best = start, 0, 0
        total += gain
        if total > best:
            best, end = total, stop
    return [*found, (first, end)] if first >= 0 else found


def word_codes(documents: DataFrame) -> DataFrame:
    """Each document's words as 32-bit codes, four bytes a word: id and codes."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_blocks(batch.column(1)):
                codes = pa.py_buffer(words.code.astype(np.uint32))
                ends = pa.py_buffer((4 * words.first).astype(np.int32))
                column = pa.Array.from_buffers(pa.binary(), words.texts, [None, ends, codes])
                yield pa.record_batch({"id": batch.column(0).slice(at, words.texts), "codes": column})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, "id long, codes binary")


class Seeds(NamedTuple):
    """Parallel arrays: codes, documents and word places of seeds."""

    code: np.ndarray
    doc: np.ndarray
    place: np.ndarray

    def at(self, chosen: np.ndarray) -> Seeds:
        return Seeds(*(values[chosen] for values in self))

    @classmethod
    def taken(cls, parts: list[Seeds]) -> Seeds:
        """All parts as one; the list is emptied, so that they aren't held twice."""
        whole = cls(*map(np.concatenate, zip(*parts, strict=True)))
        parts.clear()
        return whole


PACKED = "bucket long, codes binary, docs binary, places binary, firsts binary, first_places binary"
MATCH = "doc_id long, place int, other_id long, other_place int, seeds int"


def packed(bucket: int, own: Seeds, first: Seeds | None = None) -> dict:
    """A row of ``PACKED``; with ``first``, seeds that are matched already."""
    row = {"bucket": bucket, "codes": own.code.tobytes(), "docs": own.doc.tobytes(), "places": own.place.tobytes()}
    return row | {"firsts": first and first.doc.tobytes(), "first_places": first and first.place.tobytes()}


def runs_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal sorted codes starts, and its length."""
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    return starts, np.diff(np.append(starts, len(codes)))


def pack(own: Seeds, buckets: int) -> pa.RecordBatch:
    """Seeds as one row for each bucket of codes.

    A very common seed sends only its occurrences in the pack's first document that has it; those in others are matched with
    that document here, so that no bucket grows with a common passage.
    """
    mixed = mix(own.code)
    # Within a bucket 32 bits tell codes apart; the lowest says whether it is one seed or two.
    short = (mixed >> np.uint64(32) & ~np.uint64(1) | own.code & np.uint64(1)).astype(np.uint32)
    own, bucket = Seeds(short, own.doc, own.place), (mixed % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(mixed, kind="stable")
    starts, sizes = runs_of(mixed[order])
    rows, sent = [], np.ones(len(order), bool)
    for start, size in zip(starts[sizes > EQUAL_SEEDS].tolist(), sizes[sizes > EQUAL_SEEDS].tolist(), strict=True):
        same = order[start : start + size]
        same = same[np.lexsort((own.place[same], own.doc[same]))]
        later = same[own.doc[same] > own.doc[same[0]]]
        sent[later] = False
        if len(later):
            rows.append(packed(-1 - int(mixed[same[0]] >> np.uint64(33)), own.at(later), own.at(np.full(len(later), same[0]))))
    # The rows are a copy of all seeds, so what sorting took goes first.
    del mixed, short, order
    left = np.flatnonzero(sent)
    left = left[np.argsort(bucket[left], kind="stable")]
    starts, sizes = runs_of(bucket[left])
    rows += [packed(int(bucket[left[start]]), own.at(left[start : start + size])) for start, size in zip(starts.tolist(), sizes.tolist(), strict=True)]
    return pa.RecordBatch.from_pylist(rows, PACKED_TYPE)


PACKED_TYPE = pa.schema([("bucket", pa.int64()), *((name, pa.binary()) for name in ("codes", "docs", "places", "firsts", "first_places"))])


def match(rows: pa.Table) -> pa.Table:
    """The seeds of one bucket that occurred in an earlier document, each with its first occurrence."""

    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name].to_pylist()), kind)

    own = Seeds(column("codes", np.uint32), column("docs", np.int64), column("places", np.int32))
    if rows["firsts"][0].is_valid:
        first, first_place = column("firsts", np.int64), column("first_places", np.int32)
    else:
        own = own.at(np.argsort(own.code, kind="stable"))
        starts, sizes = runs_of(own.code)
        own = own.at(np.repeat(sizes > 1, sizes))
        starts, sizes = runs_of(own.code)
        first = np.repeat(np.minimum.reduceat(own.doc, starts), sizes) if len(starts) else own.doc
        place = np.where(own.doc == first, own.place, np.iinfo(np.int32).max)
        first_place = np.repeat(np.minimum.reduceat(place, starts), sizes) if len(starts) else own.place
        later = own.doc > first
        own, first, first_place = own.at(later), first[later], first_place[later]
    return pa.table(
        {
            "doc_id": own.doc,
            "place": own.place,
            "other_id": first,
            "other_place": first_place,
            "seeds": (1 + (own.code & np.uint32(1))).astype(np.int32),
        }
    )


def matched_seeds(documents: DataFrame) -> DataFrame:
    """Each seed or two neighbouring ones that occurred before: doc_id, place, the same of the first occurrence, and
    the number of seeds."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / BUCKET_BYTES) or 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Seeds] = []
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, words in word_blocks(batch.column(1)):
                text, place, code = with_neighbours(*seeds(words))
                held.append(Seeds(code, ids[at + text], place.astype(np.int32)))
                if sum(len(one.code) for one in held) >= PACKED_SEEDS:
                    yield pack(Seeds.taken(held), buckets)
        if held:
            yield pack(Seeds.taken(held), buckets)

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, PACKED)
    return rows.groupBy("bucket").applyInArrow(match, MATCH)


def together(found: list[tuple[int, ...]]) -> Iterator[list[tuple[int, ...]]]:
    """Chains (start, end, other_start, other_end) of two documents in groups that lie near each other on both sides."""
    group: list[tuple[int, ...]] = []
    end = low = high = 0
    for one in sorted(found):
        if group and (one[0] > end + NEAR or one[2] > high + NEAR or one[3] < low - NEAR):
            yield group
            group = []
        end, low, high = (max(end, one[1]), min(low, one[2]), max(high, one[3])) if group else one[1:]
        group.append(one)
    yield group


def chained(matches: DataFrame) -> DataFrame:
    """Chains of matched seeds, those near each other in one row: doc_id, other_id, the word ranges they span in both, and
    ``chains``, four longs for the ranges of each."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((5, 0), np.int64)
        for batch in chain_iterators(batches, [None]):
            own = rest if batch is None else np.hstack([rest, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])])
            # A seed that matches both alone and with its neighbour counts once, with both.
            own = own[:, np.append((own[:4, 1:] != own[:4, :-1]).any(0), True)[: own.shape[1]]]
            cuts = np.flatnonzero((own[:2, 1:] != own[:2, :-1]).any(0)) + 1
            ends = [*cuts.tolist(), own.shape[1]] if batch is None else cuts.tolist()
            rows, packs = [], []
            for a, b in zip([0, *ends[:-1]], ends, strict=True) if ends else ():
                if b == a or b == a + 1 and own[4, a] == 1:
                    continue
                found = [
                    (own[2, a + first], own[2, a + last] + SEED, own[3, a + first], own[3, a + last] + SEED)
                    for first, last in chains(own[2, a:b], own[3, a:b])
                    if last > first or own[4, a + first] > 1
                ]
                for group in together(found) if found else ():
                    ranges = np.array(group, np.int64)
                    low, high = ranges.min(axis=0), ranges.max(axis=0)
                    rows.append((own[0, a], own[1, a], low[0], high[1], low[2], high[3]))
                    packs.append(ranges.tobytes())
            rest = own[:, ends[-1] :] if ends else own
            table = np.array(rows, np.int64).reshape(-1, 6)
            yield pa.record_batch({name: pa.array(table[:, i]) for i, name in enumerate(CHAIN)} | {"chains": pa.array(packs, pa.binary())})

    order = ["doc_id", "other_id", "place", "other_place", "seeds"]
    dealt = matches.select(*order).repartition("doc_id", "other_id").sortWithinPartitions(*order)
    return dealt.mapInArrow(chain, ", ".join(f"{name} long" for name in CHAIN) + ", chains binary")


CHAIN = ("doc_id", "other_id", "start", "end", "other_start", "other_end")


def repeated_passages(documents: DataFrame, least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words that an earlier document (by doc_id) holds too.

    Returns doc_id, other_id, start, end, other_start, other_end (word places, ends excluded) and alike, the
    share of the passage's words that are equal in the other one, at least 0.7. A passage in many documents is reported once for each but the
    first. Null, empty and short texts have none.

    The words around a chain are aligned over up to ``least`` words, or ``REACH`` if that is more: enough to make any
    seed of a passage a whole passage. Equal words further out have seeds and chains of their own.
    """
    with small_batches(documents.sparkSession):
        found = stored(chained(matched_seeds(documents)), "chains")
        ids = stored(found.select(F.explode(F.array("doc_id", "other_id")).alias("id")).distinct(), "chained-ids")
        codes = stored(word_codes(documents).join(if_small(ids), "id").dropDuplicates(["id"]), "word-codes")
    reach = max(least, REACH)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, rows = np.stack([batch[name].to_numpy() for name in CHAIN], 1), []
            (a, a_at), (b, b_at) = (column_bytes(batch[name]) for name in ("words", "other_words"))
            a, b, a_at, b_at = a.view(np.uint32), b.view(np.uint32), a_at // 4, b_at // 4
            # A passage has so many words that the other side holds too, in whatever order.
            row, other_row = (np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at)) for at in (a_at, b_at))
            held = np.isin(row << np.uint64(32) | a, other_row << np.uint64(32) | b)
            enough = np.diff(np.append(0, np.cumsum(held))[a_at]) * 10 >= 7 * least
            shared = np.isin(word_runs(a, row), word_runs(b, other_row))
            for i in np.flatnonzero(enough).tolist():
                doc, other, low, _, other_low, _ = table[i].tolist()
                # From places in the documents to places in the words at hand.
                shift, other_shift = max(low - reach, 0), max(other_low - reach, 0)
                one, two, own_held = a[a_at[i] : a_at[i + 1]], b[b_at[i] : b_at[i + 1]], held[a_at[i] : a_at[i + 1]]
                found = np.zeros(len(one), bool)
                ranges = np.frombuffer(batch["chains"][i].as_py(), np.int64).reshape(-1, 4)
                for start, end, other_start, other_end in ranges[np.argsort(ranges[:, 0] - ranges[:, 1], kind="stable")].tolist():
                    x, y = max(start - reach, 0), max(other_start - reach, 0)
                    inside = slice(max(start - MARGIN - shift, 0), end + MARGIN - shift)
                    if found[inside].all() or not may_hold(own_held[x - shift : end + reach - shift], start - x, end - x, least):
                        continue
                    words, other_words = one[x - shift : end + reach - shift], two[y - other_shift : other_end + reach - other_shift]
                    # The row's chains can lie far apart; the words around this one tell more.
                    if len(two) > 2 * len(other_words) and not may_hold(np.isin(words, other_words), start - x, end - x, least):
                        continue
                    first, last = (start - x, other_start - y), (end - SEED - x, other_end - SEED - y)
                    way = None
                    if first[1] - first[0] == last[1] - last[0]:
                        way = straight(words, other_words, first[1] - first[0], shared[a_at[i] + x - shift :])
                    place, equal, skipped = way or aligned(words, other_words, [first, last])
                    for first, last in alike_runs(equal, skipped):
                        share = equal[first:last].mean()
                        # Passages beside the chain have chains of their own.
                        if last - first >= least and share >= 0.7 and first + x < end and last + x > start:
                            rows.append((doc, other, first + x, last + x, int(place[first]) + y, int(place[last - 1]) + y + 1, share))
                            found[first + x - shift : last + x - shift] = True
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [pa.int64()] * 6 + [pa.float64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*CHAIN, "alike"])

    def around(start: str, end: str) -> Column:
        """The codes of a chain's words and of ``reach`` words on both sides."""
        first = f"greatest({start} - {reach}, 0)"
        return F.expr(f"substring(codes, int(4 * {first} + 1), int(4 * ({end} + {reach} - {first})))")

    one = found.join(codes, F.col("doc_id") == F.col("id")).select(*CHAIN, "chains", around("start", "end").alias("words"))
    both = one.join(codes, F.col("other_id") == F.col("id")).select(*CHAIN, "chains", "words", around("other_start", "other_end").alias("other_words"))
    schema = ", ".join(f"{name} long" for name in CHAIN) + ", alike double"
    # Looking words up in the other side takes some twenty times a batch's own bytes.
    with small_batches(documents.sparkSession, 2 << 20):
        return stored(both.mapInArrow(align, schema).distinct(), "passages")


def without_repeated_passages(documents: DataFrame, least: int = 50) -> DataFrame:
    """The documents with repeated passages cut out, so that each stays in its first document only.

    All rows and columns stay; texts without such passages don't change, and a text that is one
    passage becomes empty.
    """
    ranges = repeated_passages(documents, least).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    # A document's passages are bounded by its own length.
    ranges = stored(ranges, "cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                words = find_words(data, np.array([0, len(data)]))
                kept = np.ones(len(data), bool)
                for one in cuts:
                    kept[words.start[one["start"]] : words.end[one["end"] - 1]] = False
                texts.append(data[kept].tobytes().decode())
            yield pa.record_batch({"id": batch.column(2), "cut": pa.array(texts, pa.string())})

    rows = documents.select("text", F.col("doc_id").cast("long").alias("doc_id")).join(if_small(ranges), "doc_id")
    with small_batches(documents.sparkSession):
        cut_texts = stored(rows.select("text", "cuts", "doc_id").mapInArrow(cut, "id long, cut string"), "cut-texts")
    # The documents' own columns stay in a struct, whatever their names.
    whole = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    joined = whole.join(cut_texts.dropDuplicates(["id"]), "id", "left")
    own = {name: F.col(f"row.`{name}`") for name in documents.columns}
    return joined.select(*((F.coalesce("cut", value) if name == "text" else value).alias(name) for name, value in own.items()))
