"""Scores of texts by a log-bilinear language model.

The model gives each context and each unit that may follow a vector; their product, plus the unit's bias, is the score of
the next unit. The context is the last of the most frequent words. These words and the ends of texts are units of their own.
All other words of the corpus are dealt to groups by the contexts that they occur in, so that words of one language or subject
share a unit, whose probability they divide by their counts. The table of words and their groups grows with the corpus.
The model is trained with noise-contrastive estimation on the pair counts of the whole corpus, which are all that the estimate
depends on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import stored
from millrace.llm.words import word_blocks

#: The code of the end of a text, which counts as a word.
END = np.uint64(0)
#: Frequent words (and the end) that are contexts and units of their own, and groups of all other words.
CONTEXTS = 768
GROUPS = 256
UNITS = CONTEXTS + GROUPS
#: Counts of this many most frequent words travel to every task; the others are joined.
FREQUENT_WORDS = 1 << 17
PAUSE = 4_000_000
PAIR_PAUSE = 2_000_000


def texts_with_ends(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts as word codes with an end after each: first text, codes, start of each text."""
    for at, words in word_blocks(texts):
        yield at, np.insert(words.code, words.first[1:], END), words.first + np.arange(len(words.first))


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts added up by key."""
    key, member = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(member, np.concatenate(counts), len(key)).astype(np.int64)


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs in all documents: code and n, stored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for _, codes, _ in texts_with_ends(batch.column(0)):
                key, n = np.unique(codes, return_counts=True)
                keys.append(key)
                counts.append(n)
                waiting += len(key)
                if waiting > PAUSE:
                    key, n = summed(keys, counts)
                    yield pa.record_batch({"code": pa.array(key.view(np.int64)), "n": pa.array(n)})
                    keys, counts, waiting = [], [], 0
        if keys:
            key, n = summed(keys, counts)
            yield pa.record_batch({"code": pa.array(key.view(np.int64)), "n": pa.array(n)})

    rows = documents.select("text").mapInArrow(count, "code long, n long")
    return stored(rows.groupBy("code").agg(F.sum("n").alias("n")), "word-counts")


class Vocabulary:
    """Words that every task knows: codes in ascending order, their counts and units."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, units: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.counts, self.units = codes[order], counts[order], units[order]

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is among these, its count and its unit; 0 and -1 for others."""
        if not len(self.codes):
            return np.zeros(len(codes), bool), np.zeros(len(codes), np.int64), np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = self.codes[at] == codes
        return found, np.where(found, self.counts[at], 0), np.where(found, self.units[at], -1)


def contexts(units: np.ndarray) -> np.ndarray:
    """The unit of the last context word before each word, for texts that end with unit 0; before the first such word, 0."""
    own = np.where((units >= 0) & (units < CONTEXTS), np.arange(1, len(units) + 1), 0)
    last = np.concatenate([[0], np.maximum.accumulate(own)[:-1]])
    return np.where(last > 0, units[last - 1], 0)


def word_contexts(documents: DataFrame, own: Vocabulary) -> DataFrame:
    """How often each word follows each context: code and a list of at most ``CONTEXTS`` contexts with counts, stored."""

    def combined(codes: list[np.ndarray], before: list[np.ndarray]) -> pa.RecordBatch:
        word, member = np.unique(np.concatenate(codes), return_inverse=True)
        pair, n = np.unique(member * CONTEXTS + np.concatenate(before), return_counts=True)
        columns = word[pair // CONTEXTS].view(np.int64), (pair % CONTEXTS).astype(np.int32), n
        return pa.record_batch([pa.array(c) for c in columns], ["code", "context", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, waiting = [], [], 0
        for batch in batches:
            for _, codes, _ in texts_with_ends(batch.column(0)):
                words.append(codes)
                before.append(contexts(own.find(codes)[2]))
                waiting += len(codes)
                if waiting > PAIR_PAUSE:
                    yield combined(words, before)
                    words, before, waiting = [], [], 0
        if words:
            yield combined(words, before)

    pairs = documents.select("text").mapInArrow(count, "code long, context int, n long")
    pairs = pairs.groupBy("code", "context").agg(F.sum("n").alias("n"))
    return stored(pairs.groupBy("code").agg(F.collect_list(F.struct("context", "n")).alias("pairs")), "word-contexts")


def flat_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of a batch of ``word_contexts``, and row, context and count of every pair in it."""
    lists = batch.column("pairs")
    rows = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
    context, n = lists.flatten().flatten()
    return batch.column("code").to_numpy().view(np.uint64), rows, context.to_numpy(), n.to_numpy()


def word_units(batch: pa.RecordBatch, own: Vocabulary, groups: np.ndarray) -> np.ndarray:
    """The unit of each word of a batch: its own, or the group that most of its contexts belong to."""
    codes, rows, context, n = flat_pairs(batch)
    votes = np.bincount(rows * GROUPS + groups[context], n, len(codes) * GROUPS).reshape(-1, GROUPS)
    found, _, units = own.find(codes)
    return np.where(found, units, CONTEXTS + votes.argmax(1))


def pair_counts(words: DataFrame, own: Vocabulary, groups: np.ndarray | None = None) -> np.ndarray:
    """How often each unit follows each context over all documents; without groups, all other words count as the first group."""
    groups = np.zeros(CONTEXTS, np.int64) if groups is None else groups

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CONTEXTS * UNITS)
        for batch in batches:
            _, rows, context, n = flat_pairs(batch)
            pairs += np.bincount(context * UNITS + word_units(batch, own, groups)[rows], n, len(pairs))
        used = np.flatnonzero(pairs)
        yield pa.record_batch({"pair": pa.array(used, pa.int32()), "n": pa.array(pairs[used].astype(np.int64))})

    # At most one row per context and unit.
    rows = words.mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CONTEXTS * UNITS)
    pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return pairs.reshape(CONTEXTS, UNITS)


def group_contexts(pairs: np.ndarray, turns: int = 20) -> np.ndarray:
    """A group for each context, by k-means over the words that come before and after it."""
    near = pairs[:, :CONTEXTS]
    weight = near.sum(1) + 1
    rows = np.sqrt(np.concatenate([near / weight[:, None], near.T / (near.sum(0) + 1)[:, None]], axis=1))
    centres = rows[np.random.default_rng(7).choice(CONTEXTS, GROUPS, replace=False, p=weight / weight.sum())]
    for _ in range(turns):
        groups = np.argmax(rows @ centres.T - (centres**2).sum(1) / 2, axis=1)
        member = (groups == np.arange(GROUPS)[:, None]) * weight
        total = member.sum(1, keepdims=True)
        centres = np.where(total > 0, member @ rows / np.maximum(total, 1), centres)
    return groups


def train(pairs: np.ndarray, size: int = 32, noise: float = 20.0, prior: float = 20.0, turns: int = 150, rate: float = 0.05) -> np.ndarray:
    """Normalised log10 probabilities of each next unit (columns) after each context (rows).

    Noise-contrastive estimation learns to tell the corpus's next units from ``noise`` times as many drawn by frequency. The
    expected loss over all draws is summed in closed form, and all scores of a turn are one
    matrix product. ``prior`` pulls all vectors towards zero, as strongly as that many words, so that rare contexts follow the others.
    """
    total = max(pairs.sum(), 1.0)
    often = (pairs.sum(0) + 1) / (total + pairs.shape[1])
    seen = (pairs / total).astype(np.float32)
    drawn = (noise * pairs.sum(1)[:, None] / total * often).astype(np.float32)
    rng = np.random.default_rng(7)
    parts = [rng.normal(0, 0.1, (n, size)).astype(np.float32) for n in pairs.shape] + [np.log(often).astype(np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    offset = np.log(noise * often).astype(np.float32)
    for turn in range(1, turns + 1):
        context, target, bias = parts
        real = 1 / (1 + np.exp(np.clip(offset - bias - context @ target.T, -60, 60)))
        error = (seen + drawn) * real - seen
        slopes = error @ target + prior / total * context, error.T @ context + prior / total * target, error.sum(0)
        for part, (first, second), slope in zip(parts, moments, slopes, strict=True):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            part -= rate * first / (1 - 0.9**turn) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-9)
    scores = (parts[0] @ parts[1].T + parts[2]).astype(np.float64)
    top = scores.max(1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))) / np.log(10)


class Model:
    """Log10 probabilities of words after contexts, as shares of their units.

    A word's is ``unit[context, its unit]`` plus the logarithm of its count and one; that of a word that the training texts
    don't hold is ``unseen[context]``. It counts as a word seen never, dealt to all groups in proportion to their sizes.
    """

    def __init__(self, table: np.ndarray, sizes: np.ndarray):
        others = sizes[CONTEXTS:].sum()
        shares = np.where(np.arange(UNITS) < CONTEXTS, sizes, sizes * (1 + 1 / max(others, 1)))
        self.unit = table - np.log10(np.maximum(shares, 1))
        self.unseen = np.log10((10 ** table[:, CONTEXTS:]).sum(1) / (others + 1))


def learn(documents: DataFrame, counts: DataFrame) -> tuple[DataFrame, Vocabulary, Model]:
    """All words with count and unit (code, n, unit), stored; those that travel to every task; and the model."""
    top = counts.where(F.col("code") != int(END)).orderBy(F.desc("n"), "code").limit(CONTEXTS - 1).toArrow()
    codes = np.concatenate([[END], top["code"].to_numpy().view(np.uint64)])
    own = Vocabulary(codes, np.zeros(len(codes), np.int64), np.arange(len(codes)))
    pairs = word_contexts(documents, own)
    groups = group_contexts(pair_counts(pairs, own))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows, _, n = flat_pairs(batch)
            total = np.bincount(rows, n, len(batch)).astype(np.int64)
            units = word_units(batch, own, groups).astype(np.int32)
            yield pa.record_batch({"code": batch.column("code"), "n": pa.array(total), "unit": pa.array(units)})

    words = stored(pairs.mapInArrow(assign, "code long, n long, unit int"), "word-units")
    # One row per unit. Each word counts once more than it occurs.
    sizes = np.zeros(UNITS)
    for unit, size in words.groupBy("unit").agg(F.sum(F.col("n") + 1)).collect():
        sizes[unit] = size
    # Contexts come first: every task needs them all.
    frequent = words.orderBy(F.col("unit") >= CONTEXTS, F.desc("n"), "code").limit(FREQUENT_WORDS).toArrow()
    known = Vocabulary(frequent["code"].to_numpy().view(np.uint64), frequent["n"].to_numpy(), frequent["unit"].to_numpy())
    return words, known, Model(train(pair_counts(pairs, own, groups)), sizes)


def score_texts(documents: DataFrame, learns: Column | str) -> DataFrame:
    """Log10 probabilities of all documents by word counts alone and by the model.

    Both learn from the documents for which ``learns`` (a condition on doc_id) holds. Returns
    doc_id, n_tokens (words and one end), n_known (those that occur in the training texts), train_tokens, base_score
    (add-one estimate from the counts) and score (the model's). Null texts count as empty:
    their end alone is scored. Without training texts, all words are unknown and equally likely. Rows that repeat a doc_id must not differ
    in text.
    """
    learned = documents.where(learns)
    counts = word_counts(learned)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, vocabulary, model = learn(learned, counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, codes, first in texts_with_ends(batch.column(1)):
                found, n, units = vocabulary.find(codes)
                share, before = np.log10(n + 1), contexts(units)
                chance = np.where(found, model.unit[before, units] + share, model.unseen[before])
                rare = np.concatenate([[0], np.cumsum(~found)])[first]
                sums = [np.add.reduceat(x, first[:-1]) for x in (found.astype(np.int64), share, chance)]
                others = pa.StructArray.from_arrays(
                    [pa.array(codes[~found].view(np.int64)), pa.array(before[~found], pa.int32())], ["code", "context"]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(at, len(first) - 1),
                        "n_tokens": pa.array(np.diff(first), pa.int64()),
                        "found": pa.array(sums[0]),
                        "share": pa.array(sums[1]),
                        "model": pa.array(sums[2]),
                        "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), others),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, found long, share double, model double, rare array<struct<code: long, context: int>>"
    scored = stored(documents.select("doc_id", "text").mapInArrow(score, schema), "scored-texts")
    # Words beyond the frequent ones were scored as unseen; those that the training texts hold gain the difference.
    # The table of gains has one row per context and group.
    context, group = (x.ravel().astype(np.int32) for x in np.indices((CONTEXTS, GROUPS)))
    gain = (model.unit[:, CONTEXTS:] - model.unseen[:, None]).ravel()
    gains = documents.sparkSession.createDataFrame(pa.table({"context": context, "unit": group + CONTEXTS, "gain": gain}))
    rare = scored.dropDuplicates(["doc_id"]).select("doc_id", F.inline("rare")).join(words, "code")
    rare = rare.join(F.broadcast(gains), ["context", "unit"]).withColumn("share", F.log10(F.col("n") + 1))
    rare = rare.groupBy("doc_id").agg(
        F.count("*").alias("known"), F.sum("share").alias("more"), F.sum(F.col("share") + F.col("gain")).alias("gained")
    )
    known, more, gained = F.coalesce("known", F.lit(0)), F.coalesce("more", F.lit(0.0)), F.coalesce("gained", F.lit(0.0))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("found") + known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("share") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + gained).alias("score"),
    )
