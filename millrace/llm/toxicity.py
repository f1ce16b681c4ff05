"""Toxicity of texts by a word classifier that treats group mentions alike.

Logistic regression over hashed words, trained on labelled documents. Each training document that
mentions an identity has a twin in which the mention is swapped for another one, and the
loss grows with the difference of their scores. What a group's name happened to stand beside in the training texts then
stops counting against texts that mention it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import if_small, stored
from millrace.llm.words import LETTER, cut_at_marks, find_words, range_codes, text_blocks

FEATURES = 1 << 20
#: Names of groups of people; words of one line can stand for each other.
IDENTITIES = (
    "women men girls boys",
    "woman man girl boy",
    "female male nonbinary transgender cisgender",
    "gay straight lesbian bisexual heterosexual homosexual queer",
    "christian muslim jewish hindu buddhist sikh atheist catholic protestant",
    "christians muslims jews hindus buddhists sikhs atheists catholics protestants",
    "black white asian latino hispanic arab african european indigenous",
    "americans mexicans chinese indians germans french spaniards turks russians poles",
    "old young elderly disabled blind deaf autistic",
    "immigrants refugees foreigners natives citizens",
    "frauen männer mädchen jungen",
    "muslime christen juden hindus buddhisten",
    "femmes hommes filles garçons",
    "musulmans chrétiens juifs hindous bouddhistes",
    "mujeres hombres chicas chicos",
    "musulmanes cristianos judíos hindúes budistas",
)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each text as feature numbers, and where each text's start.

    Words are cut at punctuation beside ASCII letters, so that "word," counts as "word".
    """
    start, end = cut_at_marks(data, *find_words(data, offsets)[1:3])
    # Leading quotes and brackets don't belong to the word.
    start = start + (~LETTER[data[start]] & (data[start] < 128) & (end - start > 1))
    text = np.searchsorted(offsets, start, "right") - 1
    key = np.unique(text * FEATURES + (range_codes(data, start, end, fold=True) >> np.uint64(44)).astype(np.int64))
    return key % FEATURES, np.searchsorted(key, np.arange(len(offsets)) * FEATURES)


def text_features(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_features(data, np.array([0, len(data)]))[0]


def identity_swaps() -> dict[int, int]:
    """Each identity's feature and that of the next on its line."""
    swaps = {}
    for line in IDENTITIES:
        words = [int(text_features(w)[0]) for w in line.split()]
        swaps.update(zip(words, words[1:] + words[:1], strict=True))
    return swaps


def train(features: Sequence[np.ndarray], labels: np.ndarray, turns: int = 100, rate: float = 0.1, decay: float = 3e-4, fairness: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and offset by Adam over all documents, each class counting half.

    Words of a single document are left at 0. ``fairness`` weighs the squared score differences between documents and
    their twins with swapped identities.
    """
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    flat = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
    used, column = np.unique(flat, return_inverse=True)
    row = np.repeat(np.arange(len(features)), sizes)
    common = np.bincount(column, minlength=len(used)) > 1
    row, column = row[common[column]], column[common[column]]
    place = {f: i for i, f in enumerate(used.tolist())}
    pairs = [(place[a], place.get(b, -1)) for a, b in identity_swaps().items() if a in place]
    mention = np.array([a for a, _ in pairs], np.int64)
    other = np.array([b for _, b in pairs], np.int64)
    mentioned = np.bincount(column, minlength=len(used))[mention] / max(len(features), 1)
    share = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1), 0.5 / max((labels == 0).sum(), 1))
    weights, offset = np.zeros(len(used) + 1), 0.0
    first, second = np.zeros(len(used) + 2), np.zeros(len(used) + 2)
    for turn in range(1, turns + 1):
        score = np.bincount(row, weights[column], len(features)) + offset
        error = share * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels)
        slope = np.bincount(column, error[row], len(used) + 1) + decay * np.sign(weights)
        # A swapped mention changes the score by the difference of two weights; unseen words weigh 0.
        gap = 2 * fairness * mentioned * (weights[mention] - weights[other])
        np.add.at(slope, mention, gap)
        np.add.at(slope, other, -gap)
        slope[-1] = 0
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        step = rate * first / (1 - 0.9**turn) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-8)
        weights, offset = weights - step[:-1], offset - step[-1]
    whole = np.zeros(FEATURES)
    whole[used] = weights[:-1]
    return whole, float(offset)


def fit(documents: DataFrame, labels: DataFrame, learns: Column | str, sample: int = 20_000) -> tuple[np.ndarray, float]:
    """A classifier from the labelled documents for which ``learns`` holds.

    If there are more than ``sample``, about that many are taken by a hash of doc_id: what the
    training holds in memory stays bounded. ``learns`` is a condition on doc_id.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(1)):
                features, first = word_features(data, offsets)
                own = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(features, pa.int32()))
                yield pa.record_batch({"toxic": batch.column(0).slice(at, len(own)), "words": own})

    known = labels.where("toxic in (0, 1)").where(learns).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = stored(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))), "labels")
    chosen = documents.select("doc_id", "text").join(if_small(chosen), "doc_id").select("toxic", "text")
    rows = chosen.mapInArrow(describe, "toxic int, words array<int>").toArrow()
    words = rows["words"].combine_chunks()
    words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
    cuts = np.cumsum(words.value_lengths().to_numpy())
    features = np.split(words.flatten().to_numpy(), cuts)[:-1]
    return train(features, rows["toxic"].to_numpy().astype(np.int64))


def text_scores(texts: pa.Array, weights: np.ndarray, offset: float) -> np.ndarray:
    """The score of each whole text, from 0 to 1; null counts as empty."""
    scores = [np.zeros(0)]
    for _, data, offsets in text_blocks(texts):
        features, first = word_features(data, offsets)
        total = np.concatenate([[0], np.cumsum(weights[features])])[first]
        scores.append(1 / (1 + np.exp(-np.clip(np.diff(total) + offset, -700, 700))))
    return np.concatenate(scores)


def score_texts(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and score, from 0 to 1, of each document's whole text; null counts as empty."""
    used, kind = np.flatnonzero(model[0]), documents.schema["doc_id"].dataType.simpleString()
    values, offset = model[0][used], model[1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(FEATURES)
        weights[used] = values
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(text_scores(batch.column(1), weights, offset))})

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_below(documents: DataFrame, model: tuple[np.ndarray, float], limit: float) -> DataFrame:
    """The documents whose score is below a limit, with all their columns."""
    used, place = np.flatnonzero(model[0]), documents.columns.index("text")
    values, offset = model[0][used], model[1]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(FEATURES)
        weights[used] = values
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch.column(place), weights, offset) < limit))

    return documents.mapInArrow(keep, documents.schema)
