"""Severity of toxic language by cumulative-link ordinal regression over word features.

The chance that a document's grade exceeds ``k`` is ``sigmoid(w . x - cut[k])``: all grades share
the word weights ``w`` and differ in their cut only. ``x`` marks which of the chosen words occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quayside.llm.words import LETTERS_AND_DIGITS, Hasher, distinct, mixed, text_bytes, word_spans

SCORE = "doc_id long, severity double, grade int, toxic boolean"
GRADES = 4
STEM_BYTES = 5


@dataclass
class SeverityModel:
    """Sorted word hashes, their shared weights, and a cut for each grade above 0."""

    words: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def exceed(self, strength: np.ndarray) -> np.ndarray:
        """Chance that each grade above 0 is reached, a column for each grade."""
        return 1 / (1 + np.exp(-np.clip(strength[:, None] - self.cuts, -50, 50)))

    def strengths(self, column: pa.Array) -> np.ndarray:
        """``w . x`` of each text."""
        out = np.zeros(len(column))
        for rows, words, ends in hashed_texts(column):
            if len(self.words) and len(words):
                place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
                hit = np.flatnonzero(self.words[place] == words)
                found = distinct(np.searchsorted(ends, hit, "right") * len(self.words) + place[hit])
                out[rows] = np.bincount(found // len(self.words), self.weights[found % len(self.words)], rows.stop - rows.start)
        return out


def hashed_texts(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, two features for each of their words, and the number of features up to each row's end.

    The features are the word and its first ``STEM_BYTES`` bytes, which inflected and compound words share.
    """
    hasher = Hasher()
    for rows, data, ends in text_bytes(column):
        folded, first, last, word_ends = word_spans(data, ends, LETTERS_AND_DIGITS)
        whole, stem = hasher.ranges(folded, first, last), hasher.ranges(folded, first, np.minimum(last, first + STEM_BYTES))
        yield rows, mixed(np.stack([whole, stem ^ np.uint64(1)], 1).ravel()), word_ends * 2


def labelled_words(documents: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """Distinct features (``words``, 64-bit hashes) and the toxic label of about ``sample_rows`` labelled documents.

    The sample depends on ``doc_id`` alone. Of texts with the same features one stays, toxic if any of them is.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    sampled = lambda frame: frame.where(F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = sampled(documents.select("doc_id", F.col("text").cast("string").alias("text"))).join(sampled(known), "doc_id").select("text", "toxic")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words, ends in hashed_texts(batch.column("text")):
                sets = [distinct(found).tobytes() for found in np.split(words, ends[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), batch.column("toxic").slice(part.start, part.stop - part.start)], ["words", "toxic"])

    return rows.mapInArrow(pack, "words binary, toxic int").groupBy("words").agg(F.max("toxic").alias("toxic"))


def telling_words(texts: DataFrame, least_texts: int = 5, lift: float = 20.0) -> np.ndarray:
    """Sorted features that ``least_texts`` toxic texts hold and that are ``lift`` times as frequent in them as in others.

    Texts are counted for each feature in Spark; only the chosen ones, a small part of the sample's, come back.
    """
    toxic, clean = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not toxic or not clean:
        return np.zeros(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("words").to_pylist()
            words, place = np.unique(np.frombuffer(b"".join(raw), np.uint64), return_inverse=True)
            labels = np.repeat(batch.column("toxic").to_numpy(), [len(r) // 8 for r in raw])
            counts = [np.bincount(place, labels == label, len(words)).astype(np.int64) for label in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, counts)], ["word", "in_toxic", "in_clean"])

    counts = texts.mapInArrow(count, "word long, in_toxic long, in_clean long").groupBy("word").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
    chosen = counts.where((F.col("in_toxic") >= least_texts) & (F.col("in_toxic") / toxic >= lift * (F.col("in_clean") + 0.5) / clean))
    return np.sort(chosen.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64))


def held_words(texts: DataFrame, words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For each text the places in ``words`` of those that it holds, and its label."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.flatnonzero(np.isin(words, np.frombuffer(raw, np.uint64), assume_unique=True)).astype(np.int32).tobytes() for raw in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), batch.column("toxic")], ["held", "toxic"])

    rows = texts.mapInArrow(keep, "held binary, toxic int").toPandas().sort_values(["held", "toxic"])
    return [np.frombuffer(raw, np.int32) for raw in rows["held"]], rows["toxic"].to_numpy(np.int64)


def fit(words: np.ndarray, held: list[np.ndarray], toxic: np.ndarray, steps: int = 400) -> SeverityModel:
    """Grade the toxic texts and fit a weight for each of ``words`` and the cuts between grades.

    Labels only say whether a text is toxic. Its grade follows from how many of the words it holds: toxic texts with
    up to 2, up to 5 and more of them have the grades 1, 2 and 3; all others have grade 0. Without words nothing is toxic.
    """
    if not len(words):
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, 50.0))
    marks = np.array([len(h) for h in held])
    row, column = np.repeat(np.arange(len(held)), marks), np.concatenate(held)
    grade = np.where(toxic == 1, 1 + (marks > 2) + (marks > 5), 0)
    above = grade[:, None] > np.arange(GRADES - 1)

    # Adam on the mean log loss of all cuts; cuts are kept in order by positive gaps.
    theta = np.concatenate([np.ones(len(words)), [1.0, 0.5, 0.5]])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, gaps = theta[: 1 - GRADES], np.concatenate([theta[1 - GRADES :][:1], np.exp(theta[2 - GRADES :])])
        strength = np.bincount(row, weights[column], len(held))
        error = 1 / (1 + np.exp(-np.clip(strength[:, None] - np.cumsum(gaps), -50, 50))) - above
        slope_cuts = -np.cumsum(error.sum(0)[::-1])[::-1] * np.concatenate([[1.0], gaps[1:]])
        slope = np.concatenate([np.bincount(column, error.sum(1)[row], len(weights)) + 0.05 * weights, slope_cuts]) / len(held)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    cuts = np.cumsum(np.concatenate([theta[1 - GRADES :][:1], np.exp(theta[2 - GRADES :])]))
    return SeverityModel(words, theta[: 1 - GRADES], cuts)


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> SeverityModel:
    """A model from about ``sample_rows`` rows of ``labels`` (``doc_id``, ``toxic``) and their documents."""
    texts = labelled_words(documents, labels, sample_rows).persist()
    try:
        words = telling_words(texts)
        return fit(words, *(held_words(texts, words) if len(words) else ([], np.zeros(0, np.int64))))
    finally:
        texts.unpersist()


def score(documents: DataFrame, model: SeverityModel, least_chance: float = 0.5) -> DataFrame:
    """Expected severity, likeliest grade and verdict of each row of ``documents``.

    ``severity`` is the expected grade, from 0 to 3. A document is toxic if the chance of a grade
    above 0 is at least ``least_chance``. Null and empty texts have no words and score as clean
    texts do. Only ``doc_id`` and ``text`` are read; repeated rows are scored each.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exceed = model.exceed(model.strengths(batch.column("text")))
            grade = (exceed >= 0.5).sum(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(exceed.sum(1)), pa.array(grade), pa.array(exceed[:, 0] >= least_chance)], ["doc_id", "severity", "grade", "toxic"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(rate, SCORE)


def without_toxic(documents: DataFrame, model: SeverityModel, least_chance: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns kept, that :func:`score` doesn't call toxic."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.exceed(model.strengths(batch.column("text")))[:, 0] < least_chance))

    return documents.mapInArrow(clean, documents.schema)
