"""Rank documents by quality, learned from pairs of a good and a bad one.

The Bradley-Terry model gives each document a worth that is linear in its
features; the logistic function of the difference of two worths is the chance
that the first is preferred. Features describe a text's form alone: which
bytes it is made of, how words repeat, and how long words and lines are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rota.llm.words import Words, hashed_words, slices

# At most so many labelled documents are fetched to learn from, those with the smallest hashes of their ids.
MAX_LABELLED = 20_000
PAIRS = 400_000
CUT = 0.3  # the score at the chosen quantile


class Ranking(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float  # worth at the quantile that separates as many documents as are labelled bad
    spread: float


def features(words: Words) -> np.ndarray:
    """One row of figures for each text; texts without words have zeros but for their length."""
    n = len(words.offsets) - 1
    size = np.diff(words.offsets)
    count = np.diff(words.bounds)
    of_byte = np.repeat(np.arange(n), size)
    of_word = np.repeat(np.arange(n), count)
    per_word = np.maximum(count, 1)
    form = np.bincount(of_byte * 256 + words.data, minlength=n * 256).reshape(n, 256) / np.maximum(size, 1)[:, None]
    same = np.zeros((n, 2))
    for k in (1, 2):
        again = (words.hashes[k:] == words.hashes[:-k]) & (of_word[k:] == of_word[:-k])
        same[:, k - 1] = np.bincount(of_word[k:][again], minlength=n) / per_word
    pairs = np.unique(np.stack([of_word.astype(np.uint64), words.hashes]), axis=1)[0].astype(np.int64) if len(of_word) else of_word
    distinct = np.bincount(pairs, minlength=n) / per_word
    signs = np.bincount(of_word, weights=(words.last < 48) | ((words.last > 57) & (words.last < 65)), minlength=n) / per_word
    return np.column_stack([np.sqrt(form), same, np.sqrt(same), distinct, signs, np.log1p(size), np.log1p(count), size / per_word / 10])


def fit(x: np.ndarray, good: np.ndarray, seed: int = 1) -> Ranking:
    """Learn from rows of features, `good` telling which are to be preferred. Without both kinds all worths are equal."""
    mean, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (0.0, 1.0)
    weights = np.zeros(x.shape[1])
    if good.all() or not good.any():
        return Ranking(mean, scale, weights, 0.0 if good.any() else 1.0, 1.0)
    z = (x - mean) / scale
    rng = np.random.default_rng(seed)
    first, second = (rng.choice(np.flatnonzero(kind), PAIRS) for kind in (good, ~good))
    step = np.zeros_like(weights)
    for epoch in range(3):
        for i in range(0, PAIRS, 500):
            difference = z[first[i:i + 500]] - z[second[i:i + 500]]
            wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
            gradient = wrong @ difference / len(difference) - 1e-4 * weights
            step += gradient ** 2
            weights += 0.05 * gradient / np.sqrt(step + 1e-8)
    worth = z @ weights
    return Ranking(mean, scale, weights, float(np.quantile(worth, 1 - good.mean())), float(worth.std() + 1e-9))


def score(model: Ranking, x: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1 that rise with the worth and are CUT at the model's quantile."""
    worth = ((x - model.mean) / model.scale) @ model.weights
    return 1 / (1 + np.exp(-np.clip((worth - model.cut) / model.spread * 2 + np.log(CUT / (1 - CUT)), -30, 30)))


def learn_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, max_labelled: int = MAX_LABELLED) -> Ranking:
    """Fit a ranking to the documents labelled 0 or 1 in `labels.quality` for which `may_learn` (of doc_id) holds."""
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & may_learn)
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def describe(batches):
        for batch in batches:
            for part in slices(batch, 1):
                x = features(hashed_words(part.column(1))).astype(np.float32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([r.tobytes() for r in x], pa.binary())], ["good", "x"])

    # At most `max_labelled` pairs of numbers are broadcast.
    rows = (_texts(docs).join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(describe, "good int, x binary").toPandas())
    width = features(hashed_words(pa.array([""]))).shape[1]
    x = np.frombuffer(b"".join(rows.x), np.float32).reshape(-1, width).astype(float)
    return fit(x, rows.good.to_numpy() == 1)


def score_quality(docs: DataFrame, model: Ranking) -> DataFrame:
    """doc_id and score (0 to 1) for each row of `docs`; null texts count as empty."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_scores(model, part.column(1)))], ["doc_id", "score"])

    return _texts(docs).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Ranking, least: float = CUT) -> DataFrame:
    """The rows of `docs` with a score of at least `least`, with all their columns."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            for part in slices(batch, at):
                yield part.filter(pa.array(_scores(model, part.column(at).fill_null("")) >= least))

    return docs.mapInArrow(run, docs.schema)


def _scores(model: Ranking, texts: pa.Array) -> np.ndarray:
    return score(model, features(hashed_words(texts)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
