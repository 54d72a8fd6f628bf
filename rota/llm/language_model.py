"""Score texts with a hashed maximum-entropy language model.

The chance of a token is that of its class, given the tokens before it, times
its share of the class. Classes come from a softmax over sums of weights: one
row of weights for each hashed feature, an n-gram or a pair with a gap. Tasks
learn on their share of the corpus by gradient steps; weights are averaged by
how often their features occurred. A class holds one frequent word, or all
others whose last bytes are alike, so unseen words have a class too.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.llm.words import Words, hashed_words, mix, slices
from rota.session import reliable_checkpoint

END = b" "  # stands for the end of a text; no word holds a blank
OWN = 15  # frequent words with a class of their own
KINDS = 32  # of last bytes
CLASSES = 1 + OWN + KINDS
FEATURES = 5
ROWS = 1 << 14  # rows of weights, a power of two
STEP_TOKENS = 4096
SHORT_RUN = 8
ADDED = 0.1  # added to every count
# Words with at least this share of all tokens are looked up in a dictionary, so it has 500,000 entries at most.
FREQUENT = 1 / 500_000
FLUSH = 500_000  # words that a task counts before it passes them on


class Model(NamedTuple):
    own: np.ndarray  # sorted hashes of the frequent words
    weights: np.ndarray
    mass: np.ndarray  # smoothed number of tokens of each class
    total: float  # smoothed number of all tokens
    tokens: int


def history(words: Words, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each token, ends included, and the rows of weights of its features."""
    n = len(words.bounds) - 1
    counts = np.diff(words.bounds)
    at = np.arange(len(words.hashes)) + np.repeat(np.arange(n), counts)
    ends = words.bounds[1:] + np.arange(n)
    size = len(words.hashes) + n
    hashes, classes = np.zeros(size, np.uint64), np.zeros(size, np.int64)
    hashes[at] = words.hashes
    kinds = 1 + OWN + (mix(words.last.astype(np.uint64) + np.uint64(1)) % np.uint64(KINDS)).astype(np.int64)
    if len(own):
        place = np.minimum(np.searchsorted(own, words.hashes), len(own) - 1)
        kinds = np.where(own[place] == words.hashes, 1 + place, kinds)
    classes[at] = kinds
    since = np.arange(size) - np.repeat(np.concatenate([[0], ends[:-1] + 1]), counts + 1)  # tokens of the text before this one

    def back(x: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros(size, np.uint64)
        out[k:] = x[:-k] if k < size else 0
        out[since < k] = CLASSES  # before the text
        return out

    c = classes.astype(np.uint64)
    known = [np.zeros(size, np.uint64), back(hashes, 1), back(c, 1) * np.uint64(64) + back(c, 2), back(hashes, 2),
             back(c, 3) * np.uint64(64) + back(c, 2)]
    rows = np.stack([(mix(f * np.uint64(8) + np.uint64(i + 1)) & np.uint64(ROWS - 1)).astype(np.int64) for i, f in enumerate(known)], 1)
    return classes, rows


def class_sums(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each token the summed weights of all classes, less the largest of them."""
    sums = np.take(weights, rows[:, 0], axis=0)
    for i in range(1, rows.shape[1]):
        sums += np.take(weights, rows[:, i], axis=0)
    sums -= sums.max(1, keepdims=True)
    return sums


def class_logs(weights: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The logarithm of the chance of each token's class."""
    found = np.empty(len(classes), np.float32)
    for i in range(0, len(classes), STEP_TOKENS):
        own = classes[i:i + STEP_TOKENS]
        sums = class_sums(weights, rows[i:i + STEP_TOKENS])
        found[i:i + STEP_TOKENS] = sums[np.arange(len(own)), own] - np.log(np.exp(sums).sum(1))
    return found


def run_sums(x: np.ndarray, at: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of the rows `at` of `x` over runs that start at `first`; short runs, most of all, are summed side by side."""
    sums = np.take(x, at[first], axis=0)
    is_long = sizes > SHORT_RUN
    for k in range(1, SHORT_RUN):
        more = np.flatnonzero((sizes > k) & ~is_long)
        sums[more] += np.take(x, at[first[more] + k], axis=0)
    if is_long.any():
        long = sizes[is_long]
        sums[is_long] = np.add.reduceat(np.take(x, at[np.repeat(is_long, sizes)], axis=0), np.cumsum(long) - long, axis=0)
    return sums


def learn(weights: np.ndarray, squares: np.ndarray, seen: np.ndarray, classes: np.ndarray, rows: np.ndarray, rate: float = 0.15) -> None:
    """One gradient step for each run of tokens; changes the arrays."""
    for i in range(0, len(classes), STEP_TOKENS):
        own, at = classes[i:i + STEP_TOKENS], rows[i:i + STEP_TOKENS]
        gradient = np.exp(class_sums(weights, at))
        gradient /= -gradient.sum(1, keepdims=True)
        gradient[np.arange(len(own)), own] += 1
        flat = at.ravel().astype(np.uint16)
        order = np.argsort(flat, kind="stable")
        flat = flat[order]
        first = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
        sizes = np.diff(first, append=len(flat))
        sums = run_sums(gradient, order // at.shape[1], first, sizes)
        hit = flat[first].astype(np.int64)
        seen[hit] += sizes
        total = np.take(squares, hit, axis=0) + sums ** 2
        squares[hit] = total
        weights[hit] += rate * sums / np.sqrt(total + 1e-6)


def count_words(texts: DataFrame) -> DataFrame:
    """(token, n) over all texts; a text's end counts as a token."""

    def run(batches):
        counts: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["token", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(text.as_buffer().to_pybytes().lower().split())
                counts[END] += 1
                if len(counts) > FLUSH:
                    yield flush()
                    counts.clear()
        if counts:
            yield flush()

    return texts.select("text").mapInArrow(run, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _classes_of(tokens: pa.Array, own: np.ndarray) -> np.ndarray:
    """The class of each token on its own; ends have class 0."""
    words = hashed_words(tokens)
    found = np.zeros(len(tokens), np.int64)
    classes, _ = history(words, own)
    has = np.diff(words.bounds) > 0
    found[has] = classes[(words.bounds[:-1] + np.arange(len(tokens)))[has]]
    return found


def fit(texts: DataFrame, counts: DataFrame) -> Model:
    """Learn from all `texts` (text); `counts` are theirs."""
    frequent = counts.filter(F.col("token") != END).orderBy(F.desc("n"), "token").limit(OWN).collect()
    own = np.sort(hashed_words(pa.array([bytes(r.token) for r in frequent], pa.binary())).hashes)

    def by_class(batches):
        for batch in batches:
            found = _classes_of(batch.column(0), own)
            n = np.bincount(found, weights=batch.column(1).to_numpy(), minlength=CLASSES)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(n.astype(np.int64)),
                                              pa.array(np.bincount(found, minlength=CLASSES))], ["c", "n", "v"])

    sums = {r.c: (r.n, r.v) for r in counts.mapInArrow(by_class, "c long, n long, v long").groupBy("c").agg(F.sum("n").alias("n"), F.sum("v").alias("v")).collect()}
    n, v = np.array([sums.get(c, (0, 0)) for c in range(CLASSES)], float).T

    def steps(batches):
        weights = np.zeros((ROWS, CLASSES), np.float32)
        squares, seen = np.zeros_like(weights), np.zeros(ROWS, np.float32)
        for batch in batches:
            for part in slices(batch, 0):
                learn(weights, squares, seen, *history(hashed_words(part.column(0)), own))
        block = ROWS // 16
        task = TaskContext.get().partitionId()
        sums = np.column_stack([weights * seen[:, None], seen])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(16)), pa.array([task] * 16, pa.int64()),
                                          pa.array([sums[i:i + block].tobytes() for i in range(0, ROWS, block)], pa.binary())], ["block", "task", "sums"])

    def add(key, group):
        total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in group.sums)
        return group.iloc[:1].assign(sums=[total.astype(np.float32).tobytes()])

    ddl = "block long, task long, sums binary"
    # Two rounds of sums, so that no task gathers the weights of all others.
    parts = texts.select("text").mapInArrow(steps, ddl)
    parts = parts.groupBy("block", F.pmod("task", F.lit(64))).applyInPandas(lambda k, g: add(k, g), ddl)
    blocks = parts.groupBy("block").applyInPandas(lambda k, g: add(k, g), ddl).collect()
    weights = np.zeros((ROWS, CLASSES), np.float32)
    for r in blocks:
        x = np.frombuffer(r.sums, np.float32).reshape(-1, CLASSES + 1)
        weights[r.block * len(x):(r.block + 1) * len(x)] = x[:, :-1] / np.maximum(x[:, -1:], 1)
    return Model(own, weights, n + ADDED * (v + 1), float(n.sum() + ADDED * (v.sum() + 1)), int(n.sum()))


def score_texts(docs: DataFrame, learns) -> DataFrame:
    """Learn from the rows of `docs` for which `learns` holds and score all of them.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in learning), train_tokens, base_score (log10 of the text's chance
    by smoothed counts of single tokens) and score (by the model). Null texts
    count as empty: an end alone. Every row is a text of its own, repeated or
    not; a null in `learns` holds a row out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                        (~F.coalesce(learns, F.lit(False))).alias("held_out"))
    counts = count_words(texts.filter(~F.col("held_out"))).transform(reliable_checkpoint)
    model = fit(texts.filter(~F.col("held_out")), counts)
    common = {bytes(r.token): math.log10(r.n + ADDED) for r in counts.filter(F.col("n") >= max(1.0, FREQUENT * model.tokens)).collect()}
    spread = docs.sparkSession.sparkContext.broadcast((model, common))

    def run(batches):
        model, common = spread.value
        task, row = TaskContext.get().partitionId() << 40, 0
        share = np.log10(model.mass)
        for batch in batches:
            for part in slices(batch, 1):
                words = hashed_words(part.column(1))
                classes, rows = history(words, model.own)
                logs = class_logs(model.weights, classes, rows) / math.log(10) - share[classes]
                sizes = np.diff(words.bounds) + 1
                by_model = np.add.reduceat(logs.astype(np.float64), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
                found = []
                for i, text in enumerate(part.column(1)):
                    tokens = text.as_buffer().to_pybytes().lower().split()
                    tokens.append(END)
                    known = list(map(common.get, tokens))
                    rare = Counter(t for t, k in zip(tokens, known) if k is None) if None in known else {}
                    row += 1
                    # The text's own row has a key that no word equals, so that it is joined to nothing.
                    found.append((task + row, b" %d" % (task + row), len(tokens), len(tokens) - sum(rare.values()),
                                  math.fsum(k for k in known if k is not None), float(by_model[i]), i))
                    found += [(task + row, t, 0, n, 0.0, 0.0, None) for t, n in rare.items()]
                key, token, n, known, base, own, at = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), pa.array(token, pa.binary()), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                     pa.array(base, pa.float64()), pa.array(own, pa.float64()), part.column(0).take(pa.array(at, pa.int64())),
                     part.column(2).take(pa.array(at, pa.int64()))], ["key", "token", "n", "known", "base", "own", "doc_id", "held_out"])

    found = texts.mapInArrow(run, "key long, token binary, n long, known long, base double, own double, doc_id long, held_out boolean")
    rare = found.join(counts.withColumnRenamed("n", "seen"), "token", "left")
    count = F.col("known")
    is_text = F.col("n") > 0
    sums = rare.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n").alias("n_tokens"),
        F.sum(F.when(is_text | F.col("seen").isNotNull(), count).otherwise(0)).alias("n_known"),
        F.sum(F.when(is_text, F.col("base")).otherwise(count * F.log10(F.coalesce("seen", F.lit(0)) + ADDED))).alias("counted"),
        F.sum("own").alias("own"))
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                       (F.col("counted") - F.col("n_tokens") * math.log10(model.total)).alias("base_score"),
                       (F.col("counted") + F.col("own")).alias("score"))
