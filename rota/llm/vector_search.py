"""Exact top-k search over sorted lists without random access.

Each component of the vectors has a list of its values in order. A query
reads all lists from its better end. What it has read of a row, and the most
and least that the rest can add, bound the row's score from both sides. Rows
whose upper bound is below the k-th best lower bound drop out. A query reads on
until no more than k rows and their equals are left, and then resolves their
scores. Rows are searched in blocks, for many queries at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 8_000  # vectors with sorted lists of their own
QUERIES = 1_000  # queries that read them together
STEPS = 16  # bounds are compared each time that another such share of the lists has been read
TOGETHER = 128  # queries whose bounds are held in memory at once


def read_lists(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of `rows` may be among each query's `k` best, and how many entries of each list it read to tell.

    `own` flags rows that are the query's own.
    """
    n, width = rows.shape
    rank = np.empty((n, width), np.int32)
    np.put_along_axis(rank, np.argsort(rows, axis=0, kind="stable"), np.arange(n)[:, None], 0)
    x = rows.astype(np.float64)
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    order = np.sort(x, 0)
    most, least = order[-1], order[0]
    # Bounds of large numbers are rounded, so rows within the rounding error stay.
    slack = 4 * width * np.finfo(float).eps * ((up - down) @ np.maximum(np.abs(most), np.abs(least)))
    alive, depth = ~own, np.zeros(len(queries), np.int64)
    reading = np.flatnonzero(alive.sum(1) > k)
    for step in range(1, STEPS + 1):
        if not len(reading):
            break
        read = -(-n * step // STEPS)
        top, bottom = rank >= n - read, rank < read
        # What is not read yet lies between the place the reader has come to and the far end of its list.
        at_top, at_bottom = order[n - read], order[read - 1]
        u, d = up[reading].T, down[reading].T
        upper = (np.where(top, x, at_top) @ u + np.where(bottom, x, at_bottom) @ d).T
        lower = (np.where(top, x, least) @ u + np.where(bottom, x, most) @ d).T
        bound = np.partition(np.where(own[reading], -np.inf, lower), n - k, 1)[:, n - k]
        alive[reading] &= upper >= (bound - slack[reading])[:, None]
        depth[reading] = read
        reading = reading[alive[reading].sum(1) > k]
    return alive, depth


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """(query number, row number, score) of each query's `k` best rows but for its own; ties go to smaller ids."""
    for first in range(0, len(queries), TOGETHER):
        some = slice(first, first + TOGETHER)
        alive, _ = read_lists(queries[some], query_ids[some, None] == ids[None, :], rows, k)
        for q, left in enumerate(map(np.flatnonzero, alive), first):
            scores = (rows[left] * queries[q]).sum(1)
            for i in np.lexsort((ids[left], -scores))[:k]:
                yield q, left[i], int(scores[i])


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The `k` best other rows for each row of `vectors` (vec_id, embedding, ...) for which `is_query` holds.

    Components become floor(scale * x); the score is the integer inner
    product. Returns query_id, rank from 1, vec_id and score; ties go to the
    smaller vec_id, and a query with fewer others has fewer rows. Vectors that
    are null, empty or hold null or non-finite components take no part, nor do
    rows without a vec_id. Only vectors of one width are compared. Rows that
    repeat a vec_id count once, with the largest embedding.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = (vectors.filter(F.col("vec_id").isNotNull() & usable)
             .select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("x"), is_query.alias("asks"))
             .groupBy("id").agg(F.max(F.struct("x", "asks")).alias("r")).select("id", "r.*"))
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    row_blocks, query_blocks = n // ROWS + 1, n_queries // QUERIES + 1
    block = lambda blocks, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = whole.select("id", "x", F.lit(False).alias("asks"), block(row_blocks, 1).alias("i")).withColumn("j", every(query_blocks))
    asked = whole.filter("asks").select("id", "x", "asks", block(query_blocks, 2).alias("j")).withColumn("i", every(row_blocks))

    def run(group: pa.Table) -> pa.Table:
        found = []
        ids, asks = group.column("id").to_numpy(), group.column("asks").to_numpy()
        x = group.column("x").to_pylist()
        widths = np.array([len(v) for v in x])
        for width in np.unique(widths):
            a, b = (np.flatnonzero((widths == width) & kind) for kind in (asks, ~asks))
            if len(a) and len(b):
                queries, others = (np.array([x[i] for i in part], np.int64) for part in (a, b))
                found += [(ids[a[q]], ids[b[r]], s) for q, r, s in search(queries, ids[a], others, ids[b], k)]
        return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(("query_id", "vec_id", "score"))})

    near = (rows.unionByName(asked).groupBy("i", "j").applyInArrow(run, "query_id long, vec_id long, score long"))
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("p", "b")).select(
        "query_id", (F.col("p") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))
