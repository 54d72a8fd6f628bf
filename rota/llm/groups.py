"""Compare the members of many groups, however large, and follow their links.

Groups come from hashing, so most are tiny and some may hold much of the
corpus. Large ones are cut into blocks, and every pair of blocks is compared
in a cell of its own; no task needs a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.session import reliable_checkpoint

BLOCK = 1000  # members that are compared at once with as many others
MAX_BROADCAST_GROUPS = 10_000  # large groups are looked up by broadcast up to here, by a shuffle beyond
SALTS = 64  # tasks that share a group's rows in that shuffle


def in_cells(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Copy rows of (group, id, ...) to cells, sorted, with `group`, `cell` and `side` first.

    Two members of a group are compared in exactly one cell. In a cell with the
    flag `crossed`, members of side 0 are compared with those of side 1 only.
    """
    large = (rows.groupBy("group").count().filter(F.col("count") > block)
             .select("group", F.ceil(F.col("count") / block).cast("int").alias("blocks"))).transform(reliable_checkpoint)
    if large.count() <= MAX_BROADCAST_GROUPS:
        sized = rows.join(F.broadcast(large), "group", "left")
    else:
        salted = large.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        sized = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(salted, ["group", "salt"], "left").drop("salt")
    own = F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).cast("int")
    copies = sized.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    cells = copies.withColumns({"cell": low.cast("long") * (1 << 31) + high, "side": (F.col("own") > F.col("other")).cast("int"),
                                "crossed": low != high})
    first = ["group", "cell", "side", "crossed", "id"]
    cells = cells.select(*first, *[c for c in rows.columns if c not in first])
    return cells.repartition("group", "cell").sortWithinPartitions("group", "cell", "side", "id")


def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells with at least two members in sorted batches, which may break off within a cell."""
    left: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        left.append(batch)
        keys = [np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in left]) for i in (0, 1)]
        edges = np.flatnonzero((np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0)) + 1
        if len(edges):
            whole = pa.Table.from_batches(left).combine_chunks().to_batches()[0]
            yield from _parts(whole, [0, *edges])
            left = [whole.slice(edges[-1])]
    if left:
        whole = pa.Table.from_batches(left).combine_chunks().to_batches()[0]
        yield from _parts(whole, [0, whole.num_rows])


def _parts(batch: pa.RecordBatch, edges: list[int]) -> Iterator[pa.RecordBatch]:
    sizes = np.diff(edges)
    for i in np.flatnonzero(sizes > 1):
        yield batch.slice(edges[i], sizes[i])


def linked(cell: pa.RecordBatch, compare: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Which members of a cell are linked, as a matrix of booleans; each pair is true in one cell of a group."""
    links = compare(cell)
    np.fill_diagonal(links, False)
    if cell.column(3)[0].as_py():
        side = cell.column(2).to_numpy()
        links &= side[:, None] != side[None, :]
    return links


def roots(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """For each member the smallest id that it reaches through `links`."""
    found = ids.copy()
    while True:
        best = np.minimum(found, np.where(links, found[None, :], np.iinfo(np.int64).max).min(1))
        if (best == found).all():
            return found
        found = best


def compared(cells: DataFrame, compare: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """(id, n_links, low) for members that `compare` links with others of their cell.

    n_links sums the column `copies` of those others, or counts them if there
    is none; low is the smallest id reached by links within the cell.
    """
    at = cells.columns.index("copies") if "copies" in cells.columns else None

    def run(batches):
        for cell in cells_of(batches):
            ids = cell.column(4).to_numpy()
            links = linked(cell, compare)
            some = links.any(1)
            if some.any():
                n = links.sum(1) if at is None else links @ cell.column(at).to_numpy().astype(float)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(n[some].astype(np.int64)), pa.array(roots(ids, links)[some])], ["id", "n_links", "low"])

    return cells.mapInArrow(run, "id long, n_links long, low long")


def edges_of(found: DataFrame) -> DataFrame:
    """Edges (a, b) that connect what `compared` found linked: no more than its rows."""
    return found.filter("low < id").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of an edge (a, b): the smallest id that it is connected with.

    Each round replaces every node by its smallest neighbour, which keeps what
    is connected so and soon leaves one node of each component.
    """
    edges = edges.select("a", "b").transform(reliable_checkpoint)
    members = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).transform(reliable_checkpoint)
        members = (members.join(lowest, F.col("component") == F.col("a"), "left")
                   .select("id", F.coalesce("low", "component").alias("component"))).transform(reliable_checkpoint)
        edges = (edges.join(lowest.withColumnRenamed("low", "x"), "a").drop("a")
                 .join(lowest.select(F.col("a").alias("b"), F.col("low").alias("y")), "b")
                 .filter("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().transform(reliable_checkpoint))
    return members
