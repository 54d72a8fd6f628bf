"""Link vectors of nearly the same direction by cross-polytope hashing.

A vector is rotated at random by sign flips and fast Hadamard transforms; the
axis that it is then nearest to is its hash. Each table joins the hashes of
several rotations to a bucket, more for larger tables, and a vector also looks
into the buckets of its next-nearest axes. Cosines of vectors that share a bucket decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.llm.groups import compared, components, edges_of, in_cells
from rota.llm.words import mix
from rota.session import reliable_checkpoint

TABLES = 8


def rotate(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """`x`, whose width is a power of two, after three rounds of sign flips and a Hadamard transform."""
    n, width = x.shape
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            pairs = x.reshape(n, -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
            step *= 2
        x = x / np.sqrt(width)
    return x


def rotations_for(vectors: int, width: int) -> int:
    """How many axes name a bucket, so that buckets of unrelated vectors stay small however many there are."""
    return max(2, math.ceil(math.log(max(vectors, 2)) / math.log(2 * width)))


def buckets(x: np.ndarray, rotations: int = 2, seed: int = 7) -> np.ndarray:
    """For each row of `x` its buckets: in each table that of its nearest axes, and those with one axis changed to the next-nearest.

    Up to three rotations need eight tables to bring together nearly all pairs
    with a cosine of 0.9; each further one needs twice as many.
    """
    given, width = x.shape[1], padded(x.shape[1])
    x = np.pad(x, ((0, 0), (0, width - given)))
    rng, found = np.random.default_rng(seed), []
    for table in range(TABLES << max(0, rotations - 3)):
        axes = []
        for _ in range(rotations):
            turned = rotate(x, rng)
            size = np.abs(turned)
            nearest = size.argmax(1)
            size[np.arange(len(x)), nearest] = -1
            order = np.stack([nearest, size.argmax(1)], 1)
            axes.append((2 * order + (np.take_along_axis(turned, order, 1) > 0)).astype(np.uint64))
        for changed in (None, *range(rotations)):
            name = np.full(len(x), table << 32 | given, np.uint64)
            for i, near in enumerate(axes):
                name = mix(name * np.uint64(2 * width) + near[:, int(i == changed)])
            found.append(name)
    return np.stack(found, 1).view(np.int64)


def padded(width: int) -> int:
    """The power of two to which vectors are filled up."""
    return 1 << max(1, math.ceil(math.log2(max(2, width))))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in column])


def link_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """One row for each vec_id of `vectors` (vec_id, embedding, ...).

    n_links counts the other vectors with a cosine of at least `min_cosine`,
    component_id is the smallest vec_id reachable by links, and kept marks
    that vector. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing. Vectors are compared within one width. Of
    rows that repeat a vec_id the one with the largest embedding counts; rows
    without a vec_id are left out.
    """
    rows = (vectors.filter("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("x"))
            .groupBy("id").agg(F.max("x").alias("x")).transform(reliable_checkpoint))
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)

    def with_units(batches):
        for batch in batches:
            x = [v / np.abs(v).max() for v in batch.column(0).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([(v / np.linalg.norm(v)).tobytes() for v in x], pa.binary())],
                                             ["x", "id", "copies", "unit"])

    # Equal vectors are compared once.
    distinct = (rows.filter(usable).groupBy("x").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                .mapInArrow(with_units, "x array<double>, id long, copies long, unit binary").transform(reliable_checkpoint))
    count = distinct.count()

    def hashed(batches):
        for batch in batches:
            sizes = np.array([len(v.as_buffer()) for v in batch.column(1)])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = _matrix(part.column(1))
                found = buckets(x, rotations_for(count, padded(x.shape[1])))
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(x)), found.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), ids], ["group", "id"])

    def close(cell):
        x = _matrix(cell.column("x"))
        return x @ x.T >= min_cosine

    # Most buckets hold one vector; vectors are sent to the others only.
    named = distinct.select("id", "unit").mapInArrow(hashed, "group long, id long").transform(reliable_checkpoint)
    alone = named.groupBy("group").agg(F.min("id").alias("id"), F.count("*").alias("n")).filter("n = 1").drop("n")
    met = named.join(alone, ["group", "id"], "left_anti").join(distinct.select("id", F.col("unit").alias("x")), "id").select("group", "id", "x")
    found = components(edges_of(compared(in_cells(met), close))).transform(reliable_checkpoint)

    # Within a component every pair is compared, also those that no bucket brought together.
    grouped = distinct.join(found, "id").select(F.col("component").alias("group"), "id", "copies", F.col("unit").alias("x"))
    links = (compared(in_cells(grouped), close)
             .groupBy("id").agg(F.sum("n_links").alias("n_links")))
    classes = (distinct.join(found, "id", "left").join(links, "id", "left")
               .select("x", F.coalesce("component", "id").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component", "id")
    return (rows.join(classes, "x", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
