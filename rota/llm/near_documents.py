"""Join documents whose sets of word 5-grams are much alike, by chosen paths.

Each document's set is sketched by minima of hashes, a sample of its tokens.
In every run, documents walk down a random tree: at each node some places of
the sketch are chosen, the same for all, and a document goes on to the child
named by its value there. Similar documents share values and meet in the same
leaf; others part ways. Leaves are compared by brute force, and runs repeat
until pairs at the threshold are missed with a chance of a few in a thousand.
Exact similarities decide in the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.llm.groups import compared, components, edges_of, in_cells
from rota.llm.words import hashed_words, mix, powers, slices
from rota.session import reliable_checkpoint

WORDS = 5
MIN_JACCARD = 0.8
PLACES = 64  # of a sketch
RUNS = 12
DEPTH = 2
SLACK = 0.2  # sketches with 64 places are off by 0.05 at the threshold, as one standard deviation


def word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, bounds of each text's, and a hash of each text's words in order.

    A text with one to four words has these as its only run.
    """
    words = hashed_words(texts)
    counts = np.diff(words.bounds)
    base = np.uint64(0xD6E8FEB86659FD93)
    n = len(words.hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers(base, n), out=sums[1:])
    back = powers(np.uint64(pow(int(base), -1, 1 << 64)), n + 1)
    grams = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(grams)])
    first = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.bounds[:-1], grams)
    length = np.repeat(np.minimum(counts, WORDS), grams)
    whole = mix((sums[words.bounds[1:]] - sums[words.bounds[:-1]]) * back[words.bounds[:-1]] + counts.astype(np.uint64))
    return mix((sums[first + length] - sums[first]) * back[first] + length.astype(np.uint64)), bounds, whole


def sketch(grams: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest value of the set `grams` under each of the hash functions `seeds`."""
    low = (grams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    high = grams.astype(np.uint32)
    best = np.full(len(seeds), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(grams), 4096):
        values = high[i:i + 4096, None] ^ (low[i:i + 4096, None] * seeds[None, :])
        values *= np.uint32(0x85EBCA6B)
        values ^= values >> np.uint32(15)
        values *= np.uint32(0xC2B2AE35)
        best = np.minimum(best, values.min(0))
    return best


def leaves(sketches: np.ndarray, run: int, min_jaccard: float, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for each path that a row of `sketches` takes in a run; similar pairs share one child a level on average."""
    places = np.arange(1, sketches.shape[1] + 1, dtype=np.uint64)
    chance = 1 / (min_jaccard * sketches.shape[1])
    rows = np.arange(len(sketches))
    paths = mix(np.full(len(rows), run + 1, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for _ in range(depth):
        draws = mix(paths[:, None] ^ (places[None, :] << np.uint64(17)))
        at, place = np.nonzero(draws < np.uint64(int(chance * 2.0 ** 64)))
        paths = mix(draws[at, place] ^ sketches[rows[at], place].astype(np.uint64))
        rows = rows[at]
    return rows, paths


def _alike(min_jaccard: float):
    def compare(cell):
        x = np.stack([np.frombuffer(v.as_buffer(), np.uint8) for v in cell.column("sketch")])
        same = np.zeros((len(x), len(x)), np.int16)
        for place in x.T:
            same += place[:, None] == place[None, :]
        return same >= (min_jaccard - SLACK) * x.shape[1]
    return compare


def _jaccard(min_jaccard: float):
    def compare(cell):
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in cell.column("grams")]
        sizes = np.array([len(s) for s in sets])
        grams, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        # Only what at least two sets hold can be common to a pair.
        shared = found > 1
        number = np.cumsum(shared) - 1
        keep = shared[column]
        row, column = row[keep], number[column[keep]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            held = np.zeros((len(sets), 4096), np.float32)
            held[row[a:b], column[a:b] - first] = 1
            common += held @ held.T
        return common >= min_jaccard * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    return compare


def link_documents(docs: DataFrame, min_jaccard: float = MIN_JACCARD, runs: int = RUNS) -> DataFrame:
    """One row for each doc_id of `docs`: class_id, copy_id and n_links.

    Two documents are linked if the Jaccard similarity of their sets of word
    5-grams, in lower case, is at least `min_jaccard`. n_links counts a
    document's links, class_id is the smallest doc_id reachable by links, and
    copy_id the smallest with the same words. Null texts and texts without
    words link with nothing. Of rows that repeat a doc_id the longest text
    counts, then the largest; rows without a doc_id are left out.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    seeds = (mix(np.arange(1, PLACES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def describe(batches):
        for batch in batches:
            for part in slices(batch, 1):
                grams, bounds, whole = word_grams(part.column(1))
                n = np.diff(bounds)
                x = np.stack([sketch(grams[a:b], seeds) for a, b in zip(bounds, bounds[1:])])
                paths = [[] for _ in range(len(x))]
                for run in range(runs):
                    for row, path in zip(*leaves(x, run, min_jaccard)):
                        paths[row].append(path.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n), pa.array(whole.astype(np.int64)),
                     pa.array([r.tobytes() for r in x.astype(np.uint8)], pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                    ["id", "n", "words", "sketch", "leaves"])

    described = texts.mapInArrow(describe, "id long, n long, words long, sketch binary, leaves array<long>").transform(reliable_checkpoint)
    chosen = described.groupBy("id").agg(F.max(F.struct("n", "words")).alias("best")).select("id", "best.*").transform(reliable_checkpoint)
    distinct = (chosen.filter("n > 0").groupBy("words", "n").agg(F.min("id").alias("id"), F.count("*").alias("copies"))).transform(reliable_checkpoint)
    first = described.join(distinct.select("id", "words"), ["id", "words"]).dropDuplicates(["id"])
    found = components(edges_of(compared(in_cells(first.select(F.explode(F.array_distinct("leaves")).alias("group"), "id", "sketch")),
                                         _alike(min_jaccard)))).transform(reliable_checkpoint)

    def sets(batches):
        for batch in batches:
            for part in slices(batch, 4):
                grams, bounds, whole = word_grams(part.column(4))
                right = pa.array(whole.astype(np.int64) == part.column(3).to_numpy())
                # A repeated id brings other texts too.
                held = pa.array([np.unique(grams[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:3], held], ["group", "id", "copies", "grams"]).filter(right)

    # Exact sets are built only for documents that have a likely partner, and each pair is compared once.
    likely = distinct.join(found, "id").select("id", F.col("component").alias("group"), "copies", "words")
    full = (texts.join(likely.hint("shuffle_hash"), "id").select("group", "id", "copies", "words", "text")
            .mapInArrow(sets, "group long, id long, copies long, grams binary"))
    pairs = compared(in_cells(full.transform(reliable_checkpoint), 500), _jaccard(min_jaccard)).transform(reliable_checkpoint)
    links = pairs.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = components(edges_of(pairs))
    known = (distinct.join(links, "id", "left").join(classes, "id", "left")
             .select("words", "n", F.col("id").alias("copy_id"), F.coalesce("component", "id").alias("class_id"),
                     (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).transform(reliable_checkpoint))
    return (chosen.join(known, ["words", "n"], "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("copy_id", "id").alias("copy_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
