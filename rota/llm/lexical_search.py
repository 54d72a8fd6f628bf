"""Rank documents for many queries over an index whose terms have several owners.

Documents are indexed in shards. Queries travel in bundles: for each shard, a
bundle visits one owner of terms after the other. Every owner adds what its
terms contribute to the bundle's sparse accumulators, one for each query and
document, and passes them on; the last one selects the best documents. Owners
of rare terms come first, so accumulators stay few until the last stage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rota.llm.stored import stored
from rota.llm.words import hashed_words, slices
from rota.session import reliable_checkpoint

# A term is a run of ASCII letters and digits and of any characters beyond ASCII.
NOT_IN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

SHARD_DOCS = 4096  # documents that one task scores at once, for one bundle
BUNDLE_QUERIES = 256
OWNERS = (0.003, 0.03, 0.2, 1.0)  # an owner has the terms found in up to this share of all documents

INDEX_DDL = "shard long, term long, docs array<int>, counts array<int>, ids array<long>"


def index_documents(docs: DataFrame) -> DataFrame:
    """The terms of `docs` by shard: for each term its documents, as positions in the shard, and its counts there.

    A row without a term lists the shard's doc_ids and the lengths of their
    texts in terms. Terms are 64-bit hashes. Every row is a document of its own.
    """

    def run(batches):
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(p for b in batches for p in _shards(b)):
            yield _indexed(first + number, part)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, INDEX_DDL)


def _shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in slices(batch, 1, 1 << 24):
        for i in range(0, part.num_rows, SHARD_DOCS):
            yield part.slice(i, SHARD_DOCS)


def _indexed(shard: int, part: pa.RecordBatch) -> pa.RecordBatch:
    terms, docs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    at = 0
    for some in slices(part, 1):
        words = hashed_words(some.column(1), NOT_IN_TERMS)
        terms.append(words.hashes.view(np.int64))
        docs.append(np.repeat(np.arange(at, at + some.num_rows), np.diff(words.bounds)))
        at += some.num_rows
    terms, docs = np.concatenate(terms), np.concatenate(docs)
    lengths = np.bincount(docs, minlength=part.num_rows)
    order = np.lexsort((docs, terms))
    terms, docs = terms[order], docs[order]
    changed = lambda x: np.diff(x, prepend=x[:1] + 1) != 0
    # One entry for each term and document, one row for each term.
    entry = np.flatnonzero(changed(terms) | changed(docs))
    counts = np.diff(entry, append=len(terms))
    terms, docs = terms[entry], docs[entry]
    row = np.flatnonzero(changed(terms))
    n = part.num_rows
    bounds = pa.array([*row.tolist(), len(terms), len(terms) + n], pa.int32())
    lists = lambda values, own: pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([values, own]), pa.int32()))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(row) + 1, shard)), pa.array([*terms[row].tolist(), None], pa.int64()),
        lists(docs, np.arange(n)), lists(counts, lengths),
        pa.array([None] * len(row) + [part.column(0).to_pylist()], pa.list_(pa.int64()))], [c.split()[0] for c in INDEX_DDL.split(", ")])


def query_terms(queries: DataFrame) -> DataFrame:
    """(query, term, uses) for rows of (query, text); a query with several texts has the terms of all."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, 1):
                words = hashed_words(part.column(1), NOT_IN_TERMS)
                of = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(of)), pa.array(words.hashes.view(np.int64))], ["query", "term"])

    rows = queries.select(F.col("query").cast("long"), "text").dropna().distinct()
    return rows.mapInArrow(run, "query long, term long").groupBy("query", "term").agg(F.count("*").alias("uses"))


def add_contributions(state: pa.Table, postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A bundle's queries and their scores for each document of a shard, after one owner has added its own."""
    before = state.to_batches()[0] if state.num_rows else None
    norms = before.column("norms").flatten().to_numpy()
    known = before.column("queries").flatten().to_numpy()
    uses = postings.column("queries").combine_chunks()
    queries = np.union1d(known, uses.flatten().to_numpy())
    scores = np.zeros((len(queries), len(norms)), np.int64)
    cells = before.column("cells").flatten().to_numpy()
    scores[np.searchsorted(queries, known)[cells // SHARD_DOCS], cells % SHARD_DOCS] = before.column("scores").flatten().to_numpy()
    lists = lambda name: _lists(postings.column(name).combine_chunks())
    for docs, counts, of, weights in zip(lists("docs"), lists("counts"), lists("queries"), lists("weights")):
        counts = counts.astype(np.int64)
        value = 1_000_000_000 * counts // (1000 * counts + 12 * norms[docs])
        scores[np.searchsorted(queries, of)[:, None], docs] += weights[:, None] * value
    return queries, scores


def _lists(array: pa.ListArray) -> Iterator[np.ndarray]:
    values, bounds = array.flatten().to_numpy(), np.concatenate([[0], np.cumsum(array.value_lengths().to_numpy())])
    return (values[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def pass_on(state: pa.Table, postings: pa.Table) -> pa.Table:
    """The bundle with the accumulators that are above 0."""
    queries, scores = add_contributions(state, postings)
    query, doc = np.nonzero(scores)
    new = {"queries": queries, "cells": (query * SHARD_DOCS + doc).astype(np.int32), "scores": scores[query, doc]}
    return pa.table([pa.array([new[c]], t) if c in new else state.column(c) for c, t in zip(state.schema.names, state.schema.types)],
                    state.schema.names)


def select_best(state: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """(query, doc_id, score) of the `k` best documents of a shard for each query of a bundle."""
    queries, scores = add_contributions(state, postings)
    ids = state.column("ids").combine_chunks().flatten()
    order = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    rows, best = [], []
    for i, own in enumerate(scores):
        some = np.flatnonzero(own)
        if len(some) > k:
            some = some[own[some] >= np.partition(own[some], -k)[-k]]
        some = some[np.lexsort((order[some], -own[some]))][:k]
        rows.append(np.full(len(some), i))
        best.append(some)
    row, doc = (np.concatenate([np.empty(0, np.int64), *x]) for x in (rows, best))
    return pa.table([pa.array(queries[row], pa.int64()), ids.take(pa.array(doc)), pa.array(scores[row, doc], pa.int64())],
                    ["query", "doc_id", "score"])


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` documents with the highest score above 0 for each query: query, rank, doc_id, score.

    `queries` has the columns query (a number) and text. A term's weight w is
    floor(1000 ln((2N + 2) / (2df + 1))), N being the documents with any term
    and df those with this one. A document of n terms has the norm
    m = 75 + (25nN div L), L being the terms of all documents. Its score sums
    w (10^9 tf div (1000tf + 12m)) over the query's terms, repeats included.

    Equal scores rank by doc_id, missing ids last. Null texts have no terms.
    Queries without an id or text have no results; repeated ones count once.
    Repeated documents rank one after the other.
    """
    wanted = stored(query_terms(queries))
    asked = wanted.select("term").distinct().withColumn("asked", F.lit(True))
    index = index_documents(docs).join(asked, "term", "left").filter("asked or term is null").drop("asked").transform(reliable_checkpoint)

    shards = index.filter("term is null")
    n_docs, n_terms = shards.select(F.explode("counts").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    found = index.filter("term is not null").groupBy("term").agg(F.sum(F.size("docs")).alias("df")).select(
        "term", weight.alias("weight"), sum((F.col("df") > share * n_docs).cast("int") for share in OWNERS[:-1]).alias("owner"))

    bundles = max(1, -(-wanted.select("query").distinct().count() // BUNDLE_QUERIES))
    uses = stored(
        wanted.join(found, "term").groupBy("owner", "term", F.pmod(F.xxhash64("query"), F.lit(bundles)).cast("int").alias("bundle"))
        .agg(F.collect_list(F.struct("query", (F.col("uses") * F.col("weight")).alias("weight"))).alias("uses"))
        .select("owner", "term", "bundle", F.col("uses.query").alias("queries"), F.col("uses.weight").alias("weights")))

    bundle = F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle")
    norms = F.expr(f"transform(counts, n -> 75 + (25L * n * {n_docs}L) div {max(n_terms, 1)}L)").alias("norms")
    none = lambda name, kind: F.array().cast(f"array<{kind}>").alias(name)
    state = shards.select(bundle, "shard", "ids", norms, none("queries", "long"), none("cells", "int"), none("scores", "long"))
    for owner in range(len(OWNERS)):
        postings = index.join(uses.filter(F.col("owner") == owner), "term").select(
            F.col("bundle").alias("for_bundle"), F.col("shard").alias("of_shard"), "docs", "counts", "queries", "weights")
        pair = state.groupBy("bundle", "shard").cogroup(postings.groupBy("for_bundle", "of_shard"))
        if owner < len(OWNERS) - 1:
            state = pair.applyInArrow(pass_on, state.schema)
    best = pair.applyInArrow(lambda a, b: select_best(a, b, k), "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "rank", "doc_id", "score")
