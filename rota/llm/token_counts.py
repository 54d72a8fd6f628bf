"""Token counts through a cache keyed by digests of content and tokenizer.

Counts are stored once per distinct text and tokenizer file. A run looks its
texts up by digest, encodes one text for each digest that is missing, and
appends the new counts, so repeated texts and repeated runs cost no encoding.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.llm.chunks import ChunkMemo, kept_by_worker, load_tokenizer

CACHE_DDL = "tokenizer string, digest binary, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """Names the version of a tokenizer file by its content."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def _counter(path: str):
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = load_tokenizer(path)
    memo = ChunkMemo(lambda chunks: [len(e.ids) for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)])
    return lambda text: sum(memo.of(text))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes (UTF-8) and n_tokens.

    Null texts count as empty: no bytes, no tokens. Repeated rows each get a
    row. Other columns are ignored. `cache_path` is a folder in shared storage
    with one writer at a time; it is made if it is missing.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer_path)
    # The one change that leaves every tokenizer's counts alone: null is the empty text.
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        digest)
    spark.createDataFrame([], CACHE_DDL).write.mode("append").parquet(cache_path)

    def stored() -> DataFrame:
        cache = spark.read.schema(CACHE_DDL).parquet(cache_path)
        return cache.filter(F.col("tokenizer") == version).select("digest", "n_tokens")

    # The copy with the smallest id stands for all; only then do texts move, spread by id.
    missing = (keyed.groupBy("digest").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("doc_id"))
               .join(stored(), "digest", "left_anti"))
    texts = (docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), text.alias("text"), digest)
             .join(missing.hint("shuffle_hash"), ["doc_id", "digest"]))

    def encode(batches):
        count = kept_by_worker(_counter, tokenizer_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([count(t.as_py()) for t in batch.column(1)], pa.int64())],
                ["digest", "n_tokens"])

    fresh = texts.select("digest", "text").mapInArrow(encode, "digest binary, n_tokens long")
    # A repeated row brings its text twice; one count is kept.
    (fresh.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache_path))
    return keyed.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens")
