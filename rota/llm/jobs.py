"""Corpus jobs: each takes (spark, folder of input tables) and returns a DataFrame.

The folder holds `documents`, `labels`, `embeddings`, `benchmark` and `pages` as Parquet. Tokenizer
files are looked up in the folder that TOKENIZER_DIR names, on every machine.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.llm.alignment import align_documents, with_link_counts
from rota.llm.encoding import round_trip_digests
from rota.llm.language_model import score_texts
from rota.llm.lexical_search import rank_documents
from rota.llm.licenses import scan_licenses
from rota.llm.main_text import main_texts
from rota.llm.near_documents import link_documents
from rota.llm.near_vectors import link_vectors
from rota.llm.packing import digest_pieces, pack_documents
from rota.llm.personal_data import KINDS, personal_spans
from rota.llm.quality import CUT, learn_quality, score_quality
from rota.llm.token_counts import count_tokens
from rota.llm.vector_search import top_k
from rota.session import ensure_checkpoint_dir

MAX_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bucket_of(doc_id, buckets: int):
    """A stable number from 0 to `buckets` - 1 for an id, to hold documents out of learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, all spans, and a digest of the basic kinds' spans."""
    # The fence keeps Spark from working the spans out anew for each column.
    found = table(spark, folder, "documents").select("doc_id", personal_spans(F.col("text")).alias("found")).select(
        "doc_id", F.explode(F.array("found")).alias("found"))
    basic = [k for k, _, _ in KINDS[:4]]
    of_kind = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in basic],
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(basic))).cast("binary"), 256).alias("base_sha256"),
        written("found").alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is by a language model learned from nine tenths of the documents."""
    return score_texts(table(spark, folder, "documents"), bucket_of(F.col("doc_id"), 10) != 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licenses(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with cosines of 0.9 or more, keeping one of each."""
    return link_vectors(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word 5-grams."""
    return link_documents(table(spark, folder, "documents"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of what they decode to."""
    return round_trip_digests(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = learn_quality(docs, table(spark, folder, "labels"), bucket_of(F.col("doc_id"), 5) != 0)
    return score_quality(docs, model).select(
        "doc_id", (bucket_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the limit.

    Starts from an empty cache, so that results and work depend on the input
    alone; recurring jobs pass a lasting folder to `count_tokens`.
    """
    cache = f"{ensure_checkpoint_dir(spark)}/token-counts-{uuid.uuid4()}"
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document stands in training sequences of 1,024 tokens, and a digest of its ids."""
    return digest_pieces(pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its words."""
    items = table(spark, folder, "benchmark").select(F.col("item_id").alias("query"), "text")
    return rank_documents(table(spark, folder, "documents"), items).withColumnRenamed("query", "item_id")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document: sizes, link counts over the corpus, and a digest of the groups."""
    aligned = align_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
