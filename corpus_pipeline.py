"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of input tables) and returns a
DataFrame, which is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.llm import quality
from rota.llm.jobs import table, tokenizer_file
from rota.llm.near_documents import link_documents
from rota.llm.packing import pack_documents
from rota.llm.personal_data import mask_personal_data
from rota.session import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality ranking rejects; it learns from all labelled documents."""
    model = quality.learn_quality(docs, table(spark, folder, "labels"), F.lit(True))
    return quality.keep_good(docs, model)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the first, of each group of near duplicates.

    Rows are told apart by their place in `docs`, which must read the same
    rows in the same order each time, as files do: ids may be missing or
    repeated. Texts without words are no duplicates of anything.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    classes = link_documents(rows.select(F.col(row).alias("doc_id"), "text"))
    others = classes.filter("doc_id <> class_id").select(F.col("doc_id").alias(row))
    return rows.join(others, row, "left_anti").select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in place of the data."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay all documents out in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality", keep_good), ("near_duplicates", keep_distinct), ("personal_data", mask_people), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; what they write stays in the shared checkpoint folder."""
    out = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
