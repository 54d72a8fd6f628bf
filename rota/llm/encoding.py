"""Encode documents into SentencePiece ids and back."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.llm.chunks import kept_by_worker
from rota.llm.pieces import PieceEncoder


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids (array of int) for each row; null and empty texts have no ids."""

    def run(batches):
        encoder = kept_by_worker(PieceEncoder, model_file)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([encoder.encode(t.as_py()) for t in part.column(1)], pa.list_(pa.int32()))],
                    ["doc_id", "ids"])

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text for each row of doc_id and ids; null ids give the empty text."""

    def run(batches):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([model.decode(i.as_py() or []) for i in part.column(1)], pa.string())],
                    ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Digests of each document's ids, as decimals joined by commas, and of the text they decode to.

    They show whether two corpora or encoders agree without keeping the ids.
    """

    def run(batches):
        encoder = kept_by_worker(PieceEncoder, model_file)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            found = []
            for text in batch.column(1):
                ids, decimals = encoder.encode_with_text(text.as_py())
                found.append((len(ids), digest(decimals), digest(encoder.decode(ids))))
            n, of_ids, of_text = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def slices(batch: pa.RecordBatch, rows: int = 500) -> list[pa.RecordBatch]:
    return [batch.slice(i, rows) for i in range(0, batch.num_rows, rows)]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
