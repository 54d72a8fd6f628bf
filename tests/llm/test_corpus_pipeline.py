"""Stages of the corpus pipeline on odd rows made up here."""

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, row string"
STORY = " ".join(f"word{i}" for i in range(60))


def kept(spark, tmp_path, rows):
    # Stages read what the stage before has written.
    spark.createDataFrame(rows, DOCS).repartition(2).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    out = corpus_pipeline.keep_distinct(spark, docs, str(tmp_path))
    assert out.columns == docs.columns
    return [tuple(r) for r in out.collect()]


def test_one_copy_of_each_text_stays_whatever_the_ids(spark, tmp_path):
    texts = [STORY, "a text of its own that nobody else has", "the same few words", "another text with no id at all"]
    rows = [(1, texts[0], "x"), (2, texts[0] + " more", "x"), (2, texts[1], "x"), (None, texts[2], "x"), (None, texts[2], "y"),
            (None, texts[3], "x"), (3, texts[0], "x"), (3, texts[0], "x")]
    got = [t for _, t, _ in kept(spark, tmp_path, rows)]
    assert sorted(t.removesuffix(" more") for t in got) == sorted(texts)


def test_texts_without_words_and_empty_tables(spark, tmp_path):
    rows = [(1, None, "x"), (1, "", "x"), (None, " \n", "x")]
    assert sorted(kept(spark, tmp_path / "blank", rows), key=str) == sorted(rows, key=str)
    assert kept(spark, tmp_path / "none", []) == []


@pytest.mark.parametrize("rows", [[], [(None, None), (7, "x"), (7, "x")]])
def test_whole_pipeline_on_few_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert len(corpus_pipeline.run(spark, str(tmp_path)).collect()) <= len(rows)
