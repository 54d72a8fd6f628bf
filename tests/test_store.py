"""Tables survive stops between any two steps of a write, and inputs replaced in place."""

import json

import pytest
from pyspark.sql import functions as F

from rota import entrypoints as E
from rota.functions.calendar import day_in_period
from rota.functions.names import match_key
from rota.sources import documents, store

DDL = "name string, month string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partitions_are_replaced_and_emptied_in_one_step(spark, tmp_path):
    path = str(tmp_path / "t")
    assert store.read_table(spark, path) is None
    store.write_table(spark.createDataFrame([("ana", "a"), ("bea", "b"), ("cid", None)], DDL), path, "month")
    new = spark.createDataFrame([("dan", "a")], DDL)
    store.write_table(new, path, "month", store.part_names(new, "month") | {"b"})
    assert rows(store.read_table(spark, path)) == [("cid", None), ("dan", "a")]
    store.write_table(new.limit(0), path, "month")
    assert rows(store.read_table(spark, path)) == []


@pytest.mark.parametrize("done", [0, 1])
def test_a_stopped_write_leaves_whole_partitions(spark, tmp_path, monkeypatch, done):
    path = str(tmp_path / "t")
    store.write_table(spark.createDataFrame([("ana", "a"), ("bea", "a"), ("bob", "b")], DDL), path, "month")
    new = spark.createDataFrame([("cid", "a"), ("dan", "b")], DDL)
    alter, changes = store._alter, []

    def stopping(spark, change):
        if len(changes) == done:
            raise KeyboardInterrupt
        changes.append(change)
        alter(spark, change)

    monkeypatch.setattr(store, "_alter", stopping)
    with pytest.raises(KeyboardInterrupt):
        store.write_table(new, path, "month")
    monkeypatch.setattr(store, "_alter", alter)
    assert rows(store.read_table(spark, path)) == ([("bob", "b"), ("cid", "a")] if done else [("ana", "a"), ("bea", "a"), ("bob", "b")])
    store.write_table(new, path, "month")
    assert rows(store.read_table(spark, path)) == [("cid", "a"), ("dan", "b")]


def test_a_partition_has_few_files(spark, tmp_path):
    many = spark.range(4000).repartition(40).selectExpr("cast(id as string) as name", "cast(id % 5 as string) as month")
    store.write_table(many, str(tmp_path / "t"), "month")
    assert len(list(tmp_path.glob("t/data-*/*/*.parquet"))) <= 10


def test_results_follow_replies_replaced_under_the_same_path(spark, tmp_path):
    # Made-up survey replies.
    for name in ("Ana", "Cid"):
        (spark.createDataFrame([(1, 1, name, "2025-03-02", "2025-02-01")], "reply_id long, team_id long, person string, d string, a string")
         .select("reply_id", "team_id", "person", F.to_date("d").alias("service_date"), F.to_timestamp("a").alias("answered_at"))
         .write.mode("overwrite").parquet(str(tmp_path / "availability_replies.parquet")))
        assert [r.person for r in E.availability_upsert(spark, str(tmp_path)).collect()] == [name]
        assert [r.person for r in E.stream_availability(spark, str(tmp_path)).collect()] == [name]


def test_days_and_names_are_read_strictly(spark):
    df = spark.createDataFrame([("03\n", " Ana  ")], "day string, name string")
    r = df.select(day_in_period(F.lit("2025-03-01").cast("date"), F.col("day")).alias("d"), match_key(F.col("name")).alias("n")).first()
    assert (r.d, r.n) == (None, "ana")


def month(**changes):
    """A made-up month document."""
    doc = {"meta": {"mes": "Marzo", "anio": 2025, "horario_domingo": "9", "horario_jueves": "7", "verso": "v", "ubicacion": "u",
                    "stats": {"cultos": 1, "servidores": 1, "roles": 5, "turnos": 1}},
           "dias": [{"tipo": "domingo", "fecha": "02", "asignados": {"obs": "Ana"}, "disponibles": []}], "notas": [], "turnos_por_persona": []}
    return doc | changes


@pytest.mark.parametrize("body, problems", [
    (json.dumps(month()), set()),
    (json.dumps(month(meta=json.dumps(month()["meta"]))), {("meta", "wrong_type")}),
    (json.dumps(month(notas="[]")), {("notas", "wrong_type")}),
    (json.dumps(month(dias=[json.dumps(month()["dias"][0])])), {("dias[0]", "wrong_type")}),
    (json.dumps(month()) + " more", {("$", "malformed_json")}),
    (json.dumps(month()) + json.dumps(month()), {("$", "malformed_json")}),
    (json.dumps(month()) + "," + json.dumps(month()), {("$", "malformed_json")}),
    (json.dumps(month()).replace('"v"', '"v\n"'), {("$", "malformed_json")}),
])
def test_broken_documents_are_rejected_and_kept(spark, body, problems):
    docs = spark.createDataFrame([("team_id=1/2025-03.json", 1, body)], "doc_path string, team_id long, body string").withColumn(
        "received_at", F.to_timestamp(F.lit("2025-02-20")))
    (found,) = documents.check_deliveries(docs).collect()
    assert {(p.field, p.problem) for p in found.problems} == problems
    assert [r.body for r in documents.rejected_deliveries(documents.check_deliveries(docs)).collect()] == ([body] if problems else [])
