"""Streaming jobs: deliveries, survey replies and swap requests as they land.

Each job is a Structured Streaming query over the landed files. Stateful
aggregations keep exactly-once state in the query's checkpoint folder, run
in ``update`` mode, and every micro-batch replaces the changed keys' rows in
a partitioned Parquet table (``replace_rows``). Because an update carries the
key's full current value, a batch replayed after a restart rewrites the same
rows; any split of the input into batches gives the same final table.

The functions run the stream until all available input is consumed
(``availableNow``) and return the table's live rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.functions.calendar import utc_date
from rota.functions.names import match_key
from rota.operators import flatten, replacements, rules
from rota.operators.flatten import K, SK
from rota.plans.roster import Roster
from rota.sources import documents
from rota.sources.store import write_table
from rota.sources.tables import RosterTables
from rota.streaming.tables import read_rows, replace_rows, stream_table
from rota.session import reliable_checkpoint

CURRENT_SCHEMA = "team_id bigint, period date, doc_path string, received_at timestamp, deliveries bigint"
AVAILABILITY_SCHEMA = ("team_id bigint, person string, service_date date, answered_at timestamp, "
                       "reply_id bigint, replies bigint")
VIOLATION_SCHEMA = ("team_id bigint, period date, service_pos int, service_date date, role string, "
                    "person string, rule string")
SLOT_SCHEMA = ("team_id bigint, period date, service_pos int, role string, service_date date, person string, "
               "original_person string, swap_id bigint, swap_status string")
LATENESS_SCHEMA = "arrival_day date, deliveries bigint, late bigint"
SWAP_SCHEMA = ("swap_id bigint, team_id bigint, service_date date, role string, from_person string, "
               "to_person string")


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _columns(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def stream_roster_docs(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Keep the current revision per team and month as deliveries arrive.

    Rejected deliveries are written with their problems to ``quarantine``
    by a second query on the same stream, through the exactly-once file sink.
    """
    checked = documents.check_deliveries(stream_table(spark, root, "roster_docs", max_files_per_trigger))
    quarantine = checked.filter(~F.col("is_valid")).select(
        "doc_path", "received_at", "team_id", F.explode("problems").alias("p")).select(
        "doc_path", "received_at", "team_id", "p.field", "p.problem", "p.severity")
    _run(quarantine.writeStream.format("parquet").outputMode("append").option("path", f"{out}/quarantine"),
         f"{out}/_checkpoints/quarantine")

    valid = (checked.filter(F.col("is_valid") & F.col("period").isNotNull())
             .select("team_id", "period", "doc_path", "received_at")
             .dropDuplicates(["team_id", "period", "doc_path", "received_at"]))
    current = valid.groupBy(*K).agg(
        F.max_by(F.struct("doc_path", "received_at"), F.struct("received_at", "doc_path")).alias("w"),
        F.count(F.lit(1)).alias("deliveries"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*K, "w.doc_path", "w.received_at", "deliveries")
        replace_rows(spark, f"{out}/current", rows, rows, K, "period")

    _run(current.writeStream.outputMode("update").foreachBatch(upsert), f"{out}/_checkpoints/current")
    return read_rows(spark, f"{out}/current", _columns(CURRENT_SCHEMA), CURRENT_SCHEMA)


def stream_availability(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Keep the current availability per team, name and date as replies arrive."""
    replies = stream_table(spark, root, "availability_replies", max_files_per_trigger)
    keyed = replies.withColumn("name_key", match_key(F.col("person")))
    latest = keyed.groupBy("team_id", "name_key", "service_date").agg(
        F.max_by(F.struct("person", "answered_at", "reply_id"), F.struct("answered_at", "reply_id")).alias("w"),
        F.count(F.lit(1)).alias("replies"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("team_id", "name_key", "service_date", "w.person", "w.answered_at", "w.reply_id",
                            "replies", F.trunc("service_date", "month").alias("month"))
        replace_rows(spark, f"{out}/availability", rows, rows, ["team_id", "name_key", "service_date"], "month")

    _run(latest.writeStream.outputMode("update").foreachBatch(upsert), f"{out}/_checkpoints/availability")
    return read_rows(spark, f"{out}/availability", _columns(AVAILABILITY_SCHEMA), AVAILABILITY_SCHEMA)


def stream_swap_status(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Apply swap requests as they arrive and keep every slot's outcome.

    The latest request per (team, date, role) is kept as streaming state; each
    batch recomputes the outcomes of the services on its requests' days (a
    candidate may be claimed by two slots of one service) and replaces them.
    """
    roster = Roster(spark, root, shared=True)
    apply = lambda services, swaps: replacements.apply_replacements(
        services, roster.tables.duty_roles, swaps, roster.tables.role_restrictions)
    outcome_path, swaps_path = f"{out}/slots", f"{out}/latest_swaps"
    swap_cols = ["swap_id", "team_id", "service_date", "role", "from_person", "to_person"]
    # Rosters may have new revisions since the last run: start from them and the swaps known so far.
    known = read_rows(spark, swaps_path, swap_cols, SWAP_SCHEMA)
    write_table(apply(roster.services, known), outcome_path, "period")

    requests = stream_table(spark, root, "swap_requests", max_files_per_trigger)
    latest = requests.groupBy("team_id", "service_date", "role").agg(
        F.max_by(F.struct(*swap_cols), F.col("swap_id")).alias("s"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("s.*").withColumn("month", F.trunc("service_date", "month"))
        replace_rows(spark, swaps_path, changed, changed, ["team_id", "service_date", "role"], "month")
        days = reliable_checkpoint(changed.select("team_id", "service_date").distinct())
        touched = lambda rows: rows.join(days, ["team_id", "service_date"], "left_semi")
        outcomes = apply(touched(roster.services), touched(read_rows(spark, swaps_path, swap_cols, SWAP_SCHEMA)))
        replace_rows(spark, outcome_path, outcomes, outcomes, [*SK, "role"], "period")

    _run(latest.writeStream.outputMode("update").foreachBatch(upsert), f"{out}/_checkpoints/swaps")
    return read_rows(spark, outcome_path, _columns(SLOT_SCHEMA), SLOT_SCHEMA)


def stream_violation_feed(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None
                          ) -> DataFrame:
    """Keep the rule violations of each month's current revision.

    The streaming state holds the newest valid delivery per month; when a
    batch changes it, that month's violations are recomputed against what the
    rule tables say of its team, and replace the month's earlier rows.
    """
    checked = documents.check_deliveries(stream_table(spark, root, "roster_docs", max_files_per_trigger))
    newest = (checked.filter(F.col("is_valid") & F.col("period").isNotNull())
              .groupBy(*K).agg(F.max_by(F.struct("received_at", "doc_path", "body"),
                                        F.struct("received_at", "doc_path")).alias("w")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(*K, "w.doc_path", "w.received_at", F.lit(1).cast("bigint").alias("deliveries"),
                            F.from_json("w.body", documents.DOC_DDL).alias("doc"))
        docs = reliable_checkpoint(docs)
        of_teams = lambda table: table.join(docs.select("team_id").distinct(), "team_id", "left_semi")
        in_months = lambda table: table.withColumn("period", F.trunc("service_date", "month")).join(docs.select(*K), K, "left_semi")
        t = RosterTables(spark, root)
        people = rules.person_rules(of_teams(t.role_restrictions), in_months(t.dept_commitments), in_months(t.availability_replies),
                                    of_teams(t.absences), of_teams(t.confirm_rules))
        violations = rules.rule_violations(flatten.services(docs), t.duty_roles, people)
        replace_rows(spark, f"{out}/violations", violations, docs.select(*K), K, "period")

    _run(newest.writeStream.outputMode("update").foreachBatch(upsert), f"{out}/_checkpoints/violations")
    return read_rows(spark, f"{out}/violations", _columns(VIOLATION_SCHEMA), VIOLATION_SCHEMA)


def stream_arrival_lateness(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None
                            ) -> DataFrame:
    """Deliveries per UTC arrival day, and how many came after their month.

    Exact repeats count once (streaming de-duplication keeps every key, so
    no late row is ever dropped); the month is the yyyy-mm of the path.
    """
    docs = stream_table(spark, root, "roster_docs", max_files_per_trigger).select(
        "doc_path", "received_at").dropDuplicates(["doc_path", "received_at"])
    ym = F.regexp_extract("doc_path", r"(\d{4})-(\d{2})\.json$", 0)
    month_end = F.last_day(F.try_to_date(F.concat(F.substring(ym, 1, 7), F.lit("-01")), "yyyy-MM-dd"))
    day = utc_date(F.col("received_at"))
    counts = docs.groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(day > month_end).alias("late"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("month", F.trunc("arrival_day", "month"))
        replace_rows(spark, f"{out}/lateness", rows, rows, ["arrival_day"], "month")

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), f"{out}/_checkpoints/lateness")
    return read_rows(spark, f"{out}/lateness", _columns(LATENESS_SCHEMA), LATENESS_SCHEMA)
