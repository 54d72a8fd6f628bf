"""Changes between valid revisions of the same team and month.

A slot is (day_text, role) over catalogue roles; when a day_text repeats in
a document its first service counts. Revisions of a month are its distinct
valid deliveries numbered by arrival. Comparisons join each revision with
the one before it on the slot, so work grows with slots per revision, and
histories are found as runs of consecutive revision numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rota.operators.flatten import K, holder, role_catalogue

RK = ["team_id", "period", "revision_no"]


def revision_slots(revisions: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """Filled slots of every revision: team, period, revision_no, day_text, role, person."""
    days = revisions.select(*RK, F.posexplode("doc.dias").alias("pos", "day"))
    first = (days.groupBy(*RK, F.col("day.fecha").alias("day_text"))
             .agg(F.min_by("day.asignados", "pos").alias("role_map")))
    cells = F.transform("catalogue", lambda r: F.struct(
        r["role"].alias("role"), holder(F.col("role_map"), r["role"]).alias("person")))
    slots = first.crossJoin(F.broadcast(role_catalogue(duty_roles))).select(*RK, "day_text", F.inline(cells))
    return slots.filter(F.col("person").isNotNull())


def revision_times(revisions: DataFrame) -> DataFrame:
    """team, period, revision_no, received_at and the previous revision's."""
    prev = F.lag("received_at").over(Window.partitionBy(*K).orderBy("revision_no"))
    return revisions.select(*RK, "received_at", prev.alias("prev_received_at"))


def roster_revision_diff(revisions: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """Slots whose holder changed from one revision to the next."""
    slots = revision_slots(revisions, duty_roles)
    times = revision_times(revisions)
    new = slots.select(*RK, "day_text", "role", F.col("person").alias("new_person"))
    old = slots.select("team_id", "period", (F.col("revision_no") + 1).alias("revision_no"), "day_text", "role",
                       F.col("person").alias("old_person"))
    both = new.join(old, [*RK, "day_text", "role"], "full")
    changed = both.filter(~F.col("old_person").eqNullSafe(F.col("new_person")))
    # A revision number past the last one only carries the last revision's
    # slots forward; the inner join with the revision times drops it.
    return changed.join(times.filter(F.col("revision_no") > 1), RK).select(
        "team_id", "period", "received_at", "prev_received_at", "day_text", "role", "old_person", "new_person")


def slot_holder_history(revisions: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """Runs of consecutive revisions in which a slot keeps the same holder."""
    slots = revision_slots(revisions, duty_roles)
    by_slot = Window.partitionBy("team_id", "period", "day_text", "role").orderBy("revision_no")
    prev_no = F.lag("revision_no").over(by_slot)
    prev_person = F.lag("person").over(by_slot)
    starts = slots.withColumn(
        "_start", (prev_no.isNull() | (prev_no != F.col("revision_no") - 1) | (prev_person != F.col("person")))
        .cast("int"))
    runs = starts.withColumn("_run", F.sum("_start").over(by_slot.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy("team_id", "period", "day_text", "role", "_run").agg(
        F.first("person").alias("person"),
        F.min("revision_no").alias("first_no"),
        F.max("revision_no").alias("last_no"))
    times = revisions.select(*RK, "received_at")
    start_at = times.select("team_id", "period", F.col("revision_no").alias("first_no"),
                            F.col("received_at").alias("valid_from"))
    end_at = times.select("team_id", "period", (F.col("revision_no") - 1).alias("last_no"),
                          F.col("received_at").alias("valid_to"))
    out = spans.join(start_at, ["team_id", "period", "first_no"]).join(end_at, ["team_id", "period", "last_no"],
                                                                       "left")
    return out.select("team_id", "period", "day_text", "role", "person", "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))
