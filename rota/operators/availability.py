"""Survey replies: current availability, late answers, coverage and standby pools.

Replies are the largest input and one team may hold a large share of them,
so every aggregate here groups by (team, name, date) or finer, where Spark's
partial aggregation collapses repeats map-side before the shuffle; joins to
services key on (team, date), where adaptive execution splits a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rota.functions.calendar import utc_date
from rota.functions.names import match_key
from rota.operators.flatten import K, SK, filled_slots, with_catalogue
from rota.operators.rules import BLOCKING_DEPARTMENT, keyed, not_away

REPLY_SALTS = 32  # keys over which one month's replies are spread


def availability_upsert(replies: DataFrame) -> DataFrame:
    """One current row per team, name and date: the latest reply wins.

    Ties on answered_at go to the greater reply_id; ``replies`` counts every
    reply for that key, late ones included.
    """
    latest = F.max_by(F.struct("person", "answered_at", "reply_id"), F.struct("answered_at", "reply_id"))
    return (keyed(replies)
            .groupBy("team_id", "name_key", "service_date")
            .agg(latest.alias("w"), F.count(F.lit(1)).alias("replies"))
            .select("team_id", "w.person", "service_date", "w.answered_at", "w.reply_id", "replies", "name_key"))


def merge_availability(existing: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` rows into ``existing`` by (team_id, name_key, service_date).

    ``fresh`` is recomputed from all replies seen, so a key it holds replaces
    the stored row and other stored rows stay: running again on the same or
    a larger input only adds or replaces rows.
    """
    if existing is None:
        return fresh
    kept = existing.join(fresh.select("team_id", "name_key", "service_date"),
                         ["team_id", "name_key", "service_date"], "left_anti")
    return kept.unionByName(fresh)


def late_replies(replies: DataFrame) -> DataFrame:
    """Replies answered on or after the (UTC) day they offer."""
    answered = utc_date(F.col("answered_at"))
    return replies.filter(answered >= F.col("service_date")).select(
        "reply_id", "team_id", "person", "service_date", "answered_at",
        F.datediff(answered, F.col("service_date")).cast("int").alias("days_late"))


def availability_coverage(services: DataFrame, grid: DataFrame, replies: DataFrame) -> DataFrame:
    """Per dated service: people offering the day, filled and open slots, spare offers."""
    dated = services.filter(F.col("service_date").isNotNull()).select(*SK, "service_date")
    offered = keyed(replies).select("team_id", "name_key", "service_date").distinct()
    holders = (grid.filter(F.col("person").isNotNull())
               .select(*SK, match_key(F.col("person")).alias("name_key")).distinct()
               .withColumn("_assigned", F.lit(True)))
    offers = (dated.join(offered, ["team_id", "service_date"])
              .join(holders, [*SK, "name_key"], "left")
              .groupBy(*SK).agg(F.count(F.lit(1)).alias("available"),
                                F.count_if(F.col("_assigned").isNull()).alias("spare")))
    slots = grid.groupBy(*SK).agg(F.count_if(F.col("person").isNotNull()).alias("filled"),
                                  F.count_if(F.col("person").isNull()).alias("open"))
    return (dated.join(slots, SK, "left").join(offers, SK, "left")
            .select(*SK, "service_date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("available", "filled", "open", "spare")]))


def reply_after_publication(replies: DataFrame, current: DataFrame) -> DataFrame:
    """Replies answered after their month's current roster was received.

    One team may send a large share of all replies, so each month's replies
    are spread over ``REPLY_SALTS`` keys and its one revision is repeated.
    """
    r = replies.withColumns({"period": F.trunc("service_date", "month"), "salt": F.pmod("reply_id", F.lit(REPLY_SALTS)).cast("int")})
    revisions = current.select(*K, F.col("received_at").alias("doc_received_at"),
                               F.explode(F.sequence(F.lit(0), F.lit(REPLY_SALTS - 1))).alias("salt"))
    joined = r.join(revisions, [*K, "salt"])
    return joined.filter(F.col("answered_at") > F.col("doc_received_at")).select(
        "reply_id", "team_id", "period", "person", "service_date", "answered_at", "doc_received_at")


def standby_pool(services: DataFrame, duty_roles: DataFrame, replies: DataFrame,
                 commitments: DataFrame, absences: DataFrame) -> DataFrame:
    """Each dated service's standby list derived from the survey.

    People offering the day, less those assigned in the service, booked by
    the blocking department that day or on leave; spelled as their least
    reply spelling and ordered by name.
    """
    offered = (keyed(replies).groupBy("team_id", "name_key", "service_date")
               .agg(F.min("person").alias("person")))
    assigned = F.transform(filled_slots(), lambda s: match_key(s["person"]))
    dated = with_catalogue(services.filter(F.col("service_date").isNotNull()), duty_roles).select(*SK, "service_date", assigned.alias("assigned"))
    pool = dated.join(offered, ["team_id", "service_date"]).filter(~F.array_contains("assigned", F.col("name_key")))
    blocked = (keyed(commitments).filter(F.col("department") == BLOCKING_DEPARTMENT)
               .select("team_id", "name_key", "service_date").distinct())
    free = pool.join(blocked, ["team_id", "name_key", "service_date"], "left_anti")
    kept = not_away(free, absences)
    order = Window.partitionBy(*SK).orderBy("person")
    return kept.select(*SK, (F.row_number().over(order) - 1).cast("int").alias("standby_pos"), "person")


# The same results in plain SQL (DuckDB dialect), over the raw tables.
LATE_REPLIES_SQL = """
SELECT reply_id, team_id, person, service_date, answered_at,
       CAST(date_diff('day', service_date, CAST(answered_at AS DATE)) AS INTEGER) AS days_late
FROM availability_replies
WHERE CAST(answered_at AS DATE) >= service_date
"""

CURRENT_AVAILABILITY_SQL = r"""
WITH keyed AS (
  SELECT *, lower(regexp_replace(person, '^\s+|\s+$', '', 'g')) AS name_key
  FROM availability_replies
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY team_id, name_key, service_date
                            ORDER BY answered_at DESC, reply_id DESC) AS rn,
         count(*) OVER (PARTITION BY team_id, name_key, service_date) AS replies
  FROM keyed
)
SELECT team_id, person, service_date, answered_at, reply_id, replies
FROM ranked
WHERE rn = 1
"""
