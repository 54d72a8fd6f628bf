"""Data-quality checks: totals, calendars, bands, gaps and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rota.functions.calendar import day_in_period, meeting_days
from rota.operators import flatten
from rota.operators.flatten import K
from rota.sources.documents import SUNDAY_TYPE, THURSDAY_TYPE

MISSING = "missing"
UNEXPECTED = "unexpected"
WRONG_TYPE = "wrong_type"
INVALID_DATE = "invalid_date"

# Spark's dayofweek numbers: Sunday is 1, Thursday is 5.
_SUNDAY, _THURSDAY = 1, 5


def reconcile_totals(current_docs: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """Typed totals and shift counts that differ from the recounted ones.

    Month rows compare the four header totals; person rows compare the sum
    of a name's typed counts with its recounted shifts, with null on the
    side where the name is missing. Only differing rows are kept. Everything
    is in the month's own document, so nothing is joined.
    """
    stats = F.col("doc.meta.stats")
    typed_totals = {"services": stats["cultos"], "people": stats["servidores"], "roles": stats["roles"], "shifts": stats["turnos"]}
    counted = flatten.with_catalogue(current_docs, duty_roles).select(
        *K, F.array(*[_comparison(F.lit(m), F.lit(None), typed_totals[m], n) for m, n in flatten.recounted().items()]).alias("totals"),
        flatten.holders().alias("holders"), F.coalesce("doc.turnos_por_persona", F.array()).alias("typed"))

    def person(name: Column) -> Column:
        rows = F.filter("typed", lambda t: t["nombre"] == name)
        declared = F.aggregate(rows, F.lit(0).cast("bigint"), lambda n, t: n + t["turnos"])
        return _comparison(F.lit("person_shifts"), name, F.when(F.size(rows) > 0, declared),
                           F.nullif(F.size(F.filter("holders", lambda h: h == name)), F.lit(0)))

    names = F.array_distinct(F.concat(F.transform("typed", lambda t: t["nombre"]), "holders"))
    differing = F.filter(F.concat("totals", F.transform(names, person)), lambda c: ~c["declared"].eqNullSafe(c["computed"]))
    return counted.select(*K, F.inline(differing))


def _comparison(metric: Column, person: Column, declared: Column, computed: Column) -> Column:
    return F.struct(metric.alias("metric"), person.cast("string").alias("person"), declared.cast("bigint").alias("declared"),
                    computed.cast("bigint").alias("computed"))


def calendar_gaps(current_docs: DataFrame) -> DataFrame:
    """Services against the month's Sundays and Thursdays.

    Calendar days without a service and odd services both come from the
    month's own row, which is read once.
    """
    days = F.coalesce("doc.dias", F.array())
    date = lambda d: day_in_period(F.col("period"), d["fecha"])
    finding = lambda pos, text, problem: F.struct(pos.cast("int").alias("service_pos"), text.alias("day_text"), problem.alias("problem"))

    def odd(day: Column, pos: Column) -> Column:
        weekday, kind = F.dayofweek(date(day)), F.coalesce(day["tipo"], F.lit(""))
        return finding(pos, day["fecha"], (
            F.when(weekday.isNull(), F.lit(INVALID_DATE))
            .when(~weekday.isin(_SUNDAY, _THURSDAY), F.lit(UNEXPECTED))
            .when(kind != F.when(weekday == _SUNDAY, SUNDAY_TYPE).otherwise(THURSDAY_TYPE), F.lit(WRONG_TYPE))))

    missing = F.transform(F.array_except(meeting_days(F.col("period")), F.transform(days, date)), lambda d: finding(
        F.lit(None), F.lpad(F.dayofmonth(d).cast("string"), 2, "0"), F.lit(MISSING)))
    return current_docs.select(*K, F.inline(F.concat(missing, F.filter(F.transform(days, odd), lambda f: f["problem"].isNotNull()))))


def band_mismatches(declared_load: DataFrame, bands: DataFrame) -> DataFrame:
    """Typed bands that differ from the bands the recounted loads call for.

    A name listed twice uses its first typed band; null (not listed, or no
    shifts) differs from any string, the empty one included.
    """
    typed = declared_load.groupBy(*K, "person").agg(F.min_by("band", "load_pos").alias("typed_band"))
    computed = bands.select(*K, "person", F.col("band").alias("computed_band"))
    both = typed.join(computed, [*K, "person"], "full")
    return both.filter(~F.col("typed_band").eqNullSafe(F.col("computed_band"))).select(
        *K, "person", "typed_band", "computed_band")


def missing_months(current: DataFrame) -> DataFrame:
    """Months without a current document between a team's first and last.

    Each period is compared with the team's previous one; the window holds
    one row per documented month, bounded by the calendar, not by the data.
    """
    prev = F.lag("period").over(Window.partitionBy("team_id").orderBy("period"))
    gaps = current.select("team_id", "period", prev.alias("prev")).filter(
        F.col("prev").isNotNull() & (F.add_months("prev", 1) < F.col("period")))
    return gaps.select("team_id", F.explode(F.sequence(
        F.add_months("prev", 1), F.add_months("period", -1), F.expr("INTERVAL 1 MONTH"))).alias("period"))


def duplicate_deliveries(roster_docs: DataFrame) -> DataFrame:
    """Paths delivered more than once, telling exact repeats from revisions.

    Bodies are compared exactly, but only for paths that repeat: counts come
    from a body-free aggregate first, and only those paths' bodies are read
    again and shuffled.
    """
    per_path = roster_docs.groupBy("doc_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("received_at").alias("revisions"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.min("team_id").alias("team_id")).filter(F.col("rows") >= 2)
    repeated = roster_docs.join(per_path.select("doc_path"), "doc_path", "left_semi")
    bodies = repeated.groupBy("doc_path").agg(
        F.count_distinct("body").alias("distinct_bodies"),
        F.count_distinct("received_at", "body").alias("pairs"))
    return per_path.join(bodies, "doc_path").select(
        "doc_path", "team_id", "rows", "revisions", "distinct_bodies",
        (F.col("rows") - F.col("pairs")).alias("exact_repeats"), "first_at", "last_at")


AUDIT_COUNTS = ["open_slots", "restricted", "overlaps", "unavailable", "away", "double_booked",
                "conflicts", "to_confirm", "gaps", "mismatches"]


def staffing_audit(current: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """One row per current month counting each kind of finding, zeros included.

    ``parts`` maps each name of ``AUDIT_COUNTS`` to rows keyed by month. All
    findings are tagged and unioned, then counted in one aggregate.
    """
    tagged = None
    for name in AUDIT_COUNTS:
        rows = parts[name].select(*K, F.lit(name).alias("kind"))
        tagged = rows if tagged is None else tagged.unionByName(rows)
    counts = tagged.groupBy(*K).agg(*[F.count_if(F.col("kind") == n).alias(n) for n in AUDIT_COUNTS])
    return current.select(*K).join(counts, K, "left").select(
        *K, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in AUDIT_COUNTS])


# The same result as ``duplicate_deliveries`` in plain SQL (DuckDB dialect).
REPEATED_DELIVERIES_SQL = """
WITH pairs AS (
  SELECT doc_path, count(*) AS pairs
  FROM (SELECT DISTINCT doc_path, received_at, body FROM roster_docs)
  GROUP BY doc_path
)
SELECT d.doc_path, min(d.team_id) AS team_id, count(*) AS rows,
       count(DISTINCT d.received_at) AS revisions, count(DISTINCT d.body) AS distinct_bodies,
       count(*) - any_value(p.pairs) AS exact_repeats,
       min(d.received_at) AS first_at, max(d.received_at) AS last_at
FROM roster_docs d JOIN pairs p USING (doc_path)
GROUP BY d.doc_path
HAVING count(*) >= 2
"""
