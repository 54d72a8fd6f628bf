"""Staffing-rule audits over filled slots.

Names match within a team after trimming and lower-casing. Every join keys
on the team and the name key (and the date where the rule has one), never on
the team alone, so a very large team spreads over many partitions. Rule
tables are reduced to distinct keys before they are shuffled, which drops
repeated rows map-side and makes each slot appear at most once per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rota.functions.names import match_key
from rota.operators.flatten import SK, filled_slots, with_catalogue

BLOCKING_DEPARTMENT = "children"

RESTRICTED = "restricted"
OVERLAP = "overlap"
UNAVAILABLE = "unavailable"
AWAY = "away"
DOUBLE_BOOKING = "double_booking"
CONFIRM_CONFLICT = "confirm_conflict"
CONFLICT = "conflict"
TO_CONFIRM = "to_confirm"


def keyed(df: DataFrame, name_col: str = "person") -> DataFrame:
    return df.withColumn("name_key", match_key(F.col(name_col)))


def _violations(slots: DataFrame, rule: str) -> DataFrame:
    return slots.select(*SK, "service_date", "role", "person", F.lit(rule).alias("rule"))


def restricted_assignments(assignments: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Slots whose holder is not yet trained for the role on that date.

    A restriction applies while ``valid_until`` is null or on or after the
    service date; a slot without a date only meets open-ended restrictions.
    """
    a = keyed(assignments).alias("a")
    r = keyed(restrictions).select("team_id", "name_key", "role", "valid_until").distinct().alias("r")
    cond = [F.col("a.team_id") == F.col("r.team_id"), F.col("a.name_key") == F.col("r.name_key"),
            F.col("a.role") == F.col("r.role"),
            F.col("r.valid_until").isNull() | (F.col("r.valid_until") >= F.col("a.service_date"))]
    return _violations(a.join(r, cond, "left_semi"), RESTRICTED)


def overlap_conflicts(assignments: DataFrame, commitments: DataFrame,
                      blocking: str = BLOCKING_DEPARTMENT) -> DataFrame:
    """Slots whose holder also serves the blocking department that day."""
    booked = (keyed(commitments).filter(F.col("department") == blocking)
              .select("team_id", "name_key", "service_date").distinct())
    hits = keyed(assignments).join(booked, ["team_id", "name_key", "service_date"], "left_semi")
    return _violations(hits, OVERLAP)


def offered_days(replies: DataFrame) -> DataFrame:
    """Distinct (team_id, name_key, service_date) offered in the survey."""
    return keyed(replies).select("team_id", "name_key", "service_date").distinct()


def unavailable_assignments(assignments: DataFrame, replies: DataFrame) -> DataFrame:
    """Dated slots whose holder never offered that day, whenever answered."""
    dated = keyed(assignments).filter(F.col("service_date").isNotNull())
    missing = dated.join(offered_days(replies), ["team_id", "name_key", "service_date"], "left_anti")
    return _violations(missing, UNAVAILABLE)


def absence_conflicts(assignments: DataFrame, absences: DataFrame) -> DataFrame:
    """Slots dated inside one of the holder's leave periods, ends included.

    A period ending before it starts covers no day; overlapping or repeated
    periods give one row.
    """
    a = keyed(assignments).alias("a")
    leave = (keyed(absences).filter(F.col("from_date") <= F.col("to_date"))
             .select("team_id", "name_key", "from_date", "to_date").distinct().alias("l"))
    cond = [F.col("a.team_id") == F.col("l.team_id"), F.col("a.name_key") == F.col("l.name_key"),
            F.col("a.service_date").between(F.col("l.from_date"), F.col("l.to_date"))]
    return _violations(a.join(leave, cond, "left_semi"), AWAY)


def not_away(people: DataFrame, absences: DataFrame) -> DataFrame:
    """Rows of ``people`` (team_id, name_key, service_date) outside their own leave periods."""
    p = people.alias("p")
    leave = (keyed(absences).filter(F.col("from_date") <= F.col("to_date"))
             .select("team_id", "name_key", "from_date", "to_date").distinct().alias("l"))
    return p.join(leave, [F.col("p.team_id") == F.col("l.team_id"), F.col("p.name_key") == F.col("l.name_key"),
                          F.col("p.service_date").between(F.col("l.from_date"), F.col("l.to_date"))], "left_anti")


def free_people(people: DataFrame, commitments: DataFrame, confirm_rules: DataFrame, absences: DataFrame,
                blocking: str = BLOCKING_DEPARTMENT) -> DataFrame:
    """Rows of ``people`` (team_id, name_key, service_date) free to serve that day in some role.

    Leaves out people on leave, booked by the blocking department, or booked
    by a department that their shifts must be checked against.
    """
    day = ["team_id", "name_key", "service_date"]
    booked = keyed(commitments).select(*day, "department").distinct()
    to_check = keyed(confirm_rules).select("team_id", "name_key", "department").distinct()
    busy = booked.filter(F.col("department") == blocking).select(*day).unionByName(
        booked.join(to_check, ["team_id", "name_key", "department"], "left_semi").select(*day))
    return not_away(people.join(busy, day, "left_anti"), absences)


def double_bookings(assignments: DataFrame) -> DataFrame:
    """Every slot of a person (exact name) holding two or more in one service."""
    per_service = Window.partitionBy(*SK, "person")
    flagged = assignments.withColumn("_n", F.count(F.lit(1)).over(per_service))
    return _violations(flagged.filter(F.col("_n") > 1), DOUBLE_BOOKING)


def pending_confirmations(assignments: DataFrame, confirm_rules: DataFrame,
                          commitments: DataFrame) -> DataFrame:
    """Slots whose holder must be checked against another department.

    One row per slot and distinct department of the holder's rules:
    ``conflict`` when that department rosters them the slot's day, else
    ``to_confirm`` (also when the slot has no date).
    """
    rules = keyed(confirm_rules).select("team_id", "name_key", "department").distinct()
    booked = (keyed(commitments).select("team_id", "name_key", "service_date", "department").distinct()
              .withColumn("_booked", F.lit(True)))
    checked = (keyed(assignments).join(rules, ["team_id", "name_key"])
               .join(booked, ["team_id", "name_key", "service_date", "department"], "left"))
    status = F.when(F.col("_booked"), F.lit(CONFLICT)).otherwise(F.lit(TO_CONFIRM))
    return checked.select(*SK, "service_date", "role", "person", "department", status.alias("status"))


def person_rules(restrictions: DataFrame, commitments: DataFrame, replies: DataFrame | None, absences: DataFrame,
                 confirm_rules: DataFrame) -> DataFrame:
    """One row per team and person with all that the rule tables say of them, as sets.

    The sets hold distinct roles, days and departments, so they stay small
    however often a table repeats itself. Without ``replies`` nothing is said
    of offered days.
    """
    facts = {
        "restricted": (restrictions, F.struct("role", "valid_until")),
        "booked": (commitments, F.struct("service_date", "department")),
        "offered": (replies, F.col("service_date")),
        "away": (absences, F.struct("from_date", "to_date")),
        "checked_by": (confirm_rules, F.col("department")),
    }
    if replies is None:
        del facts["offered"]
    rows = None
    for name, (table, fact) in facts.items():
        some = keyed(table).select("team_id", "name_key", fact.alias(name))
        rows = some if rows is None else rows.unionByName(some, allowMissingColumns=True)
    return rows.groupBy("team_id", "name_key").agg(*[F.collect_set(name).alias(name) for name in facts])


def broken_rules(blocking: str = BLOCKING_DEPARTMENT) -> dict[str, Column]:
    """For a row with ``role``, ``service_date`` and a person's ``person_rules``: each rule and whether that shift breaks it.

    A condition is null or false where the rule is kept.
    """
    day, role = F.col("service_date"), F.col("role")
    return {
        RESTRICTED: F.exists("restricted", lambda r: (r["role"] == role) & (r["valid_until"].isNull() | (r["valid_until"] >= day))),
        OVERLAP: F.exists("booked", lambda b: (b["service_date"] == day) & (b["department"] == blocking)),
        UNAVAILABLE: day.isNotNull() & ~F.coalesce(F.array_contains("offered", day), F.lit(False)),
        AWAY: F.exists("away", lambda a: day.between(a["from_date"], a["to_date"])),
        CONFIRM_CONFLICT: F.exists("booked", lambda b: (b["service_date"] == day) & F.array_contains("checked_by", b["department"])),
    }


def rule_violations(services: DataFrame, duty_roles: DataFrame, people: DataFrame, blocking: str = BLOCKING_DEPARTMENT) -> DataFrame:
    """All rule breaches in one table, one row per slot and rule.

    ``people`` comes from ``person_rules``. Slots meet all rules of their
    holder in one join; double bookings show within the service's own row.
    """
    holders = F.col("holders")
    slots = (with_catalogue(services, duty_roles).select(*SK, "service_date", filled_slots().alias("holders"))
             .select(*SK, "service_date", F.inline(F.transform(holders, lambda s: s.withField(
                 "doubled", F.size(F.filter(holders, lambda o: o["person"] == s["person"])) > 1)))))
    broken = broken_rules(blocking) | {DOUBLE_BOOKING: F.col("doubled")}
    found = F.array_compact(F.array(*[F.when(c, F.lit(rule)) for rule, c in broken.items()]))
    return keyed(slots).join(people, ["team_id", "name_key"], "left").select(
        *SK, "service_date", "role", "person", F.explode(found).alias("rule"))
