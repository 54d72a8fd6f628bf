"""Replacement candidates and reported swaps.

A slot's candidates are the standby entries of its own service, so slots and
entries are paired, and competing swaps settled, within the service's row. Only
what other tables know of a person or a day is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rota.functions.names import match_key
from rota.operators.flatten import K, SK, filled_slots, holder, with_catalogue
from rota.operators.rules import keyed

APPLIED = "applied"
REJECTED = "rejected"
NO_SWAP = "none"


def not_restricted(pairs: DataFrame, restrictions: DataFrame, name_key: str) -> DataFrame:
    """Drop pairs whose ``name_key`` is restricted for ``role`` on ``service_date``."""
    r = keyed(restrictions).select("team_id", F.col("name_key").alias("_r_key"), F.col("role").alias("_r_role"),
                                   "valid_until").distinct().alias("r")
    p = pairs.alias("p")
    cond = [F.col("p.team_id") == F.col("r.team_id"), F.col(f"p.{name_key}") == F.col("r._r_key"),
            F.col("p.role") == F.col("r._r_role"),
            F.col("r.valid_until").isNull() | (F.col("r.valid_until") >= F.col("p.service_date"))]
    return p.join(r, cond, "left_anti")


def _standby() -> Column:
    """A service's standby entries with their position and name key."""
    return F.transform(F.coalesce("standby_list", F.array()), lambda name, pos: F.struct(
        pos.alias("standby_pos"), name.alias("candidate"), match_key(name).alias("cand_key")))


def replacement_candidates(services: DataFrame, duty_roles: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per filled slot, the day's standby entries who may take the role.

    Entries naming the holder and entries restricted for the role on the
    service date are left out; repeated standby names stay separate rows.
    """
    slots = with_catalogue(services, duty_roles).select(*SK, "service_date", _standby().alias("entries"), F.inline(filled_slots()))
    pairs = slots.select(*SK, "service_date", "role", "person", F.inline(F.filter("entries", lambda e: e["cand_key"] != match_key(F.col("person")))))
    return not_restricted(pairs, restrictions, "cand_key").select(*SK, "role", "person", "candidate", "standby_pos")


def open_slot_candidates(services: DataFrame, duty_roles: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per open slot, the day's standby entries who may fill it.

    Leaves out entries restricted for the role on the date and entries
    naming someone who already holds a slot in that service.
    """
    busy = F.transform(filled_slots(), lambda s: match_key(s["person"]))
    free = F.filter(_standby(), lambda e: ~F.array_contains("busy", e["cand_key"]))
    open_roles = F.filter(F.transform("catalogue", lambda r: r["role"]), lambda r: holder(F.col("role_map"), r).isNull())
    pairs = (with_catalogue(services, duty_roles).withColumn("busy", busy)
             .select(*SK, "service_date", free.alias("free"), F.explode(open_roles).alias("role"))
             .select(*SK, "service_date", "role", F.inline("free")))
    return not_restricted(pairs, restrictions, "cand_key").select(*SK, "role", "candidate", "standby_pos")


def candidate_shortage(assignments: DataFrame, candidates: DataFrame, services: DataFrame) -> DataFrame:
    """Filled slots nobody on that day's standby list could take over."""
    uncovered = assignments.join(candidates.select(*SK, "role").distinct(), [*SK, "role"], "left_anti")
    counts = services.select(*SK, F.size(F.coalesce(F.col("standby_list"), F.array())).cast("bigint")
                             .alias("standby_count"))
    return uncovered.join(counts, SK).select(*SK, "role", "person", "standby_count")


def latest_swaps(swaps: DataFrame) -> DataFrame:
    """The highest swap_id per (team, service_date, role): the one that counts.

    Partial aggregation keeps one request per key on each map task before
    the shuffle.
    """
    return (swaps.groupBy("team_id", "service_date", "role")
            .agg(F.max_by(F.struct("swap_id", "from_person", "to_person"), F.col("swap_id")).alias("s"))
            .select("team_id", "service_date", "role", "s.swap_id", "s.from_person", "s.to_person"))


def swap_claims(swaps: DataFrame, restrictions: DataFrame) -> DataFrame:
    """The swaps that count for each team and date, as ``claims``, with whether the replacement may take the role."""
    until = keyed(restrictions).groupBy("team_id", F.col("name_key").alias("to_key"), "role").agg(
        F.max("valid_until").alias("until"), F.some(F.col("valid_until").isNull()).alias("always"))
    counted = latest_swaps(swaps).withColumns({"from_key": match_key(F.col("from_person")), "to_key": match_key(F.col("to_person"))})
    restricted = F.coalesce(F.col("always") | (F.col("until") >= F.col("service_date")), F.col("always"), F.lit(False))
    return (counted.join(until, ["team_id", "to_key", "role"], "left")
            .groupBy("team_id", "service_date").agg(F.collect_list(F.struct(
                "role", "swap_id", "from_key", "to_key", (~restricted).alias("may_serve"))).alias("claims")))


def apply_replacements(services: DataFrame, duty_roles: DataFrame, swaps: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Apply the counted swap of every filled slot, in one pass.

    A swap is valid when its from_person is the holder and its to_person is
    one of the slot's candidates; when valid swaps hand one candidate two
    slots of a service, the lowest swap_id keeps it. Swaps never chain.
    """
    claimed = services.join(swap_claims(swaps, restrictions), ["team_id", "service_date"], "left")

    def with_claim(slot: Column) -> Column:
        claim = F.try_element_at(F.filter("claims", lambda c: c["role"] == slot["role"]), F.lit(1))
        return F.struct(slot["role"].alias("role"), slot["person"].alias("person"), match_key(slot["person"]).alias("name_key"), claim.alias("claim"))

    def with_candidate(slot: Column) -> Column:
        claim = slot["claim"]
        fits = F.filter("entries", lambda e: (e["cand_key"] == claim["to_key"]) & (e["cand_key"] != slot["name_key"]))
        fair = (claim["from_key"] == slot["name_key"]) & claim["may_serve"]
        return slot.withField("candidate", F.when(fair, F.try_element_at(fits, F.lit(1))["candidate"]))

    def outcome(slot: Column) -> Column:
        claim = slot["claim"]
        beaten = F.exists("slots", lambda o: o["candidate"].isNotNull() & (o["claim"]["to_key"] == claim["to_key"])
                          & (o["claim"]["swap_id"] < claim["swap_id"]))
        applied = slot["candidate"].isNotNull() & ~F.coalesce(beaten, F.lit(False))
        status = F.when(claim["swap_id"].isNull(), NO_SWAP).when(applied, APPLIED).otherwise(REJECTED)
        return F.struct(slot["role"].alias("role"), F.when(applied, slot["candidate"]).otherwise(slot["person"]).alias("person"),
                        slot["person"].alias("original_person"), claim["swap_id"].alias("swap_id"), status.alias("swap_status"))

    slots = F.transform(F.transform(filled_slots(), with_claim), with_candidate)
    settled = with_catalogue(claimed, duty_roles).withColumn("entries", _standby()).select(*SK, "service_date", slots.alias("slots"))
    return settled.select(*SK, "service_date", F.inline(F.transform("slots", outcome))).select(
        *SK, "role", "service_date", "person", "original_person", "swap_id", "swap_status")


def swap_outcomes_by_person(applied: DataFrame) -> DataFrame:
    """Per team and name: shifts handed away, taken over, and rejected swaps."""
    given = applied.filter(F.col("swap_status") == APPLIED).select(
        "team_id", F.col("original_person").alias("person"), F.lit(1).alias("g"), F.lit(0).alias("t"),
        F.lit(0).alias("r"))
    taken = applied.filter(F.col("swap_status") == APPLIED).select(
        "team_id", "person", F.lit(0).alias("g"), F.lit(1).alias("t"), F.lit(0).alias("r"))
    rejected = applied.filter(F.col("swap_status") == REJECTED).select(
        "team_id", F.col("original_person").alias("person"), F.lit(0).alias("g"), F.lit(0).alias("t"),
        F.lit(1).alias("r"))
    return (given.unionByName(taken).unionByName(rejected)
            .groupBy("team_id", "person")
            .agg(F.sum("g").cast("bigint").alias("given"), F.sum("t").cast("bigint").alias("taken"),
                 F.sum("r").cast("bigint").alias("rejected")))


def reissue_summary(applied: DataFrame, current: DataFrame) -> DataFrame:
    """Per current month: applied swaps, filled slots and distinct holders after."""
    per_month = applied.groupBy(*K).agg(
        F.count_if(F.col("swap_status") == APPLIED).cast("bigint").alias("changed"),
        F.count(F.lit(1)).alias("filled_after"),
        F.count_distinct("person").alias("people_after"))
    return (current.select(*K).join(per_month, K, "left")
            .select(*K, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                          for c in ("changed", "filled_after", "people_after")]))


def swap_chains(swaps: DataFrame, followups: DataFrame) -> DataFrame:
    """Swaps whose replacement handed on a slot later in the same month.

    Hand-overs are all reports of either table, accepted or not. They are
    reduced to the last report per person and slot before the join, which is
    enough to tell whether one is later and counts repeated reports once.
    """
    report = ["team_id", "service_date", "role", "from_person", "requested_at"]
    month = F.trunc("service_date", "month")
    left = (keyed(swaps.select(*report).unionByName(followups.select(*report)), "from_person")
            .groupBy("team_id", month.alias("month"), "name_key", F.col("service_date").alias("left_date"),
                     F.col("role").alias("left_role"))
            .agg(F.max("requested_at").alias("left_at")))
    later = (F.col("left_date") > F.col("service_date")) | (
        (F.col("left_date") == F.col("service_date")) & (F.col("left_at") > F.col("requested_at")))
    same = (F.col("left_date") == F.col("service_date")) & (F.col("left_role") == F.col("role"))
    return (keyed(swaps, "to_person").withColumn("month", month)
            .join(left, ["team_id", "month", "name_key"]).filter(later)
            .groupBy("swap_id", "team_id", "service_date", "role", "to_person")
            .agg(F.count(F.lit(1)).alias("slots_left"), F.some(same).alias("same_slot")))
