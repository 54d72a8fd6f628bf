"""Workload over time: histories, streaks, churn, experience and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rota.functions.names import match_key
from rota.operators.flatten import K, SK

# Spark's dayofweek numbers: Sunday is 1, Thursday is 5.
_SUNDAY, _THURSDAY = 1, 5


def person_load_history(load: DataFrame) -> DataFrame:
    """Running shift totals and months active per team and person."""
    upto = (Window.partitionBy("team_id", "person").orderBy("period")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return load.select("team_id", "person", "period", "shifts",
                       F.sum("shifts").over(upto).cast("bigint").alias("cumulative_shifts"),
                       F.count(F.lit(1)).over(upto).cast("bigint").alias("months_active"))


def load_month_over_month(load: DataFrame, current: DataFrame) -> DataFrame:
    """Shifts against the previous calendar month of the same team.

    0 when the team has a current document that month without the person,
    null when it has none.
    """
    prev = load.select("team_id", "person", F.add_months("period", 1).alias("period"),
                       F.col("shifts").alias("_prev"))
    documented = current.select("team_id", F.add_months("period", 1).alias("period"),
                                F.lit(True).alias("_had_doc"))
    joined = (load.join(prev, ["team_id", "person", "period"], "left")
              .join(documented, ["team_id", "period"], "left"))
    prev_shifts = F.when(F.col("_prev").isNotNull(), F.col("_prev")).when(F.col("_had_doc"), F.lit(0))
    return joined.select("team_id", "person", "period", "shifts", prev_shifts.cast("bigint").alias("prev_shifts"),
                         (F.col("shifts") - prev_shifts).cast("bigint").alias("change"))


def role_experience(assignments: DataFrame) -> DataFrame:
    """How often each person held each role, and first and last dated service."""
    return assignments.groupBy("team_id", "person", "role").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"))


def _longest_runs(services: DataFrame, present: DataFrame) -> DataFrame:
    """Each person's longest run of consecutive team services in ``present``, the earliest of equal ones.

    Services are numbered per team in date order (the window holds one row
    per service of the team, bounded by its calendar); a run is a gap-free
    stretch of numbers in the person's services.
    """
    numbered = services.filter(F.col("service_date").isNotNull()).select(
        *SK, "service_date",
        F.row_number().over(Window.partitionBy("team_id").orderBy("service_date", "period", "service_pos"))
        .alias("idx"))
    served = present.select(*SK, "person").distinct().join(numbered, SK)
    island = F.col("idx") - F.row_number().over(Window.partitionBy("team_id", "person").orderBy("idx"))
    runs = served.withColumn("island", island).groupBy("team_id", "person", "island").agg(
        F.count(F.lit(1)).alias("length"),
        F.min_by("service_date", "idx").alias("start"),
        F.max_by("service_date", "idx").alias("end"),
        F.min("idx").alias("first_idx"))
    return runs.groupBy("team_id", "person").agg(
        F.max_by(F.struct("length", "start", "end"),
                 F.struct(F.col("length"), -F.col("first_idx"))).alias("b"))


def service_streaks(services: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each person's longest run of consecutive team services served."""
    best = _longest_runs(services, assignments)
    # People whose services all have impossible dates have no run.
    best = assignments.select("team_id", "person").distinct().join(best, ["team_id", "person"], "left")
    return best.select("team_id", "person", F.coalesce("b.length", F.lit(0)).cast("bigint").alias("longest_streak"),
                       F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"))


def standby_fatigue(services: DataFrame, standby: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each person's longest run of consecutive team services on standby without a slot.

    Names are compared as they are; resolve aliases first. Services without a
    date take no part in runs, but a slot held in one counts as assigned.
    """
    waited = standby.select(*SK, "person").distinct().join(assignments, [*SK, "person"], "left_anti")
    ever = assignments.select("team_id", "person").distinct().withColumn("held", F.lit(True))
    return _longest_runs(services, waited).join(ever, ["team_id", "person"], "left").select(
        "team_id", "person", F.col("b.length").alias("longest_wait"), F.col("b.start").alias("wait_start"),
        F.col("b.end").alias("wait_end"), F.coalesce("held", F.lit(False)).alias("ever_assigned"))


def standby_vs_assigned(standby: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per person: standby entries, shifts, and services on standby only."""
    stood = standby.groupBy(*SK, "person").agg(F.count(F.lit(1)).alias("entries"))
    held = assignments.groupBy(*SK, "person").agg(F.count(F.lit(1)).alias("slots"))
    both = stood.join(held, [*SK, "person"], "full")
    return both.groupBy("team_id", "person").agg(
        F.coalesce(F.sum("entries"), F.lit(0)).cast("bigint").alias("standby_entries"),
        F.coalesce(F.sum("slots"), F.lit(0)).cast("bigint").alias("shifts"),
        F.count_if(F.col("entries").isNotNull() & F.col("slots").isNull()).cast("bigint")
        .alias("standby_only_services"))


def volunteer_churn(load: DataFrame, current: DataFrame) -> DataFrame:
    """Per month: people serving, first-timers, and last month's people who left."""
    first = load.groupBy("team_id", "person").agg(F.min("period").alias("_first"))
    flagged = load.join(first, ["team_id", "person"])
    this_month = flagged.groupBy(*K).agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("period") == F.col("_first")).alias("new_people"))
    next_month = load.select("team_id", "person", F.add_months("period", 1).alias("period"))
    departed = (next_month.join(load.select("team_id", "person", "period"), ["team_id", "person", "period"],
                                "left_anti")
                .groupBy(*K).agg(F.count(F.lit(1)).alias("departed")))
    return (current.select(*K).join(this_month, K, "left").join(departed, K, "left")
            .select(*K, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                          for c in ("people", "new_people", "departed")]))


def top_standby_people(standby: DataFrame, top: int = 3) -> DataFrame:
    """Per team, the ``top`` names most often on standby, ranked from 1.

    Counts are pre-aggregated per (team, name) before the per-team ranking,
    so the window holds one row per distinct name of a team.
    """
    counts = standby.groupBy("team_id", "person").agg(F.count(F.lit(1)).alias("entries"))
    order = Window.partitionBy("team_id").orderBy(F.desc("entries"), F.asc("person"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= top).select("team_id", "rank", "person", "entries"))


def sunday_thursday_split(assignments: DataFrame) -> DataFrame:
    """Each person's monthly shifts split by the calendar day of the service."""
    dow = F.dayofweek("service_date")
    return assignments.groupBy(*K, "person").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.count_if(dow == _SUNDAY).alias("sunday_shifts"),
        F.count_if(dow == _THURSDAY).alias("thursday_shifts"),
        F.count_if(dow.isNull() | ~dow.isin(_SUNDAY, _THURSDAY)).alias("other_shifts"))


def department_conflict_counts(assignments: DataFrame, commitments: DataFrame) -> DataFrame:
    """Per month and department: filled slots whose holder it also rosters that day."""
    booked = (commitments.select("team_id", match_key(F.col("person")).alias("name_key"), "service_date",
                                 "department").distinct())
    hits = assignments.withColumn("name_key", match_key(F.col("person"))).join(
        booked, ["team_id", "name_key", "service_date"])
    return hits.groupBy(*K, "department").agg(
        F.count_distinct("service_pos", "role").alias("slots"),
        F.count_distinct("name_key").alias("people"))


def org_rollup(assignments: DataFrame, teams: DataFrame) -> DataFrame:
    """Shifts and people per organisation, team and month, with subtotals.

    level 0 is (period, org_name, team_id); 1 drops the team; 2 keeps the
    period only; 3 is the grand total. A null org_name is a real group.
    """
    orgs = teams.select("team_id", "org_name")
    rows = assignments.join(orgs, "team_id", "left").select(
        "period", "org_name", "team_id", F.concat_ws("\u0001", F.col("team_id").cast("string"), "person")
        .alias("who"))
    cube = rows.rollup("period", "org_name", "team_id").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.count_distinct("who").alias("people"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3))
    return cube.select(level.cast("int").alias("level"), "period", "org_name", "team_id", "shifts", "people")


def approx_distinct_volunteers(assignments: DataFrame, teams: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct (team, person) per month and organisation, from mergeable HLL sketches.

    With 2^14 registers the relative error is under 1%, and small counts
    are kept exactly while the sketch is still a list of hashes.
    """
    rows = assignments.join(teams.select("team_id", "org_name"), "team_id", "left").select(
        "period", "org_name", F.concat_ws("\u0001", F.col("team_id").cast("string"), "person").alias("who"))
    return rows.groupBy("period", "org_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("who", lg_config_k)).cast("bigint").alias("volunteers"))


def approx_load_quantiles(load: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of monthly shifts, and the exact count.

    ``percentile_approx`` merges per-partition summaries; its rank error is
    at most n / accuracy.
    """
    q = F.percentile_approx("shifts", [0.5, 0.9, 0.99], accuracy)
    return load.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
