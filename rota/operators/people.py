"""People and their names: explicit aliases, directories and spelling checks.

Names are only ever merged through explicit alias rows; long and short forms
of a name, or names sharing a prefix, stay different people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.functions.names import folded_key, match_key
from rota.operators.flatten import SK, start_time
from rota.session import reliable_checkpoint


def alias_table(aliases: DataFrame) -> DataFrame:
    """(team_id, alias_key, target): the one person that each alias of a team denotes.

    Aliases of aliases are followed to the end, so that resolving resolved
    names changes nothing. Those that lead into a cycle are left out, and the
    names stay as typed. An alias that equals its person but for case or white
    space gives that person's spelling.
    """
    links = (aliases.select("team_id", match_key(F.col("alias")).alias("alias"), "person")
             .groupBy("team_id", "alias").agg(F.min("person").alias("person")))
    same = F.col("alias") == match_key(F.col("person"))
    spellings = links.filter(same).select("team_id", F.col("alias").alias("alias_key"), F.col("person").alias("target"))
    ends = alias_closure(aliases.sparkSession, links.filter(~same)).filter(~F.col("in_cycle"))
    followed = (ends.withColumn("alias_key", match_key(F.col("final_person")))
                .join(spellings, ["team_id", "alias_key"], "left")
                .select("team_id", F.col("alias").alias("alias_key"), F.coalesce("target", "final_person").alias("target")))
    return followed.unionByName(spellings)


def with_known_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """``df`` with each ``person`` replaced by the name that an alias row gives for it."""
    known = df.withColumn("alias_key", match_key(F.col("person"))).join(
        alias_table(aliases), ["team_id", "alias_key"], "left")
    return known.withColumn("person", F.coalesce("target", "person")).select(df.columns)


def volunteer_agendas(slots: DataFrame, services: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """Each person's duties of a month in order, as text: date, start time and role.

    A service without a usable date shows its day as typed, after the dated ones.
    """
    when = services.select(*SK, "day_text", start_time().alias("start_time"))
    day = F.coalesce(F.date_format("service_date", "yyyy-MM-dd"), "day_text")
    duty = F.struct(F.col("service_date").isNull(), "service_date", "service_pos", "role_pos",
                    F.concat_ws(" ", day, "start_time", "label").alias("text"))
    return (slots.join(when, SK).join(duty_roles.select("role", "role_pos", "label"), "role")
            .groupBy("team_id", "period", "person")
            .agg(F.array_sort(F.collect_list(duty)).alias("d"))
            .select("team_id", "period", "person", F.col("d.text").alias("duties"), F.size("d").cast("bigint").alias("shifts")))


def resolve_people(assignments: DataFrame, aliases: DataFrame) -> DataFrame:
    """Slots with the name as typed (raw_person) and the person it denotes."""
    keyed = assignments.withColumn("alias_key", match_key(F.col("person")))
    joined = keyed.join(alias_table(aliases), ["team_id", "alias_key"], "left")
    return joined.select(*SK, "role", F.col("person").alias("raw_person"),
                         F.coalesce(F.col("target"), F.col("person")).alias("person"),
                         "service_date")


def people_directory(resolved: DataFrame) -> DataFrame:
    """One row per team and resolved person over all current months."""
    return resolved.groupBy("team_id", "person").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_distinct("period").alias("months_active"),
        F.count(F.lit(1)).alias("total_shifts"),
        F.array_sort(F.collect_set("role")).alias("roles"))


def alias_suggestions(assignments: DataFrame, standby: DataFrame) -> DataFrame:
    """Names of one team that differ only by case, spacing or accents.

    Occurrences are counted per distinct spelling first, so the Python key
    function runs once per distinct (team, spelling), never per row.
    """
    names = assignments.select("team_id", "person").unionByName(standby.select("team_id", "person"))
    spellings = names.groupBy("team_id", "person").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("name_key", folded_key(F.col("person")))
    grouped = keyed.groupBy("team_id", "name_key").agg(
        F.array_sort(F.collect_list("person")).alias("spellings"),
        F.sum("n").cast("bigint").alias("occurrences"))
    return grouped.filter(F.size("spellings") >= 2).select("team_id", "name_key", "spellings", "occurrences")


def alias_closure(spark: SparkSession, aliases: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Follow alias chains to their final name, flagging cycles.

    One join per step, for all chains at once, until no chain is still
    moving; the number of steps is the longest chain, not the table size.
    Every few steps the lineage is cut with a reliable checkpoint in the
    session's checkpoint folder.
    """
    links = (aliases.select("team_id", match_key(F.col("alias")).alias("alias_key"), "person")
             .groupBy("team_id", "alias_key").agg(F.min("person").alias("next_person")))
    start = aliases.select("team_id", "alias", "person").distinct().select(
        "team_id", "alias",
        F.col("person").alias("at"),
        F.lit(1).alias("steps"),
        F.array(match_key(F.col("person"))).alias("seen"),
        F.lit(False).alias("in_cycle"),
        F.lit(False).alias("done"))
    state = start
    step = 0
    while True:
        step += 1
        moved = (state.withColumn("alias_key", match_key(F.col("at")))
                 .join(links, ["team_id", "alias_key"], "left"))
        nxt_key = match_key(F.col("next_person"))
        active = ~F.col("done")
        has_next = active & F.col("next_person").isNotNull()
        # The way starts at the alias's person; reaching a name seen on the
        # way closes a cycle, and the steps taken before the repeat are kept.
        cycle = has_next & F.array_contains(F.col("seen"), nxt_key)
        advance = has_next & ~cycle
        state = moved.select(
            "team_id", "alias",
            F.when(advance, F.col("next_person")).otherwise(F.col("at")).alias("at"),
            F.when(advance, F.col("steps") + 1).otherwise(F.col("steps")).alias("steps"),
            F.when(advance, F.array_append("seen", nxt_key)).otherwise(F.col("seen")).alias("seen"),
            (F.col("in_cycle") | cycle).alias("in_cycle"),
            (F.col("done") | ~advance).alias("done"))
        if step % checkpoint_every == 0:
            state = reliable_checkpoint(state)
        if state.filter(~F.col("done")).isEmpty():
            break
    return state.select(
        "team_id", "alias",
        F.when(F.col("in_cycle"), F.lit(None).cast("string")).otherwise(F.col("at")).alias("final_person"),
        F.col("steps").cast("int").alias("steps"),
        F.col("in_cycle"))
