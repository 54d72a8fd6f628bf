"""Nest flattened roster tables back into month documents in the input format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rota.functions.calendar import MONTH_NAMES
from rota.operators.flatten import K, SK


def _sorted_list(pos: str, value: Column) -> Column:
    """Aggregate: ``value`` of a group's rows as an array in ``pos`` order."""
    by_pos = F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), value.alias("v"))),
                          lambda a, b: F.when(a["p"] < b["p"], -1).when(a["p"] > b["p"], 1).otherwise(0))
    return F.transform(by_pos, lambda x: x["v"])


def export_schedules(header: DataFrame, services: DataFrame, grid: DataFrame, standby: DataFrame,
                     notes: DataFrame, declared_load: DataFrame) -> DataFrame:
    """One JSON month document per team and month, as ``doc``.

    Services keep their positions; role maps hold only filled catalogue
    roles in catalogue order; ``disponibles`` is left out when a service has
    no standby; totals and bands are the declared ones. Every input is keyed
    and partitioned by month, so grouping and joining add no shuffle.
    """
    roles = (grid.filter(F.col("person").isNotNull()).groupBy(*SK)
             .agg(_sorted_list("role_pos", F.struct(F.col("role"), F.col("person"))).alias("filled")))
    stand = standby.groupBy(*SK).agg(_sorted_list("standby_pos", F.col("person")).alias("names"))
    days = services.select(*SK, "day_type", "day_text").join(roles, SK, "left").join(stand, SK, "left")
    day = F.struct(
        F.col("day_type").alias("tipo"),
        F.col("day_text").alias("fecha"),
        F.map_from_entries(F.coalesce(F.col("filled"), F.array().cast("array<struct<role:string,person:string>>")))
        .alias("asignados"),
        F.when(F.size("names") > 0, F.col("names")).alias("disponibles"))
    dias = days.groupBy(*K).agg(_sorted_list("service_pos", day).alias("dias"))
    notas = notes.groupBy(*K).agg(
        _sorted_list("note_pos", F.struct(F.col("label"), F.col("text").alias("texto"))).alias("notas"))
    loads = declared_load.groupBy(*K).agg(_sorted_list("load_pos", F.struct(
        F.col("person").alias("nombre"), F.col("shifts").alias("turnos"), F.col("band").alias("estilo")))
        .alias("turnos_por_persona"))
    month_name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month("period"))
    meta = F.struct(
        month_name.alias("mes"), F.year("period").alias("anio"),
        F.col("sunday_time").alias("horario_domingo"), F.col("thursday_time").alias("horario_jueves"),
        F.col("motto").alias("verso"), F.col("location").alias("ubicacion"),
        F.struct(F.col("declared_services").alias("cultos"), F.col("declared_people").alias("servidores"),
                 F.col("declared_roles").alias("roles"), F.col("declared_shifts").alias("turnos")).alias("stats"))
    docs = header.join(dias, K, "left").join(notas, K, "left").join(loads, K, "left")
    empty = F.array()
    doc = F.struct(
        meta.alias("meta"),
        F.coalesce(F.col("dias"), empty.cast(docs.schema["dias"].dataType)).alias("dias"),
        F.coalesce(F.col("notas"), empty.cast(docs.schema["notas"].dataType)).alias("notas"),
        F.coalesce(F.col("turnos_por_persona"), empty.cast(docs.schema["turnos_por_persona"].dataType))
        .alias("turnos_por_persona"))
    return docs.select(*K, F.to_json(doc).alias("doc"))
