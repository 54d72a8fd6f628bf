"""Flatten current month documents into roster tables.

Every function here is narrow: it works within the row of one month's
document, so after the current revision is picked (one shuffle keyed by
team and month) nothing is shuffled again. The role catalogue is folded into
a single row and attached by broadcast; each service then looks its roles up
in its own role map, which replaces a join with the assignments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rota.functions.calendar import day_in_period, iso_weekday
from rota.sources.documents import SUNDAY_TYPE

K = ["team_id", "period"]
SK = ["team_id", "period", "service_pos"]

# What the page shows for an open slot and as day names.
OPEN_SLOT_MARK = "—"
SUNDAY_NAME = "Domingo"
THURSDAY_NAME = "Jueves"


def role_catalogue(duty_roles: DataFrame) -> DataFrame:
    """The whole catalogue as one row: ``catalogue`` sorted by role_pos.

    A global aggregate always yields exactly one row, so broadcasting it is
    safe whatever the input size.
    """
    return duty_roles.agg(F.array_sort(F.collect_list(
        F.struct("role_pos", "role", "label", "css"))).alias("catalogue"))


def with_catalogue(df: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """``df`` with the role catalogue in every row, for lookups within the row."""
    return df.crossJoin(F.broadcast(role_catalogue(duty_roles)))


def filled_slots() -> Column:
    """(role, person) for each catalogue role that a service's ``role_map`` fills, in catalogue order."""
    slots = F.transform("catalogue", lambda r: F.struct(r["role"].alias("role"), holder(F.col("role_map"), r["role"]).alias("person")))
    return F.filter(slots, lambda s: s["person"].isNotNull())


def holder(role_map: Column, role: Column) -> Column:
    """The person typed for ``role``, or null when the slot is open."""
    return F.nullif(F.try_element_at(role_map, role), F.lit(""))


def services(current_docs: DataFrame) -> DataFrame:
    """One row per service of each current document, with its context.

    Columns: team_id, period, service_pos, day_type, day_text, service_date,
    weekday, role_map, standby_list, sunday_time, thursday_time.
    """
    days = current_docs.select(
        *K,
        F.col("doc.meta.horario_domingo").alias("sunday_time"),
        F.col("doc.meta.horario_jueves").alias("thursday_time"),
        F.posexplode("doc.dias").alias("service_pos", "day"))
    date = day_in_period(F.col("period"), F.col("day.fecha"))
    return days.select(
        *SK,
        F.col("day.tipo").alias("day_type"),
        F.col("day.fecha").alias("day_text"),
        date.alias("service_date"),
        iso_weekday(date).alias("weekday"),
        F.col("day.asignados").alias("role_map"),
        F.col("day.disponibles").alias("standby_list"),
        "sunday_time", "thursday_time")


def explode_services(svc: DataFrame) -> DataFrame:
    return svc.select(*SK, "day_type", "day_text")


def service_dates(svc: DataFrame) -> DataFrame:
    return svc.select(*SK, "day_text", "service_date", "weekday")


def is_sunday(day_type: Column) -> Column:
    """The page's Sunday test: exactly the lower-case Sunday type."""
    return F.coalesce(day_type == F.lit(SUNDAY_TYPE), F.lit(False))


def classify_services(svc: DataFrame) -> DataFrame:
    sunday = is_sunday(F.col("day_type"))
    return svc.select(*SK, "day_type", sunday.alias("is_sunday"),
                      F.when(sunday, SUNDAY_NAME).otherwise(THURSDAY_NAME).alias("day_name"))


def start_time() -> Column:
    """The time that a service's month declares for its kind of day."""
    return F.when(is_sunday(F.col("day_type")), F.col("sunday_time")).otherwise(F.col("thursday_time"))


def service_times(svc: DataFrame) -> DataFrame:
    return svc.select(*SK, is_sunday(F.col("day_type")).alias("is_sunday"), start_time().alias("start_time"))


def header_fields() -> list[Column]:
    """A document's title, times, motto, location and declared totals."""
    meta = F.col("doc.meta")
    return [
        F.concat(meta["mes"], F.lit(" "), meta["anio"].cast("string")).alias("title"),
        meta["horario_domingo"].alias("sunday_time"),
        meta["horario_jueves"].alias("thursday_time"),
        meta["verso"].alias("motto"),
        meta["ubicacion"].alias("location"),
        meta["stats"]["cultos"].alias("declared_services"),
        meta["stats"]["servidores"].alias("declared_people"),
        meta["stats"]["roles"].alias("declared_roles"),
        meta["stats"]["turnos"].alias("declared_shifts")]


def schedule_header(current_docs: DataFrame) -> DataFrame:
    return current_docs.select(*K, *header_fields())


def role_grid(svc: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """Every service crossed with every catalogue role, with its holder or null.

    Columns: team_id, period, service_pos, service_date, role_pos, role,
    label, css, person.
    """
    with_roles = with_catalogue(svc, duty_roles)
    cells = F.transform("catalogue", lambda r: F.struct(
        r["role_pos"].alias("role_pos"), r["role"].alias("role"), r["label"].alias("label"),
        r["css"].alias("css"), holder(F.col("role_map"), r["role"]).alias("person")))
    return with_roles.select(*SK, "service_date", F.inline(cells))


def explode_assignments(grid: DataFrame) -> DataFrame:
    """Filled catalogue slots: one row per service and role with a holder."""
    return grid.filter(F.col("person").isNotNull()).select(*SK, "role", "service_date", "person")


def open_slots(grid: DataFrame) -> DataFrame:
    """Catalogue slots nobody fills; a missing, null or empty entry is open."""
    return grid.filter(F.col("person").isNull()).select(*SK, "role", "service_date")


def role_matrix(svc: DataFrame, duty_roles: DataFrame, role_keys: list[str]) -> DataFrame:
    """One line per service with one column per role in ``role_keys``.

    A role outside the catalogue gives an all-null column.
    """
    with_roles = with_catalogue(svc, duty_roles)
    by_role = F.map_from_entries(F.transform("catalogue", lambda r: F.struct(
        r["role"], holder(F.col("role_map"), r["role"]))))
    return with_roles.select(*SK, *[F.try_element_at(by_role, F.lit(k)).alias(k) for k in role_keys])


def explode_standby(svc: DataFrame) -> DataFrame:
    return svc.select(*SK, "service_date", F.posexplode("standby_list").alias("standby_pos", "person")).select(
        *SK, "standby_pos", "service_date", "person")


def standby_lists(svc: DataFrame) -> DataFrame:
    """Each service's standby names in list order, repeats kept; never null."""
    names = F.coalesce(F.col("standby_list"), F.array().cast("array<string>"))
    return svc.select(*SK, names.alias("standby"), F.size(names).alias("standby_count"))


def explode_notes(current_docs: DataFrame) -> DataFrame:
    return current_docs.select(*K, F.posexplode("doc.notas").alias("note_pos", "note")).select(
        *K, "note_pos", F.col("note.label").alias("label"), F.col("note.texto").alias("text"))


def explode_declared_load(current_docs: DataFrame) -> DataFrame:
    """Typed shift counts; a missing or null band becomes the empty string."""
    return current_docs.select(*K, F.posexplode("doc.turnos_por_persona").alias("load_pos", "row")).select(
        *K, "load_pos", F.col("row.nombre").alias("person"), F.col("row.turnos").alias("shifts"),
        F.coalesce(F.col("row.estilo"), F.lit("")).alias("band"))


def holders() -> Column:
    """Everyone who holds a catalogue role in a document, once per slot."""
    return F.flatten(F.transform(F.coalesce(F.col("doc.dias"), F.array()), lambda d: F.filter(
        F.transform(F.col("catalogue"), lambda r: holder(d["asignados"], r["role"])),
        lambda p: p.isNotNull())))


def row_counts(docs: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """``docs`` with the number of rows that each document gives to every flat table."""
    size = lambda items: F.coalesce(F.size(items), F.lit(0)).cast("bigint")
    standby = F.aggregate(F.coalesce(F.col("doc.dias"), F.array()), F.lit(0).cast("bigint"),
                          lambda n, d: n + F.greatest(size(d["disponibles"]), F.lit(0)))
    return with_catalogue(docs, duty_roles).withColumns({
        "services": size(F.col("doc.dias")), "filled": size(holders()), "standby": standby,
        "notes": size(F.col("doc.notas")), "load_rows": size(F.col("doc.turnos_por_persona"))}).drop("catalogue")


def recounted() -> dict[str, Column]:
    """The header totals of a document as its services give them.

    services: services listed; people: distinct holders as typed; roles:
    catalogue roles on the grid (zero without services); shifts: filled slots.
    """
    n_services = F.size(F.coalesce(F.col("doc.dias"), F.array()))
    totals = {"services": n_services, "people": F.size(F.array_distinct(holders())),
              "roles": F.when(n_services > 0, F.size("catalogue")).otherwise(0), "shifts": F.size(holders())}
    return {name: total.cast("bigint") for name, total in totals.items()}


def schedule_stats(current_docs: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """Recount the header totals from each month's own document; nothing is shuffled."""
    return with_catalogue(current_docs, duty_roles).select(*K, *[c.alias(name) for name, c in recounted().items()])
