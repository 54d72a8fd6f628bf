"""Roster month documents: fixed schema, validation and current revisions.

A delivery is one row of ``roster_docs``: a team's month document as JSON
text, with its path and arrival time. Every delivery is checked on its own
row (no shuffle), so one broken document never stops the others. Problems
are errors (the delivery is rejected) or warnings (it is kept). The current
revision of a team and month is its latest valid delivery.

Types are checked on Spark's VARIANT encoding of a document, which keeps the
JSON kind of every value. Of a repeated key the last value counts, as for other
readers of JSON. Only role maps must not repeat a key, so they are also read as
string maps, which keep repeated keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rota.functions.calendar import MONTH_NAMES, day_in_period, period_of, utc_date

# The month document, as delivered. Role maps keep every key as written.
DOC_DDL = (
    "meta STRUCT<mes: STRING, anio: INT, horario_domingo: STRING, horario_jueves: STRING, "
    "verso: STRING, ubicacion: STRING, "
    "stats: STRUCT<cultos: INT, servidores: INT, roles: INT, turnos: INT>>, "
    "dias ARRAY<STRUCT<tipo: STRING, fecha: STRING, asignados: MAP<STRING, STRING>, "
    "disponibles: ARRAY<STRING>>>, "
    "notas ARRAY<STRUCT<label: STRING, texto: STRING>>, "
    "turnos_por_persona ARRAY<STRUCT<nombre: STRING, turnos: INT, estilo: STRING>>"
)

PROBLEM_TYPE = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField("severity", T.StringType()),
])
PROBLEMS_TYPE = T.ArrayType(PROBLEM_TYPE)

K_COLUMNS = ["team_id", "period"]

ERROR = "error"
WARNING = "warning"

# Day types the page knows; anything else is shown as a Thursday.
SUNDAY_TYPE = "domingo"
THURSDAY_TYPE = "jueves"

_INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


# --- small expression helpers ------------------------------------------------
#
# Each checked member is first reduced to a kind code, computed once: its
# VARIANT type name ("STRING", "BIGINT", "OBJECT<...>", ...), "VOID" for a
# JSON null or MISSING when absent. Problems are then cheap comparisons on
# those codes.

MISSING_KIND = "MISSING"
NULL_KIND = "VOID"
OTHER_KIND = "OTHER"


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _problem(cond: Column, field: Column | str, problem: str, severity: str = ERROR) -> Column:
    field_col = F.lit(field) if isinstance(field, str) else field
    return F.when(_flag(cond), F.struct(
        field_col.alias("field"), F.lit(problem).alias("problem"), F.lit(severity).alias("severity")))


def _array(items: list[Column]) -> Column:
    return F.array(*items).cast(PROBLEMS_TYPE)


def _or_empty(problems: Column) -> Column:
    return F.coalesce(problems, F.array().cast(PROBLEMS_TYPE))


def _member(parent: Column, name: str) -> Column:
    return F.try_variant_get(parent, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    """Kind code of a VARIANT value that may be SQL NULL (absent)."""
    return F.coalesce(F.schema_of_variant(v), F.lit(MISSING_KIND))


def _shape(v: Column, ok: Column) -> Column:
    """Kind code of a VARIANT member that may be large: absent, null, "OK" or another kind."""
    return (F.when(_flag(ok), F.lit("OK")).when(v.isNull(), F.lit(MISSING_KIND))
            .when(F.is_variant_null(v), F.lit(NULL_KIND)).otherwise(OTHER_KIND))


def _object_kind(v: Column, member: str) -> Column:
    """``_kind`` of a VARIANT that should be an object: whatever has the member is one, which is quick to see."""
    return F.when(_member(v, member).isNotNull(), F.lit("OBJECT")).otherwise(_kind(v))


def _is_object_kind(kind: Column) -> Column:
    return kind.startswith("OBJECT")


def _is_int(v: Column) -> Column:
    """A JSON integer that fits a 32-bit int."""
    return _flag(F.schema_of_variant(v).isin(_INT_KINDS) & F.try_variant_get(v, "$", "int").isNotNull())


def _member_problems(field: Column | str, kind: Column, ok: Column) -> list[Column]:
    """missing_field, null_field or wrong_type for one required member."""
    given = ~kind.isin(MISSING_KIND, NULL_KIND)
    return [
        _problem(kind == MISSING_KIND, field, "missing_field"),
        _problem(kind == NULL_KIND, field, "null_field"),
        _problem(given & ~_flag(ok), field, "wrong_type"),
    ]


def _member_ok(kind: Column, ok: Column) -> Column:
    return ~kind.isin(MISSING_KIND, NULL_KIND) & _flag(ok)


def _indexed(prefix: str, i: Column, suffix: str = "") -> Column:
    return F.concat(F.lit(f"{prefix}["), i.cast("string"), F.lit(f"]{suffix}"))


# --- per-section checks -------------------------------------------------------
#
# Checks run in staged projections: every parse is its own column, computed
# once per row, and later stages only read those columns. Lambda bodies read
# only their own arguments (outer values enter through ``zip_with``), so
# Catalyst cannot inline an outer expression into a per-element loop.

_META_STRINGS = ("horario_domingo", "horario_jueves", "verso", "ubicacion")
_STATS = ("cultos", "servidores", "roles", "turnos")


def _meta_facts(vmeta: Column) -> list[Column]:
    """Kind codes and values of meta's members, as columns."""
    facts = [_kind(_member(vmeta, m)).alias(f"_k_{m}") for m in ("mes", "anio", *_META_STRINGS, "stats")]
    facts += [_is_int(_member(vmeta, "anio")).alias("_int_anio"),
              F.try_variant_get(vmeta, "$.mes", "string").alias("_t_mes"),
              F.try_variant_get(vmeta, "$.anio", "int").alias("_i_anio")]
    stats = _member(vmeta, "stats")
    facts += [_kind(_member(stats, m)).alias(f"_k_stats_{m}") for m in _STATS]
    facts += [_is_int(_member(stats, m)).alias(f"_int_stats_{m}") for m in _STATS]
    return facts


def _meta_problems() -> tuple[list[Column], Column]:
    """Problems of meta's members and the period, from ``_meta_facts`` columns."""
    k = lambda m: F.col(f"_k_{m}")
    problems = _member_problems("meta.mes", k("mes"), k("mes") == "STRING")
    problems += _member_problems("meta.anio", k("anio"), F.col("_int_anio"))
    for m in _META_STRINGS:
        problems += _member_problems(f"meta.{m}", k(m), k(m) == "STRING")
    problems += _member_problems("meta.stats", k("stats"), _is_object_kind(k("stats")))
    stats_ok = _member_ok(k("stats"), _is_object_kind(k("stats")))
    for m in _STATS:
        problems += [F.when(stats_ok, p) for p in _member_problems(
            f"meta.stats.{m}", F.col(f"_k_stats_{m}"), F.col(f"_int_stats_{m}"))]
    mes_ok = _member_ok(k("mes"), k("mes") == "STRING")
    known_month = F.array_contains(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col("_t_mes"))
    problems.append(_problem(mes_ok & ~known_month, "meta.mes", "unknown_month"))
    anio_ok = _member_ok(k("anio"), F.col("_int_anio"))
    period = F.when(mes_ok & anio_ok, period_of(F.col("_t_mes"), F.col("_i_anio")))
    return problems, period


def _element_checks(elements: Column, prefix: str, members: list[tuple[str, str]]) -> Column:
    """Problems of every element of a list of objects with required members.

    ``members`` pairs a member name with "string" or "int".
    """

    def facts(e: Column) -> Column:
        items = [_object_kind(e, members[0][0]).alias("k")]
        for name, kind in members:
            v = _member(e, name)
            items.append(_kind(v).alias(f"k_{name}"))
            if kind == "int":
                items.append(_is_int(v).alias(f"int_{name}"))
        return F.struct(*items)

    def one(f: Column, i: Column) -> Column:
        whole_ok = _is_object_kind(f["k"])
        items = _member_problems(_indexed(prefix, i), f["k"], whole_ok)
        clean = whole_ok
        for name, kind in members:
            ok = f[f"k_{name}"] == "STRING" if kind == "string" else f[f"int_{name}"]
            items += [F.when(whole_ok, p) for p in _member_problems(
                _indexed(prefix, i, f".{name}"), f[f"k_{name}"], ok)]
            clean = clean & _member_ok(f[f"k_{name}"], ok)
        # Problem structs are only built for an element that fails a check.
        return F.when(clean, F.array().cast(PROBLEMS_TYPE)).otherwise(_array(items))

    return _or_empty(F.flatten(F.transform(F.transform(elements, facts), one)))


def _day_facts(days: Column, role_maps: Column, period: Column) -> Column:
    """Facts of each day, from its VARIANT and from its role map with repeated keys, computed once per day."""

    def facts(day: Column, roles: Column) -> Column:
        role_kind = _kind(_member(day, "asignados"))
        standby = _member(day, "disponibles")
        names = F.try_variant_get(standby, "$", "array<variant>")
        keys = F.map_keys(roles)
        return F.struct(
            _object_kind(day, "asignados").alias("k"),
            _kind(_member(day, "tipo")).alias("k_tipo"), F.try_variant_get(day, "$.tipo", "string").alias("tipo"),
            _kind(_member(day, "fecha")).alias("k_fecha"), F.try_variant_get(day, "$.fecha", "string").alias("fecha"),
            role_kind.alias("k_roles"),
            (standby.isNull() | F.is_variant_null(standby)
             | _flag(F.forall(names, lambda e: F.schema_of_variant(e) == "STRING"))).alias("standby_ok"),
            F.filter(F.array_distinct(keys), lambda k: F.size(F.array_remove(keys, k)) < F.size(keys) - 1).alias("repeated"),
            F.array_distinct(keys).alias("keys"))

    # The period enters through its own argument, so that it is not worked out anew for each day.
    return F.zip_with(F.zip_with(days, role_maps, facts), F.array_repeat(period, F.size(days)),
                      lambda f, p: f.withField("period", p))


def _day_checks(days: Column) -> Column:
    """Problems of every service, from the facts of ``_day_facts``."""

    def one(f: Column, i: Column) -> Column:
        whole_ok = _is_object_kind(f["k"])
        tipo_ok = _member_ok(f["k_tipo"], f["k_tipo"] == "STRING")
        fecha_ok = _member_ok(f["k_fecha"], f["k_fecha"] == "STRING")
        roles_ok = _is_object_kind(f["k_roles"])
        items = _member_problems(_indexed("dias", i), f["k"], whole_ok)
        items += [F.when(whole_ok, p) for p in
                  _member_problems(_indexed("dias", i, ".tipo"), f["k_tipo"], f["k_tipo"] == "STRING")
                  + _member_problems(_indexed("dias", i, ".fecha"), f["k_fecha"], f["k_fecha"] == "STRING")
                  + _member_problems(_indexed("dias", i, ".asignados"), f["k_roles"], roles_ok)]
        items.append(_problem(whole_ok & ~f["standby_ok"], _indexed("dias", i, ".disponibles"),
                              "wrong_type"))
        items.append(_problem(whole_ok & tipo_ok & ~f["tipo"].isin(SUNDAY_TYPE, THURSDAY_TYPE),
                              _indexed("dias", i, ".tipo"), "odd_day_type", WARNING))
        items.append(_problem(whole_ok & fecha_ok & f["period"].isNotNull()
                              & day_in_period(f["period"], f["fecha"]).isNull(),
                              _indexed("dias", i, ".fecha"), "invalid_date", WARNING))
        repeated = F.transform(f["repeated"], lambda k: F.struct(
            F.concat(_indexed("dias", i, ".asignados."), k).alias("field"),
            F.lit("repeated_key").alias("problem"), F.lit(ERROR).alias("severity")))
        dated = f["period"].isNull() | day_in_period(f["period"], f["fecha"]).isNotNull()
        clean = (whole_ok & tipo_ok & fecha_ok & roles_ok & f["standby_ok"]
                 & _flag(f["tipo"].isin(SUNDAY_TYPE, THURSDAY_TYPE)) & _flag(dated) & (F.size(f["repeated"]) == 0))
        # Problem structs are only built for a day that fails a check.
        return F.when(clean, F.array().cast(PROBLEMS_TYPE)).otherwise(
            F.concat(_array(items), _or_empty(F.when(whole_ok & roles_ok, repeated))))

    return _or_empty(F.flatten(F.transform(days, one)))


def _day_role_keys(days: Column) -> Column:
    """(i, role) for every distinct role-map key of each well-formed day."""

    def one(f: Column, i: Column) -> Column:
        well_formed = _is_object_kind(f["k"]) & _is_object_kind(f["k_roles"])
        keys = F.transform(f["keys"], lambda k: F.struct(i.alias("i"), k.alias("role")))
        return F.when(well_formed, keys).otherwise(F.array().cast("array<struct<i:int,role:string>>"))

    return F.coalesce(F.flatten(F.transform(days, one)), F.array().cast("array<struct<i:int,role:string>>"))


_BASE = ["doc_path", "team_id", "received_at", "body"]
_STAGES: dict[int, list[list[Column]]] = {}


def _check_stages() -> list[list[Column]]:
    """The projections that check a delivery, one list of columns per stage.

    They refer to columns by name only, so they are built once per Spark
    context and applied to any deliveries table.
    """
    base = _BASE
    doc = F.col("_doc")
    array_of = lambda name: F.try_variant_get(doc, f"$.{name}", "array<variant>")
    # In brackets, text after the document or a second one does not pass unnoticed.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    top = [*base, F.when(alone, F.try_parse_json("body")).alias("_doc")]
    # One odd day makes Spark give up on the typed array, so days are then read one by one.
    role_maps = F.coalesce(
        F.transform(F.from_json("body", "dias array<struct<asignados: map<string,string>>>")["dias"], lambda d: d["asignados"]),
        F.transform(F.from_json("body", "dias array<string>")["dias"], lambda d: F.from_json(d, "asignados map<string,string>")["asignados"]))
    parts = [
        *base, F.try_variant_get(doc, "$", "map<string,variant>").isNotNull().alias("_is_object"),
        _member(doc, "meta").alias("_meta"), array_of("dias").alias("_day_parts"), role_maps.alias("_role_maps"),
        array_of("notas").alias("_notes"), array_of("turnos_por_persona").alias("_loads")]
    parts.append("_doc")
    kinds = [_shape(_member(doc, name), ok).alias(kind) for name, kind, ok in (
        ("meta", "_k_meta", F.try_variant_get("_meta", "$", "map<string,variant>").isNotNull()), ("dias", "_k_dias", F.col("_day_parts").isNotNull()),
        ("notas", "_k_notas", F.col("_notes").isNotNull()), ("turnos_por_persona", "_k_loads", F.col("_loads").isNotNull()))]
    facts = [F.col("*"), *kinds, *_meta_facts(F.col("_meta"))]

    ok = lambda c: F.col(c) == "OK"
    meta_problems, period = _meta_problems()
    top_problems = [p for name, kind in (("meta", "_k_meta"), ("dias", "_k_dias"), ("notas", "_k_notas"), ("turnos_por_persona", "_k_loads"))
                    for p in _member_problems(name, F.col(kind), ok(kind))]
    sections = [
        *base, "_is_object", "_day_parts", "_role_maps",
        _array(top_problems).alias("_top_problems"),
        _or_empty(F.when(ok("_k_meta"), _array(meta_problems))).alias("_meta_problems"),
        F.when(ok("_k_meta"), period).alias("period"),
        ok("_k_dias").alias("_dias_ok"),
        _or_empty(F.when(ok("_k_notas"), _element_checks(
            F.col("_notes"), "notas", [("label", "string"), ("texto", "string")]))).alias("_note_problems"),
        _or_empty(F.when(ok("_k_loads"), _element_checks(
            F.col("_loads"), "turnos_por_persona", [("nombre", "string"), ("turnos", "int")])))
        .alias("_load_problems")]
    days = [F.col("*"), F.when(F.col("_dias_ok"), _day_facts(F.col("_day_parts"), F.col("_role_maps"), F.col("period"))).alias("_days")]

    is_object = F.col("_is_object")
    found = F.filter(F.concat(
        "_top_problems", "_meta_problems", _or_empty(_day_checks(F.col("_days"))),
        "_note_problems", "_load_problems"), lambda p: p.isNotNull())
    malformed = _array([_problem(F.lit(True), "$", "malformed_json")])
    # A one-row generator fences the checks off: filters on validity and
    # explodes of problems stay above it instead of being pushed down with a
    # copy of the whole check expression, so each body is checked once.
    checked = F.struct(F.when(is_object, F.col("period")).alias("period"),
                       F.when(is_object, found).otherwise(malformed).alias("problems"),
                       _day_role_keys(F.col("_days")).alias("role_keys"))
    fenced = [*base, F.inline(F.array(checked))]
    valid = [F.col("*"), (~F.exists("problems", lambda p: p["severity"] == ERROR)).alias("is_valid")]
    return [[F.col(c) if isinstance(c, str) else c for c in stage]
            for stage in (top, parts, facts, sections, days, fenced, valid)]


def check_deliveries(roster_docs: DataFrame) -> DataFrame:
    """Every delivery with its problems, its period and whether it is valid.

    Columns: doc_path, team_id, received_at, body, period, problems,
    role_keys, is_valid. ``problems`` is an array of (field, problem,
    severity) without the checks against the role catalogue, which
    ``validate_schedules`` makes from ``role_keys`` (each well-formed day's
    distinct role-map keys); ``period`` is the first day of the document's
    month, null when meta cannot name it.
    Runs row by row; nothing is shuffled.
    """
    # Otherwise a document that repeats any key would count as malformed.
    roster_docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    context = id(roster_docs.sparkSession.sparkContext._jsc)
    if context not in _STAGES:
        _STAGES.clear()
        _STAGES[context] = _check_stages()
    df = roster_docs
    for stage in _STAGES[context]:
        df = df.select(*stage)
    return df


def validate_schedules(roster_docs: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """One row per distinct delivery and problem found in it."""
    return found_problems(check_deliveries(roster_docs), duty_roles)


def found_problems(checked: DataFrame, duty_roles: DataFrame) -> DataFrame:
    """The problems of ``checked`` deliveries, as ``check_deliveries`` gives them.

    Columns: doc_path, received_at, team_id, field, problem, severity.
    Problems and role-map keys leave the checks in one explode; one anti
    join with the catalogue then drops the keys it knows (problems carry no
    role and always pass). Exact repeated deliveries report once.
    """
    role_rows = F.transform("role_keys", lambda k: F.struct(
        F.concat(_indexed("dias", k["i"], ".asignados."), k["role"]).alias("field"),
        F.lit("unknown_role").alias("problem"), F.lit(WARNING).alias("severity"), k["role"].alias("role")))
    problem_rows = F.transform("problems", lambda p: F.struct(
        p["field"].alias("field"), p["problem"].alias("problem"), p["severity"].alias("severity"),
        F.lit(None).cast("string").alias("role")))
    rows = checked.select("doc_path", "received_at", "team_id",
                          F.inline(F.concat(problem_rows, role_rows)))
    found = rows.join(duty_roles.select("role"), "role", "left_anti")
    return (found.select("doc_path", "received_at", "team_id", "field", "problem", "severity")
            .dropDuplicates(["doc_path", "received_at", "field", "problem"]))


def rejected_deliveries(checked: DataFrame) -> DataFrame:
    """Rejected deliveries with their text and reasons, for someone to correct.

    ``checked`` comes from ``check_deliveries``. ``reasons`` names each field
    and its problem; ``corrected_at`` is the arrival of the next valid
    delivery of the same path, null while there is none; ``received_on`` is
    the day of arrival. Exact repeats are kept once, and texts of valid
    deliveries are not shuffled.
    """
    errors = F.transform(F.filter("problems", lambda p: p["severity"] == ERROR),
                         lambda p: F.concat_ws(" ", p["field"], p["problem"]))
    once = checked.select(
        "doc_path", "received_at", "team_id", F.when(~F.col("is_valid"), F.col("body")).alias("body"),
        F.array_sort(F.array_distinct(errors)).alias("reasons"), "is_valid").dropDuplicates(["doc_path", "received_at"])
    later = Window.partitionBy("doc_path").orderBy(F.desc("received_at")).rowsBetween(Window.unboundedPreceding, -1)
    return (once.withColumn("corrected_at", F.min(F.when(F.col("is_valid"), F.col("received_at"))).over(later))
            .filter(~F.col("is_valid"))
            .select("doc_path", "received_at", "team_id", "body", "reasons", "corrected_at",
                    utc_date(F.col("received_at")).alias("received_on")))


def _valid_deliveries(checked: DataFrame) -> DataFrame:
    return (checked.filter(F.col("is_valid") & F.col("period").isNotNull())
            .select("team_id", "period", "doc_path", "received_at", "body"))


def _current(checked: DataFrame, with_body: bool) -> DataFrame:
    """Per team and month: the latest valid delivery and the count of
    distinct valid deliveries.

    One aggregate with partial aggregation, so Spark collapses rows
    map-side before the shuffle: ``max_by`` keeps one delivery per month and
    map task, and the set of (doc_path, received_at) keys drops exact copies
    as it grows. The set is bounded by a month's distinct revisions, so any
    number of copies of one delivery never reaches a single task.
    """
    valid = _valid_deliveries(checked)
    fields = ["doc_path", "received_at", "body"] if with_body else ["doc_path", "received_at"]
    return valid.groupBy(*K_COLUMNS).agg(
        F.max_by(F.struct(*fields), F.struct("received_at", "doc_path")).alias("w"),
        F.size(F.collect_set(F.struct("doc_path", "received_at"))).cast("bigint").alias("deliveries"))


def current_revisions(roster_docs: DataFrame) -> DataFrame:
    """The delivery that counts for each team and month: the latest valid one.

    Ties on arrival time go to the greater path; ``deliveries`` counts
    distinct valid (doc_path, received_at) pairs of that month, so exact
    repeats count once.
    """
    return _current(check_deliveries(roster_docs), with_body=False).select(
        *K_COLUMNS, "w.doc_path", "w.received_at", "deliveries")


def current_documents(roster_docs: DataFrame) -> DataFrame:
    """Current revisions with their parsed document in column ``doc``."""
    return latest_documents(check_deliveries(roster_docs))


def latest_documents(checked: DataFrame) -> DataFrame:
    """``current_documents`` of deliveries that ``check_deliveries`` has checked."""
    return _current(checked, with_body=True).select(
        *K_COLUMNS, "w.doc_path", "w.received_at", "deliveries",
        F.from_json("w.body", DOC_DDL).alias("doc"))


def valid_revisions(roster_docs: DataFrame) -> DataFrame:
    """Every distinct valid delivery with its parsed document and its order.

    ``revision_no`` counts from 1 for the oldest delivery of a team and month
    (by received_at, then doc_path); exact repeats are dropped.
    """
    valid = (_valid_deliveries(check_deliveries(roster_docs))
             .dropDuplicates(["team_id", "period", "doc_path", "received_at"]))
    order = Window.partitionBy("team_id", "period").orderBy("received_at", "doc_path")
    return valid.select("team_id", "period", "doc_path", "received_at",
                        F.row_number().over(order).alias("revision_no"),
                        F.from_json("body", DOC_DDL).alias("doc"))
