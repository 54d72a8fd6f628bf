"""Plain-Python models of the document rules, row by row, for comparison.

These read whole tables into memory and are only meant for the small test
folders; the library itself never does this.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json

MONTHS = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
          "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre"]


class _Obj(dict):
    """A JSON object with the last value of each key, which remembers keys written more than once."""

    def __init__(self, pairs):
        super().__init__()
        self.repeated = []
        seen = set()
        for k, v in pairs:
            if k in seen and k not in self.repeated:
                self.repeated.append(k)
            seen.add(k)
            self[k] = v


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31


_KIND = {
    "obj": lambda v: isinstance(v, dict),
    "arr": lambda v: isinstance(v, list),
    "str": lambda v: isinstance(v, str),
    "int": _is_int,
}


def day_in_month(period: dt.date | None, text):
    if period is None or not isinstance(text, str):
        return None
    if not (1 <= len(text) <= 2 and all("0" <= c <= "9" for c in text)):
        return None
    day = int(text)
    last = calendar.monthrange(period.year, period.month)[1]
    if 1 <= day <= last:
        return period.replace(day=day)
    return None


def check_body(body: str, roles: set[str]):
    """(problems, period): problems as a set of (field, problem, severity)."""
    try:
        doc = json.loads(body, object_pairs_hook=_Obj)
    except ValueError:
        return {("$", "malformed_json", "error")}, None
    if not isinstance(doc, dict):
        return {("$", "malformed_json", "error")}, None
    out = set()

    def req(obj, key, field, kind):
        if key not in obj:
            out.add((field, "missing_field", "error"))
            return False
        v = obj[key]
        if v is None:
            out.add((field, "null_field", "error"))
            return False
        if not _KIND[kind](v):
            out.add((field, "wrong_type", "error"))
            return False
        return True

    period = None
    if req(doc, "meta", "meta", "obj"):
        meta = doc["meta"]
        mes_ok = req(meta, "mes", "meta.mes", "str")
        anio_ok = req(meta, "anio", "meta.anio", "int")
        for k in ("horario_domingo", "horario_jueves", "verso", "ubicacion"):
            req(meta, k, f"meta.{k}", "str")
        if req(meta, "stats", "meta.stats", "obj"):
            for k in ("cultos", "servidores", "roles", "turnos"):
                req(meta["stats"], k, f"meta.stats.{k}", "int")
        if mes_ok and meta["mes"] not in MONTHS:
            out.add(("meta.mes", "unknown_month", "error"))
        if mes_ok and anio_ok and meta["mes"] in MONTHS and 1 <= meta["anio"] <= 9999:
            period = dt.date(meta["anio"], MONTHS.index(meta["mes"]) + 1, 1)
    if req(doc, "dias", "dias", "arr"):
        for i, day in enumerate(doc["dias"]):
            f = f"dias[{i}]"
            if day is None:
                out.add((f, "null_field", "error"))
                continue
            if not isinstance(day, dict):
                out.add((f, "wrong_type", "error"))
                continue
            if req(day, "tipo", f + ".tipo", "str") and day["tipo"] not in ("domingo", "jueves"):
                out.add((f + ".tipo", "odd_day_type", "warning"))
            if req(day, "fecha", f + ".fecha", "str") and period is not None:
                if day_in_month(period, day["fecha"]) is None:
                    out.add((f + ".fecha", "invalid_date", "warning"))
            if req(day, "asignados", f + ".asignados", "obj"):
                amap = day["asignados"]
                for k in amap.repeated:
                    out.add((f"{f}.asignados.{k}", "repeated_key", "error"))
                for k in amap:
                    if k not in roles:
                        out.add((f"{f}.asignados.{k}", "unknown_role", "warning"))
            disp = day.get("disponibles")
            if disp is not None and not (isinstance(disp, list) and all(isinstance(x, str) for x in disp)):
                out.add((f + ".disponibles", "wrong_type", "error"))
    for key, members in (("notas", [("label", "str"), ("texto", "str")]),
                         ("turnos_por_persona", [("nombre", "str"), ("turnos", "int")])):
        if req(doc, key, key, "arr"):
            for i, e in enumerate(doc[key]):
                f = f"{key}[{i}]"
                if e is None:
                    out.add((f, "null_field", "error"))
                elif not isinstance(e, dict):
                    out.add((f, "wrong_type", "error"))
                else:
                    for name, kind in members:
                        req(e, name, f"{f}.{name}", kind)
    return out, period


def validate_rows(docs, roles):
    """docs: iterable of (doc_path, team_id, received_at, body)."""
    rows = set()
    for path, team, received, body in set(docs):
        problems, _ = check_body(body, roles)
        for field, problem, severity in problems:
            rows.add((path, received, team, field, problem, severity))
    return rows


def current_rows(docs, roles):
    """{(team_id, period): (doc_path, received_at, deliveries, body)}."""
    best, seen = {}, {}
    for path, team, received, body in set(docs):
        problems, period = check_body(body, roles)
        if period is None or any(s == "error" for _, _, s in problems):
            continue
        k = (team, period)
        seen.setdefault(k, set()).add((path, received))
        if k not in best or (received, path) > (best[k][1], best[k][0]):
            best[k] = (path, received, body)
    return {k: (p, r, len(seen[k]), b) for k, (p, r, b) in best.items()}


# --- flattened tables and derived results, row by row ------------------------

def _first_value(obj, key):
    return obj.get(key) if isinstance(obj, dict) else None


def flatten(current, roles):
    """current: {(team, period): (path, received, deliveries, body)};
    roles: [(role_pos, role, label, css)] in catalogue order."""
    out = {k: [] for k in ("services", "grid", "assignments", "open", "standby", "notes", "load", "header")}
    for (team, period), (_, _, _, body) in current.items():
        doc = json.loads(body)
        meta = doc["meta"]
        st = meta["stats"]
        out["header"].append((team, period, f"{meta['mes']} {meta['anio']}", meta["horario_domingo"],
                              meta["horario_jueves"], meta["verso"], meta["ubicacion"],
                              st["cultos"], st["servidores"], st["roles"], st["turnos"]))
        for pos, day in enumerate(doc["dias"]):
            date = day_in_month(period, day["fecha"])
            out["services"].append((team, period, pos, day["tipo"], day["fecha"], date))
            amap = day["asignados"]
            for role_pos, role, label, css in roles:
                person = amap.get(role)
                if person == "":
                    person = None
                out["grid"].append((team, period, pos, role_pos, role, label, css, person))
                if person is None:
                    out["open"].append((team, period, pos, role, date))
                else:
                    out["assignments"].append((team, period, pos, role, date, person))
            for spos, name in enumerate(day.get("disponibles") or []):
                out["standby"].append((team, period, pos, spos, date, name))
        for npos, note in enumerate(doc["notas"]):
            out["notes"].append((team, period, npos, note["label"], note["texto"]))
        for lpos, row in enumerate(doc["turnos_por_persona"]):
            band = row.get("estilo")
            out["load"].append((team, period, lpos, row["nombre"], row["turnos"], "" if band is None else band))
    return out


def key(name):
    return name.strip().lower() if name is not None else None


def person_load(assignments):
    counts = {}
    for team, period, _, _, _, person in assignments:
        counts[(team, period, person)] = counts.get((team, period, person), 0) + 1
    return counts


def load_bands(load):
    by_month = {}
    for (team, period, person), n in load.items():
        by_month.setdefault((team, period), []).append(n)
    out = {}
    for (team, period, person), n in load.items():
        hi, lo = max(by_month[(team, period)]), min(by_month[(team, period)])
        out[(team, period, person)] = (n, "" if hi == lo else "high" if n == hi else "low" if n == lo else "")
    return out


def restricted(assignments, restrictions):
    rows = set()
    for team, period, pos, role, date, person in assignments:
        for r_team, r_person, r_role, until in restrictions:
            if r_team == team and r_person is not None and key(r_person) == key(person) and r_role == role:
                if until is None or (date is not None and until >= date):
                    rows.add((team, period, pos, date, role, person, "restricted"))
    return rows


def overlaps(assignments, commitments):
    booked = {(t, key(p), d) for t, p, d, dep in commitments if dep == "children"}
    return {(t, pe, pos, d, r, p, "overlap") for t, pe, pos, r, d, p in assignments if (t, key(p), d) in booked}


def unavailable(assignments, replies):
    offered = {(t, key(p), d) for _, t, p, d, _ in replies}
    return {(t, pe, pos, d, r, p, "unavailable") for t, pe, pos, r, d, p in assignments
            if d is not None and (t, key(p), d) not in offered}


def away(assignments, absences):
    rows = set()
    for t, pe, pos, r, d, p in assignments:
        if d is None:
            continue
        for at, ap, f, to in absences:
            if at == t and key(ap) == key(p) and f <= d <= to:
                rows.add((t, pe, pos, d, r, p, "away"))
    return rows


def double_bookings(assignments):
    n = {}
    for t, pe, pos, r, d, p in assignments:
        n[(t, pe, pos, p)] = n.get((t, pe, pos, p), 0) + 1
    return {(t, pe, pos, d, r, p, "double_booking") for t, pe, pos, r, d, p in assignments if n[(t, pe, pos, p)] > 1}


def pending(assignments, confirm_rules, commitments):
    rules = {}
    for t, p, dep in confirm_rules:
        rules.setdefault((t, key(p)), set()).add(dep)
    booked = {(t, key(p), d, dep) for t, p, d, dep in commitments}
    rows = set()
    for t, pe, pos, r, d, p in assignments:
        for dep in rules.get((t, key(p)), ()):
            status = "conflict" if (t, key(p), d, dep) in booked else "to_confirm"
            rows.add((t, pe, pos, d, r, p, dep, status))
    return rows


def candidates(assignments, standby, restrictions):
    by_service = {}
    for t, pe, pos, spos, d, name in standby:
        by_service.setdefault((t, pe, pos), []).append((spos, name))
    rows = set()
    for t, pe, pos, r, d, p in assignments:
        for spos, name in by_service.get((t, pe, pos), []):
            if key(name) == key(p):
                continue
            barred = any(rt == t and key(rp) == key(name) and rr == r and (u is None or (d is not None and u >= d))
                         for rt, rp, rr, u in restrictions)
            if not barred:
                rows.add((t, pe, pos, r, p, name, spos))
    return rows


def apply_swaps(assignments, swaps, cands):
    latest = {}
    for sid, t, d, r, fp, tp, _ in swaps:
        k = (t, d, r)
        if k not in latest or sid > latest[k][0]:
            latest[k] = (sid, fp, tp)
    cand_by_slot = {}
    for t, pe, pos, r, p, name, spos in cands:
        cand_by_slot.setdefault((t, pe, pos, r), []).append((spos, name))
    slots = []
    for t, pe, pos, r, d, p in assignments:
        s = latest.get((t, d, r)) if d is not None else None
        cand = None
        if s is not None and key(s[1]) == key(p):
            matches = sorted(x for x in cand_by_slot.get((t, pe, pos, r), []) if key(x[1]) == key(s[2]))
            if matches:
                cand = matches[0][1]
        slots.append([t, pe, pos, r, d, p, s, cand])
    first = {}
    for t, pe, pos, r, d, p, s, cand in slots:
        if cand is not None:
            k = (t, pe, pos, key(cand))
            first[k] = min(first.get(k, s[0]), s[0])
    rows = set()
    for t, pe, pos, r, d, p, s, cand in slots:
        if s is None:
            rows.add((t, pe, pos, r, d, p, p, None, "none"))
        elif cand is not None and first[(t, pe, pos, key(cand))] == s[0]:
            rows.add((t, pe, pos, r, d, cand, p, s[0], "applied"))
        else:
            rows.add((t, pe, pos, r, d, p, p, s[0], "rejected"))
    return rows


def calendar_gaps(services, current):
    rows = set()
    dates = {}
    for t, pe, pos, tipo, fecha, d in services:
        dates.setdefault((t, pe), set()).add(d)
        if d is None:
            rows.add((t, pe, pos, fecha, "invalid_date"))
        elif d.isoweekday() not in (7, 4):
            rows.add((t, pe, pos, fecha, "unexpected"))
        elif (d.isoweekday() == 7 and tipo != "domingo") or (d.isoweekday() == 4 and tipo != "jueves"):
            rows.add((t, pe, pos, fecha, "wrong_type"))
    for (t, pe) in current:
        last = calendar.monthrange(pe.year, pe.month)[1]
        for day in range(1, last + 1):
            d = pe.replace(day=day)
            if d.isoweekday() in (7, 4) and d not in dates.get((t, pe), set()):
                rows.add((t, pe, None, f"{day:02d}", "missing"))
    return rows


def availability_upsert(replies):
    best = {}
    for rid, t, p, d, at in replies:
        k = (t, key(p), d)
        cur = best.get(k)
        n = cur[3] + 1 if cur else 1
        if cur is None or (at, rid) > (cur[1], cur[2]):
            best[k] = (p, at, rid, n)
        else:
            best[k] = (cur[0], cur[1], cur[2], n)
    return {(t, v[0], d, v[1], v[2], v[3]) for (t, _, d), v in best.items()}


def alias_closure(aliases):
    links = {}
    for t, alias, person in aliases:
        k = (t, key(alias))
        links[k] = min(links.get(k, person), person)
    rows = set()
    for t, alias, person in set(aliases):
        at, steps, seen = person, 1, {key(person)}
        cycle = False
        while (t, key(at)) in links:
            nxt = links[(t, key(at))]
            if key(nxt) in seen:
                cycle = True
                break
            at, steps = nxt, steps + 1
            seen.add(key(at))
        rows.add((t, alias, None if cycle else at, steps, cycle))
    return rows
