"""Each job against the plain-Python model, on the small folders.

The model reads the same Parquet tables row by row; rows are compared as
sets of tuples with the job's columns in order.
"""

import brute_force as bf
from rota import entrypoints as E

from conftest import got


def test_explode_services(case):
    expected = {(t, pe, pos, tipo, fecha) for t, pe, pos, tipo, fecha, _ in case["flat"]["services"]}
    assert got(case, "explode_services") == expected


def test_service_dates(case):
    expected = {(t, pe, pos, fecha, d, d.isoweekday() if d else None)
                for t, pe, pos, tipo, fecha, d in case["flat"]["services"]}
    assert got(case, "service_dates") == expected


def test_explode_assignments_and_open_slots(case):
    assert got(case, "explode_assignments") == set(case["flat"]["assignments"])
    assert got(case, "open_slots") == set(case["flat"]["open"])


def test_role_grid(case):
    assert got(case, "role_grid") == set(case["flat"]["grid"])


def test_explode_standby_notes_and_load(case):
    assert got(case, "explode_standby") == set(case["flat"]["standby"])
    assert got(case, "explode_notes") == set(case["flat"]["notes"])
    assert got(case, "explode_declared_load") == set(case["flat"]["load"])


def test_schedule_header(case):
    assert got(case, "schedule_header") == set(case["flat"]["header"])


def test_schedule_stats_recount(case):
    flat = case["flat"]
    expected = set()
    for (t, pe) in case["current"]:
        svc = [s for s in flat["services"] if s[0] == t and s[1] == pe]
        slots = [a for a in flat["assignments"] if a[0] == t and a[1] == pe]
        expected.add((t, pe, len(svc), len({a[5] for a in slots}), 5 if svc else 0, len(slots)))
    assert got(case, "schedule_stats") == expected


def test_person_load_bands_and_rank(case):
    load = bf.person_load(case["flat"]["assignments"])
    bands = bf.load_bands(load)
    assert got(case, "person_load") == {(t, pe, p, n) for (t, pe, p), n in load.items()}
    assert got(case, "load_bands") == {(t, pe, p, n, b) for (t, pe, p), (n, b) in bands.items()}
    ranked = got(case, "ranked_load")
    by_month = {}
    for t, pe, p, n, b, pos in ranked:
        by_month.setdefault((t, pe), []).append((pos, -n, p))
    for rows in by_month.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows)))
        assert [(r[1], r[2]) for r in rows] == sorted((r[1], r[2]) for r in rows)


def test_rules(case):
    a = case["flat"]["assignments"]
    rows = case["rows"]
    assert got(case, "restricted_assignments") == bf.restricted(a, rows("role_restrictions"))
    assert got(case, "overlap_conflicts") == bf.overlaps(a, rows("dept_commitments"))
    assert got(case, "unavailable_assignments") == bf.unavailable(a, rows("availability_replies"))
    assert got(case, "absence_conflicts") == bf.away(a, rows("absences"))
    assert got(case, "double_bookings") == bf.double_bookings(a)
    assert got(case, "pending_confirmations") == bf.pending(a, rows("confirm_rules"), rows("dept_commitments"))


def test_rule_violations_are_those_of_all_rules(case):
    a, rows = case["flat"]["assignments"], case["rows"]
    conflicts = {(*r[:6], "confirm_conflict") for r in bf.pending(a, rows("confirm_rules"), rows("dept_commitments")) if r[7] == "conflict"}
    assert got(case, "rule_violations") == conflicts | bf.restricted(a, rows("role_restrictions")) | bf.overlaps(a, rows("dept_commitments")) | (
        bf.unavailable(a, rows("availability_replies")) | bf.away(a, rows("absences")) | bf.double_bookings(a))


def test_replacements(case):
    a = case["flat"]["assignments"]
    cands = bf.candidates(a, case["flat"]["standby"], case["rows"]("role_restrictions"))
    assert got(case, "replacement_candidates") == cands
    assert got(case, "apply_replacements") == bf.apply_swaps(a, case["rows"]("swap_requests"), cands)


def test_calendar_gaps(case):
    assert got(case, "calendar_gaps") == bf.calendar_gaps(case["flat"]["services"], case["current"])


def test_availability_upsert(case):
    assert got(case, "availability_upsert") == bf.availability_upsert(case["rows"]("availability_replies"))


def test_alias_closure(case):
    assert got(case, "alias_closure") == bf.alias_closure(case["rows"]("name_aliases"))
