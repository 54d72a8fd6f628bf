"""The remaining jobs with a fixed result, against row-by-row computations."""

import unicodedata
from collections import Counter, defaultdict

import brute_force as bf
from conftest import got


def _load(case):
    return bf.person_load(case["flat"]["assignments"])


def test_classify_times_matrix_and_standby_lists(case):
    flat = case["flat"]
    header = {(h[0], h[1]): h for h in flat["header"]}
    assert got(case, "classify_services") == {
        (t, pe, pos, tipo, tipo == "domingo", "Domingo" if tipo == "domingo" else "Jueves")
        for t, pe, pos, tipo, _, _ in flat["services"]}
    assert got(case, "service_times") == {
        (t, pe, pos, tipo == "domingo", header[(t, pe)][3] if tipo == "domingo" else header[(t, pe)][4])
        for t, pe, pos, tipo, _, _ in flat["services"]}
    cells = defaultdict(dict)
    for t, pe, pos, _, role, _, _, person in flat["grid"]:
        cells[(t, pe, pos)][role] = person
    assert got(case, "role_matrix") == {
        (t, pe, pos, *[cells[(t, pe, pos)].get(r) for r in ("obs", "cam1", "cam2", "proy1", "proy2")])
        for t, pe, pos, *_ in flat["services"]}
    lists = defaultdict(list)
    for t, pe, pos, spos, _, name in sorted(flat["standby"], key=lambda r: r[3]):
        lists[(t, pe, pos)].append(name)
    assert {(t, pe, pos, tuple(s), n) for t, pe, pos, s, n in got(case, "standby_lists")} == {
        (t, pe, pos, tuple(lists[(t, pe, pos)]), len(lists[(t, pe, pos)])) for t, pe, pos, *_ in flat["services"]}


def test_fairness_history_and_split(case):
    load = _load(case)
    months = defaultdict(list)
    for (t, pe, p), n in load.items():
        months[(t, pe)].append(n)
    fair = got(case, "load_fairness")
    for t, pe, people, lo, hi, spread, mean, std in fair:
        xs = months[(t, pe)]
        m = sum(xs) / len(xs)
        assert (people, lo, hi, spread) == (len(xs), min(xs), max(xs), max(xs) - min(xs))
        assert abs(mean - m) < 1e-9
        assert abs(std - (sum((x - m) ** 2 for x in xs) / len(xs)) ** 0.5) < 1e-9
    assert {(r[0], r[1]) for r in fair} == set(months)

    history = set()
    by_person = defaultdict(list)
    for (t, pe, p), n in load.items():
        by_person[(t, p)].append((pe, n))
    for (t, p), rows in by_person.items():
        total = 0
        for i, (pe, n) in enumerate(sorted(rows)):
            total += n
            history.add((t, p, pe, n, total, i + 1))
    assert got(case, "person_load_history") == history

    split = defaultdict(lambda: [0, 0, 0, 0])
    for t, pe, pos, r, d, p in case["flat"]["assignments"]:
        s = split[(t, pe, p)]
        s[0] += 1
        if d is not None and d.isoweekday() == 7:
            s[1] += 1
        elif d is not None and d.isoweekday() == 4:
            s[2] += 1
        else:
            s[3] += 1
    assert got(case, "sunday_thursday_split") == {(*k, *v) for k, v in split.items()}


def test_experience_standby_and_top(case):
    flat = case["flat"]
    exp = defaultdict(list)
    for t, pe, pos, r, d, p in flat["assignments"]:
        exp[(t, p, r)].append(d)
    expected = set()
    for k, ds in exp.items():
        dated = [d for d in ds if d is not None]
        expected.add((*k, len(ds), min(dated) if dated else None, max(dated) if dated else None))
    assert got(case, "role_experience") == expected

    entries, shifts = Counter(), Counter()
    stood, held = defaultdict(set), defaultdict(set)
    for t, pe, pos, spos, d, name in flat["standby"]:
        entries[(t, name)] += 1
        stood[(t, name)].add((pe, pos))
    for t, pe, pos, r, d, p in flat["assignments"]:
        shifts[(t, p)] += 1
        held[(t, p)].add((pe, pos))
    people = set(entries) | set(shifts)
    assert got(case, "standby_vs_assigned") == {
        (*k, entries[k], shifts[k], len(stood[k] - held[k])) for k in people}

    per_team = defaultdict(list)
    for (t, name), n in entries.items():
        per_team[t].append((-n, name))
    top = set()
    for t, rows in per_team.items():
        for rank, (neg, name) in enumerate(sorted(rows)[:3], start=1):
            top.add((t, rank, name, -neg))
    assert got(case, "top_standby_people") == top


def test_people_and_names(case):
    aliases = case["rows"]("name_aliases")
    target = {}
    for t, alias, person in aliases:
        k = (t, bf.key(alias))
        target[k] = min(target.get(k, person), person)
    resolved = {(t, pe, pos, r, p, target.get((t, bf.key(p)), p))
                for t, pe, pos, r, d, p in case["flat"]["assignments"]}
    assert got(case, "resolve_people") == resolved
    directory = defaultdict(lambda: [set(), 0, set()])
    for t, pe, pos, r, raw, p in resolved:
        e = directory[(t, p)]
        e[0].add(pe)
        e[1] += 1
        e[2].add(r)
    assert {(t, p, a, b, n, s, tuple(roles)) for t, p, a, b, n, s, roles in got(case, "people_directory")} == {
        (t, p, min(e[0]), max(e[0]), len(e[0]), e[1], tuple(sorted(e[2]))) for (t, p), e in directory.items()}

    def fold(name):
        text = unicodedata.normalize("NFD", " ".join(name.split()).lower())
        return "".join(c for c in text if not unicodedata.combining(c))
    counts = Counter()
    for t, pe, pos, r, d, p in case["flat"]["assignments"]:
        counts[(t, p)] += 1
    for t, pe, pos, spos, d, name in case["flat"]["standby"]:
        counts[(t, name)] += 1
    groups = defaultdict(list)
    for (t, name), n in counts.items():
        groups[(t, fold(name))].append((name, n))
    expected = {(t, k, tuple(sorted(x[0] for x in v)), sum(x[1] for x in v))
                for (t, k), v in groups.items() if len(v) >= 2}
    assert {(t, k, tuple(s), n) for t, k, s, n in got(case, "alias_suggestions")} == expected


def test_swap_outcomes_and_reissue(case):
    a = case["flat"]["assignments"]
    cands = bf.candidates(a, case["flat"]["standby"], case["rows"]("role_restrictions"))
    applied = bf.apply_swaps(a, case["rows"]("swap_requests"), cands)
    counts = defaultdict(lambda: [0, 0, 0])
    for t, pe, pos, r, d, person, original, sid, status in applied:
        if status == "applied":
            counts[(t, original)][0] += 1
            counts[(t, person)][1] += 1
        elif status == "rejected":
            counts[(t, original)][2] += 1
    assert got(case, "swap_outcomes_by_person") == {(*k, *v) for k, v in counts.items()}
    per_month = defaultdict(lambda: [0, 0, set()])
    for t, pe, pos, r, d, person, original, sid, status in applied:
        m = per_month[(t, pe)]
        m[0] += status == "applied"
        m[1] += 1
        m[2].add(person)
    assert got(case, "reissue_swapped_rosters") == {
        (t, pe, per_month[(t, pe)][0], per_month[(t, pe)][1], len(per_month[(t, pe)][2])) for t, pe in case["current"]}


def test_reply_after_publication(case):
    current = case["current"]
    expected = set()
    for rid, t, p, d, at in case["rows"]("availability_replies"):
        k = (t, d.replace(day=1))
        if k in current and at > current[k][1]:
            expected.add((rid, t, k[1], p, d, at, current[k][1]))
    assert got(case, "reply_after_publication") == expected


def test_staffing_audit_and_ingest_counts(case):
    flat, rows = case["flat"], case["rows"]
    a = flat["assignments"]
    counts = defaultdict(Counter)
    for name, found in (("restricted", bf.restricted(a, rows("role_restrictions"))),
                        ("overlaps", bf.overlaps(a, rows("dept_commitments"))),
                        ("unavailable", bf.unavailable(a, rows("availability_replies"))),
                        ("away", bf.away(a, rows("absences"))),
                        ("double_booked", bf.double_bookings(a)),
                        ("gaps", bf.calendar_gaps(flat["services"], case["current"]))):
        for r in found:
            counts[(r[0], r[1])][name] += 1
    for r in bf.pending(a, rows("confirm_rules"), rows("dept_commitments")):
        counts[(r[0], r[1])]["conflicts" if r[7] == "conflict" else "to_confirm"] += 1
    for r in flat["open"]:
        counts[(r[0], r[1])]["open_slots"] += 1
    for r in got(case, "reconcile_totals"):
        counts[(r[0], r[1])]["mismatches"] += 1
    names = ["open_slots", "restricted", "overlaps", "unavailable", "away", "double_booked", "conflicts",
             "to_confirm", "gaps", "mismatches"]
    assert got(case, "staffing_audit") == {(t, pe, *[counts[(t, pe)][n] for n in names]) for t, pe in case["current"]}

    per = defaultdict(Counter)
    for name, table in (("services", "services"), ("filled", "assignments"), ("standby", "standby"),
                        ("notes", "notes"), ("load_rows", "load")):
        for r in flat[table]:
            per[(r[0], r[1])][name] += 1
    assert got(case, "ingest_roster_docs") == {
        (t, pe, v[0], v[1], per[(t, pe)]["services"], per[(t, pe)]["filled"], per[(t, pe)]["standby"],
         per[(t, pe)]["notes"], per[(t, pe)]["load_rows"]) for (t, pe), v in case["current"].items()}


def test_sketches_within_bounds(case):
    orgs = {r[0]: r[2] for r in case["rows"]("teams")}
    exact = defaultdict(set)
    for t, pe, pos, r, d, p in case["flat"]["assignments"]:
        exact[(pe, orgs.get(t))].add((t, p))
    approx = {(pe, o): n for pe, o, n in got(case, "approx_distinct_volunteers")}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        n = len(v)
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.05 * n
    shifts = sorted(_load(case).values())
    n = len(shifts)
    (cnt, p50, p90, p99), = got(case, "approx_load_quantiles")
    assert cnt == n
    import math
    for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(shifts) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
