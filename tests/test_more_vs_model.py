"""More jobs against row-by-row computations on the small folders."""

import datetime as dt
import json
from collections import Counter, defaultdict

import brute_force as bf
from conftest import got


def _load(case):
    return bf.person_load(case["flat"]["assignments"])


def _prev_month(d):
    return (d.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def _next_month(d):
    return (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def test_reconcile_totals(case):
    flat, load = case["flat"], _load(case)
    expected = set()
    for (t, pe, title, st, th, motto, loc, ds, dp, dr, dsh) in flat["header"]:
        svc = [s for s in flat["services"] if s[:2] == (t, pe)]
        slots = [a for a in flat["assignments"] if a[:2] == (t, pe)]
        computed = {"services": len(svc), "people": len({a[5] for a in slots}), "roles": 5 if svc else 0,
                    "shifts": len(slots)}
        for metric, declared in (("services", ds), ("people", dp), ("roles", dr), ("shifts", dsh)):
            if declared != computed[metric]:
                expected.add((t, pe, metric, None, declared, computed[metric]))
        typed = defaultdict(int)
        for lt, lpe, _, person, shifts, _ in flat["load"]:
            if (lt, lpe) == (t, pe):
                typed[person] += shifts
        counted = {p: n for (lt, lpe, p), n in load.items() if (lt, lpe) == (t, pe)}
        for person in set(typed) | set(counted):
            dec, com = typed.get(person), counted.get(person)
            if dec != com:
                expected.add((t, pe, "person_shifts", person, dec, com))
    assert got(case, "reconcile_totals") == expected


def test_band_mismatches(case):
    bands = bf.load_bands(_load(case))
    typed = {}
    for t, pe, pos, person, shifts, band in sorted(case["flat"]["load"], key=lambda r: r[2]):
        typed.setdefault((t, pe, person), band)
    expected = set()
    for k in set(typed) | set(bands):
        tb, cb = typed.get(k), bands[k][1] if k in bands else None
        if tb != cb:
            expected.add((*k, tb, cb))
    assert got(case, "band_mismatches") == expected


def test_missing_months(case):
    periods = defaultdict(set)
    for t, pe in case["current"]:
        periods[t].add(pe)
    expected = set()
    for t, ps in periods.items():
        m = _next_month(min(ps))
        while m < max(ps):
            if m not in ps:
                expected.add((t, m))
            m = _next_month(m)
    assert got(case, "missing_months") == expected


def test_duplicate_deliveries(case):
    by_path = defaultdict(list)
    for path, team, received, body in case["docs"]:
        by_path[path].append((team, received, body))
    expected = set()
    for path, rows in by_path.items():
        if len(rows) < 2:
            continue
        pairs = {(r[1], r[2]) for r in rows}
        expected.add((path, min(r[0] for r in rows), len(rows), len({r[1] for r in rows}),
                      len({r[2] for r in rows}), len(rows) - len(pairs), min(r[1] for r in rows),
                      max(r[1] for r in rows)))
    assert got(case, "duplicate_deliveries") == expected


def test_load_month_over_month_and_churn(case):
    load = _load(case)
    documented = set(case["current"])
    expected = set()
    for (t, pe, p), n in load.items():
        prev = _prev_month(pe)
        if (t, prev, p) in load:
            ps = load[(t, prev, p)]
        elif (t, prev) in documented:
            ps = 0
        else:
            ps = None
        expected.add((t, p, pe, n, ps, None if ps is None else n - ps))
    assert got(case, "load_month_over_month") == expected

    first = {}
    for (t, pe, p) in load:
        first[(t, p)] = min(first.get((t, p), pe), pe)
    churn = set()
    for (t, pe) in documented:
        people = {p for (lt, lpe, p) in load if (lt, lpe) == (t, pe)}
        before = {p for (lt, lpe, p) in load if (lt, lpe) == (t, _prev_month(pe))}
        churn.add((t, pe, len(people), sum(1 for p in people if first[(t, p)] == pe), len(before - people)))
    assert got(case, "volunteer_churn") == churn


def test_service_streaks(case):
    services = sorted((t, d, pe, pos) for t, pe, pos, _, _, d in case["flat"]["services"] if d is not None)
    index = {}
    counter = Counter()
    for t, d, pe, pos in services:
        counter[t] += 1
        index[(t, pe, pos)] = (counter[t], d)
    served = defaultdict(set)
    for t, pe, pos, r, d, p in case["flat"]["assignments"]:
        if (t, pe, pos) in index:
            served[(t, p)].add(index[(t, pe, pos)])
    expected = set()
    for (t, p), items in served.items():
        items = sorted(items)
        best, run = None, [items[0]]
        for it in items[1:] + [None]:
            if it is not None and it[0] == run[-1][0] + 1:
                run.append(it)
                continue
            if best is None or len(run) > len(best):
                best = run
            if it is not None:
                run = [it]
        expected.add((t, p, len(best), best[0][1], best[-1][1]))
    people = {(t, p) for t, pe, pos, r, d, p in case["flat"]["assignments"]}
    undated = {(t, p, 0, None, None) for t, p in people if (t, p) not in served}
    assert set(got(case, "service_streaks")) == expected | undated


def test_standby_pool(case):
    replies = case["rows"]("availability_replies")
    spelling = {}
    for _, t, p, d, _ in replies:
        k = (t, bf.key(p), d)
        spelling[k] = min(spelling.get(k, p), p)
    blocked = {(t, bf.key(p), d) for t, p, d, dep in case["rows"]("dept_commitments") if dep == "children"}
    leave = case["rows"]("absences")
    assigned = {(t, pe, pos, bf.key(p)) for t, pe, pos, r, d, p in case["flat"]["assignments"]}
    by_date = defaultdict(list)
    for (t, k, d), p in spelling.items():
        by_date[(t, d)].append((k, p))
    expected = set()
    for t, pe, pos, _, _, d in case["flat"]["services"]:
        if d is None:
            continue
        pool = sorted(p for k, p in by_date.get((t, d), [])
                      if (t, pe, pos, k) not in assigned and (t, k, d) not in blocked
                      and not any(at == t and bf.key(ap) == k and f <= d <= to for at, ap, f, to in leave))
        expected |= {(t, pe, pos, i, p) for i, p in enumerate(pool)}
    assert got(case, "standby_pool") == expected


def test_availability_coverage(case):
    offered = defaultdict(set)
    for _, t, p, d, _ in case["rows"]("availability_replies"):
        offered[(t, d)].add(bf.key(p))
    filled, open_ = Counter(), Counter()
    holders = defaultdict(set)
    for t, pe, pos, r, d, p in case["flat"]["assignments"]:
        filled[(t, pe, pos)] += 1
        holders[(t, pe, pos)].add(bf.key(p))
    for t, pe, pos, r, d in case["flat"]["open"]:
        open_[(t, pe, pos)] += 1
    expected = set()
    for t, pe, pos, _, _, d in case["flat"]["services"]:
        if d is None:
            continue
        names = offered.get((t, d), set())
        expected.add((t, pe, pos, d, len(names), filled[(t, pe, pos)], open_[(t, pe, pos)],
                      len(names - holders[(t, pe, pos)])))
    assert got(case, "availability_coverage") == expected


def test_candidates_for_open_slots_and_shortage(case):
    flat = case["flat"]
    restrictions = case["rows"]("role_restrictions")
    holders = defaultdict(set)
    for t, pe, pos, r, d, p in flat["assignments"]:
        holders[(t, pe, pos)].add(bf.key(p))
    standby = defaultdict(list)
    for t, pe, pos, spos, d, name in flat["standby"]:
        standby[(t, pe, pos)].append((spos, name))
    expected = set()
    for t, pe, pos, r, d in flat["open"]:
        for spos, name in standby[(t, pe, pos)]:
            barred = any(rt == t and bf.key(rp) == bf.key(name) and rr == r and (u is None or (d is not None and u >= d))
                         for rt, rp, rr, u in restrictions)
            if not barred and bf.key(name) not in holders[(t, pe, pos)]:
                expected.add((t, pe, pos, r, name, spos))
    assert got(case, "open_slot_candidates") == expected

    cands = bf.candidates(flat["assignments"], flat["standby"], restrictions)
    covered = {(t, pe, pos, r) for t, pe, pos, r, *_ in cands}
    shortage = {(t, pe, pos, r, p, len(standby[(t, pe, pos)])) for t, pe, pos, r, d, p in flat["assignments"]
                if (t, pe, pos, r) not in covered}
    assert got(case, "candidate_shortage") == shortage


def test_department_conflict_counts(case):
    booked = defaultdict(set)
    for t, p, d, dep in case["rows"]("dept_commitments"):
        booked[(t, bf.key(p), d)].add(dep)
    slots, people = defaultdict(set), defaultdict(set)
    for t, pe, pos, r, d, p in case["flat"]["assignments"]:
        for dep in booked.get((t, bf.key(p), d), ()):
            slots[(t, pe, dep)].add((pos, r))
            people[(t, pe, dep)].add(bf.key(p))
    assert got(case, "department_conflict_counts") == {(*k, len(v), len(people[k])) for k, v in slots.items()}


def test_org_rollup(case):
    orgs = {r[0]: r[2] for r in case["rows"]("teams")}
    groups = defaultdict(lambda: [0, set()])
    for t, pe, pos, r, d, p in case["flat"]["assignments"]:
        o = orgs.get(t)
        for level, k in ((0, (pe, o, t)), (1, (pe, o, None)), (2, (pe, None, None)), (3, (None, None, None))):
            g = groups[(level, *k)]
            g[0] += 1
            g[1].add((t, p))
    assert got(case, "org_rollup") == {(*k, v[0], len(v[1])) for k, v in groups.items()}


def test_revision_diff_and_history(case):
    roles = [r[1] for r in case["roles"]]
    revisions = defaultdict(set)
    for path, team, received, body in case["docs"]:
        problems, period = bf.check_body(body, set(roles))
        if period is not None and not any(s == "error" for _, _, s in problems):
            revisions[(team, period)].add((received, path, body))
    diff, history = set(), set()
    for (t, pe), revs in revisions.items():
        ordered = sorted(revs)
        states = []
        for received, path, body in ordered:
            slots = {}
            for day in json.loads(body)["dias"]:
                if day["fecha"] in {k[0] for k in slots}:
                    continue
                for r in roles:
                    slots[(day["fecha"], r)] = day["asignados"].get(r) or None
            states.append((received, {k: v for k, v in slots.items() if v is not None}))
        for (prev_at, prev), (at, cur) in zip(states, states[1:]):
            for k in set(prev) | set(cur):
                if prev.get(k) != cur.get(k):
                    diff.add((t, pe, at, prev_at, k[0], k[1], prev.get(k), cur.get(k)))
        for k in {k for _, s in states for k in s}:
            i = 0
            while i < len(states):
                person = states[i][1].get(k)
                if person is None:
                    i += 1
                    continue
                j = i
                while j + 1 < len(states) and states[j + 1][1].get(k) == person:
                    j += 1
                valid_to = states[j + 1][0] if j + 1 < len(states) else None
                history.add((t, pe, k[0], k[1], person, states[i][0], valid_to, valid_to is None))
                i = j + 1
    assert got(case, "roster_revision_diff") == diff
    assert got(case, "slot_holder_history") == history


def test_render_fragments(case):
    def esc(x):
        x = "" if x is None else x
        return (x.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
                .replace('"', "&quot;").replace("'", "&#x27;"))
    notes = {(t, pe, pos, f'      <div class="note">\n        <span class="note-label">{esc(label)}</span>\n'
              f'        <p class="note-text">{esc(text)}</p>\n      </div>')
             for t, pe, pos, label, text in case["flat"]["notes"]}
    assert got(case, "render_notes") == notes
    rows = {(t, pe, pos, f'        <div class="roster-row"><span class="roster-name">{esc(person)}</span>'
             f'<span class="roster-count{" " + esc(band) if band else ""}">{shifts}</span></div>')
            for t, pe, pos, person, shifts, band in case["flat"]["load"]}
    assert got(case, "render_load") == rows


def test_export_round_trip(case):
    """Exported documents parse back to the same flat rows."""
    from rota import entrypoints as E
    docs = E.export_schedules(case["spark"], case["root"]).collect()
    current = {(r.team_id, r.period): ("p", None, 1, r.doc) for r in docs}
    again = bf.flatten(current, case["roles"])
    for name in ("services", "assignments", "standby", "notes", "load", "header", "open"):
        assert set(again[name]) == set(case["flat"][name]), name
    for r in docs:
        problems, period = bf.check_body(r.doc, {x[1] for x in case["roles"]})
        assert period == r.period and not any(s == "error" for _, _, s in problems)
