"""Planning, repair, follow-up and file jobs against row-by-row computations."""

import calendar
import datetime as dt
import json
import time
from collections import Counter, defaultdict
from itertools import groupby

import brute_force as bf
import pyarrow as pa
from conftest import got

from rota import entrypoints as E
from rota.plans import jobs


def meeting_days(first):
    days = [first.replace(day=n) for n in range(1, calendar.monthrange(first.year, first.month)[1] + 1)]
    return [d for d in days if d.isoweekday() in (4, 7)]


def rules(case):
    """Whether a person may take a role on a day, by every rule but the survey."""
    trained, booked, leave, check = defaultdict(list), defaultdict(set), defaultdict(list), defaultdict(set)
    for t, p, role, until in case["rows"]("role_restrictions"):
        trained[t, bf.key(p), role].append(until)
    for t, p, day, department in case["rows"]("dept_commitments"):
        booked[t, bf.key(p), day].add(department)
    for t, p, first, last in case["rows"]("absences"):
        leave[t, bf.key(p)].append((first, last))
    for t, p, department in case["rows"]("confirm_rules"):
        check[t, bf.key(p)].add(department)

    def may(t, name, day, role):
        return not (any(u is None or (day is not None and u >= day) for u in trained.get((t, name, role), ()))
                    or booked.get((t, name, day), set()) & ({"children"} | check.get((t, name), set()))
                    or day is not None and any(a <= day <= b for a, b in leave.get((t, name), ())))
    return may


def most_filled(options):
    """The most slots that different people can fill, by following every reachable set of slots."""
    reached = {0}
    for name in set().union(*options):
        able = [1 << i for i, names in enumerate(options) if name in names]
        reached |= {m | bit for m in reached for bit in able if not m & bit}
    return max(m.bit_count() for m in reached)


def test_draft_rosters(case):
    may, offered = rules(case), defaultdict(dict)
    for _, t, p, day, _ in case["rows"]("availability_replies"):
        offered[t, day].setdefault(bf.key(p), set()).add(p)
    roles = [r[1] for r in case["roles"]]
    drafts = {(t, d, r): (pe, p, n) for t, pe, d, r, p, n in got(case, "draft_rosters")}
    months = {(t, d.replace(day=1)) for t, d in offered}
    assert set(drafts) == {(t, d, r) for t, m in months for d in meeting_days(m) for r in roles}
    for t, month in months:
        days = {d: [{n for n in offered.get((t, d), ()) if may(t, n, d, r)} for r in roles] for d in meeting_days(month)}
        people = {d: [drafts[t, d, r][1] for r in roles] for d in days}
        shifts = Counter(bf.key(p) for names in people.values() for p in names if p)
        for d, options in days.items():
            names = [bf.key(p) for p in people[d]]
            filled = [n for n in names if n]
            assert len(set(filled)) == len(filled) == most_filled(options)
            for role, name, person, able in zip(roles, names, people[d], options):
                assert drafts[t, d, role][0] == month and drafts[t, d, role][2] == len(able)
                if name:
                    assert name in able and person in offered[t, d][name]
                    assert not any(shifts[n] <= shifts[name] - 2 for n in able - set(names))


def test_repair_rosters(case):
    flat, may = case["flat"], rules(case)
    replies = {(t, bf.key(p), d) for _, t, p, d, _ in case["rows"]("availability_replies")}
    order = {r[1]: r[0] for r in case["roles"]}
    broken = defaultdict(set)
    for t, pe, pos, _, role, person, rule in got(case, "rule_violations"):
        broken[t, pe, pos, role, person].add(rule)
    refill = {(t, pe, pos, r): None for t, pe, pos, r, _ in flat["open"]}
    kept = set()
    for (t, pe, pos, role, person), found in sorted(broken.items(), key=lambda b: order[b[0][3]]):
        if found == {"double_booking"} and (t, pe, pos, person) not in kept:
            kept.add((t, pe, pos, person))
        else:
            refill[t, pe, pos, role] = person
    waiting, holders = defaultdict(dict), defaultdict(set)
    for t, pe, pos, _, day, name in flat["standby"]:
        waiting[t, pe, pos].setdefault(bf.key(name), set()).add(name)
    for t, pe, pos, _, _, person in flat["assignments"]:
        holders[t, pe, pos].add(bf.key(person))
    found = sorted(got(case, "repair_rosters"), key=lambda r: r[:4])
    assert {r[:4]: r[5] for r in found} == refill and len(found) == len(refill)
    for service, slots in groupby(found, key=lambda r: r[:3]):
        t, names, options = service[0], [], []
        for _, _, _, role, day, _, new, helpers in slots:
            able = {n for n in waiting[service] if n not in holders[service] and may(t, n, day, role)
                    and (day is None or (t, n, day) in replies)}
            assert helpers == len(able)
            assert new is None or (bf.key(new) in able and new in waiting[service][bf.key(new)])
            options.append(able)
            names += [bf.key(new)] if new is not None else []
        assert len(set(names)) == len(names) == most_filled(options)


def test_role_coverage_forecast(case):
    offers, months = defaultdict(set), set()
    for _, t, p, day, answered in case["rows"]("availability_replies"):
        if answered.date() < day.replace(day=1):
            offers[t, day].add(bf.key(p))
            months.add((t, day.replace(day=1)))
    need = len(case["roles"])
    assert got(case, "role_coverage_forecast") == {
        (t, m, d, n, need, need - n) for t, m in months for d in meeting_days(m) if (n := len(offers.get((t, d), ()))) < need}


def test_availability_forecast(case):
    offers, latest = defaultdict(set), {}
    for _, t, p, day, _ in case["rows"]("availability_replies"):
        offers[t, bf.key(p)].add(day)
        latest[t] = max(latest.get(t, day), day)
    first = {t: d.replace(day=1) for t, d in latest.items()}
    rows = got(case, "availability_forecast")
    assert {(t, p, d, o) for t, p, d, _, o in rows} == {
        (t, p, d, d in days) for (t, p), days in offers.items() if min(days) < first[t] for d in meeting_days(first[t])}
    yes, no = ([r[3] for r in rows if r[4] is known] for known in (True, False))
    assert all(0 <= r[3] <= 1 for r in rows)
    assert sum((y > n) + (y == n) / 2 for y in yes for n in no) >= 0.65 * len(yes) * len(no)
    assert abs(sum(yes + no) - len(yes)) <= 0.05 * len(rows)


def test_standby_fatigue(case):
    flat = case["flat"]
    alias = {(t, bf.key(a)): p for t, a, p in case["rows"]("name_aliases")}
    known = lambda t, p: alias.get((t, bf.key(p)), p)
    listed, served, ever, services = defaultdict(set), defaultdict(set), set(), defaultdict(list)
    for t, pe, pos, _, _, p in flat["standby"]:
        listed[t, pe, pos].add(known(t, p))
    for t, pe, pos, _, _, p in flat["assignments"]:
        served[t, pe, pos].add(known(t, p))
        ever.add((t, known(t, p)))
    for t, pe, pos, _, _, day in flat["services"]:
        if day is not None:
            services[t].append((day, pe, pos))
    expected = set()
    for t, dates in services.items():
        runs, best = {}, {}
        for day, pe, pos in sorted(dates):
            waits = listed[t, pe, pos] - served[t, pe, pos]
            runs = {p: (runs[p][0] + 1, runs[p][1], day) if p in runs else (1, day, day) for p in waits}
            for p, run in runs.items():
                if run[0] > best.get(p, (0,))[0]:
                    best[p] = run
        expected |= {(t, p, *run, (t, p) in ever) for p, run in best.items()}
    assert got(case, "standby_fatigue") == expected


def test_swap_chains_report(case):
    swaps = case["rows"]("swap_requests")
    left = defaultdict(set)
    for _, t, day, role, giver, _, at in swaps + case["rows"]("swap_followups"):
        left[t, day.replace(day=1), bf.key(giver)].add((day, at, role))
    expected = set()
    for i, t, day, role, _, taker, at in swaps:
        later = {(d, r) for d, a, r in left[t, day.replace(day=1), bf.key(taker)] if d > day or (d == day and a > at)}
        if later:
            expected.add((i, t, day, role, taker, len(later), (day, role) in later))
    assert got(case, "swap_chains_report") == expected


def test_volunteer_agendas(case):
    alias = {(t, bf.key(a)): p for t, a, p in case["rows"]("name_aliases")}
    days = {(t, pe, pos): text for t, pe, pos, _, text, _ in case["flat"]["services"]}
    times = {r[:3]: r[4] for r in got(case, "service_times")}
    labels = {r[1]: (r[0], r[2]) for r in case["roles"]}
    duties = defaultdict(list)
    for t, pe, pos, role, day, person, *_ in got(case, "apply_replacements"):
        text = f"{day or days[t, pe, pos]} {times[t, pe, pos]} {labels[role][1]}"
        duties[t, pe, alias.get((t, bf.key(person)), person)].append((day or dt.date.max, pos, labels[role][0], text))
    assert got(case, "volunteer_agendas") == {
        (*k, tuple(d[-1] for d in sorted(v)), len(v)) for k, v in duties.items()}


def test_rejected_deliveries(case):
    errors = defaultdict(set)
    for path, at, _, field, problem, severity in got(case, "validate_schedules"):
        if severity == "error":
            errors[path, at].add(f"{field} {problem}")
    valid = defaultdict(list)
    for path, _, at, _ in case["docs"]:
        if (path, at) not in errors:
            valid[path].append(at)
    assert got(case, "rejected_deliveries") == {
        (path, at, t, body, tuple(sorted(errors[path, at])), min((v for v in valid[path] if v > at), default=None))
        for path, t, at, body in case["docs"] if (path, at) in errors}


def test_exported_month_files_load_again(case, tmp_path):
    spark, flat = case["spark"], case["flat"]
    folder = str(tmp_path / "month files")
    jobs.write_documents(E.export_schedules(spark, case["root"]), folder)
    # Made-up broken files: text that ends too early, nothing at all, and a file outside any team folder.
    (tmp_path / "month files/team_id=1").mkdir(exist_ok=True)
    for name, text in {"team_id=1/1999-01.json": '{"meta": ', "team_id=1/1999-02.json": "", "loose.json": "[]"}.items():
        (tmp_path / "month files" / name).write_text(text)
    count = lambda name: Counter(r[:2] for r in flat[name])
    sizes = [count(n) for n in ("services", "assignments", "standby", "notes", "load")]
    expected = {(f"team_id={t}/{pe:%Y-%m}.json", t, "loaded", pe, *(s[t, pe] for s in sizes)) for t, pe in case["current"]}
    for name, team in {"team_id=1/1999-01.json": 1, "team_id=1/1999-02.json": 1, "loose.json": None}.items():
        expected.add((name, team, "rejected", *[None] * 6))
    loaded = jobs.import_month_files(spark, folder, spark.read.parquet(f"{case['root']}/duty_roles.parquet"), str(tmp_path / "out"))
    assert {tuple(r) for r in loaded.collect()} == expected
