"""Chained aliases, and swaps that follow a pattern."""

import datetime as dt
import random

from rota.operators.people import resolve_people
from rota.operators.risk import NUMERIC_FEATURES, swap_risk_model

SLOTS = "team_id bigint, period date, service_pos int, role string, service_date date, person string"


def test_aliases_are_followed_to_the_end(spark):
    aliases = spark.createDataFrame(
        [(1, "a", "b"), (1, " B", "c"), (1, "x", "y"), (1, "y", "x"), (1, "to x", "x"), (1, "ana", "Ana"), (1, "anita", "ANA"), (2, "c", "d")],
        "team_id bigint, alias string, person string")
    day = dt.date(2025, 1, 5)
    names = {"A ": "c", "b": "c", "c": "c", "x": "x", "Y": "Y", "to x": "to x", "ANA": "Ana", "Anita": "Ana", "d": "d"}
    slots = spark.createDataFrame([(1, day, i, "obs", day, n) for i, n in enumerate(names)], SLOTS)
    once = resolve_people(slots, aliases)
    assert {r.raw_person: r.person for r in once.collect()} == names
    again = resolve_people(once.drop("raw_person"), aliases)
    assert {r.raw_person: r.person for r in again.collect()} == {n: n for n in names.values()}


def test_swap_risk_finds_a_planted_pattern(spark):
    rng = random.Random(3)
    rows = []
    for month in range(12):
        for i in range(150):
            offered, given = rng.randrange(2), rng.randrange(4)
            # Made up for the test: who did not offer the day and often handed over before mostly does so again.
            swapped = int(rng.random() < (0.9 if not offered and given > 1 else 0.05))
            known = {"is_sunday": rng.randrange(2), "offered": offered, "past_given": float(given)}
            rows.append((1, dt.date(2025, month + 1, 1), i, rng.choice(["obs", "cam1"]), f"p{i}", swapped,
                         *[known.get(c, float(rng.randrange(5))) for c in NUMERIC_FEATURES]))
    types = ", ".join(f"{c} {'int' if c in ('is_sunday', 'offered') else 'double'}" for c in NUMERIC_FEATURES)
    features = spark.createDataFrame(rows, f"team_id bigint, period date, service_pos int, role string, person string, swapped int, {types}")
    later = [r for r in swap_risk_model(features).collect() if r.split == "scored"]
    kept, swapped = ([r.score for r in later if r.swapped == s] for s in (0, 1))
    right = sum((a > b) + 0.5 * (a == b) for a in swapped for b in kept) / (len(swapped) * len(kept))
    assert len(later) == 900 and right > 0.8
