"""Pages, summaries, risk scores and rerun safety of the writing jobs."""

import glob
import os
import tempfile

import pytest

from rota import entrypoints as E
from rota.plans import jobs
from rota.plans.roster import Roster
from rota.sources import store


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_pages_and_summary(spark, root):
    r = Roster(spark, root)
    pages = jobs.monthly_reports(r).collect()
    assert len(pages) == r.current_revisions.count()
    summary = {(s.team_id, s.period): s for s in E.report_summary(spark, root).collect()}
    for p in pages:
        assert p.html.startswith("<!DOCTYPE html>") and p.html.endswith("</html>")
        s = summary[(p.team_id, p.period)]
        assert s.chars == len(p.html) and s.title == p.title and f"{s.chars:,}" in s.message


def test_publish_and_ingest_rerun_write_the_same(spark, root):
    out = tempfile.mkdtemp(prefix="rota-jobs-")
    first = sorted(tuple(r) for r in jobs.publish_monthly_reports(spark, Roster(spark, root), out).collect())
    files = sorted(glob.glob(f"{out}/month=*/team_id=*"))
    again = sorted(tuple(r) for r in jobs.publish_monthly_reports(spark, Roster(spark, root), out).collect())
    assert first == again and len(files) == len(first) > 0
    # A rerun replaces each page; it never adds a second one beside it.
    assert len(glob.glob(f"{out}/month=*/team_id=*")) == len(files)

    ingest_out = tempfile.mkdtemp(prefix="rota-ingest-")
    once = sorted(tuple(r) for r in jobs.ingest_roster_docs(spark, Roster(spark, root), ingest_out).collect())
    twice = sorted(tuple(r) for r in jobs.ingest_roster_docs(spark, Roster(spark, root), ingest_out).collect())
    assert once == twice
    assert store.read_table(spark, f"{ingest_out}/assignments").count() == sum(r[5] for r in once)


def test_swap_risk_scores_every_filled_slot_and_is_calibrated_on_later_months(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    scored = E.swap_risk_model(spark, root)
    rows = scored.collect()
    assert len(rows) == E.explode_assignments(spark, root).count()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert {r.split for r in rows} == {"train", "scored"}
    held_out = [r for r in rows if r.split == "scored"]
    rate = sum(r.swapped for r in held_out) / len(held_out)
    mean_score = sum(r.score for r in held_out) / len(held_out)
    assert abs(rate - mean_score) < 0.05
