"""Plan shapes every job must keep, whatever the data size."""

import inspect
import os
import re

import pytest

from rota import entrypoints as E

JOBS = [n for n, f in inspect.getmembers(E, inspect.isfunction) if f.__module__ == E.__name__ and not n.startswith("_")]
# Jobs that write or stream run actions while they are built; their plans
# are covered by the jobs they are made of.
SKIPPED = {n for n in JOBS if n.startswith("stream_")} | {
    "ingest_roster_docs", "staffing_audit", "publish_monthly_reports", "export_schedules",
    "reissue_swapped_rosters", "availability_upsert", "swap_risk_model", "alias_closure"}
PYTHON_UDF_ALLOWED = {"alias_suggestions"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIPPED))
def test_plan_has_no_cartesian_product_or_row_udf(spark, data_root, name):
    df = getattr(E, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_UDF_ALLOWED:
        assert "ArrowEvalPython" not in plan
    # Nested-loop joins only attach a global aggregate's single row: every
    # identity broadcast (their build side) sits directly on keys=[].
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "BroadcastExchange IdentityBroadcastMode" in line:
            assert "keys=[]" in lines[i + 1], lines[i + 1]


@pytest.mark.parametrize("name", ["person_load", "ranked_load", "load_bands", "schedule_stats",
                                  "explode_assignments", "role_matrix", "render_services", "report_summary", "calendar_gaps",
                                  "reconcile_totals"])
def test_monthly_work_needs_one_hash_shuffle(spark, data_root, name):
    """After picking current revisions by (team, month), per-month jobs add
    no shuffle of their own and keep no documents in the checkpoint folder."""
    df = getattr(E, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan
    hashed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(hashed) == 1 and hashed[0].startswith("team_id") and "period" in hashed[0]


def test_slots_meet_the_rules_of_their_holders_in_one_join(spark, data_root):
    plan = E.rule_violations(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and len(re.findall("Join LeftOuter|Join LeftSemi|Join LeftAnti", plan)) == 1
