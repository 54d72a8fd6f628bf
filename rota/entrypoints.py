"""One function per job, each taking (spark, folder of input tables).

Every function reads the whole input tables under ``root`` and returns a
lazy DataFrame; nothing is collected. These are the names a scheduler or a
notebook calls; the logic lives in ``rota.operators``, ``rota.sources`` and
``rota.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rota.operators import (availability, flatten, history, people, planning, quality, render, replacements,
                            revisions, risk, workload)
from rota.plans import jobs
from rota.plans.roster import Roster
from rota.sources import documents, store
from rota.sources.tables import RosterTables
from rota.streaming import jobs as streams
from rota.session import reliable_checkpoint

ROLE_COLUMNS = ["obs", "cam1", "cam2", "proy1", "proy2"]


# --- documents -----------------------------------------------------------------

def validate_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Every problem of every delivered month document, with its severity; rejected ones are kept in a table."""
    t = RosterTables(spark, root)
    return jobs.validate_schedules(spark, t.roster_docs, t.duty_roles, store.output_dir(spark, "quarantine"))


def current_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The delivery that counts for each team and month."""
    return Roster(spark, root).current_revisions


def rejected_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Rejected documents with text, reasons and when a valid one followed; also kept as a table."""
    return jobs.rejected_deliveries(spark, RosterTables(spark, root).roster_docs, store.output_dir(spark, "quarantine"))


# --- flattened tables ------------------------------------------------------------

def schedule_header(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).header


def explode_services(spark: SparkSession, root: str) -> DataFrame:
    return flatten.explode_services(Roster(spark, root).services)


def classify_services(spark: SparkSession, root: str) -> DataFrame:
    return flatten.classify_services(Roster(spark, root).services)


def service_dates(spark: SparkSession, root: str) -> DataFrame:
    return flatten.service_dates(Roster(spark, root).services)


def service_times(spark: SparkSession, root: str) -> DataFrame:
    return flatten.service_times(Roster(spark, root).services)


def explode_assignments(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).assignments


def explode_standby(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).standby


def explode_notes(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).notes


def explode_declared_load(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).declared_load


def open_slots(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).open_slots


def role_grid(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).grid.select(
        "team_id", "period", "service_pos", "role_pos", "role", "label", "css", "person")


def role_matrix(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    return flatten.role_matrix(r.services, r.tables.duty_roles, ROLE_COLUMNS)


def standby_lists(spark: SparkSession, root: str) -> DataFrame:
    return flatten.standby_lists(Roster(spark, root).services)


def schedule_stats(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).stats


# --- workloads -------------------------------------------------------------------

def person_load(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).load


def load_bands(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).bands


def ranked_load(spark: SparkSession, root: str) -> DataFrame:
    return workload.ranked_load(Roster(spark, root).bands)


def load_fairness(spark: SparkSession, root: str) -> DataFrame:
    return workload.load_fairness(Roster(spark, root).load)


# --- rules -------------------------------------------------------------------------

def restricted_assignments(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).restricted


def overlap_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).overlaps


def unavailable_assignments(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).unavailable


def absence_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).away


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).double_booked


def pending_confirmations(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).pending


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return Roster(spark, root).violations


# --- quality checks ----------------------------------------------------------------

def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    return quality.reconcile_totals(r.current_documents, r.tables.duty_roles)


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.calendar_gaps(Roster(spark, root).current_documents)


def band_mismatches(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root, shared=True)
    return quality.band_mismatches(r.declared_load, r.bands)


def missing_months(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_months(Roster(spark, root).current_revisions)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_deliveries(RosterTables(spark, root).roster_docs)


def staffing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit counts per current month, written to a table partitioned by period."""
    return jobs.staffing_audit(spark, Roster(spark, root, shared=True), store.output_dir(spark, "staffing_audit"))


# --- replacements --------------------------------------------------------------------

def _candidates(r: Roster) -> DataFrame:
    return replacements.replacement_candidates(r.services, r.tables.duty_roles, r.tables.role_restrictions)


def _applied(r: Roster) -> DataFrame:
    return replacements.apply_replacements(r.services, r.tables.duty_roles, r.tables.swap_requests, r.tables.role_restrictions)


def replacement_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(Roster(spark, root))


def apply_replacements(spark: SparkSession, root: str) -> DataFrame:
    return _applied(Roster(spark, root))


def candidate_shortage(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root, shared=True)
    return replacements.candidate_shortage(r.assignments, _candidates(r), r.services)


def open_slot_candidates(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    return replacements.open_slot_candidates(r.services, r.tables.duty_roles, r.tables.role_restrictions)


def swap_outcomes_by_person(spark: SparkSession, root: str) -> DataFrame:
    return replacements.swap_outcomes_by_person(_applied(Roster(spark, root, shared=True)))


def reissue_swapped_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Swap outcomes per month; writes updated assignments and documents."""
    return jobs.reissue_swapped_rosters(spark, Roster(spark, root, shared=True), store.output_dir(spark, "reissued"))


def swap_chains_report(spark: SparkSession, root: str) -> DataFrame:
    """Swaps whose replacement handed on a slot later that month: unstable slots."""
    t = RosterTables(spark, root)
    return replacements.swap_chains(t.swap_requests, t.swap_followups)


def volunteer_agendas(spark: SparkSession, root: str) -> DataFrame:
    """Each volunteer's dates, times and roles of a month after swaps, ready to send."""
    r = Roster(spark, root, shared=True)
    slots = people.with_known_names(_applied(r), r.tables.name_aliases)
    return people.volunteer_agendas(slots, r.services, r.tables.duty_roles)


# --- planning ------------------------------------------------------------------------

def role_coverage_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Services for which too few people offered before the month began, to recruit in time."""
    t = RosterTables(spark, root)
    return planning.role_coverage_forecast(t.availability_replies, t.duty_roles)


def availability_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How likely each person is to offer each service of the team's latest month."""
    return planning.availability_forecast(RosterTables(spark, root).availability_replies)


def draft_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Rosters drafted from the survey and the staffing rules; also written by month."""
    return jobs.draft_rosters(spark, RosterTables(spark, root), store.output_dir(spark, "drafts"))


def repair_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Open and rule-breaking slots with a helper from the day's standby list."""
    return jobs.repair_rosters(spark, Roster(spark, root, shared=True), store.output_dir(spark, "repaired"))


# --- availability --------------------------------------------------------------------

def availability_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current availability per team, name and date, merged into a table."""
    t = RosterTables(spark, root)
    table = jobs.availability_upsert(spark, t.availability_replies, store.output_dir(spark, "availability"))
    return table.select("team_id", "person", "service_date", "answered_at", "reply_id", "replies")


def late_replies(spark: SparkSession, root: str) -> DataFrame:
    return availability.late_replies(RosterTables(spark, root).availability_replies)


def availability_coverage(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root, shared=True)
    return availability.availability_coverage(r.services, r.grid, r.tables.availability_replies)


def reply_after_publication(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    return availability.reply_after_publication(r.tables.availability_replies, r.current_revisions)


def standby_pool(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    t = r.tables
    return availability.standby_pool(r.services, t.duty_roles, t.availability_replies, t.dept_commitments,
                                     t.absences)


# --- history and roll-ups ------------------------------------------------------------

def person_load_history(spark: SparkSession, root: str) -> DataFrame:
    return history.person_load_history(Roster(spark, root).load)


def load_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root, shared=True)
    return history.load_month_over_month(r.load, r.current_revisions)


def role_experience(spark: SparkSession, root: str) -> DataFrame:
    return history.role_experience(Roster(spark, root).assignments)


def service_streaks(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root, shared=True)
    return history.service_streaks(r.services, r.assignments)


def standby_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """Each person's longest wait on standby without a slot, to find people being overlooked."""
    r = Roster(spark, root, shared=True)
    known = lambda df: people.with_known_names(df, r.tables.name_aliases)
    return history.standby_fatigue(r.services, known(r.standby), known(r.assignments))


def standby_vs_assigned(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root, shared=True)
    return history.standby_vs_assigned(r.standby, r.assignments)


def volunteer_churn(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root, shared=True)
    return history.volunteer_churn(r.load, r.current_revisions)


def top_standby_people(spark: SparkSession, root: str) -> DataFrame:
    return history.top_standby_people(Roster(spark, root).standby)


def sunday_thursday_split(spark: SparkSession, root: str) -> DataFrame:
    return history.sunday_thursday_split(Roster(spark, root).assignments)


def department_conflict_counts(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    return history.department_conflict_counts(r.assignments, r.tables.dept_commitments)


def org_rollup(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    return history.org_rollup(r.assignments, r.tables.teams)


def approx_distinct_volunteers(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    return history.approx_distinct_volunteers(r.assignments, r.tables.teams)


def approx_load_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return history.approx_load_quantiles(Roster(spark, root).load)


# --- people and names ----------------------------------------------------------------

def resolve_people(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    return people.resolve_people(r.assignments, r.tables.name_aliases).select(
        "team_id", "period", "service_pos", "role", "raw_person", "person")


def people_directory(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    return people.people_directory(people.resolve_people(r.assignments, r.tables.name_aliases))


def alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root, shared=True)
    return people.alias_suggestions(r.assignments, r.standby)


def alias_closure(spark: SparkSession, root: str) -> DataFrame:
    return people.alias_closure(spark, RosterTables(spark, root).name_aliases)


# --- revisions -----------------------------------------------------------------------

def roster_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    t = RosterTables(spark, root)
    return revisions.roster_revision_diff(documents.valid_revisions(t.roster_docs), t.duty_roles)


def slot_holder_history(spark: SparkSession, root: str) -> DataFrame:
    t = RosterTables(spark, root)
    return revisions.slot_holder_history(documents.valid_revisions(t.roster_docs), t.duty_roles)


# --- reports and documents -----------------------------------------------------------

def render_notes(spark: SparkSession, root: str) -> DataFrame:
    return render.render_notes(Roster(spark, root).notes)


def render_load(spark: SparkSession, root: str) -> DataFrame:
    return render.render_load(Roster(spark, root).declared_load)


def render_services(spark: SparkSession, root: str) -> DataFrame:
    r = Roster(spark, root)
    return render.render_services(r.services, r.tables.duty_roles)


def report_summary(spark: SparkSession, root: str) -> DataFrame:
    return render.report_summary(jobs.monthly_reports(Roster(spark, root)))


def publish_monthly_reports(spark: SparkSession, root: str) -> DataFrame:
    """Pages written per month; returns their paths and sizes."""
    return jobs.publish_monthly_reports(spark, Roster(spark, root), store.output_dir(spark, "reports"))


def export_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Month documents rebuilt from the flat tables; also written per team and month."""
    return jobs.export_schedules(spark, Roster(spark, root, shared=True), store.output_dir(spark, "documents"))


def ingest_roster_docs(spark: SparkSession, root: str) -> DataFrame:
    """Per current month, the rows written to each flat table."""
    return jobs.ingest_roster_docs(spark, Roster(spark, root), store.output_dir(spark, "ingested"))


# --- streams -------------------------------------------------------------------------

def stream_roster_docs(spark: SparkSession, root: str) -> DataFrame:
    """Current revision per team and month, kept by a stream over deliveries."""
    return streams.stream_roster_docs(spark, root, store.output_dir(spark, "streams/roster_docs"))


def stream_availability(spark: SparkSession, root: str) -> DataFrame:
    """Current availability per team, name and date, kept by a stream over replies."""
    return streams.stream_availability(spark, root, store.output_dir(spark, "streams/availability"))


def stream_swap_status(spark: SparkSession, root: str) -> DataFrame:
    """Slot holders and swap outcomes, kept by a stream over swap requests."""
    return streams.stream_swap_status(spark, root, store.output_dir(spark, "streams/swaps"))


def stream_violation_feed(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of current revisions, kept by a stream over deliveries."""
    return streams.stream_violation_feed(spark, root, store.output_dir(spark, "streams/violations"))


def stream_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per arrival day and how many were late, kept by a stream."""
    return streams.stream_arrival_lateness(spark, root, store.output_dir(spark, "streams/lateness"))


# --- swap risk -----------------------------------------------------------------------

def swap_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Per filled slot: whether it ended up swapped and the model's risk score."""
    r = Roster(spark, root, shared=True)
    features = reliable_checkpoint(risk.slot_features(_applied(r), r.services, r.tables.availability_replies))
    return risk.swap_risk_model(features)
