"""Jobs that write tables: ingest, audit, publish, reissue and availability.

Each job reads every input row, writes with ``rota.sources.store`` so a
rerun or a restart after a stop converges to the same tables, and returns a
DataFrame describing what it wrote (read back from the written files).
Intermediate results that several writes share are materialised once with a
reliable checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.operators import availability, export, flatten, planning, quality, render, replacements, rules
from rota.operators.flatten import K, SK
from rota.plans.roster import Roster
from rota.sources import documents, files, store
from rota.session import reliable_checkpoint
from rota.sources.tables import RosterTables

ROW_COUNTS = ["services", "filled", "standby", "notes", "load_rows"]


def _month_text(period: str = "period"):
    return F.date_format(F.col(period), "yyyy-MM")


def _write_flat_tables(current: DataFrame, duty_roles: DataFrame, out: str) -> None:
    """Write the flat tables of ``current`` documents, each partitioned by period."""
    svc = flatten.services(current)
    written = {
        "header": flatten.schedule_header(current),
        "services": svc.select(*SK, "day_type", "day_text", "service_date"),
        "assignments": flatten.explode_assignments(flatten.role_grid(svc, duty_roles)),
        "standby": flatten.explode_standby(svc),
        "notes": flatten.explode_notes(current),
        "declared_load": flatten.explode_declared_load(current),
    }
    for name, df in written.items():
        store.write_table(df, f"{out}/{name}", "period")


def ingest_roster_docs(spark: SparkSession, roster: Roster, out: str) -> DataFrame:
    """Validate every delivery, quarantine rejected ones, write the current
    revision of each month as flat tables partitioned by period, and report
    per month the rows written to each table.
    """
    t = roster.tables
    rejected_deliveries(spark, t.roster_docs, f"{out}/quarantine")
    current = reliable_checkpoint(roster.current_documents)
    _write_flat_tables(current, t.duty_roles, out)

    counts = current.select(*K, "doc_path", "received_at")
    for name, column in [("services", "services"), ("assignments", "filled"), ("standby", "standby"),
                         ("notes", "notes"), ("declared_load", "load_rows")]:
        back = (store.read_table(spark, f"{out}/{name}").groupBy(*K).agg(F.count(F.lit(1)).alias(column)))
        counts = counts.join(back, K, "left")
    return counts.select(*K, "doc_path", "received_at",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ROW_COUNTS])


def validate_schedules(spark: SparkSession, roster_docs: DataFrame, duty_roles: DataFrame, out: str) -> DataFrame:
    """Every problem of every delivery; rejected deliveries are kept with text and reasons in the table at ``out``."""
    checked = documents.check_deliveries(roster_docs)
    # Both results need the problems of all deliveries, but only the text of rejected ones.
    checked = reliable_checkpoint(checked.withColumn("body", F.when(~F.col("is_valid"), F.col("body"))))
    store.write_table(documents.rejected_deliveries(checked), out, "received_on")
    return documents.found_problems(checked, duty_roles)


def rejected_deliveries(spark: SparkSession, roster_docs: DataFrame, out: str) -> DataFrame:
    """Write rejected deliveries with text and reasons to the table at ``out``, by day of arrival."""
    rejected = documents.rejected_deliveries(documents.check_deliveries(roster_docs))
    store.write_table(rejected, out, "received_on")
    return store.read_table(spark, out).drop("received_on")


def import_month_files(spark: SparkSession, folder: str, duty_roles: DataFrame, out: str) -> DataFrame:
    """Load the month files below ``folder`` into flat tables, and report on each file.

    Rejected files are kept with their reasons in ``quarantine``. Of two files
    naming the same team and month, the tables take the one changed last; the
    report counts the rows of each.
    """
    checked = reliable_checkpoint(documents.check_deliveries(files.read_month_files(spark, folder)))
    store.write_table(documents.rejected_deliveries(checked), f"{out}/quarantine", "received_on")
    _write_flat_tables(reliable_checkpoint(documents.latest_documents(checked)), duty_roles, out)
    parsed = checked.withColumn("doc", F.when(F.col("is_valid"), F.from_json("body", documents.DOC_DDL)))
    loaded = lambda c: F.when(F.col("is_valid"), F.col(c)).alias(c)
    return flatten.row_counts(parsed, duty_roles).select(
        "doc_path", "team_id", F.when(F.col("is_valid"), "loaded").otherwise("rejected").alias("status"),
        *[loaded(c) for c in ("period", *ROW_COUNTS)])


def staffing_audit_parts(roster: Roster) -> dict[str, DataFrame]:
    return {
        "open_slots": roster.open_slots,
        "restricted": roster.restricted,
        "overlaps": roster.overlaps,
        "unavailable": roster.unavailable,
        "away": roster.away,
        "double_booked": roster.double_booked,
        "conflicts": roster.pending.filter(F.col("status") == rules.CONFLICT),
        "to_confirm": roster.pending.filter(F.col("status") == rules.TO_CONFIRM),
        "gaps": quality.calendar_gaps(roster.current_documents),
        "mismatches": quality.reconcile_totals(roster.current_documents, roster.tables.duty_roles),
    }


def staffing_audit(spark: SparkSession, roster: Roster, out: str) -> DataFrame:
    """Count every kind of finding per current month and write the audit
    table partitioned by period."""
    audit = quality.staffing_audit(roster.current_revisions, staffing_audit_parts(roster))
    store.write_table(audit, out, "period")
    return store.read_table(spark, out).select(*K, *quality.AUDIT_COUNTS)


def monthly_reports(roster: Roster) -> DataFrame:
    """One HTML page per current month: team_id, period, title, html."""
    return render.render_reports(roster.current_documents, roster.tables.duty_roles)


def publish_monthly_reports(spark: SparkSession, roster: Roster, out: str) -> DataFrame:
    """Write each month's page as month=<yyyy-mm>/team_id=<n>.html, replacing
    earlier pages of the same months, and list what was written."""
    path = F.format_string("month=%s/team_id=%d.html", _month_text(), "team_id")
    pages = reliable_checkpoint(monthly_reports(roster).withColumn("path", path))
    files.write_files(pages.select("path", F.col("html").alias("content")), out)
    return pages.select(*K, "title", F.concat(F.lit(out.rstrip("/") + "/"), "path").alias("path"),
                        F.length("html").cast("bigint").alias("chars"))


def export_documents(roster: Roster, grid: DataFrame | None = None) -> DataFrame:
    return export.export_schedules(roster.header, roster.services, grid if grid is not None else roster.grid,
                                   roster.standby, roster.notes, roster.declared_load)


def write_documents(docs: DataFrame, out: str) -> None:
    """One JSON document per team and month, as team_id=<n>/<yyyy>-<mm>.json."""
    path = F.format_string("team_id=%d/%s.json", "team_id", _month_text())
    files.write_files(docs.select(path.alias("path"), F.col("doc").alias("content")), out)


def export_schedules(spark: SparkSession, roster: Roster, out: str) -> DataFrame:
    docs = reliable_checkpoint(export_documents(roster))
    write_documents(docs, out)
    return docs


def reissue_swapped_rosters(spark: SparkSession, roster: Roster, out: str) -> DataFrame:
    """Apply reported swaps, write the updated assignments of months that
    changed, re-export those months, and summarise every current month."""
    t = roster.tables
    applied = reliable_checkpoint(replacements.apply_replacements(roster.services, t.duty_roles, t.swap_requests, t.role_restrictions))
    summary = replacements.reissue_summary(applied, roster.current_revisions)
    changed_months = summary.filter(F.col("changed") > 0).select(*K)
    updated = applied.join(changed_months, K, "left_semi")
    store.write_table(updated, f"{out}/assignments", "period")
    new_grid = (roster.grid.drop("person")
                .join(updated.select(*SK, "role", "person"), [*SK, "role"], "left")
                .join(changed_months, K, "left_semi"))
    docs = export.export_schedules(roster.header.join(changed_months, K, "left_semi"), roster.services,
                                   new_grid.select(*SK, "service_date", "role_pos", "role", "label", "css",
                                                   "person"),
                                   roster.standby, roster.notes, roster.declared_load)
    write_documents(docs, f"{out}/documents")
    return summary


def availability_upsert(spark: SparkSession, replies: DataFrame, path: str) -> DataFrame:
    """Merge survey replies into the availability table at ``path``.

    The table is partitioned by service month. Rows recomputed from the
    replies replace stored rows of the same (team, name, date); other stored
    rows stay. Only months that the replies name are written anew.
    """
    fresh = availability.availability_upsert(replies).withColumn("month", F.trunc("service_date", "month"))
    months = store.part_names(replies.select(F.trunc("service_date", "month").alias("month")), "month")
    existing = store.read_table(spark, path, months)
    store.write_table(availability.merge_availability(existing, fresh), path, "month", months)
    return store.read_table(spark, path)


def draft_rosters(spark: SparkSession, t: RosterTables, out: str) -> DataFrame:
    """Draft every surveyed month and write the drafts by month, replacing earlier ones."""
    people = rules.person_rules(t.role_restrictions, t.dept_commitments, None, t.absences, t.confirm_rules)
    eligible = reliable_checkpoint(planning.eligible_people(t.availability_replies, t.duty_roles, people))
    store.write_table(planning.draft_rosters(t.availability_replies, t.duty_roles, eligible), out, "period")
    return store.read_table(spark, out)


def repair_rosters(spark: SparkSession, roster: Roster, out: str) -> DataFrame:
    """Refill open and rule-breaking slots; write all assignments of the months that change."""
    refill = reliable_checkpoint(planning.slots_to_refill(roster.grid, roster.violations))
    repairs = reliable_checkpoint(planning.repair_rosters(refill, roster.assignments, roster.standby, roster.person_rules))
    store.write_table(planning.repaired_assignments(roster.grid, repairs), out, "period")
    return repairs
