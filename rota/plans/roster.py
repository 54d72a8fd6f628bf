"""Lazy composition of the roster tables from one folder of inputs.

``Roster`` builds each derived DataFrame once per instance and hands the
same object to every consumer, so a query that reads, say, both services
and assignments shares one scan, one validation and one current-revision
shuffle (Spark reuses the identical exchange).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rota.operators import flatten, rules, workload
from rota.sources import documents
from rota.session import reliable_checkpoint
from rota.sources.tables import RosterTables


class Roster:
    def __init__(self, spark: SparkSession, root: str, current_documents: DataFrame | None = None,
                 shared: bool = False):
        """``current_documents`` replaces the revisions picked from
        ``roster_docs``, e.g. the documents of one streamed batch.

        ``shared`` is for jobs that read the documents along several branches
        (every rule, say): the current documents are then validated once and
        kept with a reliable checkpoint in the session's checkpoint folder,
        instead of being recomputed per branch. The checkpoint keeps their
        (team, month) partitioning, so later aggregates add no shuffle.
        """
        self.spark = spark
        self.tables = RosterTables(spark, root)
        self.shared = shared
        if current_documents is not None:
            self.__dict__["current_documents"] = current_documents

    # documents
    @cached_property
    def current_documents(self) -> DataFrame:
        docs = documents.current_documents(self.tables.roster_docs)
        if self.shared:
            return reliable_checkpoint(docs)
        return docs

    @cached_property
    def current_revisions(self) -> DataFrame:
        if self.shared:
            return self.current_documents.select("team_id", "period", "doc_path", "received_at", "deliveries")
        return documents.current_revisions(self.tables.roster_docs)

    # flattened tables
    @cached_property
    def services(self) -> DataFrame:
        return flatten.services(self.current_documents)

    @cached_property
    def grid(self) -> DataFrame:
        return flatten.role_grid(self.services, self.tables.duty_roles)

    @cached_property
    def assignments(self) -> DataFrame:
        return flatten.explode_assignments(self.grid)

    @cached_property
    def open_slots(self) -> DataFrame:
        return flatten.open_slots(self.grid)

    @cached_property
    def standby(self) -> DataFrame:
        return flatten.explode_standby(self.services)

    @cached_property
    def notes(self) -> DataFrame:
        return flatten.explode_notes(self.current_documents)

    @cached_property
    def declared_load(self) -> DataFrame:
        return flatten.explode_declared_load(self.current_documents)

    @cached_property
    def header(self) -> DataFrame:
        return flatten.schedule_header(self.current_documents)

    @cached_property
    def stats(self) -> DataFrame:
        return flatten.schedule_stats(self.current_documents, self.tables.duty_roles)

    # workloads
    @cached_property
    def load(self) -> DataFrame:
        return workload.person_load(self.assignments)

    @cached_property
    def bands(self) -> DataFrame:
        return workload.load_bands(self.load)

    # rules
    @cached_property
    def restricted(self) -> DataFrame:
        return rules.restricted_assignments(self.assignments, self.tables.role_restrictions)

    @cached_property
    def overlaps(self) -> DataFrame:
        return rules.overlap_conflicts(self.assignments, self.tables.dept_commitments)

    @cached_property
    def unavailable(self) -> DataFrame:
        return rules.unavailable_assignments(self.assignments, self.tables.availability_replies)

    @cached_property
    def away(self) -> DataFrame:
        return rules.absence_conflicts(self.assignments, self.tables.absences)

    @cached_property
    def double_booked(self) -> DataFrame:
        return rules.double_bookings(self.assignments)

    @cached_property
    def pending(self) -> DataFrame:
        return rules.pending_confirmations(self.assignments, self.tables.confirm_rules,
                                           self.tables.dept_commitments)

    @cached_property
    def person_rules(self) -> DataFrame:
        t = self.tables
        people = rules.person_rules(t.role_restrictions, t.dept_commitments, t.availability_replies, t.absences, t.confirm_rules)
        return reliable_checkpoint(people) if self.shared else people

    @cached_property
    def violations(self) -> DataFrame:
        return rules.rule_violations(self.services, self.tables.duty_roles, self.person_rules)
