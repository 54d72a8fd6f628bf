"""Access to the roster tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Columns each input table must provide, with the types the library works in.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "roster_docs": [("doc_path", "string"), ("team_id", "bigint"), ("received_at", "timestamp"), ("body", "string")],
    "teams": [("team_id", "bigint"), ("team_name", "string"), ("org_name", "string"), ("city", "string"),
              ("created_at", "timestamp")],
    "duty_roles": [("role", "string"), ("role_pos", "int"), ("label", "string"), ("css", "string")],
    "role_restrictions": [("team_id", "bigint"), ("person", "string"), ("role", "string"), ("valid_until", "date")],
    "dept_commitments": [("team_id", "bigint"), ("person", "string"), ("service_date", "date"),
                         ("department", "string")],
    "confirm_rules": [("team_id", "bigint"), ("person", "string"), ("department", "string")],
    "absences": [("team_id", "bigint"), ("person", "string"), ("from_date", "date"), ("to_date", "date")],
    "swap_requests": [("swap_id", "bigint"), ("team_id", "bigint"), ("service_date", "date"), ("role", "string"),
                      ("from_person", "string"), ("to_person", "string"), ("requested_at", "timestamp")],
    "swap_followups": [("followup_id", "bigint"), ("team_id", "bigint"), ("service_date", "date"), ("role", "string"),
                       ("from_person", "string"), ("to_person", "string"), ("requested_at", "timestamp")],
    "name_aliases": [("team_id", "bigint"), ("alias", "string"), ("person", "string")],
    "availability_replies": [("reply_id", "bigint"), ("team_id", "bigint"), ("person", "string"),
                             ("service_date", "date"), ("answered_at", "timestamp")],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_schema(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its fixed schema.

    The schema is given, not inferred, so no file footer is read to plan the
    query; Parquet column pruning and filter pushdown still reach the scan.
    """
    return spark.read.schema(table_schema(name)).parquet(table_path(root, name))


class RosterTables:
    """Lazy handles on every input table under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def roster_docs(self) -> DataFrame:
        return self.table("roster_docs")

    @cached_property
    def teams(self) -> DataFrame:
        return self.table("teams")

    @cached_property
    def duty_roles(self) -> DataFrame:
        return self.table("duty_roles")

    @cached_property
    def role_restrictions(self) -> DataFrame:
        return self.table("role_restrictions")

    @cached_property
    def dept_commitments(self) -> DataFrame:
        return self.table("dept_commitments")

    @cached_property
    def confirm_rules(self) -> DataFrame:
        return self.table("confirm_rules")

    @cached_property
    def absences(self) -> DataFrame:
        return self.table("absences")

    @cached_property
    def swap_requests(self) -> DataFrame:
        return self.table("swap_requests")

    @cached_property
    def swap_followups(self) -> DataFrame:
        return self.table("swap_followups")

    @cached_property
    def name_aliases(self) -> DataFrame:
        return self.table("name_aliases")

    @cached_property
    def availability_replies(self) -> DataFrame:
        return self.table("availability_replies")
