"""Partitioned tables in Spark's catalog whose partitions are replaced whole.

A write puts new partitions beside the old ones with Spark's Parquet writer and
then points the catalog to them, so readers never see half a partition. A run
that stops between two partitions leaves each of them whole, old or new;
running it again completes the table. Tables last as long as the session's
catalog does: with a shared metastore, later sessions build on them. Superseded
files stay until someone clears them away.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.session import ensure_checkpoint_dir

PART = "_part"
NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output, under the shared checkpoint folder.

    What a run returns then depends on its input alone. Jobs that build on
    earlier runs are given a lasting folder by their caller.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/rota-output/{uuid.uuid4()}/{name}"


def table_name(path: str) -> str:
    """The catalog's name for the table whose files are below ``path``: its last folder and a digest of the rest."""
    path = path.rstrip("/")
    return f"{posixpath.basename(path)}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def part_names(df: DataFrame, partition_col: str) -> set[str | None]:
    """The partitions of ``df``: as many as there are months, say."""
    return {r.p for r in df.select(F.col(partition_col).cast("string").alias("p")).distinct().collect()}


def write_table(df: DataFrame, path: str, partition_col: str, replaced: Iterable[str | None] | None = None) -> None:
    """Make ``df`` the table at ``path``, or only the partitions in ``replaced`` and those in ``df``.

    A replaced partition without rows in ``df`` is gone afterwards. ``df`` may
    read the table itself. Partitions are named by dates or plain words.
    """
    spark, name, folder = df.sparkSession, table_name(path), f"{path}/data-{uuid.uuid4()}"
    rows = df.withColumn(PART, F.col(partition_col).cast("string"))
    # Rebalanced by partition, a month has few files; a large one is split again.
    rows.hint("rebalance", F.col(PART)).write.partitionBy(PART).parquet(folder)
    new = part_names(spark.read.schema(rows.schema).parquet(folder), PART)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet PARTITIONED BY ({PART}) LOCATION '{path}/table'")
    old = {None if r.partition == f"{PART}={NULL_PART}" else r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS `{name}`").collect()}
    for part in sorted(new, key=str):
        change = "SET" if part in old else ""
        _alter(spark, f"`{name}` {'' if part in old else 'ADD '}{_spec(part)} {change} LOCATION '{folder}/{PART}={part or NULL_PART}'")
    for part in (old if replaced is None else old & set(replaced)) - new:
        _alter(spark, f"`{name}` DROP {_spec(part)}")


def read_table(spark: SparkSession, path: str, parts: Iterable[str | None] | None = None) -> DataFrame | None:
    """The table at ``path``, or only some of its partitions; None before its first write."""
    name = table_name(path)
    if not spark.catalog.tableExists(name):
        return None
    spark.catalog.refreshTable(name)
    table = spark.table(name)
    if parts is not None:
        wanted = set(parts)
        found = F.col(PART).isin(*(wanted - {None}))
        table = table.filter(found | F.col(PART).isNull() if None in wanted else found)
    return table.drop(PART)


def _spec(part: str | None) -> str:
    return f"PARTITION ({PART} = {'null' if part is None else repr(part)})"


def _alter(spark: SparkSession, change: str) -> None:
    spark.sql(f"ALTER TABLE {change}")
