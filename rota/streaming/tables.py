"""Stream sources and restart-safe row replacement for stream outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rota.sources.store import part_names, read_table, write_table
from rota.sources.tables import table_path, table_schema
from rota.session import reliable_checkpoint


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream with its fixed schema.

    The pattern matches the table whether it is a single Parquet file or a
    folder of files; new files are picked up as they land.
    """
    reader = spark.readStream.schema(table_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name) + "*")


def replace_rows(spark: SparkSession, path: str, new_rows: DataFrame, replaced_keys: DataFrame,
                 key_cols: list[str], partition_col: str) -> None:
    """Replace every row of ``replaced_keys`` in the table at ``path``.

    Only the partitions holding a replaced key are read and written anew, in
    one step (``write_table``). Replaying the same update gives the same
    table, which makes a micro-batch safe to run twice.
    """
    same = replaced_keys is new_rows
    new_rows = reliable_checkpoint(new_rows)
    keys = new_rows if same else reliable_checkpoint(replaced_keys.select(*dict.fromkeys([*key_cols, partition_col])))
    touched = part_names(keys, partition_col)
    stored = read_table(spark, path, touched)
    if stored is not None:
        kept = stored.join(keys.select(*key_cols).distinct(), key_cols, "left_anti")
        new_rows = kept.unionByName(new_rows)
    write_table(new_rows, path, partition_col, touched)


def read_rows(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    """The rows of a table written by ``replace_rows``; empty if none yet."""
    stored = read_table(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*columns)
