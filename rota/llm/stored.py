"""Keep intermediate tables in the shared folder, where Spark learns their true sizes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rota.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """`df`, written as Parquet to the shared checkpoint folder and read again.

    Joins with it are then broadcast only if the files are small enough.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
