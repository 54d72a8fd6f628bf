"""Spark session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that keep results and plans stable: UTC for every date derived
# from a timestamp, adaptive execution for skewed joins and small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "rota", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for scripts and tests; clusters bring their own.

    ``checkpoint_dir`` gives the run its own checkpoint folder; otherwise the
    configured one is used, or a fresh one when none is configured.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    A cluster sets ``spark.checkpoint.dir`` to shared storage and that setting
    is used as is. Only when it is unset, as in local tests, a fresh local
    folder is made and set.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    folder = tempfile.mkdtemp(prefix="rota-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Files in that folder outlive a lost executor, unlike cached or locally
    checkpointed blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
