"""Per-person workloads: shift counts, bands, page order and spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rota.operators.flatten import K

HIGH_BAND = "high"
LOW_BAND = "low"


def person_load(assignments: DataFrame) -> DataFrame:
    """Shifts per month and person as typed, from filled catalogue slots.

    Standby does not count and people without shifts are absent. The input
    is already partitioned by month, so this aggregate adds no shuffle.
    """
    return assignments.groupBy(*K, "person").agg(F.count(F.lit(1)).alias("shifts"))


def load_bands(load: DataFrame) -> DataFrame:
    """``high`` for a month's greatest shifts, ``low`` for its least, else empty.

    Ties share a band; when greatest and least are equal no one gets one.
    """
    month = Window.partitionBy(*K)
    most, least = F.max("shifts").over(month), F.min("shifts").over(month)
    band = (F.when(most == least, F.lit(""))
            .when(F.col("shifts") == most, F.lit(HIGH_BAND))
            .when(F.col("shifts") == least, F.lit(LOW_BAND))
            .otherwise(F.lit("")))
    return load.select(*K, "person", "shifts", band.alias("band"))


def ranked_load(bands: DataFrame) -> DataFrame:
    """Page order: most shifts first, then name by code points, from 0."""
    order = Window.partitionBy(*K).orderBy(F.desc("shifts"), F.asc("person"))
    return bands.withColumn("load_pos", (F.row_number().over(order) - 1).cast("int"))


def load_fairness(load: DataFrame) -> DataFrame:
    """How evenly each month's shifts spread over the people who serve."""
    return load.groupBy(*K).agg(
        F.count(F.lit(1)).alias("people"),
        F.min("shifts").alias("min_shifts"),
        F.max("shifts").alias("max_shifts"),
        (F.max("shifts") - F.min("shifts")).alias("spread"),
        F.avg("shifts").cast("double").alias("mean_shifts"),
        F.coalesce(F.stddev_pop("shifts"), F.lit(0.0)).cast("double").alias("stddev_shifts"))
