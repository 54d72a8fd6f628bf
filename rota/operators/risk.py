"""Which filled slots end up swapped: features, training on past months, scores.

Every feature is built with joins and windows keyed by slot, person or
service; the model is MLlib's logistic regression, trained and applied on
the cluster. Months before the cutoff train the model; later months are
scored, so their labels measure held-out accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rota.functions.names import match_key
from rota.operators.flatten import K, SK
from rota.operators.replacements import APPLIED
from rota.operators.rules import offered_days

NUMERIC_FEATURES = ["is_sunday", "offered", "month_shifts", "standby_count", "past_given", "past_slots"]


def slot_features(applied: DataFrame, services: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per filled slot with its label (``swapped``) and features.

    past_given and past_slots count the holder's applied hand-overs and
    slots in the team's earlier months only, so no feature looks ahead.
    """
    slots = applied.select(*SK, "role", "service_date", F.col("original_person").alias("person"),
                           (F.col("swap_status") == APPLIED).cast("int").alias("swapped"))
    keyed = slots.withColumn("name_key", match_key(F.col("person")))
    offered = offered_days(replies).withColumn("offered", F.lit(1))
    standby = services.select(*SK, F.size(F.coalesce(F.col("standby_list"), F.array())).alias("standby_count"))
    per_month = keyed.groupBy(*K, "person").agg(
        F.count(F.lit(1)).alias("month_shifts"), F.sum("swapped").alias("month_given"))
    earlier = (Window.partitionBy("team_id", "person").orderBy("period")
               .rowsBetween(Window.unboundedPreceding, -1))
    history = per_month.select(*K, "person", "month_shifts",
                               F.coalesce(F.sum("month_given").over(earlier), F.lit(0)).alias("past_given"),
                               F.coalesce(F.sum("month_shifts").over(earlier), F.lit(0)).alias("past_slots"))
    return (keyed.join(offered, ["team_id", "name_key", "service_date"], "left")
            .join(standby, SK, "left")
            .join(history, [*K, "person"], "left")
            .select(*SK, "role", "person", "swapped",
                    (F.dayofweek("service_date") == 1).cast("int").alias("is_sunday"),
                    F.coalesce(F.col("offered"), F.lit(0)).alias("offered"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                      for c in ("month_shifts", "standby_count", "past_given", "past_slots")]))


def swap_risk_model(features: DataFrame, score_months: int = 6) -> DataFrame:
    """Train on months before the last ``score_months`` and score every slot.

    Columns: team_id, period, service_pos, role, person, swapped, score,
    split (``train`` or ``scored``).
    """
    last = features.agg(F.max("period").alias("last"))
    split = features.crossJoin(F.broadcast(last)).withColumn(
        "split", F.when(F.col("period") > F.add_months("last", -score_months), F.lit("scored"))
        .otherwise(F.lit("train"))).drop("last")
    prepared = split.select("*", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"_{c}")
                                   for c in NUMERIC_FEATURES])
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="role", outputCol="_role_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_role_idx"], outputCols=["_role_vec"]),
        VectorAssembler(inputCols=["_role_vec", *[f"_{c}" for c in NUMERIC_FEATURES]], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=50),
    ])
    train = prepared.filter(F.col("split") == "train").withColumn("_label", F.col("swapped").cast("double"))
    model = pipeline.fit(train)
    scored = model.transform(prepared.withColumn("_label", F.col("swapped").cast("double")))
    return scored.select(*SK, "role", "person", "swapped",
                         vector_to_array("probability")[1].alias("score"), "split")
