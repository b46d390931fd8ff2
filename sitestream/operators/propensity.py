"""Conversion propensity: a per-user score from clicks, interactions and sessions.

Features are per-user counts from the landed table (clicks, views, product
interactions, carts, purchases, sign-ups, active days) and from the topic's
session records (sessions, mean duration, mean pages, actions). The label is
whether the user has any conversion row. A logistic regression (Spark MLlib,
trained on the executors) is fitted on users whose id hashes outside the
held-out fifth; every user gets a score, and the held-out fifth measures it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestream.operators.reports import with_kind
from sitestream.plans.workspace import checkpoint_root

FEATURES = [
    "clicks",
    "views",
    "interactions",
    "carts",
    "purchases",
    "signups",
    "active_days",
    "sessions",
    "mean_duration",
    "mean_pages",
    "session_actions",
]
HOLDOUT_BUCKETS = 5


def user_features(landed: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per user: activity counts, session summary and the conversion label."""
    k = with_kind(landed).where(F.col("user_id").isNotNull())

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("double")

    kind = F.col("event_kind")
    activity = k.groupBy("user_id").agg(
        n(kind == "user_click").alias("clicks"),
        n((kind == "user_click") & (F.col("event_type") == "view")).alias("views"),
        n(kind == "product_interaction").alias("interactions"),
        n((kind == "product_interaction") & (F.col("interaction_type") == "add_to_cart")).alias("carts"),
        n((kind == "product_interaction") & (F.col("interaction_type") == "purchase")).alias("purchases"),
        n(kind == "user_signup").alias("signups"),
        F.countDistinct(F.when(kind != "conversion_event", F.col("date"))).cast("double").alias("active_days"),
        F.max((kind == "conversion_event").cast("double")).alias("label"),
    )
    per_session = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("sessions"),
        F.avg(F.col("duration").cast("double")).alias("mean_duration"),
        F.avg(F.col("pages_viewed").cast("double")).alias("mean_pages"),
        F.sum(F.when(F.col("actions").isNotNull(), F.size("actions")).otherwise(0)).cast("double").alias("session_actions"),
    )
    joined = activity.join(per_session, "user_id", "full")
    filled = joined.select(
        "user_id",
        *[F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0))).alias(c) for c in FEATURES],
        F.coalesce("label", F.lit(0.0)).alias("label"),
    )
    return filled.withColumn(
        "split",
        F.when(F.pmod(F.xxhash64("user_id"), F.lit(HOLDOUT_BUCKETS)) == 0, F.lit("holdout")).otherwise(F.lit("train")),
    )


def conversion_propensity(landed: DataFrame, sessions: DataFrame) -> tuple[DataFrame, float | None]:
    """Scores for every user and the held-out area under the ROC curve."""
    checkpoint_root(landed.sparkSession)
    users = user_features(landed, sessions).checkpoint()
    train = users.where(F.col("split") == "train")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    ).fit(train)
    scored = model.transform(users)
    holdout = scored.where(F.col("split") == "holdout")
    auc = None
    if holdout.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(holdout)
    out = scored.select(
        "user_id",
        (F.col("label") > 0).alias("converted"),
        vector_to_array("probability")[1].alias("score"),
        "split",
    )
    return out, auc
