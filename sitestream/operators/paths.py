"""Page transition graph and its damped random-walk (PageRank) score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitestream.functions.times import MICROS_PER_HOUR
from sitestream.operators.reports import clicks, page_path

DAMPING = 0.85
TOLERANCE = 1e-10
ROUNDS_PER_CHECK = 10


def click_transitions(landed: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> tuple[DataFrame, DataFrame]:
    """Nodes (paths) and weighted edges between consecutive clicks of a user.

    A user's clicks are ordered by timestamp, then event_id, then path. The
    predecessor of a click is found inside its (user, hour) bucket; the first
    click of a bucket takes the last click of the user's previous occupied
    bucket, from a table with one row per (user, bucket).
    """
    c = (
        clicks(landed)
        .where(F.col("user_id").isNotNull() & F.col("page_url").isNotNull())
        .select("user_id", "timestamp", "event_id", page_path().alias("path"))
        .withColumn("bucket", F.floor(F.unix_micros("timestamp") / F.lit(bucket_micros)))
    )
    w = Window.partitionBy("user_id", "bucket").orderBy("timestamp", "event_id", "path")
    with_prev = c.withColumn("prev", F.lag("path").over(w))
    last_of = c.groupBy("user_id", "bucket").agg(
        F.max_by("path", F.struct("timestamp", "event_id", "path")).alias("last_path")
    )
    carried = last_of.withColumn(
        "carry", F.lag("last_path").over(Window.partitionBy("user_id").orderBy("bucket"))
    ).select("user_id", "bucket", "carry")
    linked = with_prev.join(carried, ["user_id", "bucket"], "left").withColumn(
        "src", F.coalesce("prev", "carry")
    )
    edges = (
        linked.where(F.col("src").isNotNull() & (F.col("src") != F.col("path")))
        .groupBy("src", F.col("path").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    nodes = c.select("path").distinct()
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Fixed point of the damped walk; dangling nodes spread their score evenly.

    Each round's flow (score sent along every link, plus the total held by
    dangling nodes) is checkpointed, so every round's plan is one level deep.
    Every few rounds the L1 change is measured; the loop ends when it falls
    below ``tolerance``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_total"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_total")).alias("p"))
    # Dangling nodes send their whole score to a null marker that is shared out.
    dangling = nodes.join(out_weight, nodes["path"] == out_weight["src"], "left_anti").select(
        F.col("path").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(1.0).alias("p")
    )
    links = links.unionByName(dangling).checkpoint()
    base = (1.0 - damping) / n
    scores = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint()
    checked = scores
    rounds = 0
    while True:
        flow = (
            scores.join(links, scores["path"] == links["src"])
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
            .checkpoint()
        )
        # The score held by dangling nodes is one number, shared out evenly.
        held = flow.where(F.col("dst").isNull()).agg(F.sum("inflow")).first()[0] or 0.0
        received = flow.where(F.col("dst").isNotNull())
        scores = nodes.join(received, nodes["path"] == received["dst"], "left").select(
            "path",
            (
                F.lit(base + damping * held / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
            ).alias("score"),
        )
        rounds += 1
        if rounds % ROUNDS_PER_CHECK:
            continue
        scores = scores.checkpoint()
        delta = (
            scores.alias("a")
            .join(checked.alias("b"), "path")
            .agg(F.sum(F.abs(F.col("a.score") - F.col("b.score"))))
            .first()[0]
        )
        checked = scores
        if delta is None or delta < tolerance:
            return scores


def page_transition_rank(landed: DataFrame) -> DataFrame:
    from sitestream.plans.workspace import checkpoint_root

    checkpoint_root(landed.sparkSession)
    nodes, edges = click_transitions(landed)
    return pagerank(nodes.checkpoint(), edges.checkpoint())
