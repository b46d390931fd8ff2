"""Sign-up e-mail reuse and identities linking user ids through shared e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestream.operators.reports import count_rows, with_kind


def email_norm(col: str = "email"):
    """E-mail with leading and trailing (Unicode) white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def signup_emails(landed: DataFrame) -> DataFrame:
    s = with_kind(landed).where(
        (F.col("event_kind") == "user_signup") & F.col("user_id").isNotNull() & F.col("email").isNotNull()
    )
    return s.withColumn("email_norm", email_norm()).where(F.col("email_norm") != "")


def repeat_signup_emails(landed: DataFrame) -> DataFrame:
    return (
        signup_emails(landed)
        .groupBy("email_norm")
        .agg(
            F.countDistinct("user_id").alias("users"),
            count_rows().alias("signups"),
            F.min("timestamp").alias("first_signup"),
            F.max("timestamp").alias("last_signup"),
        )
        .where(F.col("users") >= 2)
    )


def connected_users(edges: DataFrame) -> DataFrame:
    """Connected components of a user-to-key bipartite graph by min-label propagation.

    ``edges`` has distinct (user_id, key) pairs. Every round each key takes the
    least label of its users and each user the least label of its keys; then
    each user also takes its label's own label. A label is always a user of
    the same component, so that jump is safe, and it halves long chains each
    round instead of shortening them by one. Rounds continue until no label
    changes. Each round's labels are checkpointed to the session's checkpoint
    folder, so lineage stays short and a lost executor repeats one round.
    """
    labels = edges.select("user_id").distinct().withColumn("label", F.col("user_id")).checkpoint()
    while True:
        key_label = edges.join(labels, "user_id").groupBy("key").agg(F.min("label").alias("label"))
        spread = edges.join(key_label, "key").groupBy("user_id").agg(F.min("label").alias("label"))
        via = labels.select(F.col("user_id").alias("label"), F.col("label").alias("jump"))
        new = (
            spread.join(via, "label", "left")
            .select("user_id", F.least("label", F.coalesce("jump", "label")).alias("label"))
            .checkpoint()
        )
        changed = new.alias("n").join(labels.alias("o"), "user_id").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def identity_components(landed: DataFrame) -> DataFrame:
    """Per signed-up user: the least user id of its component and the component's size."""
    spark = landed.sparkSession
    from sitestream.plans.workspace import checkpoint_root

    checkpoint_root(spark)
    edges = signup_emails(landed).select("user_id", F.col("email_norm").alias("key")).distinct().checkpoint()
    labels = connected_users(edges)
    sizes = labels.groupBy("label").agg(count_rows().alias("size"))
    return labels.join(sizes, "label").select("user_id", F.col("label").alias("component"), "size")
