"""Products that share users, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitestream.operators.reports import count_rows, with_kind
from sitestream.plans.workspace import checkpoint_root

# Products of one user that meet in one group of the pair join, on each side.
BLOCK_PRODUCTS = 1000


def related_products(landed: DataFrame, k: int = 10, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """The ``k`` products whose users overlap most (Jaccard) with each product's own.

    Equal similarities go by the smaller related id. A user of very many
    products is cut into a grid of blocks, so their pairs spread over tasks;
    every pair of products meets in exactly one cell for each shared user.
    """
    checkpoint_root(landed.sparkSession)
    used = (
        with_kind(landed)
        .where((F.col("event_kind") == "product_interaction") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
        .checkpoint()
    )
    grid = used.groupBy("user_id").agg(count_rows().alias("n")).where(F.col("n") > 1)
    grid = grid.select("user_id", F.ceil(F.col("n") / F.lit(block)).alias("blocks"))
    cells = used.join(grid, "user_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    left = cells.select("user_id", F.col("own").alias("row"), F.col("other").alias("column"), F.col("product_id").alias("a"))
    right = cells.select("user_id", F.col("other").alias("row"), F.col("own").alias("column"), F.col("product_id").alias("b"))
    shared = (
        left.join(right, ["user_id", "row", "column"])
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(count_rows().alias("shared_users"))
    )
    users = used.groupBy("product_id").agg(count_rows().alias("users"))
    similarity = F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users"))
    scored = (
        shared.join(users.select(F.col("product_id").alias("a"), F.col("users").alias("users_a")), "a")
        .join(users.select(F.col("product_id").alias("b"), F.col("users").alias("users_b")), "b")
        .withColumn("similarity", similarity)
    )
    # Each pair counts for both of its products.
    sides = F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_id")),
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_id")
    return (
        scored.select("shared_users", "similarity", F.inline(sides))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("product_id", "rank", "related_id", "shared_users", "similarity")
    )
