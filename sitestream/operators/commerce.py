"""Revenue, funnels, attribution and cart abandonment over the landed table.

Money is ``conversion_value`` rounded half up to cents; nulls are skipped and
negative values (refunds) subtract. The two time-window matches (a purchase
within a day of a cart, the last click within a day before a conversion) are
equi-joins on pre-aggregated time buckets, never per-user scans or row pairs,
so a user holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitestream.functions.money import cents
from sitestream.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from sitestream.operators.reports import count_rows, with_kind
from sitestream.plans.workspace import checkpoint_root

def zero_money():
    return F.lit(0).cast("decimal(18,2)")


def conversions(landed: DataFrame) -> DataFrame:
    return with_kind(landed).where(F.col("event_kind") == "conversion_event").withColumn("value", cents("conversion_value"))


def campaign_daily_revenue(landed: DataFrame) -> DataFrame:
    c = conversions(landed)
    return c.groupBy("date", "campaign_id").agg(
        count_rows().alias("conversions"),
        F.count("conversion_value").alias("valued"),
        F.coalesce(F.sum("value"), zero_money()).cast("decimal(18,2)").alias("revenue"),
        F.sum((F.col("value") < 0).cast("long")).alias("refunds"),
    ).withColumn("refunds", F.coalesce("refunds", F.lit(0)).cast("long"))


def product_revenue_rank(landed: DataFrame) -> DataFrame:
    """Products by conversion revenue, dense-ranked highest first."""
    c = conversions(landed).where(F.col("product_id").isNotNull() & F.col("value").isNotNull())
    rev = c.groupBy("product_id").agg(F.sum("value").cast("decimal(18,2)").alias("revenue"))
    # Dense rank = position among the distinct revenue amounts, highest first.
    # The amounts are range-partitioned in that order; each partition numbers
    # its own amounts, and adds the count of all earlier partitions, taken
    # from a table with one row per partition. No task holds every amount.
    spark = landed.sparkSession
    checkpoint_root(spark)
    parts = max(1, spark.sparkContext.defaultParallelism)
    levels = (
        rev.select("revenue")
        .distinct()
        .repartitionByRange(parts, F.desc("revenue"))
        .withColumn("pid", F.spark_partition_id())
        .checkpoint()  # both uses below must see the same partitions
    )
    local = levels.withColumn("local", F.row_number().over(Window.partitionBy("pid").orderBy(F.desc("revenue"))))
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        levels.groupBy("pid")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    )
    ranked = local.join(F.broadcast(offsets), "pid").select(
        "revenue", (F.col("offset") + F.col("local")).cast("int").alias("rank")
    )
    return rev.join(ranked, "revenue").select("product_id", "revenue", "rank")


def conversion_value_stats_by_campaign(landed: DataFrame) -> DataFrame:
    c = conversions(landed).where(F.col("value").isNotNull())
    return c.groupBy("campaign_id").agg(
        count_rows().alias("n"),
        F.min("value").try_cast("decimal(12,2)").alias("min_value"),
        F.max("value").try_cast("decimal(12,2)").alias("max_value"),
        F.avg(F.col("value").cast("double")).alias("mean_value"),
        # The value at position ceil(n/2) in ascending order, exactly.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").try_cast("decimal(12,2)").alias("median_value"),
    )


def product_funnel(landed: DataFrame) -> DataFrame:
    """Per product: views, carts, purchases, interacting users, conversions and revenue."""
    k = with_kind(landed).where(
        F.col("product_id").isNotNull() & F.col("event_kind").isin("product_interaction", "conversion_event")
    )
    inter = F.col("event_kind") == "product_interaction"
    conv = F.col("event_kind") == "conversion_event"
    it = F.col("interaction_type")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return k.groupBy("product_id").agg(
        n(inter & (it == "view")).alias("views"),
        n(inter & (it == "add_to_cart")).alias("carts"),
        n(inter & (it == "purchase")).alias("purchases"),
        F.countDistinct(F.when(inter, F.col("user_id"))).alias("users"),
        n(conv).alias("conversions"),
        F.coalesce(F.sum(F.when(conv, cents("conversion_value"))), zero_money()).cast("decimal(18,2)").alias("revenue"),
    )


def signup_to_first_conversion(landed: DataFrame) -> DataFrame:
    """Per signed-up user: first sign-up, first conversion at or after it, and the seconds between."""
    k = with_kind(landed).where(F.col("user_id").isNotNull())
    signed = (
        k.where(F.col("event_kind") == "user_signup").groupBy("user_id").agg(F.min("timestamp").alias("signup_time"))
    )
    day = F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_DAY))
    conv = k.where(F.col("event_kind") == "conversion_event").select(
        "user_id", F.col("timestamp").alias("conv_ts"), day.alias("day")
    )
    signed_day = signed.withColumn("day", F.floor(F.unix_micros("signup_time") / F.lit(MICROS_PER_DAY)))
    # The first conversion at or after the sign-up is either on the sign-up's
    # own UTC day (raw rows of that one user-day are compared) or on a later
    # day (the earliest conversion of each later user-day suffices). Neither
    # join brings a user's whole history into one task.
    same_day = (
        conv.join(signed_day, ["user_id", "day"])
        .where(F.col("conv_ts") >= F.col("signup_time"))
        .groupBy("user_id")
        .agg(F.min("conv_ts").alias("t"))
    )
    daily_first = conv.groupBy("user_id", "day").agg(F.min("conv_ts").alias("t"))
    later = (
        daily_first.join(signed_day.select("user_id", F.col("day").alias("signup_day")), "user_id")
        .where(F.col("day") > F.col("signup_day"))
        .groupBy("user_id")
        .agg(F.min("t").alias("t"))
    )
    firsts = same_day.unionByName(later).groupBy("user_id").agg(F.min("t").alias("first_conversion"))
    out = signed.join(firsts, "user_id", "left")
    seconds = (F.unix_micros("first_conversion") - F.unix_micros("signup_time")) / F.lit(1_000_000.0)
    return out.select("user_id", "signup_time", "first_conversion", seconds.alias("seconds"))


def cart_abandonment(landed: DataFrame) -> DataFrame:
    """Cart additions with no purchase or conversion of the same product by the same user within a day.

    A closer at time t matches a cart at time c when c <= t <= c + 24h. Closers
    are summarised per (user, product, UTC day) by their earliest and latest
    time: a cart is closed by its own day's latest closer (if not before c) or
    by the next day's earliest (if not after c + 24h), which is exact.
    """
    k = with_kind(landed).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    inter = F.col("event_kind") == "product_interaction"
    carts = (
        k.where(inter & (F.col("interaction_type") == "add_to_cart"))
        .select("user_id", "product_id", F.col("timestamp").alias("cart_time"))
        .distinct()
    )
    day = F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_DAY))
    closers = (
        k.where((inter & (F.col("interaction_type") == "purchase")) | (F.col("event_kind") == "conversion_event"))
        .groupBy("user_id", "product_id", day.alias("day"))
        .agg(F.min("timestamp").alias("first_close"), F.max("timestamp").alias("last_close"))
    )
    cday = F.floor(F.unix_micros("cart_time") / F.lit(MICROS_PER_DAY))
    keyed = carts.withColumn("day", cday).withColumn("next_day", cday + 1)
    same = closers.select("user_id", "product_id", "day", "last_close")
    nxt = closers.select("user_id", "product_id", F.col("day").alias("next_day"), "first_close")
    joined = keyed.join(same, ["user_id", "product_id", "day"], "left").join(
        nxt, ["user_id", "product_id", "next_day"], "left"
    )
    limit = F.col("cart_time") + F.expr("INTERVAL 24 HOURS")
    closed = (F.col("last_close") >= F.col("cart_time")) | (F.col("first_close") <= limit)
    return joined.select(
        "user_id", "product_id", "cart_time", (~F.coalesce(closed, F.lit(False))).alias("abandoned")
    )


TOUCH_TYPE = "struct<click_time:timestamp,event_id:string,page_url:string,referrer:string>"


def last_touch_attribution(landed: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Credit each conversion to the user's latest click in the 24 hours up to it.

    An as-of match in UTC hour buckets. Within a (user, bucket) a window
    carries the best click so far to each conversion. A conversion with no
    earlier click in its bucket takes the best click of the user's latest
    earlier bucket, looked up on a table with one row per (user, bucket), and
    keeps it only if it is at most 24 hours old. The best click has the
    greatest time, then the smaller event_id, page_url and referrer, nulls first.
    """
    k = with_kind(landed).where(F.col("user_id").isNotNull())
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_micros))
    touch = F.struct(
        F.col("timestamp").alias("click_time"),
        F.col("event_id").alias("event_id"),
        F.col("page_url").alias("page_url"),
        F.col("referrer").alias("referrer"),
    )
    clicks = k.where(F.col("event_kind") == "user_click").select(
        "user_id", bucket.alias("bucket"), "timestamp", "event_id", "page_url", "referrer"
    )
    convs = (
        k.where((F.col("event_kind") == "conversion_event") & F.col("conversion_id").isNotNull())
        .select("conversion_id", "user_id", "timestamp")
        .distinct()
        .withColumn("bucket", bucket)
    )

    nulls = F.lit(None).cast("string")
    events = clicks.select(
        "user_id", "bucket", "timestamp", F.lit(0).alias("is_conv"), nulls.alias("conversion_id"),
        touch.alias("touch"), "event_id", "page_url", "referrer",
    ).unionByName(
        convs.select(
            "user_id", "bucket", "timestamp", F.lit(1).alias("is_conv"), "conversion_id",
            F.lit(None).cast(TOUCH_TYPE).alias("touch"),
            nulls.alias("event_id"), nulls.alias("page_url"), nulls.alias("referrer"),
        )
    )
    # At equal times clicks sort before conversions; among clicks the preferred
    # one (smaller ids, nulls first) sorts last, so the last click so far is best.
    order = [
        F.col("timestamp").asc(),
        F.col("is_conv").asc(),
        F.col("event_id").desc_nulls_last(),
        F.col("page_url").desc_nulls_last(),
        F.col("referrer").desc_nulls_last(),
    ]
    w = Window.partitionBy("user_id", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    in_bucket = (
        events.withColumn("best", F.last("touch", ignorenulls=True).over(w))
        .where(F.col("is_conv") == 1)
        .select("conversion_id", "user_id", "timestamp", "bucket", "best")
    )

    # Best click per (user, bucket): smallest key wins (latest time, then ids).
    preference = F.struct(
        (-F.unix_micros("timestamp")).alias("t"),
        F.col("event_id").isNotNull().alias("e0"), F.col("event_id").alias("e"),
        F.col("page_url").isNotNull().alias("p0"), F.col("page_url").alias("p"),
        F.col("referrer").isNotNull().alias("r0"), F.col("referrer").alias("r"),
    )
    per_bucket = clicks.groupBy("user_id", "bucket").agg(F.min_by(touch, preference).alias("bucket_best"))
    conv_buckets = convs.select("user_id", "bucket").distinct()
    # Both sides have one row per (user, bucket), so this window stays small
    # for every user. A conversion bucket sorts before a click bucket of the
    # same number, so it sees only strictly earlier buckets.
    timeline = per_bucket.select("user_id", "bucket", "bucket_best", F.lit(1).alias("side")).unionByName(
        conv_buckets.select("user_id", "bucket", F.lit(None).cast(TOUCH_TYPE).alias("bucket_best"), F.lit(0).alias("side"))
    )
    tw = Window.partitionBy("user_id").orderBy("bucket", "side").rowsBetween(Window.unboundedPreceding, 0)
    earlier = (
        timeline.withColumn("prev_best", F.last("bucket_best", ignorenulls=True).over(tw))
        .where(F.col("side") == 0)
        .select("user_id", "bucket", "prev_best")
    )
    joined = in_bucket.join(earlier, ["user_id", "bucket"], "left")
    recent = F.col("prev_best.click_time") >= F.col("timestamp") - F.expr("INTERVAL 24 HOURS")
    chosen = F.coalesce(F.col("best"), F.when(recent, F.col("prev_best")))
    return joined.select(
        "conversion_id",
        "user_id",
        F.col("timestamp").alias("conversion_time"),
        chosen["click_time"].alias("click_time"),
        chosen["referrer"].alias("referrer"),
        chosen["page_url"].alias("page_url"),
        chosen.isNotNull().alias("attributed"),
    )
