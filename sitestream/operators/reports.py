"""Reports over the landed table (``site_landed``): counts, users, pages, retention.

All rows count, duplicates included; text is compared exactly as stored. Each
report is one or two aggregations, partially aggregated before the shuffle, so
a hot user or date does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitestream.functions.kinds import event_kind
from sitestream.functions.money import cents
from sitestream.functions.times import utc_date, utc_hour, week_monday

def count_rows():
    """Number of rows in a group."""
    return F.count(F.lit(1))


def with_kind(landed: DataFrame) -> DataFrame:
    return landed.withColumn("event_kind", event_kind())


def page_path(col: str = "page_url"):
    """Page URL up to, not including, its first ``?``."""
    return F.substring_index(F.col(col), "?", 1)


def daily_kind_counts(landed: DataFrame) -> DataFrame:
    return with_kind(landed).groupBy("date", "event_kind").agg(count_rows().alias("rows"))


def hourly_kind_counts(landed: DataFrame) -> DataFrame:
    return with_kind(landed).groupBy(utc_hour("timestamp").alias("hour"), "event_kind").agg(count_rows().alias("rows"))


def daily_active_users(landed: DataFrame) -> DataFrame:
    return landed.groupBy("date").agg(F.countDistinct("user_id").alias("users"))


def new_users_daily(landed: DataFrame) -> DataFrame:
    first = landed.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("timestamp").alias("first_ts"))
    return first.groupBy(utc_date("first_ts").alias("date")).agg(count_rows().alias("new_users"))


def user_activity_summary(landed: DataFrame) -> DataFrame:
    k = with_kind(landed).where(F.col("user_id").isNotNull())

    def n(kind):
        return F.sum((F.col("event_kind") == kind).cast("long"))

    value = F.when(F.col("event_kind") == "conversion_event", cents("conversion_value"))
    return k.groupBy("user_id").agg(
        n("user_click").alias("clicks"),
        n("product_interaction").alias("interactions"),
        n("conversion_event").alias("conversions"),
        n("user_signup").alias("signups"),
        F.sum(value).cast("decimal(18,2)").alias("revenue"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def weekly_retention_cohorts(landed: DataFrame) -> DataFrame:
    """Users by first-seen week, and how many are active each later week."""
    weeks = (
        landed.where(F.col("user_id").isNotNull())
        .select("user_id", week_monday("timestamp").alias("week"))
        .distinct()
    )
    # One row per (user, active week): a hot user adds only its week count here.
    cohort = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
    sized = cohort.groupBy("cohort").agg(F.countDistinct("user_id").alias("cohort_size"))
    active = cohort.groupBy("cohort", "week").agg(count_rows().alias("users"))
    return active.join(sized, "cohort").select(
        F.col("cohort").cast("string").alias("cohort_week"),
        (F.datediff("week", "cohort") / 7).cast("int").alias("week_offset"),
        "users",
        "cohort_size",
    )


def clicks(landed: DataFrame) -> DataFrame:
    return with_kind(landed).where(F.col("event_kind") == "user_click")


def top_pages_daily(landed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked page URLs of each date (ties to the smaller URL)."""
    per_page = (
        clicks(landed).where(F.col("page_url").isNotNull()).groupBy("date", "page_url").agg(count_rows().alias("clicks"))
    )
    w = Window.partitionBy("date").orderBy(F.desc("clicks"), F.asc("page_url"))
    ranked = per_page.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", F.col("rank").cast("int"), "page_url", "clicks")


def referrer_daily_mix(landed: DataFrame) -> DataFrame:
    per = clicks(landed).groupBy("date", "referrer").agg(count_rows().alias("clicks"))
    # One total a day, so a day's referrers need not meet in one task.
    totals = clicks(landed).groupBy("date").agg(count_rows().alias("day_total"))
    shared = per.join(F.broadcast(totals), "date").withColumn("share", F.col("clicks") / F.col("day_total"))
    return shared.drop("day_total")


def click_view_ratio_by_page(landed: DataFrame) -> DataFrame:
    c = clicks(landed).where(F.col("page_url").isNotNull()).withColumn("path", page_path())
    et = F.col("event_type")
    agg = c.groupBy("path").agg(
        F.sum(F.when(et == "click", 1).otherwise(0)).cast("long").alias("clicks"),
        F.sum(F.when(et == "view", 1).otherwise(0)).cast("long").alias("views"),
        F.sum(F.when(et.isNull() | ~et.isin("click", "view"), 1).otherwise(0)).cast("long").alias("other"),
    )
    return agg.withColumn(
        "views_per_click", F.when(F.col("clicks") > 0, F.col("views") / F.col("clicks"))
    )


def landed_partition_inventory(landed: DataFrame) -> DataFrame:
    return with_kind(landed).groupBy("date").agg(
        count_rows().alias("rows"),
        F.countDistinct("event_kind").cast("int").alias("kinds"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def signup_source_daily(landed: DataFrame) -> DataFrame:
    s = with_kind(landed).where(F.col("event_kind") == "user_signup")
    return s.groupBy("date", "signup_source").agg(count_rows().alias("signups"), F.countDistinct("user_id").alias("users"))
