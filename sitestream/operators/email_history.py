"""History of each user's e-mail address, with the period each address was valid.

What is stored are sightings: one row per user and sign-up time. Periods are
derived from them, so a late sign-up can split a period, and merging the same
sign-ups again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitestream.functions.times import utc_date
from sitestream.operators.identity import signup_emails


def email_sightings(landed: DataFrame) -> DataFrame:
    """Per user and sign-up time, the normalised e-mail; the greatest if there are several."""
    return signup_emails(landed).groupBy("user_id", "timestamp").agg(F.max("email_norm").alias("email"))


def merge_sightings(known: DataFrame, fresh: DataFrame) -> DataFrame:
    return known.unionByName(fresh).groupBy("user_id", "timestamp").agg(F.max("email").alias("email"))


def _neighbour(rows: DataFrame, value: str, name: str, later: bool = False) -> DataFrame:
    """Add ``value`` of the user's row just before each row (or just after it) in time.

    Rows are ordered inside a day; the day's first row takes the value from
    the user's previous day that has one. No task sorts all rows of a user.
    """
    by_time, by_day = (F.desc("timestamp"), F.desc("day")) if later else (F.asc("timestamp"), F.asc("day"))
    nearest = F.min_by(value, "timestamp") if later else F.max_by(value, "timestamp")
    days = rows.groupBy("user_id", "day").agg(nearest.alias("edge"))
    carried = days.select("user_id", "day", F.lag("edge").over(Window.partitionBy("user_id").orderBy(by_day)).alias("carried"))
    inside = rows.withColumn("inside", F.lag(value).over(Window.partitionBy("user_id", "day").orderBy(by_time)))
    return inside.join(carried, ["user_id", "day"]).withColumn(name, F.coalesce("inside", "carried")).drop("inside", "carried")


def email_periods(sightings: DataFrame) -> DataFrame:
    """One row per period of an address: it ends when the user's next one begins."""
    seen = _neighbour(sightings.withColumn("day", utc_date("timestamp")), "email", "before")
    begun = seen.where(F.col("before").isNull() | (F.col("before") != F.col("email"))).drop("before")
    return _neighbour(begun, "timestamp", "valid_to", later=True).select(
        "user_id", "email", F.col("timestamp").alias("valid_from"), "valid_to"
    )
