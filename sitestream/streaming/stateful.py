"""Stateful views of the cleaned event stream.

None uses a watermark: a late row, however late, still updates its window,
session or total, as the landed table itself never drops late rows. State is
checkpointed with each query, so a restart continues where it stopped. The
cost is state that keeps every window, session key or user ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sitestream.functions.kinds import event_kind
from sitestream.functions.money import cents
from sitestream.streaming.upsert import KeyedBatches


def update_writer(df: DataFrame, sink: KeyedBatches, checkpoint: str, trigger: dict | None) -> DataStreamWriter:
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )


def windowed_kind_counts(landed: DataFrame, minutes: int = 5) -> DataFrame:
    """Rows per kind in event-time windows aligned to UTC midnight."""
    w = F.window("timestamp", f"{minutes} minutes")
    return (
        landed.withColumn("event_kind", event_kind())
        .groupBy(w.alias("w"), "event_kind")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_kind", "rows")
    )


def hourly_rows(landed: DataFrame) -> DataFrame:
    w = F.window("timestamp", "1 hour")
    return landed.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("w.start").alias("hour"), "rows"
    )


def hourly_users(landed: DataFrame) -> DataFrame:
    """Distinct users per event-time hour: stateful de-duplication, then a count."""
    hour = F.window("timestamp", "1 hour").start
    pairs = landed.where(F.col("user_id").isNotNull()).select(hour.alias("hour"), "user_id")
    return pairs.dropDuplicates(["hour", "user_id"]).groupBy("hour").agg(F.count(F.lit(1)).alias("users"))


def user_conversion_totals(landed: DataFrame) -> DataFrame:
    """Running conversions, revenue (cents) and last event time per user."""
    conv = landed.where(
        F.col("event_id").isNull()
        & F.col("interaction_id").isNull()
        & F.col("conversion_id").isNotNull()
        & F.col("user_id").isNotNull()
    )
    return conv.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.coalesce(F.sum(cents("conversion_value")), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue"),
        F.max("timestamp").alias("last_time"),
    )


def user_slots(landed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per (user, 30-minute slot) first and last event time and row count, kept by the stream.

    Sessions are derived from these summaries when read (``activity_windows``);
    a late row only updates its own slot, and the sessions on either side
    merge when it bridges them.
    """
    from sitestream.operators.sessions import slot_summaries

    return slot_summaries(landed, gap_minutes)


__all__ = [
    "KeyedBatches",
    "hourly_rows",
    "hourly_users",
    "user_conversion_totals",
    "user_slots",
    "windowed_kind_counts",
    "update_writer",
]
