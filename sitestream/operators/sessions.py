"""Sessionization of landed activity: runs of a user's rows with short gaps.

A new session starts at a row more than ``gap`` after the user's previous
row. Rows are first aggregated into fixed slots as wide as the gap: inside a
slot no two rows can be more than a gap apart, so sessions can only break at
a slot's first row, and the per-user window runs over one row per occupied
slot instead of every event. That keeps a user with a third of all rows from
becoming one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30


def slot_summaries(rows: DataFrame, gap_minutes: int = GAP_MINUTES, extra: list | None = None) -> DataFrame:
    """Per (user, gap-wide time slot): first and last time, rows, and any ``extra`` aggregates."""
    gap_us = gap_minutes * 60 * 1_000_000
    slot = F.floor(F.unix_micros("timestamp") / F.lit(gap_us))
    return rows.where(F.col("user_id").isNotNull()).groupBy("user_id", slot.alias("slot")).agg(
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
        F.count(F.lit(1)).alias("events"),
        *(extra or []),
    )


def number_sessions(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Add a per-user session number to slot summaries: a new one where the gap exceeds the limit."""
    gap_us = gap_minutes * 60 * 1_000_000
    w = Window.partitionBy("user_id").orderBy("slot")
    prev_hi = F.lag("hi").over(w)
    starts = prev_hi.isNull() | (F.unix_micros("lo") - F.unix_micros(prev_hi) > F.lit(gap_us))
    return slots.withColumn("new", starts.cast("int")).withColumn(
        "session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def sessionize(landed: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    slots = slot_summaries(
        landed,
        gap_minutes,
        [F.count("event_id").alias("clicks"), F.max(F.col("conversion_id").isNotNull()).alias("converted")],
    )
    return number_sessions(slots, gap_minutes).groupBy("user_id", "session").agg(
        F.min("lo").alias("session_start"),
        F.max("hi").alias("session_end"),
        F.sum("events").cast("long").alias("events"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.max("converted").alias("converted"),
    ).drop("session")


def activity_windows(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions as windows: first event, last event plus the gap, and the rows in between."""
    return number_sessions(slots, gap_minutes).groupBy("user_id", "session").agg(
        F.min("lo").alias("window_start"),
        (F.max("hi") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("window_end"),
        F.sum("events").cast("long").alias("events"),
    ).drop("session")
