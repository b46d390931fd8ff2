"""Typed per-kind tables split out of the mixed topic.

Each takes timed records (``classified_records``), keeps one kind and casts
its fields: instants for times, decimal cents for money, an integer page
count. Undated records are kept; a typed table's ``date`` is null for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestream.functions.kinds import event_kind
from sitestream.functions.money import cents
from sitestream.functions.times import event_time, utc_date
from sitestream.operators.ingest import clean_topic
from sitestream.schema import RECORD_KEY


def classified_records(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed and timed records with their ``event_kind`` (copies not yet removed)."""
    timed = clean_topic(topic, keep=keep or RECORD_KEY)
    return timed.withColumn("event_kind", event_kind())


def _kind(records: DataFrame, kind: str, cols: list) -> DataFrame:
    return records.where(F.col("event_kind") == kind).select(*RECORD_KEY, *cols).distinct()


def click_events(records: DataFrame) -> DataFrame:
    """Page clicks and views, values as sent."""
    return _kind(
        records,
        "user_click",
        ["event_id", "user_id", "page_url", "event_type", "referrer", "event_time", "date"],
    )


def product_interactions(records: DataFrame) -> DataFrame:
    """Product views, cart additions and purchases; session_id is carried as text."""
    return _kind(
        records,
        "product_interaction",
        ["interaction_id", "user_id", "product_id", "interaction_type", "session_id", "event_time", "date"],
    )


def conversions_typed(records: DataFrame) -> DataFrame:
    """Campaign conversions, money as decimal(12,2) cents (null if not a number)."""
    return _kind(
        records,
        "conversion_event",
        [
            "conversion_id",
            "user_id",
            "campaign_id",
            "product_id",
            cents("conversion_value", 12).alias("conversion_value"),
            "event_time",
            "date",
        ],
    )


def signups_typed(records: DataFrame) -> DataFrame:
    """Registrations; e-mail and source exactly as sent."""
    return _kind(
        records,
        "user_signup",
        ["signup_id", "user_id", "email", "signup_source", "event_time", "date"],
    )


def sessions_typed(records: DataFrame) -> DataFrame:
    """Session records with instants, integer page count and ordered actions, dated by start."""
    start = event_time(F.col("start_time"))
    return _kind(
        records,
        "session_data",
        [
            "session_id",
            "user_id",
            start.alias("start_time"),
            event_time(F.col("end_time")).alias("end_time"),
            "duration",
            F.col("pages_viewed").try_cast("int").alias("pages_viewed"),
            "actions",
            utc_date(start).alias("date"),
        ],
    )


def session_timing(sessions: DataFrame) -> DataFrame:
    """Derived end (start plus duration to the millisecond) and measured seconds per session."""
    full = sessions.where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & F.col("duration").isNotNull()
    )
    # A duration that no timestamp can hold gives no end.
    held = F.abs(F.col("duration").cast("double")) < F.lit(1e11)
    millis = F.round(F.col("duration").cast("double") * F.lit(1000.0)).cast("long")
    start_us = F.unix_micros("start_time")
    seconds = (F.unix_micros("end_time") - start_us) / F.lit(1_000_000.0)
    return full.select(
        *RECORD_KEY,
        "session_id",
        F.when(held, F.timestamp_micros(start_us + millis * F.lit(1000))).alias("derived_end"),
        seconds.alias("seconds"),
        (F.abs(seconds - F.col("duration").cast("double")) <= F.lit(0.001)).alias("consistent"),
    )
