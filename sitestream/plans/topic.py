"""Batch jobs over the raw topic (``site_topic``), its progress log and drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.functions.kinds import event_kind
from sitestream.operators import action_patterns, audit, typed
from sitestream.operators.ingest import parse_records, with_event_time
from sitestream.plans.workspace import fresh_folder, table_path
from sitestream.schema import FIELD_NAMES, RECORD_KEY
from sitestream.sources.tables import read_commits, read_drops
from sitestream.sources.topic import read_topic, starting_offsets_json


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, table_path(folder, "site_topic"))


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_commits(spark, table_path(folder, "ingest_commits"))


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record with its 21 parsed fields; timestamp stays the text sent."""
    parsed = parse_records(_topic(spark, folder), keep=RECORD_KEY)
    return parsed.select(*RECORD_KEY, *FIELD_NAMES).distinct()


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record's raw timestamp text, its instant and UTC date (null if invalid)."""
    timed = with_event_time(parse_records(_topic(spark, folder), keep=RECORD_KEY))
    return timed.select(*RECORD_KEY, F.col("timestamp").alias("raw"), "event_time", "date").distinct()


def classify_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record labelled with the kind its id fields name."""
    parsed = parse_records(_topic(spark, folder), keep=RECORD_KEY)
    return parsed.select(*RECORD_KEY, event_kind().alias("event_kind")).distinct()


def click_events(spark: SparkSession, folder: str) -> DataFrame:
    return typed.click_events(typed.classified_records(_topic(spark, folder)))


def product_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return typed.product_interactions(typed.classified_records(_topic(spark, folder)))


def conversions_typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed.conversions_typed(typed.classified_records(_topic(spark, folder)))


def signups_typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed.signups_typed(typed.classified_records(_topic(spark, folder)))


def sessions_typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed.sessions_typed(typed.classified_records(_topic(spark, folder)))


def session_timing(spark: SparkSession, folder: str) -> DataFrame:
    return typed.session_timing(sessions_typed(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audit.offset_gaps(_topic(spark, folder))


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.partition_offset_summary(_topic(spark, folder))


def duplicate_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_bodies(_topic(spark, folder))


def id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audit.id_collisions(_topic(spark, folder))


def schema_drift_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audit.schema_drift_keys(_topic(spark, folder))


def field_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audit.field_type_violations(_topic(spark, folder))


def value_domain_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.value_domain_report(_topic(spark, folder))


def payload_size_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    return audit.payload_size_by_kind(_topic(spark, folder))


def offset_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.offset_loss_report(_commits(spark, folder), _topic(spark, folder))


def restart_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where a restarted ingest begins in every partition; also kept as starting-offsets text for the reader."""
    positions = audit.restart_positions(_commits(spark, folder), _topic(spark, folder))
    text = spark.createDataFrame([(starting_offsets_json(positions),)], "value string")
    text.write.text(f"{fresh_folder(spark, 'restart_positions')}/starting_offsets")
    return positions


def uncommitted_batches(spark: SparkSession, folder: str) -> DataFrame:
    return audit.uncommitted_batches(_commits(spark, folder), _topic(spark, folder))


def drop_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.drop_file_summary(read_drops(spark, table_path(folder, "json_drops")))


def event_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return audit.event_lag_stats(_topic(spark, folder))


def late_rows_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_rows_by_date(_topic(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.reject_reason_counts(_topic(spark, folder))


def session_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per start date: sessions, mean duration, mean pages, action totals, empty action lists."""
    s = sessions_typed(spark, folder).where(F.col("date").isNotNull())
    n_actions = F.when(F.col("actions").isNotNull(), F.size("actions"))
    return s.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("duration").cast("double")).alias("mean_duration"),
        F.avg(F.col("pages_viewed").cast("double")).alias("mean_pages"),
        F.coalesce(F.sum(n_actions), F.lit(0)).cast("long").alias("actions"),
        F.sum((n_actions == 0).cast("long")).alias("empty_actions"),
    ).withColumn("empty_actions", F.coalesce(F.col("empty_actions"), F.lit(0)).cast("long"))


def session_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Action occurrences per start date, action and 1-based position (capped at 10)."""
    s = sessions_typed(spark, folder).where(F.col("date").isNotNull() & F.col("actions").isNotNull())
    exploded = s.select("date", F.posexplode("actions").alias("pos", "action"))
    position = F.least(F.col("pos") + 1, F.lit(10)).cast("int")
    return exploded.groupBy("date", "action", position.alias("position")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def session_interaction_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions rolled up by the session id they carry, and whether that session was seen."""
    records = typed.classified_records(_topic(spark, folder))
    inter = typed.product_interactions(records).where(F.col("session_id").isNotNull())
    rolled = inter.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.countDistinct("product_id").alias("products"),
        F.sum((F.col("interaction_type") == "add_to_cart").cast("long")).alias("carts"),
        F.sum((F.col("interaction_type") == "purchase").cast("long")).alias("purchases"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    seen = (
        typed.sessions_typed(records)
        .where(F.col("session_id").isNotNull())
        .select("session_id")
        .distinct()
        .withColumn("has_session_record", F.lit(True))
    )
    return rolled.join(seen, "session_id", "left").select(
        "session_id",
        "interactions",
        "products",
        F.coalesce("carts", F.lit(0)).cast("long").alias("carts"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        "first_time",
        "last_time",
        F.coalesce("has_session_record", F.lit(False)).alias("has_session_record"),
    )


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record's body as text; key, broker time and offset metadata aside."""
    from sitestream.functions.parsing import decode_body

    t = _topic(spark, folder)
    return t.select(*RECORD_KEY, decode_body("value").alias("value")).distinct()


def parse_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record's parsed struct of the 21 fields, with empty and malformed flags."""
    parsed = parse_records(_topic(spark, folder), keep=RECORD_KEY)
    return parsed.select(
        *RECORD_KEY, "empty_body", "malformed", F.struct(*FIELD_NAMES).alias("parsed")
    ).distinct()


def land_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the ingest: the landed rows of every distinct dated record."""
    from sitestream.operators.ingest import land_topic

    return land_topic(_topic(spark, folder))


def frequent_action_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered action patterns that at least a fiftieth of all session records hold."""
    return action_patterns.frequent_action_patterns(sessions_typed(spark, folder))
