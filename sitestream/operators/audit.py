"""Audits of the raw topic, its progress log and collector drops.

These read the topic's own columns and parse bodies only where a check needs
a field. Copies of a record are removed on the narrow projection each check
needs, never on whole rows. Per-partition offset checks avoid one task per
topic partition: offsets are cut into fixed-size blocks first, so a partition
holding a third of the topic still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitestream.functions.kinds import event_kind, own_id
from sitestream.functions.parsing import decode_body, is_one_value, parse_body
from sitestream.operators.ingest import clean_topic, parse_records, reject_reason, with_event_time
from sitestream.schema import FIELD_NAMES, RECORD_KEY, TYPED_FIELDS
from sitestream.functions.times import utc_date
from sitestream.sources.topic import EARLIEST_OFFSET

# Offsets per block when looking for gaps; bounds the rows one window sorts.
OFFSET_BLOCK = 1 << 20

# Known values of the enumerated fields, exactly as producers should send them.
DOMAINS: dict[str, list[str]] = {
    "event_type": ["click", "view"],
    "interaction_type": ["view", "add_to_cart", "purchase"],
    "signup_source": ["organic", "ad_campaign", "referral"],
}


def distinct_offsets(topic: DataFrame) -> DataFrame:
    return topic.select(*RECORD_KEY).distinct()


def offset_gaps(topic: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of offsets missing between present ones, per topic partition."""
    offs = distinct_offsets(topic).withColumn("block", F.floor(F.col("offset") / F.lit(block)))
    inner_w = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = (
        offs.withColumn("prev", F.lag("offset").over(inner_w))
        .where(F.col("offset") - F.col("prev") > 1)
        .select("topic", "partition", (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    blocks = offs.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    outer_w = Window.partitionBy("topic", "partition").orderBy("block")
    outer = (
        blocks.withColumn("prev_hi", F.lag("hi").over(outer_w))
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select("topic", "partition", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(outer).withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def partition_offset_summary(topic: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, copies, offset and broker-time ranges, null bodies."""
    per_record = topic.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("ts"),
        F.max(F.col("value").isNull().cast("int")).alias("is_null"),
    )
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).alias("copies"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"),
        F.sum("is_null").cast("long").alias("null_values"),
    )


def duplicate_bodies(topic: DataFrame) -> DataFrame:
    """Bodies found in two or more distinct records, with where and when they arrived."""
    bodies = topic.where(F.col("value").isNotNull())
    digest = F.sha2("value", 256).alias("digest")
    # Counting moves digests only; bodies are fetched for those that repeat,
    # each from the first record that holds it.
    repeats = (
        bodies.select(*RECORD_KEY, "timestamp", digest)
        .distinct()
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("partition").alias("partitions"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.min(F.struct(*RECORD_KEY)).alias("holder"),
        )
        .where(F.col("records") >= 2)
        .select("holder.*", "records", "partitions", "first_time", "last_time")
    )
    # A record may be stored in several copies.
    return bodies.select(*RECORD_KEY, "value").join(repeats, RECORD_KEY).distinct().drop(*RECORD_KEY)


def id_collisions(topic: DataFrame) -> DataFrame:
    """Own ids of a known kind carried by two or more distinct bodies."""
    parsed = parse_records(topic, keep=RECORD_KEY + ["value"])
    recs = (
        parsed.select(
            *RECORD_KEY,
            event_kind().alias("event_kind"),
            own_id().alias("own_id"),
            F.sha2(F.col("value"), 256).alias("digest"),
        )
        .where(F.col("event_kind") != "unknown")
        .distinct()
    )
    return (
        recs.groupBy("event_kind", "own_id")
        .agg(F.countDistinct("digest").alias("bodies"), F.count(F.lit(1)).alias("records"))
        .where(F.col("bodies") >= 2)
    )


def schema_drift_keys(topic: DataFrame) -> DataFrame:
    """Top-level keys outside the fixed schema, with how many records carry each."""
    body = decode_body("value")
    recs = topic.select(
        *RECORD_KEY,
        F.col("timestamp"),
        F.array_distinct(F.json_object_keys(F.when(is_one_value(body), body))).alias("keys"),
    ).where(F.col("keys").isNotNull())
    known = F.array(*[F.lit(n) for n in FIELD_NAMES])
    foreign = recs.select(*RECORD_KEY, "timestamp", F.explode(F.array_except("keys", known)).alias("key_name"))
    return (
        foreign.distinct()
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_time"))
    )


# Schema reading the typed fields as raw text, to see what was sent.
_RAW_TYPED = T.StructType([T.StructField(f, T.StringType(), True) for f in TYPED_FIELDS])


def field_type_violations(topic: DataFrame) -> DataFrame:
    """Per typed field, distinct records whose present value had the wrong JSON type."""
    body = decode_body("value")
    typed = parse_body(body)
    raw = F.from_json(F.when(is_one_value(body), body), _RAW_TYPED, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    recs = topic.select(*RECORD_KEY, F.struct(typed.alias("t"), raw.alias("r")).alias("p"))
    recs = recs.select(*RECORD_KEY, F.inline(F.array("p")))
    wrong = [
        F.when(F.col("r")[f].isNotNull() & F.col("t")[f].isNull(), F.lit(f)) for f in TYPED_FIELDS
    ]
    flagged = recs.select(*RECORD_KEY, F.explode(F.array(*wrong)).alias("field")).where(F.col("field").isNotNull())
    return flagged.distinct().groupBy("field").agg(F.count(F.lit(1)).alias("records"))


def value_domain_report(topic: DataFrame) -> DataFrame:
    """Values of the enumerated fields outside their known domain, with record counts."""
    parsed = parse_records(topic, keep=RECORD_KEY)
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in DOMAINS]
    )
    exploded = parsed.select(*RECORD_KEY, F.inline(pairs))
    outside = None
    for f, values in DOMAINS.items():
        cond = (F.col("field") == f) & ~F.col("value").isin(values)
        outside = cond if outside is None else outside | cond
    return (
        exploded.where(F.col("value").isNotNull() & outside)
        .distinct()
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def payload_size_by_kind(topic: DataFrame) -> DataFrame:
    """Body sizes in bytes per event kind (unparseable bodies are unknown)."""
    parsed = parse_records(topic.where(F.col("value").isNotNull()), keep=RECORD_KEY + ["value"])
    recs = parsed.select(*RECORD_KEY, event_kind().alias("event_kind"), F.octet_length("value").alias("size")).distinct()
    return recs.groupBy("event_kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("size").cast("long").alias("min_bytes"),
        F.max("size").cast("long").alias("max_bytes"),
        F.avg("size").alias("mean_bytes"),
        F.sum("size").cast("long").alias("total_bytes"),
    )


def _committed_end(commits: DataFrame) -> DataFrame:
    return commits.groupBy("topic", "partition").agg(
        F.max(F.when(F.col("committed_at").isNotNull(), F.col("end_offset"))).alias("committed_end")
    )


def offset_loss_report(commits: DataFrame, topic: DataFrame) -> DataFrame:
    """Committed progress against what the topic still holds, per partition of the log."""
    ends = _committed_end(commits)
    offs = distinct_offsets(topic)
    # One row per (topic, partition) in the log; its size is bounded by the
    # number of topic partitions, so the join below never shuffles the topic.
    joined = offs.join(F.broadcast(ends), ["topic", "partition"], "inner")
    held = joined.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"),
        F.sum(
            F.when(F.col("committed_end").isNull() | (F.col("offset") >= F.col("committed_end")), 1).otherwise(0)
        ).alias("pending"),
    )
    out = ends.join(held, ["topic", "partition"], "left")
    lost = F.when(
        F.col("committed_end").isNotNull() & F.col("earliest").isNotNull() & (F.col("earliest") > F.col("committed_end")),
        F.col("earliest") - F.col("committed_end"),
    ).otherwise(F.lit(0))
    return out.select(
        "topic",
        "partition",
        "committed_end",
        "earliest",
        lost.cast("long").alias("lost"),
        F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending"),
    )


def resume_offsets(commits: DataFrame) -> DataFrame:
    """Per (topic, partition), the end offset of its last committed batch; null if it never committed one."""
    return _committed_end(commits)


def restart_positions(commits: DataFrame, topic: DataFrame) -> DataFrame:
    """Where a restart begins in every partition of the topic or the log: the last committed end, else earliest."""
    partitions = topic.select("topic", "partition").distinct().withColumn("committed_end", F.lit(None).cast("long"))
    return (
        _committed_end(commits)
        .unionByName(partitions)
        .groupBy("topic", "partition")
        .agg(F.coalesce(F.max("committed_end"), F.lit(EARLIEST_OFFSET)).cast("long").alias("start_offset"))
    )


def uncommitted_batches(commits: DataFrame, topic: DataFrame) -> DataFrame:
    """Batches planned but never committed, with the records each must replay."""
    open_batches = commits.where(F.col("committed_at").isNull())
    offs = distinct_offsets(topic)
    cond = (
        (offs["topic"] == open_batches["topic"])
        & (offs["partition"] == open_batches["partition"])
        & (offs["offset"] >= open_batches["start_offset"])
        & (offs["offset"] < open_batches["end_offset"])
    )
    # Inner join, so the small batch list can be the broadcast side and the
    # topic is never shuffled by partition; batches with no records come back
    # through the final join.
    counts = (
        open_batches.join(offs, cond, "inner")
        .groupBy(*[open_batches[c] for c in ["consumer", "batch_id", "topic", "partition"]])
        .agg(F.count(offs["offset"]).alias("records"))
    )
    return open_batches.join(counts, ["consumer", "batch_id", "topic", "partition"], "left").select(
        "consumer", "batch_id", "topic", "partition", "start_offset", "end_offset", "planned_at",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
    )


def drop_file_summary(drops: DataFrame) -> DataFrame:
    """Per dropped file: distinct lines, repeats, blank lines, highest and missing line numbers."""
    per_line = drops.groupBy("path", "line").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.regexp_like(F.col("value"), F.lit(r"^\s*\z")).cast("int")).alias("blank"),
    )
    return per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeats"),
        F.sum("blank").cast("long").alias("blank"),
        F.max("line").alias("max_line"),
        (F.max("line") - F.count(F.lit(1))).alias("missing"),
    )


def landed_with_broker_time(topic: DataFrame) -> DataFrame:
    """Distinct landed records with their broker time and dates."""
    source = topic.select(*RECORD_KEY, F.col("timestamp").alias("broker_time"), "value")
    timed = clean_topic(source, keep=RECORD_KEY + ["broker_time"])
    return (
        timed.where(F.col("event_time").isNotNull())
        .select(*RECORD_KEY, "broker_time", "event_time", "date")
        .distinct()
        .withColumn("broker_date", utc_date("broker_time"))
    )


def event_lag_stats(topic: DataFrame) -> DataFrame:
    """Per broker date, how far event times trail broker times, in seconds."""
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    recs = landed_with_broker_time(topic).withColumn("lag", lag)
    return recs.groupBy("broker_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
        F.sum((F.col("lag") > 3600).cast("long")).alias("over_hour"),
        F.sum((F.col("lag") < 0).cast("long")).alias("ahead"),
    )


def late_rows_by_date(topic: DataFrame) -> DataFrame:
    """Landed records whose event date is before their arrival date, by both dates."""
    recs = landed_with_broker_time(topic).where(F.col("date") < F.col("broker_date"))
    return recs.groupBy(F.col("date").alias("event_date"), "broker_date").agg(F.count(F.lit(1)).alias("records"))


def reject_reason_counts(topic: DataFrame) -> DataFrame:
    """Records that do not land, by reason and broker date."""
    source = topic.select(*RECORD_KEY, F.col("timestamp").alias("broker_time"), "value")
    timed = with_event_time(parse_records(source, keep=RECORD_KEY + ["broker_time"]))
    rejected = (
        timed.withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select(*RECORD_KEY, utc_date("broker_time").alias("broker_date"), "reason")
        .distinct()
    )
    return rejected.groupBy("broker_date", "reason").agg(F.count(F.lit(1)).alias("records"))
