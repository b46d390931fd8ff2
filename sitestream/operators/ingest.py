"""The ingest transform chain, shared by batch jobs and streams.

``parse_records`` decodes and parses each message once; ``with_event_time``
turns the ISO timestamp text into an instant and a UTC date; ``landed_rows``
keeps records with a date in the landed table's 22 columns; ``reject_reason``
names why any other record was dropped. Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitestream.functions.parsing import decode_body, is_empty_body, is_malformed, parse_body
from sitestream.functions.times import event_time, utc_date
from sitestream.schema import FIELD_NAMES, LANDED_COLUMNS, RECORD_KEY

PARSED = "_parsed"

# Reasons a record does not land, in the order they are tested.
REASONS = ["empty_payload", "malformed", "missing_timestamp", "invalid_timestamp"]


def parse_records(
    records: DataFrame,
    text: Column | None = None,
    keep: list[str] | None = None,
    keep_body: bool = False,
) -> DataFrame:
    """Parse each record's body into the 21 schema fields.

    ``records`` is a topic (binary ``value``) unless ``text`` gives the body as
    text. ``keep`` lists input columns to carry along (default: all of them).
    Adds ``empty_body`` and ``malformed`` flags; ``body`` (the decoded text) is
    kept on request. The parse sits inside a generator so that later filters on
    parsed fields cannot be pushed below it and parse the body a second time.
    """
    carried = keep if keep is not None else list(records.columns)
    # from_json reads the bytes through a UTF-8 decoder that already turns bad
    # bytes into U+FFFD, so the parse skips the copy that decode_body makes;
    # the decoded text is built only when the body itself is wanted.
    parse_input = text if text is not None else F.col("value").cast("string")
    body = text if text is not None else decode_body(F.col("value"))
    packed = F.struct(
        *[F.col(c) for c in carried],
        *([body.alias("body")] if keep_body else []),
        parse_body(parse_input).alias(PARSED),
    )
    unpacked = records.select(F.inline(F.array(packed)))
    parsed = F.col(PARSED)
    return unpacked.select(
        *carried,
        *(["body"] if keep_body else []),
        is_empty_body(parsed).alias("empty_body"),
        is_malformed(parsed).alias("malformed"),
        *[parsed[f].alias(f) for f in FIELD_NAMES],
    )


def with_event_time(parsed: DataFrame, fallback: bool = False) -> DataFrame:
    """Add ``event_time`` (instant or null) and ``date`` (its UTC date).

    With ``fallback``, a record whose timestamp gives no instant is timed by
    its ``start_time`` instead, so session records can land.
    """
    t = event_time(F.col("timestamp"))
    if fallback:
        t = F.coalesce(t, event_time(F.col("start_time")))
    # As with the parse, a generator keeps the filter on event_time from
    # being pushed below it and evaluating the time rule twice.
    packed = F.struct(*[F.col(c) for c in parsed.columns], t.alias("event_time"))
    timed = parsed.select(F.inline(F.array(packed)))
    return timed.withColumn("date", utc_date(F.col("event_time")))


def landed_rows(timed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Records with an event time, as landed-table rows (timestamp is the instant)."""
    cols = [
        F.col("event_time").alias("timestamp") if c == "timestamp" else F.col(c)
        for c in LANDED_COLUMNS
    ]
    return timed.where(F.col("event_time").isNotNull()).select(*(extra or []), *cols)


def reject_reason() -> Column:
    """Why a record of ``with_event_time`` output does not land; null when it lands.

    A record with an event time always lands, even if a typed field was nulled.
    """
    return (
        F.when(F.col("event_time").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("empty_body"), F.lit("empty_payload"))
        .when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
        .when(F.col("event_time").isNull(), F.lit("invalid_timestamp"))
    )


def clean_topic(topic: DataFrame, fallback: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Topic rows to timed, parsed records (all records, landed or not)."""
    return with_event_time(parse_records(topic, keep=keep), fallback=fallback)


def land_topic(topic: DataFrame, fallback: bool = False, dedupe: bool = True) -> DataFrame:
    """Batch ingest of a topic table: one landed row per distinct record.

    Exact copies of a record (same topic, partition and offset) count once; a
    body sent at two offsets lands twice. Copies are identical in every column,
    so they are removed with a hash ``distinct`` over the record key and the
    narrow landed row, after parsing and filtering. A topic read from Kafka
    never repeats an offset; ``dedupe=False`` then skips that shuffle.
    """
    timed = clean_topic(topic, fallback=fallback, keep=RECORD_KEY)
    rows = landed_rows(timed, extra=RECORD_KEY)
    return (rows.distinct() if dedupe else rows).select(*LANDED_COLUMNS)


def rejected_records(topic: DataFrame) -> DataFrame:
    """Every distinct record that does not land, with broker time, body text and reason."""
    source = topic.select(*RECORD_KEY, F.col("timestamp").alias("broker_time"), "value")
    timed = with_event_time(
        parse_records(source, keep=RECORD_KEY + ["broker_time"], keep_body=True)
    )
    return (
        timed.withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "broker_time", "body", "reason")
        .distinct()
    )
