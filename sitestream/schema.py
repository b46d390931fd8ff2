"""Fixed schemas of the event stream: wire fields, landed table, topic rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields of an event body, in schema order, with their parsed types.
# Text fields keep any JSON value as text; the two measures are 32-bit floats
# and actions is an array of text, as the landed table has always stored them.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("user_id", T.StringType()),
    ("page_url", T.StringType()),
    ("timestamp", T.StringType()),
    ("event_type", T.StringType()),
    ("referrer", T.StringType()),
    ("interaction_id", T.StringType()),
    ("product_id", T.StringType()),
    ("interaction_type", T.StringType()),
    ("session_id", T.StringType()),
    ("conversion_id", T.StringType()),
    ("campaign_id", T.StringType()),
    ("conversion_value", T.FloatType()),
    ("signup_id", T.StringType()),
    ("email", T.StringType()),
    ("signup_source", T.StringType()),
    ("start_time", T.StringType()),
    ("end_time", T.StringType()),
    ("duration", T.FloatType()),
    ("pages_viewed", T.StringType()),
    ("actions", T.ArrayType(T.StringType())),
]

FIELD_NAMES: list[str] = [name for name, _ in EVENT_FIELDS]

# Fields whose JSON value must have a specific type; any other value nulls them.
TYPED_FIELDS: list[str] = ["conversion_value", "duration", "actions"]

# Column that from_json fills with the raw body when it cannot honour the schema.
CORRUPT_COLUMN = "_corrupt_record"

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

PARSE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# Landed table: the 21 fields with an instant for timestamp, then the date key.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField(n, T.TimestampType() if n == "timestamp" else t, True)
        for n, t in EVENT_FIELDS
    ]
    + [T.StructField("date", T.StringType(), True)]
)

LANDED_COLUMNS: list[str] = [f.name for f in LANDED_SCHEMA.fields]

# Rows of a topic, as Spark's Kafka source yields them; file-backed topics match.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

RECORD_KEY: list[str] = ["topic", "partition", "offset"]

# JSON-lines files dropped by edge collectors, one row per line.
DROPS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("line", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Progress log of an earlier stream run, one row per batch and partition.
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("consumer", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("start_offset", T.LongType(), True),
        T.StructField("end_offset", T.LongType(), True),
        T.StructField("planned_at", T.TimestampType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)


def landed_ddl() -> str:
    """Column list of the landed table for CREATE TABLE, derived from the schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in LANDED_SCHEMA.fields)
