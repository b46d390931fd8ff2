"""Mending rejected topic records whose event can be told without guessing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestream.functions.parsing import JSON_OPTIONS, is_one_value
from sitestream.functions.times import event_time, utc_date
from sitestream.operators.ingest import landed_rows, parse_records
from sitestream.schema import RECORD_KEY

BYTE_ORDER_MARK = "\ufeff"


def repaired_records(rejected: DataFrame) -> DataFrame:
    """Rejected records that have an event time once mended: record key and landed columns.

    A byte-order mark before the body is dropped, and an array of one object
    becomes the object. Without a ``timestamp``, the only key that differs from
    it in letter case alone is taken. Ten digits are seconds since 1970, and a
    date written ``YYYY/MM/DD`` is read with dashes.
    """
    body = F.regexp_replace("body", rf"\A{BYTE_ORDER_MARK}", "")
    # Whether one object is left between the brackets is for the parser to say.
    body = F.regexp_replace(body, r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z", "$1")
    mended = rejected.select(*RECORD_KEY, body.alias("mended"))
    parsed = parse_records(mended, text=F.col("mended"), keep=[*RECORD_KEY, "mended"])
    fields = F.from_json("mended", "map<string,string>", JSON_OPTIONS)
    other_case = F.map_filter(fields, lambda key, _: F.regexp_like(key, F.lit(r"(?i)\Atimestamp\z")) & (key != "timestamp"))
    only = F.when(F.size(F.array_distinct(F.map_keys(other_case))) == 1, F.element_at(F.map_values(other_case), -1))
    timed = parsed.withColumn("text", F.when(is_one_value("mended"), F.coalesce("timestamp", only)))
    instant = F.when(
        F.regexp_like("text", F.lit(r"\A[0-9]{10}\z")), F.timestamp_seconds(F.col("text").try_cast("long"))
    ).otherwise(event_time(F.regexp_replace("text", r"\A(\d{4})/(\d{2})/(\d{2})", "$1-$2-$3")))
    timed = timed.withColumn("event_time", instant).withColumn("date", utc_date("event_time"))
    return landed_rows(timed, extra=RECORD_KEY)
