"""Landed events together with the keys of their bodies that the schema does not know.

A producer may add fields at any time. They are kept as they came, as values of
any type in one column, so they can be queried at once and later be given a
column of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitestream.functions.parsing import JSON_OPTIONS
from sitestream.operators.ingest import landed_rows, parse_records, with_event_time
from sitestream.schema import FIELD_NAMES, LANDED_COLUMNS, RECORD_KEY

UNKNOWN = "unknown"


def unknown_keys(body: Column) -> Column:
    """The top-level keys of a JSON object that are no schema field, with their values as variants; null if there are none."""
    options = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    every = F.from_json(F.ltrim(body, F.lit("﻿")), "map<string,variant>", options)
    others = F.map_filter(every, lambda key, value: ~key.isin(FIELD_NAMES))
    return F.when(F.size(others) > 0, others)


def land_with_unknown_keys(topic: DataFrame) -> DataFrame:
    """The landed row of each dated record, its record key, and ``unknown``. A topic with copies of records must be rid of them before."""
    timed = with_event_time(parse_records(topic, keep=RECORD_KEY, keep_body=True))
    return landed_rows(timed.withColumn(UNKNOWN, unknown_keys(F.col("body"))), extra=[*RECORD_KEY, UNKNOWN]).select(*LANDED_COLUMNS, *RECORD_KEY, UNKNOWN)


def unknown_values(landed: DataFrame) -> DataFrame:
    """A row for each unknown value: its keys from outside in, joined by dots, and the value as text.

    Strings are as sent; numbers, booleans and arrays are JSON text. Nulls and
    empty objects give no row. If an object repeats a key, one of its values counts.
    """
    own = [*RECORD_KEY, "date"]
    inner = lambda value: F.try_variant_get(value, "$", "map<string,variant>")
    explode = lambda held: F.explode(F.array_distinct(F.map_keys(held)))
    level = landed.where(F.col(UNKNOWN).isNotNull()).select(*own, UNKNOWN, explode(F.col(UNKNOWN)).alias("path"))
    level = level.select(*own, "path", F.element_at(UNKNOWN, F.col("path")).alias("value"))
    found = None
    while True:  # once for each level of nesting
        is_object = F.schema_of_variant("value").startswith("OBJECT")
        text = F.when(F.schema_of_variant("value") == "STRING", F.try_variant_get("value", "$", "string")).otherwise(F.to_json("value"))
        values = level.where(~is_object & ~F.is_variant_null("value")).select(*own, "path", text.alias("value"))
        found = values if found is None else found.unionByName(values)
        deeper = level.where(is_object).select(*own, "path", inner(F.col("value")).alias("held"))
        if deeper.isEmpty():
            return found
        keys = deeper.select(*own, "path", "held", explode(F.col("held")).alias("key"))
        level = keys.select(*own, F.concat_ws(".", "path", "key").alias("path"), F.element_at("held", F.col("key")).alias("value"))
