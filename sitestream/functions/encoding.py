"""Rows back to JSON message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitestream.schema import FIELD_NAMES

# Writer options: instants as UTC ISO text with six fraction digits, nulls left out.
ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def encode_event(fields: list[str] | None = None) -> Column:
    """UTF-8 JSON body holding the row's non-null event fields, as binary."""
    names = fields or FIELD_NAMES
    return F.to_json(F.struct(*[F.col(n) for n in names]), ENCODE_OPTIONS).cast("binary")
