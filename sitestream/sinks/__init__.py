"""Writers: Parquet tables, per-row callbacks, console, and topics."""

from sitestream.sinks.parquet import parquet_stream
from sitestream.sinks.rows import JsonLinesRowWriter, LogRowWriter, row_stream
from sitestream.sinks.console import console_stream
from sitestream.sinks.topic import publish_frame, publish_stream, topic_frame

__all__ = [
    "parquet_stream",
    "JsonLinesRowWriter",
    "LogRowWriter",
    "row_stream",
    "console_stream",
    "publish_frame",
    "publish_stream",
    "topic_frame",
]
