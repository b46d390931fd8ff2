"""sitestream: Spark-native ingest and analytics for website event streams.

Producers send one JSON object per event (clicks, product interactions,
conversions, sign-ups and sessions) to a topic. This package turns that raw
topic into a date-partitioned Parquet table with Structured Streaming, splits
it into typed per-kind tables, audits the topic and its progress log, and
reports on the landed events. Every transform is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so one definition serves batch
jobs and streams alike.
"""

__version__ = "0.1.0"
