"""Publishing rows as keyless JSON messages, to Kafka or to a file-backed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sitestream.functions.encoding import encode_event
from sitestream.sources.topic import kafka_options


def topic_frame(rows: DataFrame, topic: str) -> DataFrame:
    """Messages for ``rows``: target topic, null key, JSON body of the event fields."""
    return rows.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        encode_event().alias("value"),
    )


def publish_frame(
    messages: DataFrame,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    security_protocol: str | None = None,
    ssl: dict[str, str] | None = None,
) -> None:
    """Write messages to Kafka, or offline append them to a Parquet topic folder."""
    if bootstrap_servers:
        messages.write.format("kafka").options(**kafka_options(bootstrap_servers, security_protocol, ssl)).save()
    else:
        messages.write.mode("append").parquet(path)


def publish_stream(
    messages: DataFrame,
    checkpoint: str,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    security_protocol: str | None = None,
    ssl: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> DataStreamWriter:
    """Stream messages to Kafka (at least once) or to a Parquet topic folder."""
    if bootstrap_servers:
        w = messages.writeStream.format("kafka").options(
            **kafka_options(bootstrap_servers, security_protocol, ssl)
        )
    else:
        w = messages.writeStream.format("parquet").option("path", path)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    return w.trigger(**(trigger or {"availableNow": True}))
