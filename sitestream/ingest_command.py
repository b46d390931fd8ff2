"""The ingest as a command for ``spark-submit``.

    spark-submit sitestream/ingest_command.py --broker HOST:PORT --topic NAME \\
        --path FOLDER --checkpoint FOLDER

lands what is new in the topic since the last run on the same checkpoint, and
ends; with ``--every "1 minute"`` it keeps running. A broker given as a folder
(``/data/topics`` or ``s3a://...``) holds each topic as a sub-folder of Parquet
files. Any failure ends the command with an error.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sitestream.sources.topic import stream_kafka, stream_topic
from sitestream.streaming.pipeline import run_ingest


def arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Land a topic's events in a date-partitioned table.")
    parser.add_argument("--broker", required=True, help="Kafka servers, or a folder that holds topics as files")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--path", required=True, help="folder of the landed table")
    parser.add_argument("--checkpoint", required=True, help="folder that keeps the progress between runs")
    parser.add_argument("--database", default="site")
    parser.add_argument("--table", default="website_events")
    parser.add_argument("--every", help="keep running, with a batch at this interval")
    parser.add_argument("--starting-offsets", default="earliest", help="where the first run on a Kafka topic begins")
    parser.add_argument("--security-protocol", help="Kafka security protocol, such as SSL")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> str:
    """Run the ingest; return the name of its table."""
    args = arguments(argv)
    spark = SparkSession.builder.appName("sitestream-ingest").getOrCreate()
    from_files = "/" in args.broker
    if from_files:
        source = stream_topic(spark, f"{args.broker.rstrip('/')}/{args.topic}")
    else:
        source = stream_kafka(spark, args.broker, args.topic, args.starting_offsets, security_protocol=args.security_protocol)
    _, name = run_ingest(
        spark,
        source,
        args.path,
        args.checkpoint,
        table=args.table,
        database=args.database,
        dedupe=from_files,  # Kafka never repeats an offset
        trigger={"processingTime": args.every} if args.every else None,
    )
    return name


if __name__ == "__main__":
    main()
