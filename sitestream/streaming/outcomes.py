"""An ingest that accounts for every record: landed, rejected or repeated.

``record_outcomes`` parses each new record once and says whether it lands.
``OutcomeBatches`` writes each micro-batch to folders of its own: landed rows
by date, rejected records with their reason, and the batch's figures. A batch
that is run again after a failure replaces its own folders, so neither rows
nor figures are lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sitestream.functions.parsing import decode_body
from sitestream.operators.ingest import parse_records, reject_reason, with_event_time
from sitestream.schema import FIELD_NAMES, LANDED_COLUMNS, LANDED_SCHEMA, RECORD_KEY
from sitestream.sinks.parquet import gather_dates
from sitestream.streaming.upsert import read_batches

BATCH = "batch_id"
REJECTED_COLUMNS = [*RECORD_KEY, "broker_time", "body", "reason"]
REJECTED_SCHEMA = "topic string, partition int, offset long, broker_time timestamp, body string, reason string"
FIGURES_SCHEMA = "input_rows long, repeated_rows long, rejected_rows long"


def record_outcomes(source: DataFrame) -> DataFrame:
    """Each new record of a topic stream with its landed columns or its reject reason.

    One more row, marked ``arrived``, stands for every row that came in,
    repeats included, so that a batch can be counted as a whole.
    """
    new = source.dropDuplicates(RECORD_KEY).withColumnRenamed("timestamp", "broker_time")
    timed = with_event_time(parse_records(new, keep=[*RECORD_KEY, "broker_time", "value"]))
    rejected = F.col("event_time").isNull()
    records = timed.select(
        *RECORD_KEY,
        "broker_time",
        F.when(rejected, decode_body("value")).alias("body"),
        reject_reason().alias("reason"),
        *[F.col("event_time").alias(c) if c == "timestamp" else F.col(c) for c in FIELD_NAMES],
        "date",
        F.lit(False).alias("arrived"),
    )
    return records.unionByName(source.select(F.lit(True).alias("arrived")), allowMissingColumns=True)


class OutcomeBatches:
    """``foreachBatch`` function that files the rows of ``record_outcomes``, and readers of what it wrote."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.rejected_path = f"{self.root}/rejected"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()  # one micro-batch, parsed once for three outputs
        try:
            records, lands = rows.where(~F.col("arrived")), F.col("reason").isNull()
            self._write(gather_dates(records.where(lands).select(*LANDED_COLUMNS)), "landed", batch_id, "date")
            self._write(records.where(~lands).select(*REJECTED_COLUMNS), "rejected", batch_id)
            n_input = F.count_if("arrived")
            figures = rows.agg(
                n_input.alias("input_rows"),
                (n_input - F.count_if(~F.col("arrived"))).alias("repeated_rows"),
                F.count("reason").alias("rejected_rows"),
            )
            self._write(figures, "figures", batch_id)
        finally:
            rows.unpersist()

    def _write(self, rows: DataFrame, part: str, batch_id: int, *partition_by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.root}/{part}/{BATCH}={batch_id}")

    def _read(self, spark: SparkSession, part: str, schema: str | StructType) -> DataFrame:
        fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        return read_batches(spark, f"{self.root}/{part}", StructType([*fields]).add(BATCH, "long"))

    def landed(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "landed", LANDED_SCHEMA)

    def rejected(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "rejected", REJECTED_SCHEMA).drop(BATCH)

    def progress(self, spark: SparkSession) -> DataFrame:
        """Per batch and date landed: rows and files, beside the figures of the whole batch."""
        dates = (
            self.landed(spark)
            .groupBy(BATCH, "date", F.col("_metadata.file_path").alias("file"))
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy(BATCH, "date")
            .agg(F.sum("n").alias("landed_rows"), F.count("file").alias("files"))
        )
        return self._read(spark, "figures", FIGURES_SCHEMA).join(dates, BATCH, "left").select(
            BATCH, "date", "input_rows", "repeated_rows", "rejected_rows",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("landed_rows", "files")],
        )


def outcome_stream(source: DataFrame, sink: OutcomeBatches, checkpoint: str, trigger: dict | None = None) -> DataStreamWriter:
    return (
        record_outcomes(source)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
