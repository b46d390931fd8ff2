"""Maintenance of a date-partitioned landed table: backfill, merge, compaction.

Compaction writes a complete new version folder of a table, for
``plans.catalog.switch_dates`` to show to readers; backfill and merge write
only the dates that change and switch readers to them, each date in one step.
Nothing is overwritten, so a table that a stream wrote can be maintained too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.plans.catalog import point_dates, switch_dates, table_dates
from sitestream.schema import LANDED_COLUMNS
from sitestream.sources.tables import read_landed

# Default target size of a compacted file.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def backfill_dates(spark: SparkSession, table: str, replay: DataFrame, first: str, last: str, target: str) -> DataFrame:
    """Replace the dates ``first``..``last`` of a catalog table with the replay's rows for those dates.

    ``replay`` holds landed rows (for example ``land_topic`` of a topic replay);
    its rows outside the range are not written. Dates of the range without a
    replayed row end up empty. ``target`` is a new folder for the files. A
    table still read through a stream's commit log is written as a whole the
    first time.
    """
    inside = F.col("date").between(first, last)
    rows = replay.where(inside).select(*LANDED_COLUMNS)
    follows_stream = not table_dates(spark, table)
    if follows_stream:
        rows = rows.unionByName(spark.table(table).where(~inside).select(*LANDED_COLUMNS))
    rows.write.partitionBy("date").parquet(target)
    switch_dates(spark, table, target, *(() if follows_stream else (first, last)))
    return spark.table(table)


def merge_distinct(spark: SparkSession, table: str, fresh: DataFrame, target: str, whole: bool = True) -> DataFrame:
    """Make a catalog table hold its own and the ``fresh`` rows, each distinct row once.

    Rows compare on all 22 columns (nulls equal, floats by value, arrays in
    order). Only dates that change are written, to the new folder ``target``,
    and readers are switched to them; merging the same rows again writes
    nothing. ``whole=False`` reads only the dates of ``fresh``, which is enough
    for a table that an earlier merge has made distinct. A table still read
    through a stream's commit log is written as a whole the first time.
    """
    present, fresh = spark.table(table).select(*LANDED_COLUMNS), fresh.select(*LANDED_COLUMNS)
    if not whole:
        present = present.where(F.col("date").isin(_dates(fresh)))
    copies = present.withColumn("present", F.lit(1)).unionByName(fresh.withColumn("present", F.lit(0)))
    digest = F.xxhash64(*LANDED_COLUMNS), F.xxhash64(F.lit(1), *LANDED_COLUMNS)  # 128 bits tell rows apart, and move faster than 22 columns
    changed = _dates(copies.groupBy("date", *digest).agg(F.sum("present").alias("n")).where(F.col("n") != 1))
    follows_stream = not table_dates(spark, table)
    if not changed and not follows_stream:
        return spark.table(table)
    both = spark.table(table).select(*LANDED_COLUMNS).unionByName(fresh)
    merged = both if follows_stream else both.where(F.col("date").isin(changed))
    merged.distinct().write.partitionBy("date").parquet(target)
    if follows_stream:
        switch_dates(spark, table, target)
    else:
        point_dates(spark, table, target, changed)
    return spark.table(table)


def _dates(rows: DataFrame) -> list[str]:
    """The dates of some landed rows: one value a day, so few enough to list."""
    return sorted(r.date for r in rows.select("date").distinct().collect())


def compact(spark: SparkSession, table: str, target: str, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the table folder ``table`` at ``target`` with each date in as few files as the target size allows.

    A date of so many bytes gets ``ceil(bytes / target_file_bytes)`` files, and
    rows are spread over them by a hash, so no date lands in one task unless
    it fits one file.
    """
    df = read_landed(spark, table)
    wanted = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes)))
    # One row per date: small enough to keep on the driver and to broadcast.
    per_date = [(r.date, r.wanted) for r in file_layout(df).select("date", wanted.alias("wanted")).collect()]
    files = spark.createDataFrame(per_date, "date string, files long")
    slotted = df.join(F.broadcast(files), "date").withColumn(
        "slot", F.pmod(F.xxhash64(*LANDED_COLUMNS), F.col("files"))
    )
    n_tasks = max(sum(n for _, n in per_date), 1)
    slotted.repartition(n_tasks, "date", "slot").drop("files", "slot").write.partitionBy("date").parquet(target)
    return read_landed(spark, target)


def file_layout(landed: DataFrame) -> DataFrame:
    """Data files, their bytes and rows for each date of a landed table, as its readers see it."""
    per_file = landed.groupBy(
        "date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("date").agg(
        F.count("file").alias("files"), F.sum("size").alias("bytes"), F.sum("n").alias("rows")
    )


def files_per_date(spark: SparkSession, table: str) -> DataFrame:
    """Data files in each date folder of a table."""
    return file_layout(read_landed(spark, table)).select("date", "files")
