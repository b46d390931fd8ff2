"""Upkeep of a committed table between the batches of its ingest: merge, compaction, backfill.

Each job is one commit, so readers see the table as it was or as it is
afterwards, and the next batch of the ingest adds to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestream.plans.committed import CommittedTable
from sitestream.schema import LANDED_COLUMNS


def merge_equal_rows(table: CommittedTable) -> None:
    """Keep one of each set of rows that are equal in all columns (nulls equal); dates without any stay as they are."""
    rows = table.read()
    # Equal rows have equal hashes; a date in which others meet by chance is written again in vain.
    hashes = rows.groupBy("date", F.xxhash64(*LANDED_COLUMNS).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    dates = [r.date for r in hashes.where("n > 1").select("date").distinct().collect()]
    if dates:
        table.replace(rows.where(F.col("date").isin(dates)).distinct(), dates)


def compact_dates(table: CommittedTable) -> None:
    """Write each date that has several parts into one file, or into a few if it is large."""
    parts = [p.date for p in table.live_parts()]
    dates = sorted({d for d in parts if parts.count(d) > 1} | {p.date for p in table.live_parts() if p.files > 1})
    if dates:
        table.replace(table.read().where(F.col("date").isin(dates)), dates)


def backfill_range(table: CommittedTable, replay: DataFrame, first: str, last: str) -> None:
    """Let the dates ``first`` to ``last`` have the replay's landed rows for them, and no others."""
    dates = [p.date for p in table.live_parts() if first <= p.date <= last]
    table.replace(replay.where(F.col("date").between(first, last)), dates)
