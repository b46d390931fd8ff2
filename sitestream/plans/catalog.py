"""The external, date-partitioned events table over the landed folder.

The table is declared before the first write, so Spark records ``date`` as a
text partition column and reads the folder through the file sink's commit
log: only committed files are visible, and a refresh shows dates written
later without any partition repair. A Hive-format table (``hive=True``, needs
a Hive-enabled session) has its partitions recovered on every refresh instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sitestream.schema import landed_ddl
from sitestream.sources.tables import read_landed


def quote(ident: str) -> str:
    return "`" + ident.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def declare_events_table(
    spark: SparkSession, path: str, table: str, database: str = "site", hive: bool = False
) -> str:
    """Create the database if missing and the table if absent; return its name.

    An existing table keeps its definition and location.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    name = qualified(database, table)
    if hive:
        spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({landed_ddl().replace(', `date` STRING', '')}) "
            f"PARTITIONED BY (`date` STRING) STORED AS PARQUET LOCATION {literal(path)}"
        )
    else:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({landed_ddl()}) USING parquet "
            f"PARTITIONED BY (`date`) LOCATION {literal(path)}"
        )
    return name


def refresh_events_table(spark: SparkSession, name: str, hive: bool = False) -> None:
    """Make every landed date visible to SQL readers of the table."""
    if hive:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def table_dates(spark: SparkSession, name: str) -> set[str]:
    """Dates the catalog lists for a table; none while the table is read through a stream's commit log."""
    return {r.partition.removeprefix("date=") for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def point_dates(spark: SparkSession, name: str, folder: str, dates: Iterable[str]) -> None:
    """Make readers of a table see the given dates as a folder has them; other dates stay."""
    known = table_dates(spark, name)
    for date in sorted(dates):
        part, place = f"PARTITION (`date` = {literal(date)})", literal(f"{folder}/date={date}")
        if date in known:
            spark.sql(f"ALTER TABLE {name} {part} SET LOCATION {place}")
        else:
            spark.sql(f"ALTER TABLE {name} ADD {part} LOCATION {place}")
    spark.catalog.refreshTable(name)


def switch_dates(spark: SparkSession, name: str, folder: str, first: str | None = None, last: str | None = None) -> None:
    """Make readers of a table see the dates of a rewritten folder, each date in one step.

    With ``first`` and ``last``, only those dates change, and the table must
    have been switched as a whole before. Dates of the range that the folder
    lacks leave the table. No file is removed, so running readers finish on
    the old ones.
    """
    written = {r.date for r in read_landed(spark, folder).select("date").distinct().collect()}
    known = table_dates(spark, name)
    point_dates(spark, name, folder, written)
    for date in sorted(known - written):
        if (first is None or date >= first) and (last is None or date <= last):
            spark.sql(f"ALTER TABLE {name} DROP PARTITION (`date` = {literal(date)})")
    if first is None and last is None:
        # A table over a stream's output ignores its partitions until this step.
        spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(folder)}")
    spark.catalog.refreshTable(name)


def read_events_table(spark: SparkSession, name: str) -> DataFrame:
    """Full read through the catalog; filters on ``date`` prune folders."""
    return spark.table(name)
