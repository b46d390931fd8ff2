"""A landed table that an ingest and its upkeep change in turn, in whole commits.

Rows lie in Parquet folders of their own for each commit. A catalog table with
the partition columns ``date`` and ``part`` knows the folders; readers use a
view over it that names the last commit and the parts it has replaced. A commit
writes its files, adds them as parts that the view does not show yet, and then
replaces the view: from one query to the next, readers see all of the commit.
No file is overwritten or removed, so queries that are running finish on the
files they began with.

The view also keeps the number of the last batch of each writer, so a batch
that a stream repeats after a failure changes nothing. The catalog must live as
long as the table, as a Hive metastore does. Writers take turns: a commit fails
if another one has come between.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.plans.catalog import literal, qualified, quote
from sitestream.schema import LANDED_COLUMNS, landed_ddl
from sitestream.sources.tables import path_exists, read_landed

#: Data files that a date may have after a batch was appended.
FILES_PER_DATE = 4
#: Characters in one property of a view; some metastores hold no more than 4000.
PROPERTY_CHARS = 3500


class Part(NamedTuple):
    """Rows of one date that one commit has written."""

    date: str
    commit: int
    files: int
    rows: int

    @property
    def name(self) -> str:
        return f"{self.commit:010d}-{self.files}-{self.rows}"

    @classmethod
    def of(cls, partition: str) -> Part:
        date, part = (x.partition("=")[2] for x in partition.split("/"))
        return cls(date, *map(int, part.split("-")))


class CommittedTable:
    """Landed rows under ``path``, read as ``name`` through the catalog."""

    def __init__(self, spark: SparkSession, path: str, table: str, database: str = "site", files_per_date: int = FILES_PER_DATE):
        self.spark, self.path, self.files_per_date = spark, path.rstrip("/"), files_per_date
        self.name, self.parts = qualified(database, table), qualified(database, f"{table}_parts")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
        if not spark.catalog.tableExists(self.name):
            if path_exists(spark, self.path):
                raise ValueError(f"{self.path} has files, but the catalog has no table {self.name}")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.parts} ({landed_ddl()}, part STRING) USING parquet "
                f"PARTITIONED BY (`date`, part) LOCATION {literal(self.path)}"
            )
            self._show(0, [], {})

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_parts(self) -> DataFrame:
        """The table with its ``part`` column and file metadata, which the view hides. Between commits it has the same rows."""
        return self.spark.table(self.parts)

    def append(self, rows: DataFrame, writer: str, batch: int) -> None:
        """Add landed rows as one commit, unless the writer has committed this batch before.

        If a date then has more than ``files_per_date`` files, its smallest
        parts are written together as one file in the same commit, so large
        ones are seldom written again.
        """
        commit, done = self._begin()
        if done.get(writer, -1) >= batch:
            return
        fresh, folder = self._write(rows, commit)
        live = self.live_parts()
        folds = {new: self._to_fold(new, [p for p in live if p.date == new.date]) for new in fresh}
        added, replaced = [(p, folder) for p in fresh if folds[p] is None], [p for old in folds.values() for p in old or ()]
        if len(added) < len(fresh):
            new_rows = read_landed(self.spark, folder).where(F.col("date").isin([p.date for p in fresh if folds[p] is not None]))
            folded, folder = self._write(self._rows_of(replaced).unionByName(new_rows), commit, one_file=True)
            added += [(p, folder) for p in folded]
        self._finish(commit, added, replaced, done | {writer: batch})

    def _to_fold(self, new: Part, live: list[Part]) -> list[Part] | None:
        """The live parts that must be written together with a new one to keep the files of its date few; None if they are."""
        left = new.files + sum(p.files for p in live) - self.files_per_date
        if left <= 0:
            return None
        left, chosen = left - (new.files - 1), []
        for part in sorted(live, key=lambda p: p.rows):
            if left <= 0:
                break
            chosen.append(part)
            left -= part.files
        return chosen

    def replace(self, rows: DataFrame, dates: Iterable[str]) -> None:
        """Let the given dates have these landed rows and no others, as one commit. ``rows`` has no other dates."""
        commit, done = self._begin()
        fresh, folder = self._write(rows, commit)
        chosen = set(dates)
        self._finish(commit, [(p, folder) for p in fresh], [p for p in self.live_parts() if p.date in chosen], done)

    def live_parts(self) -> list[Part]:
        """The parts that readers see: a few for each date."""
        return [Part.of(r.partition) for r in self.spark.sql(f"SHOW PARTITIONS {self.parts}").collect()]

    def _rows_of(self, parts: list[Part]) -> DataFrame:
        names = [f"{p.date}/{p.name}" for p in parts]
        return self.read_parts().where(F.concat_ws("/", "date", "part").isin(names)).select(*LANDED_COLUMNS)

    def _write(self, rows: DataFrame, commit: int, one_file: bool = False) -> tuple[list[Part], str]:
        """Write rows by date to a new folder, each date in one file; a large date only with ``one_file``."""
        folder = f"{self.path}/{commit:010d}-{uuid.uuid4().hex[:8]}"
        rows = rows.select(*LANDED_COLUMNS)
        (rows.repartition("date") if one_file else rows.hint("rebalance", F.col("date"))).write.partitionBy("date").parquet(folder)
        files = read_landed(self.spark, folder).groupBy("date", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
        found = files.groupBy("date").agg(F.count("file").alias("files"), F.sum("n").alias("rows")).collect()  # one row a date
        return [Part(r.date, commit, r["files"], r["rows"]) for r in found], folder

    def _properties(self) -> dict[str, str]:
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def _begin(self) -> tuple[int, dict[str, int]]:
        """Clear what the last commit replaced or a failed one left; return the next number and each writer's last batch."""
        held = self._properties()
        last = int(held["commit"])
        replaced = set("".join(held[k] for k in sorted(held) if k.startswith("replaced.")).split(","))
        self._drop([p for p in self.live_parts() if p.commit > last or f"{p.date}/{p.name}" in replaced])
        return last + 1, {k.removeprefix("batch."): int(v) for k, v in held.items() if k.startswith("batch.")}

    def _finish(self, commit: int, added: list[tuple[Part, str]], replaced: list[Part], done: dict[str, int]) -> None:
        if int(self._properties()["commit"]) != commit - 1:
            raise RuntimeError(f"another writer has changed {self.name} in the meantime")
        if added:
            places = " ".join(f"PARTITION (`date` = {literal(p.date)}, part = '{p.name}') LOCATION {literal(f'{folder}/date={p.date}')}" for p, folder in added)
            self.spark.sql(f"ALTER TABLE {self.parts} ADD {places}")
        self._show(commit, replaced, done)
        self._drop(replaced)

    def _show(self, commit: int, replaced: list[Part], done: dict[str, int]) -> None:
        """Replace the view: the step at which readers see a commit."""
        names = [f"{p.date}/{p.name}" for p in replaced]
        listed = ",".join(names)
        properties = {"commit": commit} | {f"batch.{k}": v for k, v in done.items()}
        properties |= {f"replaced.{i:06d}": listed[i : i + PROPERTY_CHARS] for i in range(0, len(listed), PROPERTY_CHARS)}
        hidden = f" AND concat_ws('/', `date`, part) NOT IN ({', '.join(map(literal, names))})" if names else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ({', '.join(f'{literal(k)} = {literal(str(v))}' for k, v in properties.items())}) AS "
            f"SELECT {', '.join(f'`{c}`' for c in LANDED_COLUMNS)} FROM {self.parts} WHERE part < '{commit + 1:010d}'{hidden}"
        )

    def _drop(self, parts: list[Part]) -> None:
        """Forget parts that the view does not show; their files stay."""
        if parts:
            gone = ", ".join(f"PARTITION (`date` = {literal(p.date)}, part = '{p.name}')" for p in parts)
            self.spark.sql(f"ALTER TABLE {self.parts} DROP IF EXISTS {gone}")
        self.spark.catalog.refreshTable(self.parts)
