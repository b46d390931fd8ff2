"""Daily metrics kept beside a landed table, computed again only for dates that have new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitestream.functions.kinds import event_kind
from sitestream.functions.money import cents
from sitestream.plans.committed import CommittedTable
from sitestream.sources.tables import finished_folders
from sitestream.streaming.upsert import KeyedBatches

METRICS = "date string, rows long, users long, conversions long, revenue decimal(18,2), last_run int"


def daily_metrics(landed: DataFrame) -> DataFrame:
    """Rows, distinct users, conversions and their revenue for each date; revenue is null if no conversion has a value."""
    conversion = event_kind() == "conversion_event"
    return landed.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("users"),
        F.count_if(conversion).alias("conversions"),
        F.sum(F.when(conversion, cents("conversion_value"))).cast("decimal(18,2)").alias("revenue"),
    )


class DailyMetrics:
    """The metrics of a table's dates, in folders under ``root``.

    Each refresh is filed under the number of the table's last commit, so one
    that failed is done again and one without new commits does nothing. Dates
    that upkeep has rewritten in the meantime count as changed.
    """

    def __init__(self, table: CommittedTable, root: str):
        self.table, self.kept = table, KeyedBatches(root, ["date"], StructType.fromDDL(METRICS))

    def refresh(self, run: int) -> list[str]:
        """Bring the metrics up to date after ingest run number ``run``; return the dates computed again."""
        done = max((int(n.partition("=")[2]) for n in finished_folders(self.table.spark, self.kept.root)), default=-1)
        new = [p for p in self.table.live_parts() if p.commit > done]
        dates = sorted({p.date for p in new})
        if dates:
            changed = daily_metrics(self.table.read().where(F.col("date").isin(dates)))
            self.kept(changed.withColumn("last_run", F.lit(run)), max(p.commit for p in new))
        return dates

    def read(self) -> DataFrame:
        return self.kept.read(self.table.spark)
