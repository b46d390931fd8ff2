import os
import tempfile

from pyspark.sql import functions as F

from helpers import duck, rows_of, sql_rows
from sitestream.plans.committed import CommittedTable
from sitestream.plans.daily_metrics import DailyMetrics
from sitestream.plans.landed import LANDED_SQL
from sitestream.sources.tables import read_landed

METRICS_SQL = f"""SELECT date, count(*) AS rows, count(DISTINCT user_id) AS users, count(*) FILTER (kind = 'conversion_event') AS conversions,
  sum(cents) FILTER (kind = 'conversion_event') AS revenue FROM {LANDED_SQL} GROUP BY date"""


def test_only_dates_with_new_rows_change(spark, sf001):
    root = tempfile.mkdtemp(prefix="sitestream-metrics-")
    table = CommittedTable(spark, f"{root}/rows", os.path.basename(root).replace("-", "_"), "measured")
    metrics, landed = DailyMetrics(table, f"{root}/metrics"), read_landed(spark, os.path.join(sf001, "site_landed.parquet"))
    late = (F.col("date") == "2026-02-03") & (F.crc32("user_id") % 2 == 0)
    second = F.coalesce(late, F.lit(False)) | (F.col("date") > "2026-02-20")

    table.append(landed.where(~second), "load", 0)
    first = metrics.refresh(0)
    before = {r.date: r for r in metrics.read().collect()}
    assert set(before) == set(first) and metrics.refresh(1) == []

    table.append(landed.where(second), "load", 1)
    changed = metrics.refresh(1)
    assert "2026-02-03" in changed and all(d == "2026-02-03" or d > "2026-02-20" for d in changed)
    assert rows_of(metrics.read().drop("last_run")) == sql_rows(duck(sf001), METRICS_SQL)
    after = {r.date: r for r in metrics.read().collect()}
    assert {d for d, r in after.items() if r.last_run == 1} == set(changed)
    assert all(after[d] == before[d] for d in before if d not in changed)

    # The same batch again, as after a failure, adds no commit and changes nothing.
    table.append(landed.where(second), "load", 1)
    assert metrics.refresh(2) == [] and {r.date: r for r in metrics.read().collect()} == after
