import os
import tempfile

from pyspark.sql import functions as F

from helpers import rows_of
from sitestream.plans.committed import CommittedTable
from sitestream.plans.upkeep import compact_dates
from sitestream.plans.user_index import UserIndex
from sitestream.sources.tables import read_landed


def test_only_files_with_the_users_are_read(spark, sf001):
    root = tempfile.mkdtemp(prefix="sitestream-index-")
    table = CommittedTable(spark, f"{root}/rows", os.path.basename(root).replace("-", "_"), "indexed")
    index, landed = UserIndex(table, f"{root}/index"), read_landed(spark, os.path.join(sf001, "site_landed.parquet"))
    own = F.lower(F.trim("user_id"))
    rare = landed.where(own.isNotNull()).groupBy(own.alias("user")).count().orderBy("count", "user").first().user
    asked = [f" {rare.upper()} ", rare, "nobody"]
    want = rows_of(landed.where(own == rare))

    assert rows_of(index.history(asked)) == []
    table.append(landed, "load", 0)
    index.refresh()
    assert rows_of(index.history(asked)) == want
    every = sum(p.files for p in table.live_parts())
    dates = {r[-1] for r in want}
    assert len(index.files(asked)) == len(dates) < every / 2

    # Later rows are found after a refresh that reads only them; so are rows that upkeep has moved.
    table.append(landed, "load", 1)
    entries = index.entries().count()
    index.refresh()
    assert index.entries().count() == 2 * entries and rows_of(index.history(asked)) == sorted(want * 2, key=repr)
    compact_dates(table)
    index.refresh()
    index.refresh()
    assert index.entries().count() == 3 * entries and rows_of(index.history(asked)) == sorted(want * 2, key=repr)
    assert len(index.files(asked)) == len(dates)

    # With every other file spoilt, the look-up still works, since it opens none of them.
    needed = {f.removeprefix("file:").replace("//", "/") for f in index.files(asked)}
    for folder, _, names in os.walk(table.path):
        for path in (os.path.join(folder, n) for n in names if n.endswith(".parquet")):
            if path not in needed:
                with open(path, "wb") as spoilt:
                    spoilt.write(b"no table")
    assert rows_of(index.history(asked)) == sorted(want * 2, key=repr)
