"""Results do not depend on the session time zone: all calendar math is UTC."""

from __future__ import annotations

from helpers import rows_of
from sitestream.plans import landed, topic


def test_results_ignore_session_time_zone(spark, sf001):
    jobs = [topic.event_time_parse, landed.hourly_kind_counts, landed.weekly_retention_cohorts,
            landed.new_users_daily, landed.last_touch_attribution, topic.late_rows_by_date]
    base = [rows_of(j(spark, sf001)) for j in jobs]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [rows_of(j(spark, sf001)) for j in jobs] == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
