"""Reports over the landed table, each compared with its SQL statement in DuckDB."""

from __future__ import annotations

import os

import pytest

from helpers import duck, rows_of, sql_rows
from sitestream.plans import landed

REPORTS = [
    "daily_kind_counts",
    "hourly_kind_counts",
    "daily_active_users",
    "new_users_daily",
    "user_activity_summary",
    "weekly_retention_cohorts",
    "top_pages_daily",
    "referrer_daily_mix",
    "click_view_ratio_by_page",
    "landed_partition_inventory",
    "signup_source_daily",
    "campaign_daily_revenue",
    "product_revenue_rank",
    "conversion_value_stats_by_campaign",
    "product_funnel",
    "signup_to_first_conversion",
    "cart_abandonment",
    "last_touch_attribution",
    "sessionize_user_activity",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, folder, name):
    got = rows_of(getattr(landed, name)(spark, folder))
    sql = getattr(landed, name.upper() + "_SQL")
    assert got == sql_rows(duck(folder), sql)
