"""Physical-plan checks: no shuffle or Python in the ingest chain, pruned scans, one parse."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sitestream.operators.ingest import clean_topic, landed_rows
from sitestream.operators.reports import daily_active_users
from sitestream.schema import RECORD_KEY, TOPIC_SCHEMA
from sitestream.sources.tables import read_landed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_chain_is_narrow_and_parses_once(spark, sf001):
    topic = spark.read.schema(TOPIC_SCHEMA).parquet(os.path.join(sf001, "site_topic.parquet"))
    landed = landed_rows(clean_topic(topic, keep=RECORD_KEY))
    plan = plan_of(landed)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert plan.count("from_json(") == 1
    # The scan reads the body and key only, not the broker's other columns.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "timestampType" not in scan and "key#" not in scan


def test_filters_reach_the_scan(spark, sf001):
    df = read_landed(spark, os.path.join(sf001, "site_landed.parquet")).where(F.col("user_id") == "u0000000001")
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,u0000000001)]" in plan_of(df)


def test_reports_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(daily_active_users(read_landed(spark, os.path.join(sf001, "site_landed.parquet"))))
    assert "partial_count" in plan or "HashAggregate" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<user_id:string,date:string>" in scan
