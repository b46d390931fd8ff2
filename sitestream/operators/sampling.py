"""Sketches and samples: bounded-error distinct counts, quantiles and Bernoulli samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestream.operators.reports import count_rows, clicks, page_path, with_kind

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(landed: DataFrame) -> DataFrame:
    return landed.groupBy("date").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"))


def approx_page_uniques(landed: DataFrame) -> DataFrame:
    c = clicks(landed).where(F.col("page_url").isNotNull() & F.col("user_id").isNotNull())
    return c.groupBy("date", page_path().alias("path")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users")
    )


def approx_conversion_quantiles(landed: DataFrame) -> DataFrame:
    c = with_kind(landed).where(
        (F.col("event_kind") == "conversion_event") & F.col("conversion_value").isNotNull()
    )
    q = F.percentile_approx("conversion_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = c.groupBy("campaign_id").agg(count_rows().alias("n"), q.alias("q"))
    return agg.select(
        "campaign_id",
        "n",
        F.col("q")[0].cast("float").alias("p50"),
        F.col("q")[1].cast("float").alias("p90"),
        F.col("q")[2].cast("float").alias("p99"),
    )


def sample_rows(landed: DataFrame, fraction: float = 0.01, seed: int = 20260301) -> DataFrame:
    """Keep each row of a file-backed table with probability ``fraction``.

    The draw hashes the row's place in its file with the seed, so the same
    seed gives the same sample however the files are split into tasks.
    """
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1_000_000))
    return landed.where(draw < int(fraction * 1_000_000))
