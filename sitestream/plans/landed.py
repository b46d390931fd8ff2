"""Batch jobs over the landed table (``site_landed``).

Where a job's result can be stated in plain SQL, the statement sits next to
it as ``<JOB>_SQL``: DuckDB SQL over views named after the input tables, used
by the tests as an independent statement of what the job returns. Kinds are
named by the first non-null id field; money is rounded half up to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.operators import commerce, email_history, identity, paths, pseudonyms, related, reports, sampling, sessions
from sitestream.operators.ingest import land_topic
from sitestream.plans.workspace import fresh_folder, table_path
from sitestream.sources.tables import read_landed
from sitestream.sources.topic import read_topic


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, table_path(folder, "site_landed"))


# Event kind of a landed row, as a DuckDB expression.
KIND_SQL = """CASE WHEN event_id IS NOT NULL THEN 'user_click'
  WHEN interaction_id IS NOT NULL THEN 'product_interaction'
  WHEN conversion_id IS NOT NULL THEN 'conversion_event'
  WHEN signup_id IS NOT NULL THEN 'user_signup'
  WHEN session_id IS NOT NULL THEN 'session_data' ELSE 'unknown' END"""

# Landed rows with their kind, UTC wall time and cents, as a DuckDB subquery.
LANDED_SQL = f"""(SELECT *, {KIND_SQL} AS kind, timezone('UTC', "timestamp") AS ts_utc,
  CAST(round(CAST(conversion_value AS DOUBLE), 2) AS DECIMAL(18,2)) AS cents FROM site_landed)"""


def daily_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per date and event kind."""
    return reports.daily_kind_counts(_landed(spark, folder))


DAILY_KIND_COUNTS_SQL = f"""SELECT date, kind AS event_kind, count(*) AS rows FROM {LANDED_SQL} GROUP BY 1, 2"""


def hourly_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per UTC hour and event kind."""
    return reports.hourly_kind_counts(_landed(spark, folder))


HOURLY_KIND_COUNTS_SQL = f"""SELECT date_trunc('hour', ts_utc) AS hour, kind AS event_kind, count(*) AS rows
FROM {LANDED_SQL} GROUP BY 1, 2"""


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per date."""
    return reports.daily_active_users(_landed(spark, folder))


DAILY_ACTIVE_USERS_SQL = """SELECT date, count(DISTINCT user_id) AS users FROM site_landed GROUP BY 1"""


def new_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Users first seen on each date."""
    return reports.new_users_daily(_landed(spark, folder))


NEW_USERS_DAILY_SQL = """SELECT strftime(first_ts, '%Y-%m-%d') AS date, count(*) AS new_users FROM
(SELECT user_id, min(timezone('UTC', "timestamp")) AS first_ts FROM site_landed WHERE user_id IS NOT NULL GROUP BY 1)
GROUP BY 1"""


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: rows of each kind, revenue, first and last time seen."""
    return reports.user_activity_summary(_landed(spark, folder))


USER_ACTIVITY_SUMMARY_SQL = f"""SELECT user_id,
  count(*) FILTER (WHERE kind = 'user_click') AS clicks,
  count(*) FILTER (WHERE kind = 'product_interaction') AS interactions,
  count(*) FILTER (WHERE kind = 'conversion_event') AS conversions,
  count(*) FILTER (WHERE kind = 'user_signup') AS signups,
  CAST(sum(cents) FILTER (WHERE kind = 'conversion_event') AS DECIMAL(18,2)) AS revenue,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM {LANDED_SQL} WHERE user_id IS NOT NULL GROUP BY 1"""


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Users by first-seen Monday week, active counts in each later week."""
    return reports.weekly_retention_cohorts(_landed(spark, folder))


WEEKLY_RETENTION_COHORTS_SQL = """WITH w AS (SELECT DISTINCT user_id, date_trunc('week', timezone('UTC', "timestamp"))::DATE AS week
  FROM site_landed WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort FROM w GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(c.cohort, '%Y-%m-%d') AS cohort_week, CAST((w.week - c.cohort) / 7 AS INTEGER) AS week_offset,
  count(*) AS users, any_value(s.cohort_size) AS cohort_size
FROM w JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY c.cohort, w.week"""


def top_pages_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most clicked page URLs per date."""
    return reports.top_pages_daily(_landed(spark, folder))


TOP_PAGES_DAILY_SQL = f"""SELECT date, CAST(rank AS INTEGER) AS rank, page_url, clicks FROM (
  SELECT date, page_url, count(*) AS clicks,
    row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, page_url) AS rank
  FROM {LANDED_SQL} WHERE kind = 'user_click' AND page_url IS NOT NULL GROUP BY 1, 2) WHERE rank <= 10"""


def referrer_daily_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each date's clicks by referrer, with the referrer's share of the day."""
    return reports.referrer_daily_mix(_landed(spark, folder))


REFERRER_DAILY_MIX_SQL = f"""SELECT date, referrer, count(*) AS clicks,
  count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM {LANDED_SQL} WHERE kind = 'user_click' GROUP BY 1, 2"""


def click_view_ratio_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks against views per page path, query strings ignored."""
    return reports.click_view_ratio_by_page(_landed(spark, folder))


CLICK_VIEW_RATIO_BY_PAGE_SQL = f"""SELECT split_part(page_url, '?', 1) AS path,
  count(*) FILTER (WHERE event_type = 'click') AS clicks,
  count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('click', 'view')) AS other,
  CASE WHEN count(*) FILTER (WHERE event_type = 'click') > 0 THEN
    count(*) FILTER (WHERE event_type = 'view') / count(*) FILTER (WHERE event_type = 'click') END AS views_per_click
FROM {LANDED_SQL} WHERE kind = 'user_click' AND page_url IS NOT NULL GROUP BY 1"""


def landed_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each date partition: rows, kinds present, first and last timestamp."""
    return reports.landed_partition_inventory(_landed(spark, folder))


LANDED_PARTITION_INVENTORY_SQL = f"""SELECT date, count(*) AS rows, CAST(count(DISTINCT kind) AS INTEGER) AS kinds,
  min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM {LANDED_SQL} GROUP BY 1"""


def signup_source_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups per date and source, with distinct users."""
    return reports.signup_source_daily(_landed(spark, folder))


SIGNUP_SOURCE_DAILY_SQL = f"""SELECT date, signup_source, count(*) AS signups, count(DISTINCT user_id) AS users
FROM {LANDED_SQL} WHERE kind = 'user_signup' GROUP BY 1, 2"""


def campaign_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions, valued rows, revenue and refunds per campaign per date."""
    return commerce.campaign_daily_revenue(_landed(spark, folder))


CAMPAIGN_DAILY_REVENUE_SQL = f"""SELECT date, campaign_id, count(*) AS conversions, count(cents) AS valued,
  CAST(coalesce(sum(cents), 0) AS DECIMAL(18,2)) AS revenue, count(*) FILTER (WHERE cents < 0) AS refunds
FROM {LANDED_SQL} WHERE kind = 'conversion_event' GROUP BY 1, 2"""


def product_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Products dense-ranked by conversion revenue."""
    return commerce.product_revenue_rank(_landed(spark, folder))


PRODUCT_REVENUE_RANK_SQL = f"""SELECT product_id, revenue, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT product_id, CAST(sum(cents) AS DECIMAL(18,2)) AS revenue FROM {LANDED_SQL}
  WHERE kind = 'conversion_event' AND product_id IS NOT NULL AND cents IS NOT NULL GROUP BY 1)"""


def conversion_value_stats_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Count, extremes, mean and median of conversion values per campaign."""
    return commerce.conversion_value_stats_by_campaign(_landed(spark, folder))


CONVERSION_VALUE_STATS_BY_CAMPAIGN_SQL = f"""SELECT campaign_id, count(*) AS n,
  CAST(min(cents) AS DECIMAL(12,2)) AS min_value, CAST(max(cents) AS DECIMAL(12,2)) AS max_value,
  avg(CAST(cents AS DOUBLE)) AS mean_value,
  CAST(quantile_disc(cents, 0.5) AS DECIMAL(12,2)) AS median_value
FROM {LANDED_SQL} WHERE kind = 'conversion_event' AND cents IS NOT NULL GROUP BY 1"""


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: views, carts, purchases, users, conversions and revenue."""
    return commerce.product_funnel(_landed(spark, folder))


PRODUCT_FUNNEL_SQL = f"""SELECT product_id,
  count(*) FILTER (WHERE kind = 'product_interaction' AND interaction_type = 'view') AS views,
  count(*) FILTER (WHERE kind = 'product_interaction' AND interaction_type = 'add_to_cart') AS carts,
  count(*) FILTER (WHERE kind = 'product_interaction' AND interaction_type = 'purchase') AS purchases,
  count(DISTINCT user_id) FILTER (WHERE kind = 'product_interaction') AS users,
  count(*) FILTER (WHERE kind = 'conversion_event') AS conversions,
  CAST(coalesce(sum(cents) FILTER (WHERE kind = 'conversion_event'), 0) AS DECIMAL(18,2)) AS revenue
FROM {LANDED_SQL} WHERE product_id IS NOT NULL AND kind IN ('product_interaction', 'conversion_event') GROUP BY 1"""


def signup_to_first_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per signed-up user: time from first sign-up to first later conversion."""
    return commerce.signup_to_first_conversion(_landed(spark, folder))


SIGNUP_TO_FIRST_CONVERSION_SQL = f"""WITH s AS (SELECT user_id, min("timestamp") AS signup_time FROM {LANDED_SQL}
  WHERE kind = 'user_signup' AND user_id IS NOT NULL GROUP BY 1),
f AS (SELECT s.user_id, min(l."timestamp") AS first_conversion FROM s JOIN {LANDED_SQL} l
  ON l.user_id = s.user_id AND l.kind = 'conversion_event' AND l."timestamp" >= s.signup_time GROUP BY 1)
SELECT s.user_id, s.signup_time, f.first_conversion,
  (epoch_us(f.first_conversion) - epoch_us(s.signup_time)) / 1e6 AS seconds
FROM s LEFT JOIN f USING (user_id)"""


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Cart additions not closed by a purchase or conversion within a day."""
    return commerce.cart_abandonment(_landed(spark, folder))


CART_ABANDONMENT_SQL = f"""WITH c AS (SELECT DISTINCT user_id, product_id, "timestamp" AS cart_time FROM {LANDED_SQL}
  WHERE kind = 'product_interaction' AND interaction_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL),
x AS (SELECT user_id, product_id, "timestamp" AS t FROM {LANDED_SQL}
  WHERE (kind = 'product_interaction' AND interaction_type = 'purchase') OR kind = 'conversion_event')
SELECT user_id, product_id, cart_time, NOT EXISTS (SELECT 1 FROM x WHERE x.user_id = c.user_id
  AND x.product_id = c.product_id AND x.t >= c.cart_time AND x.t <= c.cart_time + INTERVAL 24 HOURS) AS abandoned FROM c"""


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each conversion credited to the user's last click in the 24 hours before it."""
    return commerce.last_touch_attribution(_landed(spark, folder))


LAST_TOUCH_ATTRIBUTION_SQL = f"""WITH v AS (SELECT DISTINCT conversion_id, user_id, "timestamp" AS conversion_time FROM {LANDED_SQL}
  WHERE kind = 'conversion_event' AND conversion_id IS NOT NULL AND user_id IS NOT NULL),
k AS (SELECT user_id, "timestamp" AS click_time, event_id, page_url, referrer FROM {LANDED_SQL} WHERE kind = 'user_click'),
m AS (SELECT v.*, k.click_time, k.referrer, k.page_url, row_number() OVER (PARTITION BY v.conversion_id, v.user_id, v.conversion_time
    ORDER BY k.click_time DESC NULLS LAST, k.event_id ASC NULLS FIRST, k.page_url ASC NULLS FIRST, k.referrer ASC NULLS FIRST) AS rn
  FROM v LEFT JOIN k ON k.user_id = v.user_id AND k.click_time <= v.conversion_time
    AND k.click_time >= v.conversion_time - INTERVAL 24 HOURS)
SELECT conversion_id, user_id, conversion_time, click_time, referrer, page_url, click_time IS NOT NULL AS attributed
FROM m WHERE rn = 1"""


def repeat_signup_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised sign-up e-mails used by two or more users."""
    return identity.repeat_signup_emails(_landed(spark, folder))


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """User ids linked through shared sign-up e-mails, one component each."""
    return identity.identity_components(_landed(spark, folder))


def sessionize_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's rows cut into sessions at gaps over 30 minutes."""
    return sessions.sessionize(_landed(spark, folder))


SESSIONIZE_USER_ACTIVITY_SQL = """WITH r AS (SELECT user_id, "timestamp" AS ts, event_id, conversion_id,
  lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS prev FROM site_landed WHERE user_id IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
  OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM r)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(event_id) AS clicks,
  bool_or(conversion_id IS NOT NULL) AS converted FROM n GROUP BY user_id, s"""


def related_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten products whose users overlap most with its own."""
    return related.related_products(_landed(spark, folder))


RELATED_PRODUCTS_SQL = f"""WITH u AS (SELECT DISTINCT user_id, product_id FROM {LANDED_SQL}
  WHERE kind = 'product_interaction' AND user_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS users FROM u GROUP BY 1),
s AS (SELECT a.product_id, b.product_id AS related_id, count(*) AS shared_users
  FROM u a JOIN u b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
j AS (SELECT s.*, shared_users / (na.users + nb.users - shared_users) AS similarity
  FROM s JOIN n na ON na.product_id = s.product_id JOIN n nb ON nb.product_id = s.related_id),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_id) AS rank FROM j)
SELECT product_id, CAST(rank AS INTEGER) AS rank, related_id, shared_users, similarity FROM r WHERE rank <= 10"""


#: Stands in for a secret where the copy is only a demonstration; a real copy needs a key of its own.
DEMO_KEY = "site-demo-key"


def pseudonymised_copy(spark: SparkSession, folder: str, key: str = DEMO_KEY) -> DataFrame:
    """Write a copy of the landed table for analysts, with pseudonyms for user ids and e-mail addresses."""
    path = fresh_folder(spark, "pseudonymised_copy")
    pseudonyms.pseudonymise(_landed(spark, folder), key).hint("rebalance", F.col("date")).write.partitionBy("date").parquet(path)
    return read_landed(spark, path)


def user_email_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's e-mail addresses with the period each was valid.

    The history is first written from the landed table; the topic's sign-ups
    are then merged into it, and may split periods already there.
    """
    work = fresh_folder(spark, "user_email_history")
    email_history.email_sightings(_landed(spark, folder)).write.parquet(f"{work}/v0")
    fresh = email_history.email_sightings(land_topic(read_topic(spark, table_path(folder, "site_topic"))))
    email_history.merge_sightings(spark.read.parquet(f"{work}/v0"), fresh).write.parquet(f"{work}/v1")
    return email_history.email_periods(spark.read.parquet(f"{work}/v1"))


def page_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Damped random-walk score of page paths over the click transition graph."""
    return paths.page_transition_rank(_landed(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per date, estimated with HyperLogLog++."""
    return sampling.approx_daily_active_users(_landed(spark, folder))


def approx_page_uniques(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per page path per date, estimated."""
    return sampling.approx_page_uniques(_landed(spark, folder))


def approx_conversion_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of conversion values per campaign, sketched."""
    return sampling.approx_conversion_quantiles(_landed(spark, folder))


def sample_events_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of landed rows."""
    return sampling.sample_rows(_landed(spark, folder))


def conversion_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user conversion score from activity and sessions (logistic regression)."""
    from sitestream.operators.propensity import conversion_propensity as score
    from sitestream.operators.typed import classified_records, sessions_typed

    sessions_df = sessions_typed(classified_records(read_topic(spark, table_path(folder, "site_topic"))))
    scored, _ = score(_landed(spark, folder), sessions_df)
    return scored
