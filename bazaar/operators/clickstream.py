"""Reports over the staged and sessionized clickstream."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.timestamps import day_bucket, epoch_micros, month_bucket, seconds_between
from bazaar.operators.sessions import (
    SESSION_SQL_ORDER,
    SESSION_GAP_SECONDS,
    SESSIONIZED_CTE,
    event_order_key,
    inactivity_runs,
)
from bazaar.operators.staging_sql import STG_CLICKSTREAM_CTE

ANONYMOUS = "anonymous"


def _action(name: str):
    return F.lower(F.trim(F.col("event_action"))) == name


def session_summary(sessionized: DataFrame, with_cart: bool = False) -> DataFrame:
    """One row per inactivity session: visitor, span, counts, landing page, purchase.

    The session's visitor and landing page are those of its first row in the
    sessionize order, picked with ``min_by`` over the order key, so no session
    is ever collected into a list. ``with_cart`` adds whether the session
    reached the cart.
    """
    s = sessionized.filter(F.col("enhanced_session_id").isNotNull())
    if "metadata_file_row_number" not in s.columns:
        s = s.withColumn("metadata_file_row_number", F.lit(None).cast("bigint"))
    first = F.min_by(F.struct("user_id", "page_url"), event_order_key())
    g = s.groupBy("enhanced_session_id").agg(
        F.first("raw_session_id").alias("raw_session_id"),
        first.alias("_first"),
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.max(_action("purchase")).alias("has_purchase"),
        F.max(_action("cart")).alias("reached_cart"),
    )
    return g.select(
        "enhanced_session_id", "raw_session_id", F.col("_first.user_id").alias("user_id"),
        "session_start", "session_end",
        seconds_between("session_start", "session_end").alias("duration_seconds"),
        "event_count", "distinct_events", F.col("_first.page_url").alias("first_page"),
        F.coalesce("has_purchase", F.lit(False)).alias("has_purchase"),
        *([F.coalesce("reached_cart", F.lit(False)).alias("reached_cart")] if with_cart else []),
    )


def session_counts_by_user(sessionized: DataFrame) -> DataFrame:
    """Per staged visitor id (guests pooled as 'anonymous'): sessions and events."""
    return sessionized.groupBy("user_id").agg(
        F.count_distinct("enhanced_session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
    )


def daily_active_visitors(sessionized: DataFrame) -> DataFrame:
    """Per event day: events, visitors, known visitors and active sessions."""
    s = sessionized.filter(F.col("event_ts").isNotNull())
    return s.groupBy(day_bucket("event_ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("visitors"),
        F.count_distinct(F.when(F.col("user_id") != ANONYMOUS, F.col("user_id"))).alias("known_visitors"),
        F.count_distinct("enhanced_session_id").alias("sessions"),
    )


def approx_daily_visitors(sessionized: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event day: exact events and a HyperLogLog++ estimate of visitors.

    ``rsd`` is the relative standard deviation of the sketch; the default keeps
    the estimate well inside a 5% error band.
    """
    s = sessionized.filter(F.col("event_ts").isNotNull())
    return s.groupBy(day_bucket("event_ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("approx_visitors"),
    )


def event_action_funnel(sessionized: DataFrame) -> DataFrame:
    """Per session day: sessions that viewed a product, reached the cart, purchased."""
    s = sessionized.filter(F.col("enhanced_session_id").isNotNull())
    per_session = s.groupBy("enhanced_session_id").agg(
        F.min("event_ts").alias("_start"),
        F.max(_action("product")).alias("_product"),
        F.max(_action("cart")).alias("_cart"),
        F.max(_action("purchase")).alias("_purchase"),
    ).filter(F.col("_start").isNotNull())
    return per_session.groupBy(day_bucket("_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("_product"), True)).alias("product_sessions"),
        F.count(F.when(F.col("_cart"), True)).alias("cart_sessions"),
        F.count(F.when(F.col("_purchase"), True)).alias("purchase_sessions"),
    )


def page_views(events: DataFrame) -> DataFrame:
    """Views per page url (query strings included, text compared exactly)."""
    return events.filter(F.col("page_url").isNotNull()).groupBy("page_url").agg(F.count(F.lit(1)).alias("views"))


def top_pages(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed urls; ties by url in code-point order."""
    top = page_views(events).orderBy(F.col("views").desc(), F.col("page_url").asc()).limit(k)
    ranked = top.withColumn("view_rank", F.row_number().over(_rank_window("views")).cast("int"))
    return ranked.select("view_rank", "page_url", "views")


def _rank_window(count_col: str):
    return Window.orderBy(F.col(count_col).desc(), F.col("page_url").asc())


_HEAVY_SCHEMA = T.StructType([T.StructField("page_url", T.StringType()), T.StructField("n", T.LongType())])


def _heavy_hitters(error: float, least: int):
    """Per-task Misra-Gries summary with at most ``ceil(1 / error) + least`` counters.

    Each Arrow batch's url counts are added to the summary; whenever more than
    ``k`` urls are held, the ``(k+1)``-th largest count is subtracted from all
    and non-positive counters are dropped, but for the ``least`` largest, which stay
    with a count of 0 at worst. Every kept count undercounts its url
    by at most ``n / (k + 1) <= error * n`` for the task's ``n`` rows, and a
    task holds at most ``k + least`` counters plus one batch's distinct urls.
    """
    k = math.ceil(1 / error)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for b in batches:
            counts = b["page_url"].dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k + least:
                summary = summary.sort_index().sort_values(ascending=False, kind="stable")
                lowered = (summary - summary.iloc[k]).clip(lower=0)
                summary = lowered[(lowered > 0) | (np.arange(len(lowered)) < least)]
        if len(summary):
            yield pd.DataFrame({"page_url": summary.index.astype(str), "n": summary.to_numpy(dtype="int64")})

    return run


def approx_top_pages(events: DataFrame, k: int = 20, error: float = 0.001) -> DataFrame:
    """Top ``k`` urls with view counts within ``error * N`` of the truth.

    Each task keeps a Misra-Gries summary of bounded size (see
    :func:`_heavy_hitters`); summaries are summed per url across tasks, so an
    estimate never exceeds the true count and falls short by at most
    ``error * N``. Only the summaries are shuffled, at most ``1 / error`` rows
    per task, never every distinct url.
    """
    urls = events.select("page_url")
    summaries = urls.mapInPandas(_heavy_hitters(error, k), _HEAVY_SCHEMA)
    merged = summaries.groupBy("page_url").agg(F.sum("n").alias("approx_views"))
    top = merged.orderBy(F.col("approx_views").desc(), F.col("page_url").asc()).limit(k)
    ranked = top.withColumn("view_rank", F.row_number().over(_rank_window("approx_views")).cast("int"))
    return ranked.select("view_rank", "page_url", "approx_views")


def late_events_report(events: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per load day: rows, rows loaded more than ``lateness_seconds`` after
    their event time, and the largest delay (negative for future times)."""
    e = events.filter(F.col("event_ts").isNotNull())
    delay = F.timestamp_diff("SECOND", F.col("event_ts"), F.col("ingested_at"))
    e = e.withColumn("_delay", delay)
    return e.groupBy(day_bucket("ingested_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("_delay") > lateness_seconds, True)).alias("late_rows"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def duplicate_event_deliveries(events: DataFrame) -> DataFrame:
    """Events found on more than one raw row (re-deliveries and reloaded files)."""
    e = events.filter(F.col("event_id").isNotNull())
    return (
        e.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("metadata_filename").alias("files"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("deliveries") > 1)
    )


def distinct_event_users(events: DataFrame) -> DataFrame:
    """Distinct staged visitor ids, guests as the single id 'anonymous'."""
    return events.select("user_id").distinct()


def user_session_windows(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per known visitor across devices: runs of the visitor's event
    times with no gap over ``gap_seconds``.

    Uses the same bucketed run detection as :func:`sessionize`, keyed by
    visitor, so a very active visitor is split over many tasks.
    """
    e = events.filter(F.col("event_ts").isNotNull() & (F.col("user_id") != ANONYMOUS)).select(
        "user_id", "event_ts"
    )
    runs = inactivity_runs(e, "user_id", "event_ts", [F.col("event_ts").asc()], None, gap_seconds)
    return runs.groupBy("user_id", "_seq").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_last_event"),
        F.count(F.lit(1)).alias("events"),
    ).drop("_seq")


def approx_session_duration_quantiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of session duration (Greenwald-Khanna sketch).

    ``accuracy`` bounds the relative rank error by ``1 / accuracy``.
    """
    d = summary.filter(F.col("duration_seconds").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    g = d.agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return g.select(
        "sessions",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_fulfilment_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per order month: orders, shipped, p50/p90 hours to shipment and to delivery."""
    o = orders.filter(F.col("created_at_ts").isNotNull())

    def hours(c: str):
        return (epoch_micros(c) - epoch_micros("created_at_ts")) / F.lit(3_600_000_000.0)

    o = o.select(
        month_bucket("created_at_ts").alias("order_month"),
        hours("shipped_at").alias("_ship"),
        hours("delivered_at").alias("_deliver"),
    )
    g = o.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_ship").alias("shipped"),
        F.percentile_approx("_ship", [0.5, 0.9], accuracy).alias("_s"),
        F.percentile_approx("_deliver", [0.5, 0.9], accuracy).alias("_d"),
    )
    return g.select(
        "order_month", "orders", "shipped",
        F.col("_s")[0].alias("p50_ship_hours"), F.col("_s")[1].alias("p90_ship_hours"),
        F.col("_d")[0].alias("p50_deliver_hours"), F.col("_d")[1].alias("p90_deliver_hours"),
    )


_SESSION_BASE = f"WITH {STG_CLICKSTREAM_CTE}, {SESSIONIZED_CTE}"

SESSION_SUMMARY_SQL = f"""{_SESSION_BASE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY enhanced_session_id ORDER BY {SESSION_SQL_ORDER}) AS k
           FROM sessionized WHERE enhanced_session_id IS NOT NULL)
SELECT enhanced_session_id, any_value(raw_session_id) AS raw_session_id,
       max(CASE WHEN k = 1 THEN user_id END) AS user_id,
       min(event_ts) AS session_start, max(event_ts) AS session_end,
       (floor(epoch_us(max(event_ts)) / 1000000) - floor(epoch_us(min(event_ts)) / 1000000))::BIGINT AS duration_seconds,
       count(*)::BIGINT AS event_count, count(DISTINCT event_id)::BIGINT AS distinct_events,
       max(CASE WHEN k = 1 THEN page_url END) AS first_page,
       coalesce(bool_or(lower(trim(event_action)) = 'purchase'), false) AS has_purchase
FROM ranked GROUP BY enhanced_session_id"""

SESSION_COUNTS_BY_USER_SQL = f"""{_SESSION_BASE}
SELECT user_id, count(DISTINCT enhanced_session_id)::BIGINT AS sessions, count(*)::BIGINT AS events
FROM sessionized GROUP BY user_id"""

DAILY_ACTIVE_VISITORS_SQL = f"""{_SESSION_BASE}
SELECT event_ts::DATE::TIMESTAMP AS activity_date, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS visitors,
       count(DISTINCT CASE WHEN user_id <> 'anonymous' THEN user_id END)::BIGINT AS known_visitors,
       count(DISTINCT enhanced_session_id)::BIGINT AS sessions
FROM sessionized WHERE event_ts IS NOT NULL GROUP BY 1"""

EVENT_ACTION_FUNNEL_SQL = f"""{_SESSION_BASE},
per_session AS (
  SELECT enhanced_session_id, min(event_ts) AS start_ts,
         bool_or(lower(trim(event_action)) = 'product') AS p, bool_or(lower(trim(event_action)) = 'cart') AS c,
         bool_or(lower(trim(event_action)) = 'purchase') AS b
  FROM sessionized WHERE enhanced_session_id IS NOT NULL GROUP BY 1)
SELECT start_ts::DATE::TIMESTAMP AS session_date, count(*)::BIGINT AS sessions,
       count(CASE WHEN p THEN 1 END)::BIGINT AS product_sessions, count(CASE WHEN c THEN 1 END)::BIGINT AS cart_sessions,
       count(CASE WHEN b THEN 1 END)::BIGINT AS purchase_sessions
FROM per_session WHERE start_ts IS NOT NULL GROUP BY 1"""

TOP_PAGES_SQL = f"""WITH {STG_CLICKSTREAM_CTE},
v AS (SELECT page_url, count(*)::BIGINT AS views FROM stg_clickstream_lineage WHERE page_url IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY views DESC, page_url ASC))::INTEGER AS view_rank, page_url, views
FROM v ORDER BY views DESC, page_url ASC LIMIT 20"""

LATE_EVENTS_REPORT_SQL = f"""WITH {STG_CLICKSTREAM_CTE},
d AS (SELECT ingested_at, trunc((epoch_us(ingested_at) - epoch_us(event_ts)) / 1000000)::BIGINT AS delay
      FROM stg_clickstream_lineage WHERE event_ts IS NOT NULL)
SELECT ingested_at::DATE::TIMESTAMP AS load_date, count(*)::BIGINT AS row_count,
       count(CASE WHEN delay > 3600 THEN 1 END)::BIGINT AS late_rows, max(delay) AS max_delay_seconds
FROM d GROUP BY 1"""

DUPLICATE_EVENT_DELIVERIES_SQL = f"""WITH {STG_CLICKSTREAM_CTE}
SELECT event_id, count(*)::BIGINT AS deliveries, count(DISTINCT metadata_filename)::BIGINT AS files,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM stg_clickstream_lineage WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

DISTINCT_EVENT_USERS_SQL = f"WITH {STG_CLICKSTREAM_CTE} SELECT DISTINCT user_id FROM stg_clickstream_lineage"

USER_SESSION_WINDOWS_SQL = f"""WITH {STG_CLICKSTREAM_CTE},
e AS (SELECT user_id, event_ts, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS prev_ts
      FROM stg_clickstream_lineage WHERE event_ts IS NOT NULL AND user_id <> 'anonymous'),
f AS (SELECT *, CASE WHEN prev_ts IS NULL OR floor(epoch_us(event_ts) / 1000000) - floor(epoch_us(prev_ts) / 1000000) > 1800
                THEN 1 ELSE 0 END AS flag FROM e),
s AS (SELECT *, sum(flag) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS seq FROM f)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_last_event, count(*)::BIGINT AS events
FROM s GROUP BY user_id, seq"""


def customer_journey(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Per known customer and inactivity session: who, when, how long, where
    they landed and how far they got (cart, purchase).

    Built on the session summary (already one row per session), joined to the
    customer rows on the visitor id written as decimal text; guest and unknown
    visitors are left out. Repeated customer rows repeat the session.
    """
    s = summary.filter(F.col("user_id").rlike(r"^-?[0-9]+$"))
    u = users.select(
        F.col("user_id").cast("string").alias("_ukey"), F.col("user_id").alias("customer_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"), "email",
    )
    j = s.join(u, s["user_id"] == u["_ukey"])
    return j.select(
        F.col("customer_id").alias("user_id"), "customer_name", "email", "enhanced_session_id", "raw_session_id",
        "session_start", "session_end", "duration_seconds", "event_count", F.col("first_page").alias("landing_page"),
        "reached_cart", "has_purchase",
    )


def session_depth_by_browser(sessionized: DataFrame) -> DataFrame:
    """Per browser of a session's first row (NULL its own row): sessions, mean
    events per session, purchasing sessions and purchase rate.

    Sessions are summarised first (one row each, hot sessions combined
    map-side), then grouped by browser.
    """
    s = sessionized.filter(F.col("enhanced_session_id").isNotNull())
    if "metadata_file_row_number" not in s.columns:
        s = s.withColumn("metadata_file_row_number", F.lit(None).cast("bigint"))
    per_session = s.groupBy("enhanced_session_id").agg(
        F.min_by("browser", event_order_key()).alias("browser"),
        F.count(F.lit(1)).alias("_events"),
        F.max(_action("purchase")).alias("_purchase"),
    )
    g = per_session.groupBy("browser").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("_events").alias("avg_events_per_session"),
        F.count(F.when(F.col("_purchase"), True)).alias("purchase_sessions"),
    )
    return g.withColumn("purchase_rate_pct", F.col("purchase_sessions") / F.col("sessions") * F.lit(100.0))


SESSION_DEPTH_BY_BROWSER_SQL = f"""{_SESSION_BASE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY enhanced_session_id ORDER BY {SESSION_SQL_ORDER}) AS k
           FROM sessionized WHERE enhanced_session_id IS NOT NULL),
per_session AS (
  SELECT enhanced_session_id, max(CASE WHEN k = 1 THEN browser END) AS browser, count(*) AS events,
         coalesce(bool_or(lower(trim(event_action)) = 'purchase'), false) AS purchased
  FROM ranked GROUP BY enhanced_session_id)
SELECT browser, count(*)::BIGINT AS sessions, avg(events) AS avg_events_per_session,
       count(CASE WHEN purchased THEN 1 END)::BIGINT AS purchase_sessions,
       count(CASE WHEN purchased THEN 1 END) * 100e0 / count(*) AS purchase_rate_pct
FROM per_session GROUP BY browser"""
