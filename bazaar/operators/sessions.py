"""Inactivity sessions over the clickstream and the journey mart.

A raw browser session is cut into inactivity sessions: a gap of more than
``gap_seconds`` (counted in second boundaries crossed) starts a new one, and
``enhanced_session_id`` is the raw id plus the session's running number.

Why not one window per raw session? A single raw session (a storefront
monitor) can hold a large share of all events, and a window partition is
processed by one task. Rows are therefore windowed per raw session *and* time
bucket of ``gap_seconds``; each bucket also yields a tiny summary (first and
last time, row count) by plain aggregation, a window over those summaries
gives the carry into each bucket (previous time, sessions so far), and the
carry is joined back. The big table is shuffled once; only summaries, combined
map-side, move after that. See :func:`inactivity_runs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.text import full_name
from bazaar.functions.timestamps import epoch_seconds_floor, hour_number, seconds_between
from bazaar.operators.staging import CLICKSTREAM_COLUMNS
from bazaar.operators.staging_sql import STG_CLICKSTREAM_CTE, STG_USERS_CTE

SESSION_GAP_SECONDS = 1800

SESSIONIZED_COLUMNS = CLICKSTREAM_COLUMNS + ["prev_event_ts", "is_new_session_flag", "enhanced_session_id"]

JOURNEY_COLUMNS = [
    "event_id", "enhanced_session_id", "event_ts", "event_action", "page_url", "browser", "user_id",
    "customer_name", "email",
]

_FAR = 1 << 62  # bucket value placed after every real one
_NULL_INGEST_HOUR = 1 << 40


def event_order() -> list[Column]:
    """Row order inside a raw session: time (NULL last), then id and lineage."""
    return [
        F.col("event_ts").asc_nulls_last(),
        F.col("event_id").asc_nulls_last(),
        F.col("ingested_at").asc_nulls_last(),
        F.col("metadata_filename").asc_nulls_last(),
        F.col("metadata_file_row_number").asc_nulls_last(),
    ]


def event_order_key() -> Column:
    """The same order as one comparable struct (for ``min_by``/``max_by``)."""
    parts = []
    for c in ["event_ts", "event_id", "ingested_at", "metadata_filename", "metadata_file_row_number"]:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def new_session_flag(prev_ts: Column, ts: Column, gap_seconds: int) -> Column:
    """1 without a previous time or after a gap over ``gap_seconds``, else 0.

    A NULL time after a timed row has a NULL gap and stays in the session.
    """
    gap = seconds_between(prev_ts, ts)
    return (
        F.when(prev_ts.isNull(), F.lit(1))
        .when(ts.isNull(), F.lit(0))
        .when(gap > gap_seconds, F.lit(1))
        .otherwise(F.lit(0))
    )


def with_group_key(df: DataFrame, group_col: str) -> DataFrame:
    """Add the non-NULL group key used for partitioning: ``_gkey`` (the value
    as text, '' for NULL) and ``_gnull`` (whether the value is NULL)."""
    g = F.col(group_col)
    return df.withColumn("_gkey", F.coalesce(g.cast("string"), F.lit(""))).withColumn("_gnull", g.isNull())


def inactivity_runs(
    df: DataFrame,
    group_col: str,
    ts_col: str,
    order: list[Column],
    id_col: str | None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Add ``_prev_ts``, ``_flag`` and ``_seq`` (running flag count) per group.

    ``order`` must sort by ``ts_col`` first (NULL last). Groups may be NULL
    (all NULL groups form one group).

    Buckets are ``gap_seconds`` wide, so no gap inside a timed bucket can
    exceed ``gap_seconds``: a new session can only start at a bucket's first
    row. Rows without a time sort last; every one of them after the first
    follows a row without a time and so starts a session. Hence a bucket's
    summary is a plain aggregate (first and last time, row count) that Spark
    combines map-side, and only the rows' own window (previous time, position
    in the bucket) needs the rows shuffled, once. NULL times are bucketed by
    blocks of ``id_col`` and then by load hour, so they are split too.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be at least 1")
    ts = F.col(ts_col)
    keyed = with_group_key(df, group_col)
    b1 = F.when(ts.isNotNull(), F.floor(epoch_seconds_floor(ts) / F.lit(gap_seconds)))
    if id_col is not None:
        ident = F.col(id_col)
        ingest = F.coalesce(hour_number("ingested_at"), F.lit(_NULL_INGEST_HOUR)) if "ingested_at" in df.columns else F.lit(0)
        b2 = (
            F.when(ts.isNotNull(), F.lit(0).cast("bigint"))
            .when(ident.isNotNull(), F.shiftright(ident, 16))
            .otherwise(F.lit(_FAR) + ingest)
        )
    else:
        b2 = F.lit(0).cast("bigint")
    # keys are provably non-NULL, so the join below infers no NOT NULL filters
    keyed = keyed.withColumn("_b1", F.coalesce(b1.cast("bigint"), F.lit(_FAR))).withColumn(
        "_b2", F.coalesce(b2.cast("bigint"), F.lit(_FAR))
    )
    keys = ["_gkey", "_gnull", "_b1", "_b2"]

    w_local = Window.partitionBy(*keys).orderBy(*order)
    rows = keyed.withColumn("_lprev", F.lag(ts_col).over(w_local)).withColumn("_rn", F.row_number().over(w_local))

    summary = keyed.groupBy(*keys).agg(
        F.min(ts_col).alias("_first_ts"), F.max(ts_col).alias("_last_ts"), F.count(F.lit(1)).alias("_n")
    )
    w_bucket = Window.partitionBy("_gkey", "_gnull").orderBy("_b1", "_b2")
    untimed = F.col("_first_ts").isNull()
    summary = (
        summary.withColumn("_carry_ts", F.lag("_last_ts").over(w_bucket))
        .withColumn("_first_flag", new_session_flag(F.col("_carry_ts"), F.col("_first_ts"), gap_seconds))
        .withColumn("_inner", F.when(untimed, F.col("_n") - 1).otherwise(F.lit(0)))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum(F.col("_first_flag") + F.col("_inner")).over(w_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(*keys, "_carry_ts", "_first_flag", "_before", untimed.alias("_untimed"))
    )

    first = F.col("_rn") == 1
    out = rows.join(summary, keys)
    inner_flag = F.when(F.col("_untimed"), F.lit(1)).otherwise(F.lit(0))
    inner_count = F.when(F.col("_untimed"), F.col("_rn") - 1).otherwise(F.lit(0))
    return (
        out.withColumn("_prev_ts", F.when(first, F.col("_carry_ts")).otherwise(F.col("_lprev")))
        .withColumn("_flag", F.when(first, F.col("_first_flag")).otherwise(inner_flag).cast("int"))
        .withColumn("_seq", (F.col("_before") + F.col("_first_flag") + inner_count).cast("bigint"))
        .drop(*keys, "_lprev", "_rn", "_carry_ts", "_first_flag", "_before", "_untimed")
    )


def sessionize(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    keep_row_number: bool = False,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Sessionize staged clickstream rows (``int_sessionized_events``).

    Adds ``prev_event_ts``, ``is_new_session_flag`` and ``enhanced_session_id``
    (NULL for a NULL raw session id). Every input row is kept. ``extra_columns``
    of the events are carried along.
    """
    if "metadata_file_row_number" not in events.columns:
        events = events.withColumn("metadata_file_row_number", F.lit(None).cast("bigint"))
    runs = inactivity_runs(events, "raw_session_id", "event_ts", event_order(), "event_id", gap_seconds)
    out = runs.select(
        *CLICKSTREAM_COLUMNS,
        F.col("_prev_ts").alias("prev_event_ts"),
        F.col("_flag").alias("is_new_session_flag"),
        numbered_session(F.col("_seq")).alias("enhanced_session_id"),
        "metadata_file_row_number",
        *extra_columns,
    )
    return out if keep_row_number else out.drop("metadata_file_row_number")


def numbered_session(number: Column) -> Column:
    """A session's id: the raw session id and its running number; NULL for a NULL raw id."""
    return F.concat(F.col("raw_session_id"), F.lit("-"), number.cast("string"))


def previous_event_ts(events: DataFrame) -> DataFrame:
    """Only the previous-time column of :func:`sessionize`."""
    return sessionize(events).select(*CLICKSTREAM_COLUMNS, "prev_event_ts")


# Number of distinct non-matching join keys that visitors without a customer
# (guests, unknown ids) are spread over, so they never pile into one task.
_SPREAD = 4096


def events_with_customers(events: DataFrame, users: DataFrame) -> DataFrame:
    """Left join of events to customers on the id written as decimal text.

    Staged ids that cannot equal a customer id (``'anonymous'``, other text)
    get distinct keys that match nothing, so the guest share of the traffic is
    spread over many partitions instead of one. A busy customer's key is a
    skewed partition that adaptive execution splits.
    """
    uid = F.col("user_id")
    maybe_customer = uid.rlike(r"^-?[0-9]+$")
    spread = F.concat(F.lit("#"), F.pmod(F.xxhash64("event_id", "ingested_at", "page_url"), F.lit(_SPREAD)).cast("string"))
    e = events.withColumn("_ukey", F.when(maybe_customer, uid).otherwise(spread))
    u = users.select(
        F.col("user_id").cast("string").alias("_ukey"),
        F.col("user_id").alias("customer_id"),
        full_name("first_name", "last_name").alias("customer_name"),
        "email",
    )
    return e.join(u, "_ukey", "left").drop("_ukey")


def fct_clickstream_sessions(sessionized: DataFrame, users: DataFrame) -> DataFrame:
    """Journey mart: every sessionized event with the matching customer's name
    and email (NULL for guests and unknown visitors; repeated customer rows
    repeat the event)."""
    j = events_with_customers(sessionized.select(*JOURNEY_COLUMNS[:6], "user_id", "ingested_at"), users)
    return j.select(*JOURNEY_COLUMNS[:6], F.col("customer_id").alias("user_id"), "customer_name", "email")


SESSION_SQL_ORDER = (
    "event_ts ASC NULLS LAST, event_id ASC NULLS LAST, ingested_at ASC NULLS LAST, "
    "metadata_filename ASC NULLS LAST, metadata_file_row_number ASC NULLS LAST"
)

# The textbook single-window form, used to cross-check the bucketed one.
SESSIONIZED_CTE = f"""with_prev AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY raw_session_id ORDER BY {SESSION_SQL_ORDER}) AS prev_event_ts
  FROM stg_clickstream_lineage),
with_flag AS (
  SELECT *, CASE WHEN prev_event_ts IS NULL THEN 1 WHEN event_ts IS NULL THEN 0
                 WHEN floor(epoch_us(event_ts) / 1000000) - floor(epoch_us(prev_event_ts) / 1000000) > 1800 THEN 1
                 ELSE 0 END::INTEGER AS is_new_session_flag
  FROM with_prev),
sessionized AS (
  SELECT *, CASE WHEN raw_session_id IS NOT NULL THEN raw_session_id || '-' ||
            CAST(sum(is_new_session_flag) OVER (PARTITION BY raw_session_id ORDER BY {SESSION_SQL_ORDER}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) END AS enhanced_session_id
  FROM with_flag)"""

SESSIONIZE_EVENTS_SQL = f"""WITH {STG_CLICKSTREAM_CTE}, {SESSIONIZED_CTE}
SELECT event_id, user_id, raw_session_id, event_ts, event_action, page_url, browser, metadata_filename,
       ingested_at, prev_event_ts, is_new_session_flag, enhanced_session_id
FROM sessionized"""

FCT_CLICKSTREAM_SESSIONS_SQL = f"""WITH {STG_CLICKSTREAM_CTE}, {SESSIONIZED_CTE}, {STG_USERS_CTE}
SELECT s.event_id, s.enhanced_session_id, s.event_ts, s.event_action, s.page_url, s.browser, u.user_id,
       u.first_name || ' ' || u.last_name AS customer_name, u.email
FROM sessionized s LEFT JOIN stg_users u ON CAST(u.user_id AS VARCHAR) = s.user_id"""
