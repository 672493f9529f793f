"""Reconciliation and load-monitoring reports over raw tables and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.frames import union_all
from bazaar.functions.json_doc import member, parse_members
from bazaar.functions.timestamps import duckdb_timestamp, hours_before, is_bad_timestamp
from bazaar.operators.logistics import DIM_PRODUCTS_SQL, FCT_LOGISTICS_OPTIMIZATION_SQL, ORDER_LOGISTICS_JOINED_SQL
from bazaar.operators.sales import FCT_DAILY_SALES_SQL, FCT_REVENUE_PERFORMANCE_SQL
from bazaar.operators.sessions import FCT_CLICKSTREAM_SESSIONS_SQL, SESSIONIZE_EVENTS_SQL
from bazaar.operators.staging_sql import (
    STG_CLICKSTREAM_CTE,
    STG_CLICKSTREAM_SQL,
    STG_DISTRIBUTION_CENTERS_SQL,
    STG_INVENTORY_ITEMS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PRODUCTS_SQL,
    STG_USERS_SQL,
)


def orders_users_match_count(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Number of (order row, customer row) pairs an inner join on the customer id yields.

    Both sides are first counted per key, so the result is a sum of products
    and no pair rows are produced (a busy customer costs nothing extra).
    """
    o = orders.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("k")).agg(
        F.count(F.lit(1)).alias("no")
    )
    u = users.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("k")).agg(F.count(F.lit(1)).alias("nu"))
    return o.join(u, "k").agg(F.coalesce(F.sum(F.col("no") * F.col("nu")), F.lit(0)).cast("bigint").alias("n"))


def ordering_users_intersect(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct customer ids found both on orders and among customers."""
    a = orders.select(F.col("user_id")).filter(F.col("user_id").isNotNull())
    b = users.select(F.col("id").alias("user_id")).filter(F.col("user_id").isNotNull())
    return a.intersect(b)


def ingest_freshness(raw: DataFrame) -> DataFrame:
    """Row count and latest load time of the raw event table."""
    return raw.agg(F.count(F.lit(1)).alias("n"), F.max("ingested_at").alias("last_ingested_at"))


def load_history(raw: DataFrame, as_of: Column | None = None, hours: int = 1) -> DataFrame:
    """Files loaded in the ``hours`` before ``as_of`` (default: now) with row counts."""
    upper = F.localtimestamp() if as_of is None else as_of
    lower = hours_before(upper, hours)
    w = raw.filter((F.col("ingested_at") >= lower) & (F.col("ingested_at") <= upper))
    return w.groupBy("metadata_filename").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("ingested_at").alias("last_ingested_at")
    )


def model_row_counts(models: dict[str, DataFrame]) -> DataFrame:
    """One row per model with its row count, to reconcile layers."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("model"), "n") for name, df in models.items()]
    return union_all(*parts)


# Raw timestamp columns checked before staging, per table.
TIMESTAMP_COLUMNS = [
    ("shop_users", "created_at"),
    ("shop_orders", "created_at"),
    ("shop_orders", "returned_at"),
    ("shop_orders", "shipped_at"),
    ("shop_orders", "delivered_at"),
    ("order_lines", "created_at"),
    ("order_lines", "shipped_at"),
    ("order_lines", "delivered_at"),
    ("order_lines", "returned_at"),
    ("stock_units", "created_at"),
    ("stock_units", "sold_at"),
    ("web_events", "created_at"),
]


def unparseable_timestamps(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw timestamp column: present values that are not valid timestamps.

    One aggregate per table covers all of its columns, so each table is
    scanned once; the clickstream member is read from the parsed document.
    """
    parts = []
    by_table: dict[str, list[str]] = {}
    for t, c in TIMESTAMP_COLUMNS:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        agg = tables[t].agg(*[F.count(F.when(is_bad_timestamp(c), True)).alias(c) for c in cols])
        stacked = agg.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_values")) for c in cols]))
            .alias("_r")
        )
        parts.append(stacked.select(F.lit(t).alias("table_name"), "_r.column_name", "_r.bad_values"))
    doc = parse_members("event_data", ["created_at"])
    created = member(doc, "created_at")
    raw = tables["raw_clickstream"].agg(F.count(F.when(is_bad_timestamp(created), True)).alias("bad_values"))
    parts.append(raw.select(F.lit("raw_clickstream").alias("table_name"), F.lit("created_at").alias("column_name"), "bad_values"))
    return union_all(*parts)


ORDERS_USERS_MATCH_COUNT_SQL = """SELECT count(*)::BIGINT AS n FROM shop_orders o JOIN shop_users u ON o.user_id = u.id"""

ORDERING_USERS_INTERSECT_SQL = """SELECT DISTINCT o.user_id FROM shop_orders o
WHERE o.user_id IS NOT NULL AND o.user_id IN (SELECT id FROM shop_users)"""

INGEST_FRESHNESS_SQL = """SELECT count(*)::BIGINT AS n, max(ingested_at) AS last_ingested_at FROM raw_clickstream"""

LOAD_HISTORY_SQL = """SELECT metadata_filename, count(*)::BIGINT AS row_count, max(ingested_at) AS last_ingested_at
FROM raw_clickstream
WHERE ingested_at BETWEEN (SELECT max(ingested_at) FROM raw_clickstream) - INTERVAL 1 HOUR
                      AND (SELECT max(ingested_at) FROM raw_clickstream)
GROUP BY 1"""


def _unparseable_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"count(CASE WHEN {c} IS NOT NULL AND {duckdb_timestamp(c)} IS NULL THEN 1 END)::BIGINT AS bad_values FROM {t}"
        for t, c in TIMESTAMP_COLUMNS
    ]
    parts.append(
        "SELECT 'raw_clickstream', 'created_at', count(CASE WHEN m_created IS NOT NULL AND "
        f"{duckdb_timestamp('m_created')} IS NULL THEN 1 END)::BIGINT FROM click_members"
    )
    return f"WITH {STG_CLICKSTREAM_CTE} " + " UNION ALL ".join(parts)


UNPARSEABLE_TIMESTAMPS_SQL = _unparseable_sql()


def _model_row_counts_sql() -> str:
    models = [
        ("raw_clickstream", "SELECT * FROM raw_clickstream"),
        ("stg_users", STG_USERS_SQL), ("stg_orders", STG_ORDERS_SQL), ("stg_order_items", STG_ORDER_ITEMS_SQL),
        ("stg_products", STG_PRODUCTS_SQL), ("stg_inventory_items", STG_INVENTORY_ITEMS_SQL),
        ("stg_distribution_centers", STG_DISTRIBUTION_CENTERS_SQL), ("stg_clickstream", STG_CLICKSTREAM_SQL),
        ("int_sessionized_events", SESSIONIZE_EVENTS_SQL), ("int_customer_orders", STG_USERS_SQL),
        ("int_order_logistics_joined", ORDER_LOGISTICS_JOINED_SQL),
        ("fct_clickstream_sessions", FCT_CLICKSTREAM_SESSIONS_SQL), ("fct_daily_sales", FCT_DAILY_SALES_SQL),
        ("fct_revenue_performance", FCT_REVENUE_PERFORMANCE_SQL),
        ("fct_logistics_optimization", FCT_LOGISTICS_OPTIMIZATION_SQL),
        ("dim_products", DIM_PRODUCTS_SQL),
    ]
    return " UNION ALL ".join(f"SELECT '{n}' AS model, (SELECT count(*) FROM ({q}))::BIGINT AS n" for n, q in models)


MODEL_ROW_COUNTS_SQL = _model_row_counts_sql()
