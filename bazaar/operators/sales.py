"""Daily sales and revenue marts and their category/month roll-ups.

Daily series have one row per observed day; there is no calendar spine, so a
day without orders is absent rather than zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.frames import preview
from bazaar.functions.money import exact_sum_or_zero, net_revenue, return_rate_pct
from bazaar.functions.timestamps import day_bucket, month_bucket
from bazaar.operators.customers import EXCLUDED_STATUSES, revenue_items
from bazaar.operators.staging_sql import STG_ORDER_ITEMS_CTE, STG_ORDERS_CTE, STG_PRODUCTS_CTE


def daily_order_summary(orders: DataFrame) -> DataFrame:
    """Per order day: distinct orders and customers, items and returned rows.

    No status filter: cancelled orders count as items sold, and returns are
    dated by order creation.
    """
    return orders.groupBy(day_bucket("created_at_ts").alias("sales_date")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("total_items_sold"),
        F.count(F.when(F.col("order_status") == "Returned", True)).alias("total_returns"),
    )


def previous_day_orders(daily: DataFrame) -> DataFrame:
    """Add the previous *observed* day's order count (NULL on the first day).

    The window has no partition key; it runs on the aggregated series (one
    row per day), never on raw rows. The NULL day sorts last.
    """
    w = Window.orderBy(F.col("sales_date").asc_nulls_last())
    return daily.withColumn("previous_day_orders", F.lag("total_orders").over(w))


def fct_daily_sales(orders: DataFrame) -> DataFrame:
    """Daily sales mart from staged orders, newest day first."""
    return previous_day_orders(daily_order_summary(orders)).orderBy(F.col("sales_date").desc_nulls_first())


def daily_revenue_summary(items: DataFrame, excluded: tuple[str, ...] = EXCLUDED_STATUSES) -> DataFrame:
    """Per item day: gross revenue (neither cancelled nor returned), returned
    value and distinct orders of any status, in one pass."""
    status = F.col("item_status")
    counted = status.isNotNull() & ~status.isin(*excluded)
    return items.groupBy(day_bucket("created_at_ts").alias("report_date")).agg(
        exact_sum_or_zero(F.when(counted, F.col("sale_price"))).alias("gross_revenue"),
        exact_sum_or_zero(F.when(status == "Returned", F.col("sale_price"))).alias("returned_value"),
        F.count_distinct("order_id").alias("total_orders"),
    )


def fct_revenue_performance(items: DataFrame) -> DataFrame:
    """Daily revenue mart, newest day first.

    ``net_revenue`` subtracts returned value from a gross that already excludes
    returns, so returns count twice and net can be negative;
    ``return_rate_pct`` is 0 when gross is not positive and can exceed 100.
    """
    d = daily_revenue_summary(items)
    return d.select(
        "report_date", "gross_revenue", "returned_value", "total_orders",
        net_revenue("gross_revenue", "returned_value").alias("net_revenue"),
        return_rate_pct("gross_revenue", "returned_value").alias("return_rate_pct"),
    ).orderBy(F.col("report_date").desc_nulls_first())


def newest_first(df: DataFrame, date_col: str) -> DataFrame:
    """Order a daily series by its date, newest first."""
    return df.orderBy(F.col(date_col).desc_nulls_first())


def latest_days(daily: DataFrame, date_col: str, n: int = 30) -> DataFrame:
    """The ``n`` newest non-NULL days of a daily mart (a top-n report)."""
    return preview(daily.filter(F.col(date_col).isNotNull()), n, [F.col(date_col).desc()])


def monthly_revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, items and orders per calendar month and catalog category."""
    rev = revenue_items(items).filter(F.col("created_at_ts").isNotNull())
    joined = rev.join(products.select("product_id", "product_category"), "product_id")
    return joined.groupBy(month_bucket("created_at_ts").alias("revenue_month"), "product_category").agg(
        exact_sum_or_zero("sale_price").alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )


def returns_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog category: items of any status, returned items, returned value and rate."""
    returned = F.col("item_status") == "Returned"
    joined = items.join(products.select("product_id", "product_category"), "product_id")
    return joined.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(returned, True)).alias("returned_items"),
        exact_sum_or_zero(F.when(returned, F.col("sale_price"))).alias("returned_value"),
    ).withColumn("return_rate_pct", F.col("returned_items") / F.col("items") * F.lit(100.0))


def daily_orders_reconciliation(daily_sales: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Order counts per day from the orders mart versus the items mart."""
    a = daily_sales.filter(F.col("sales_date").isNotNull()).select(
        F.col("sales_date").alias("report_date"), F.col("total_orders").alias("orders_in_orders")
    )
    b = daily_revenue.filter(F.col("report_date").isNotNull()).select(
        "report_date", F.col("total_orders").alias("orders_in_items")
    )
    j = a.join(b, "report_date", "full")
    return j.select(
        "report_date",
        F.coalesce("orders_in_orders", F.lit(0)).cast("bigint").alias("orders_in_orders"),
        F.coalesce("orders_in_items", F.lit(0)).cast("bigint").alias("orders_in_items"),
    ).withColumn("difference", F.col("orders_in_orders") - F.col("orders_in_items"))


_DAILY_SALES_CTE = """daily AS (
  SELECT created_at_ts::DATE::TIMESTAMP AS sales_date, count(DISTINCT order_id)::BIGINT AS total_orders,
         count(DISTINCT user_id)::BIGINT AS unique_customers,
         coalesce(sum(item_count), 0)::BIGINT AS total_items_sold,
         count(CASE WHEN order_status = 'Returned' THEN 1 END)::BIGINT AS total_returns
  FROM stg_orders GROUP BY 1),
fct_daily_sales AS (
  SELECT *, lag(total_orders) OVER (ORDER BY sales_date ASC NULLS LAST) AS previous_day_orders FROM daily)"""

_DAILY_REVENUE_CTE = """rdaily AS (
  SELECT created_at_ts::DATE::TIMESTAMP AS report_date,
         coalesce(sum(CASE WHEN item_status NOT IN ('Cancelled', 'Returned') THEN sale_price::DECIMAL(38,12) END)::DOUBLE, 0e0) AS gross_revenue,
         coalesce(sum(CASE WHEN item_status = 'Returned' THEN sale_price::DECIMAL(38,12) END)::DOUBLE, 0e0) AS returned_value,
         count(DISTINCT order_id)::BIGINT AS total_orders
  FROM stg_order_items GROUP BY 1),
fct_revenue_performance AS (
  SELECT report_date, gross_revenue, returned_value, total_orders, gross_revenue - returned_value AS net_revenue,
         CASE WHEN gross_revenue > 0 THEN returned_value / gross_revenue * 100 ELSE 0e0 END AS return_rate_pct
  FROM rdaily)"""

FCT_DAILY_SALES_SQL = f"WITH {STG_ORDERS_CTE}, {_DAILY_SALES_CTE} SELECT * FROM fct_daily_sales ORDER BY sales_date DESC"

FCT_REVENUE_PERFORMANCE_SQL = (
    f"WITH {STG_ORDER_ITEMS_CTE}, {_DAILY_REVENUE_CTE} SELECT * FROM fct_revenue_performance ORDER BY report_date DESC"
)

LATEST_DAILY_SALES_SQL = f"""WITH {STG_ORDERS_CTE}, {_DAILY_SALES_CTE}
SELECT * FROM fct_daily_sales WHERE sales_date IS NOT NULL ORDER BY sales_date DESC LIMIT 30"""

LATEST_REVENUE_DAYS_SQL = f"""WITH {STG_ORDER_ITEMS_CTE}, {_DAILY_REVENUE_CTE}
SELECT * FROM fct_revenue_performance WHERE report_date IS NOT NULL ORDER BY report_date DESC LIMIT 30"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""WITH {STG_ORDER_ITEMS_CTE}, {STG_PRODUCTS_CTE}
SELECT date_trunc('month', i.created_at_ts)::TIMESTAMP AS revenue_month, p.product_category,
       coalesce(sum(i.sale_price::DECIMAL(38,12))::DOUBLE, 0e0) AS revenue, count(*)::BIGINT AS items,
       count(DISTINCT i.order_id)::BIGINT AS orders
FROM stg_order_items i JOIN stg_products p USING (product_id)
WHERE i.item_status NOT IN ('Cancelled', 'Returned') AND i.created_at_ts IS NOT NULL
GROUP BY 1, 2"""

RETURNS_BY_CATEGORY_SQL = f"""WITH {STG_ORDER_ITEMS_CTE}, {STG_PRODUCTS_CTE}
SELECT p.product_category, count(*)::BIGINT AS items,
       count(CASE WHEN i.item_status = 'Returned' THEN 1 END)::BIGINT AS returned_items,
       coalesce(sum(CASE WHEN i.item_status = 'Returned' THEN i.sale_price::DECIMAL(38,12) END)::DOUBLE, 0e0) AS returned_value,
       count(CASE WHEN i.item_status = 'Returned' THEN 1 END) * 100e0 / count(*) AS return_rate_pct
FROM stg_order_items i JOIN stg_products p USING (product_id)
GROUP BY 1"""

DAILY_ORDERS_RECONCILIATION_SQL = f"""WITH {STG_ORDERS_CTE}, {STG_ORDER_ITEMS_CTE}, {_DAILY_SALES_CTE}, {_DAILY_REVENUE_CTE}
SELECT coalesce(a.sales_date, b.report_date) AS report_date,
       coalesce(a.total_orders, 0)::BIGINT AS orders_in_orders, coalesce(b.total_orders, 0)::BIGINT AS orders_in_items,
       (coalesce(a.total_orders, 0) - coalesce(b.total_orders, 0))::BIGINT AS difference
FROM (SELECT * FROM fct_daily_sales WHERE sales_date IS NOT NULL) a
FULL JOIN (SELECT * FROM fct_revenue_performance WHERE report_date IS NOT NULL) b ON a.sales_date = b.report_date"""
