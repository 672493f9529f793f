"""Which storefront visits lead to orders.

Each order is linked to the customer's last event at or before it. No order meets more
than one event: orders and events of a customer are put in one time line, cut into hours,
and the last event of each hour is handed on to the later ones. So a customer with a large
share of all events is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.money import exact_sum
from bazaar.functions.timestamps import hour_number
from bazaar.operators.customers import revenue_items
from bazaar.operators.sessions import SESSIONIZED_CTE
from bazaar.operators.staging_sql import STG_CLICKSTREAM_CTE, STG_ORDER_ITEMS_CTE, STG_ORDERS_CTE

#: What makes one of several events at the same time the last; the greatest counts, NULL is least.
TIE_BREAKERS = ["event_id", "ingested_at", "metadata_filename", "metadata_file_row_number"]


def last_at_or_before(moments: DataFrame, events: DataFrame, key: str, at: str, event: str) -> DataFrame:
    """Add ``event`` to each moment: the latest event of its key at or before its time ``at``.

    ``events`` has the columns ``key`` and ``event``, a struct whose first field is the
    event's time; of events at one time the greatest struct counts. Moments without a key,
    a time or an earlier event keep their row, with NULL. Moments are never multiplied.
    """
    shape = events.schema[event].dataType
    time: Column = F.col(event)[shape.fieldNames()[0]]
    ready = F.col(key).isNotNull() & F.col(at).isNotNull()
    line = events.filter(F.col(key).isNotNull() & time.isNotNull()).select(
        key, time.alias("_at"), event, F.lit(None).cast(moments.schema).alias("_moment"))
    line = line.unionByName(moments.filter(ready).select(
        key, F.col(at).alias("_at"), F.lit(None).cast(shape).alias(event), F.struct(*moments.columns).alias("_moment")))
    line = line.withColumn("_hour", hour_number("_at"))

    in_hour = Window.partitionBy(key, "_hour").orderBy("_at", F.col("_moment").isNotNull(), event)
    found = line.withColumn("_here", F.last(event, ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = line.groupBy(key, "_hour").agg(F.max(event).alias("_last"))
    hours = hours.select(key, "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    matched = found.filter(F.col("_moment").isNotNull()).join(hours, [key, "_hour"]).select("_moment.*", F.coalesce("_here", "_earlier").alias(event))
    return matched.unionByName(moments.filter(~ready).withColumn(event, F.lit(None).cast(shape)))


def customer_touches(sessionized: DataFrame) -> DataFrame:
    """Events of visitors with a customer id, as ``visitor`` and the struct ``touch``.

    ``sessionized`` also carries ``traffic_source`` and the line number in the landed file.
    """
    touch = F.struct(F.col("event_ts"), *TIE_BREAKERS, "enhanced_session_id", "traffic_source")
    return sessionized.filter(F.col("user_id").rlike("^-?[0-9]+$") & F.col("event_ts").isNotNull()).select(F.col("user_id").alias("visitor"), touch.alias("touch"))


def order_attribution(orders: DataFrame, items: DataFrame, touches: DataFrame) -> DataFrame:
    """One row per order with its revenue and the customer's last event at or before it.

    ``touches`` come from :func:`customer_touches`. An order without a customer, a time or
    an earlier event keeps its row, with NULL in the event's columns.
    """
    revenue = revenue_items(items).groupBy("order_id").agg(exact_sum("sale_price").alias("order_revenue"))
    once = orders.dropDuplicates(["order_id"]).select("order_id", "user_id", F.col("created_at_ts").alias("order_ts"), F.col("user_id").cast("string").alias("visitor"))
    found = last_at_or_before(once, touches, "visitor", "order_ts", "touch")
    return found.join(revenue, "order_id", "left").select(
        "order_id", "user_id", "order_ts", F.coalesce("order_revenue", F.lit(0.0)).alias("order_revenue"),
        F.col("touch.event_ts").alias("touch_ts"), F.col("touch.event_id").alias("touch_event_id"),
        F.col("touch.enhanced_session_id").alias("touch_session_id"), F.col("touch.traffic_source").alias("traffic_source"),
    )


# Every order against every event of its customer. The traffic source is read from the raw line.
ORDER_ATTRIBUTION_SQL = f"""WITH {STG_CLICKSTREAM_CTE}, {SESSIONIZED_CTE}, {STG_ORDERS_CTE}, {STG_ORDER_ITEMS_CTE},
lines AS (SELECT DISTINCT metadata_filename, metadata_file_row_number, json_extract_string(doc, '$.traffic_source') AS traffic_source
          FROM click_docs),
paired AS (
  SELECT o.order_id, s.event_ts, s.event_id, s.enhanced_session_id, l.traffic_source,
         row_number() OVER (PARTITION BY o.order_id ORDER BY s.event_ts DESC, s.event_id DESC NULLS LAST, s.ingested_at DESC NULLS LAST,
                            s.metadata_filename DESC NULLS LAST, s.metadata_file_row_number DESC NULLS LAST) AS place
  FROM (SELECT DISTINCT order_id, user_id, created_at_ts FROM stg_orders) o
  JOIN sessionized s ON s.user_id = CAST(o.user_id AS VARCHAR) AND s.event_ts <= o.created_at_ts
  JOIN lines l USING (metadata_filename, metadata_file_row_number)),
revenue AS (
  SELECT order_id, CAST(sum(CAST(sale_price AS DECIMAL(38,12))) AS DOUBLE) AS order_revenue FROM stg_order_items
  WHERE item_status NOT IN ('Cancelled', 'Returned') GROUP BY order_id)
SELECT o.order_id, o.user_id, o.created_at_ts AS order_ts, coalesce(r.order_revenue, 0) AS order_revenue, p.event_ts AS touch_ts,
       p.event_id AS touch_event_id, p.enhanced_session_id AS touch_session_id, p.traffic_source
FROM (SELECT DISTINCT order_id, user_id, created_at_ts FROM stg_orders) o
LEFT JOIN revenue r USING (order_id) LEFT JOIN paired p ON p.order_id = o.order_id AND p.place = 1"""
