"""What lay in stock when: month-end balances, and the depots that could have shipped an item.

Both work from changes. A unit adds to the stock when it is received and leaves it when it
is sold, so no row per unit and month is ever made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.geo import distance_km
from bazaar.functions.joins import broadcast_if_small
from bazaar.functions.money import EXACT_DECIMAL
from bazaar.operators.staging_sql import STG_DISTRIBUTION_CENTERS_CTE, STG_INVENTORY_ITEMS_CTE, STG_ORDER_ITEMS_CTE, STG_USERS_CTE

#: Shipping cost per kilometre.
COST_PER_KM = 0.05


def _month(ts: str) -> Column:
    return F.trunc(F.col(ts).cast("date"), "month")


def was_in_stock() -> Column:
    """Whether a unit has a receipt time and was not sold before it."""
    return F.col("created_at").isNotNull() & (F.col("sold_at").isNull() | (F.col("sold_at") >= F.col("created_at")))


def monthly_inventory_turnover(inventory: DataFrame) -> DataFrame:
    """Per month and depot id (NULL its own group): stock at the month's end, cost of units sold, turnover.

    Months run without gaps. A depot appears in the months that end with stock or in which
    it sold a unit. ``turnover`` divides the cost of units sold by the mean stock cost at
    the ends of this and the previous month; it is NULL if that is 0.
    """
    cost = F.coalesce(F.col("cost").cast(EXACT_DECIMAL), F.lit(0).cast(EXACT_DECIMAL))
    none = F.lit(0).cast(EXACT_DECIMAL)
    received = F.struct(_month("created_at").alias("month"), F.lit(1).alias("units"), cost.alias("cost"), F.lit(0).alias("sold"), none.alias("sold_cost"))
    sold = F.struct(_month("sold_at").alias("month"), F.lit(-1).alias("units"), (-cost).cast(EXACT_DECIMAL).alias("cost"), F.lit(1).alias("sold"), cost.alias("sold_cost"))
    changes = inventory.filter(was_in_stock()).select("dc_id", F.explode(F.array(received, sold)).alias("change")).select("dc_id", "change.*")
    total = lambda name: F.sum(name).cast(EXACT_DECIMAL).alias(name)
    monthly = changes.filter("month is not null").groupBy("dc_id", "month").agg(
        F.sum("units").alias("units"), total("cost"), F.sum("sold").alias("sold"), total("sold_cost"))
    last = monthly.agg(F.max("month")).first()[0]

    so_far = Window.partitionBy("dc_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.lit(last).cast("date"))
    balances = monthly.select(
        "dc_id", "month", "sold", "sold_cost", F.sum("units").over(so_far).alias("on_hand"),
        F.sum("cost").over(so_far).cast(EXACT_DECIMAL).alias("stock"), F.col("cost").alias("added"), until.alias("until"))
    # a balance holds until the next change
    every = balances.select("*", F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("at"))
    changed = F.col("at") == F.col("month")
    stock, before = F.col("stock").cast("double"), F.when(changed, F.col("stock") - F.col("added")).otherwise(F.col("stock")).cast("double")
    sold_cost = F.when(changed, F.col("sold_cost").cast("double")).otherwise(0.0)
    mean = (stock + before) / 2
    return every.filter((F.col("on_hand") > 0) | (changed & (F.col("sold") > 0))).select(
        F.col("at").cast("timestamp_ntz").alias("stock_month"), "dc_id", F.col("on_hand").alias("units_on_hand"), stock.alias("stock_cost"),
        sold_cost.alias("sold_cost"), F.when(mean != 0, sold_cost / mean).alias("turnover"))


def _merged(periods: DataFrame, *keys: str) -> DataFrame:
    """Join periods ``since, until`` of a group that touch or overlap."""
    in_order = Window.partitionBy(*keys).orderBy("since", "until")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = periods.withColumn("_begins", F.coalesce(F.col("since") > reached, F.lit(True)).cast("int"))
    numbered = begins.withColumn("_period", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_period").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_period")


def stock_periods(inventory: DataFrame) -> DataFrame:
    """When each depot held a unit of a product: ``product_id, dc_id, since, until``, both ends included.

    Periods of one product and depot do not overlap; ``until`` is NULL if it still holds one.
    Units are merged by month of receipt first, so a popular product fills no single task.
    """
    forever = F.lit("9999-12-31").cast("timestamp_ntz")
    units = inventory.filter(was_in_stock() & F.col("dc_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "product_id", "dc_id", F.col("created_at").alias("since"), F.coalesce("sold_at", forever).alias("until"), _month("created_at").alias("month"))
    merged = _merged(_merged(units, "product_id", "dc_id", "month").drop("month"), "product_id", "dc_id")
    return merged.withColumn("until", F.when(F.col("until") < forever, F.col("until")))


def depot_choice_savings(items: DataFrame, inventory: DataFrame, users: DataFrame, centers: DataFrame) -> DataFrame:
    """Per sold item the nearest depot that had its product in stock, and the shipping cost that it would have saved.

    Items are matched with their unit, customer and depot as in the logistics mart, and
    need a time and both places; repeated customer rows repeat the item. The unit's own depot
    is always a choice, and ties go to the smaller depot id. Items meet the stock periods of
    their product in their own month only.
    """
    depots = broadcast_if_small(centers.filter("dc_id is not null and dc_lat is not null and dc_lng is not null").select("dc_id", "dc_lat", "dc_lng"))
    unit = inventory.select("inventory_item_id", "dc_id")
    customer = users.filter("user_lat is not null and user_lng is not null").select("user_id", "user_lat", "user_lng")
    sold = (
        items.filter("created_at_ts is not null").select("order_item_id", "product_id", "inventory_item_id", "user_id", "created_at_ts")
        .join(unit, "inventory_item_id").join(customer, "user_id").join(depots, "dc_id")
    )
    place = ["order_item_id", "product_id", "created_at_ts", "user_lat", "user_lng", "dc_id"]
    own = distance_km("user_lng", "user_lat", "dc_lng", "dc_lat").alias("distance_km")
    sold = sold.groupBy(*place, own).agg(F.count("*").alias("copies")).withColumn("month", _month("created_at_ts"))

    last = items.agg(F.max(_month("created_at_ts"))).first()[0]
    until = F.least(F.coalesce(_month("until"), F.lit(last).cast("date")), F.lit(last).cast("date"))
    periods = stock_periods(inventory).withColumn("last", until).filter(F.col("last") >= _month("since"))
    choices = periods.select("*", F.explode(F.expr("sequence(trunc(since, 'month'), last, interval 1 month)")).alias("month")).join(depots, "dc_id")
    choices = choices.select("product_id", "month", "since", "until", F.col("dc_id").alias("other"), F.col("dc_lat").alias("other_lat"), F.col("dc_lng").alias("other_lng"))
    held = (F.col("since") <= F.col("created_at_ts")) & (F.col("until").isNull() | (F.col("until") >= F.col("created_at_ts")))
    met = sold.alias("s").join(choices.alias("c"), (F.col("s.product_id") == F.col("c.product_id")) & (F.col("s.month") == F.col("c.month")) & held, "left")
    away = distance_km("user_lng", "user_lat", "other_lng", "other_lat")
    choice = F.when(F.col("other").isNotNull(), F.struct(away.alias("km"), F.col("other").alias("dc_id")))
    best = met.groupBy("order_item_id", "user_lat", "user_lng", "s.dc_id", "distance_km", "copies").agg(F.min(choice).alias("best"))
    best = best.withColumn("best", F.least("best", F.struct(F.col("distance_km").alias("km"), "dc_id")))
    return best.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select(
        "order_item_id", "dc_id", "distance_km", F.col("best.dc_id").alias("best_dc_id"), F.col("best.km").alias("best_distance_km"),
        (F.lit(COST_PER_KM) * (F.col("distance_km") - F.col("best.km"))).alias("shipping_saving"))


# Every unit is looked at for every month.
MONTHLY_INVENTORY_TURNOVER_SQL = f"""WITH {STG_INVENTORY_ITEMS_CTE},
units AS (SELECT dc_id, created_at, sold_at, CAST(cost AS DECIMAL(38,12)) AS cost FROM stg_inventory_items
          WHERE created_at IS NOT NULL AND (sold_at IS NULL OR sold_at >= created_at)),
months AS (SELECT unnest(generate_series(date_trunc('month', min(created_at)), max(greatest(created_at, coalesce(sold_at, created_at))), INTERVAL 1 MONTH)) AS m FROM units),
ends AS (
  SELECT m, dc_id, count(*) FILTER (created_at < m + INTERVAL 1 MONTH AND (sold_at IS NULL OR sold_at >= m + INTERVAL 1 MONTH)) AS units_on_hand,
         coalesce(sum(cost) FILTER (created_at < m + INTERVAL 1 MONTH AND (sold_at IS NULL OR sold_at >= m + INTERVAL 1 MONTH)), 0) AS stock_cost,
         coalesce(sum(cost) FILTER (created_at < m AND (sold_at IS NULL OR sold_at >= m)), 0) AS before_cost,
         count(*) FILTER (sold_at >= m AND sold_at < m + INTERVAL 1 MONTH) AS sold,
         coalesce(sum(cost) FILTER (sold_at >= m AND sold_at < m + INTERVAL 1 MONTH), 0) AS sold_cost
  FROM months, units GROUP BY m, dc_id)
SELECT m::TIMESTAMP AS stock_month, dc_id, units_on_hand, stock_cost::DOUBLE AS stock_cost, sold_cost::DOUBLE AS sold_cost,
       sold_cost::DOUBLE / nullif((stock_cost + before_cost)::DOUBLE / 2, 0) AS turnover
FROM ends WHERE units_on_hand > 0 OR sold > 0"""

_KM = "2 * 6371.0 * asin(sqrt(least(1, sin((radians({b}_lat) - radians({a}_lat)) / 2) ^ 2 + cos(radians({a}_lat)) * cos(radians({b}_lat)) * sin((radians({b}_lng) - radians({a}_lng)) / 2) ^ 2)))"

# Every item against every unit of its product.
DEPOT_CHOICE_SAVINGS_SQL = f"""WITH {STG_ORDER_ITEMS_CTE}, {STG_INVENTORY_ITEMS_CTE}, {STG_USERS_CTE}, {STG_DISTRIBUTION_CENTERS_CTE},
places AS (SELECT * FROM stg_distribution_centers WHERE dc_lat IS NOT NULL AND dc_lng IS NOT NULL),
sold AS (
  SELECT row_number() OVER () AS n, i.order_item_id, i.product_id, i.created_at_ts, u.user_lat, u.user_lng, d.dc_id, {_KM.format(a='user', b='dc')} AS km
  FROM stg_order_items i JOIN stg_inventory_items v USING (inventory_item_id) JOIN stg_users u ON u.user_id = i.user_id JOIN places d ON d.dc_id = v.dc_id
  WHERE i.created_at_ts IS NOT NULL AND u.user_lat IS NOT NULL AND u.user_lng IS NOT NULL),
choices AS (
  SELECT n, dc_id, km FROM sold UNION ALL
  SELECT s.n, d.dc_id, {_KM.format(a='user', b='dc')} FROM sold s JOIN stg_inventory_items v ON v.product_id = s.product_id AND v.created_at <= s.created_at_ts
         AND (v.sold_at IS NULL OR v.sold_at >= s.created_at_ts) JOIN places d ON d.dc_id = v.dc_id),
best AS (SELECT n, min(struct_pack(km := km, dc_id := dc_id)) AS b FROM choices GROUP BY n)
SELECT order_item_id, sold.dc_id, km AS distance_km, b.dc_id AS best_dc_id, b.km AS best_distance_km, 0.05 * (km - b.km) AS shipping_saving
FROM sold JOIN best USING (n)"""
