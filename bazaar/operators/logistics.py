"""Logistics: product dimension, item-to-depot joins, distance, shipping cost
and margin, and stock reports.

Costs and depots come from the stock unit that was sold, not from the catalog
product, because units of one product sit in different depots at different
costs.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.geo import EARTH_RADIUS_KM, distance_km
from bazaar.functions.joins import broadcast_if_small
from bazaar.functions.money import exact_mean, exact_sum_or_zero, net_margin, shipping_cost
from bazaar.functions.timestamps import epoch_micros, month_bucket
from bazaar.operators.staging_sql import (
    STG_DISTRIBUTION_CENTERS_CTE,
    STG_INVENTORY_ITEMS_CTE,
    STG_ORDER_ITEMS_CTE,
    STG_PRODUCTS_CTE,
    STG_USERS_CTE,
)

#: Depots per grid cell at the start of a nearest-depot search; a matter of speed only.
DEPOTS_PER_CELL = 16


def dim_products(products: DataFrame, centers: DataFrame) -> DataFrame:
    """Products with their dispatch center's name; products are never dropped."""
    c = broadcast_if_small(centers.select("dc_id", F.col("dc_name").alias("dispatch_center_name")))
    return products.join(c, "dc_id", "left").select(
        "product_id", "product_name", "product_category", "product_brand", "retail_price", "department",
        "dispatch_center_name",
    )


def order_logistics_joined(
    items: DataFrame,
    inventory: DataFrame,
    users: DataFrame,
    centers: DataFrame,
    extra_item_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Every sold item with its unit's cost, the customer's and the depot's location.

    Inner joins with no status filter. The two item-sized tables are joined
    first on the unique unit id; customers follow (a busy customer's items are
    a skewed key that adaptive execution splits); depots are broadcast.
    Repeated customer rows multiply, and identical output rows are legitimate.
    ``extra_item_columns`` carries further item columns to the end.
    """
    inv = inventory.select("inventory_item_id", F.col("cost").alias("product_cost"), "dc_id")
    usr = users.select("user_id", "user_lat", "user_lng")
    dc = broadcast_if_small(centers.select("dc_id", "dc_lat", "dc_lng", "dc_name"))
    j = (
        items.select("order_id", "product_id", "sale_price", "inventory_item_id", "user_id", *extra_item_columns)
        .join(inv, "inventory_item_id")
        .join(usr, "user_id")
        .join(dc, "dc_id")
    )
    return j.select(
        "order_id", "product_id", "sale_price", "product_cost", "user_lat", "user_lng", "dc_lat", "dc_lng",
        "dc_name", *extra_item_columns,
    )


def depot_load_by_month(
    items: DataFrame, inventory: DataFrame, users: DataFrame, centers: DataFrame, radius_km: float = EARTH_RADIUS_KM
) -> DataFrame:
    """Per depot name and calendar month of the item: items shipped, sales,
    shipping cost, margin and mean distance, for capacity planning.

    Same item-to-depot matching and cost rules as the logistics mart; items
    without a time are left out.
    """
    j = order_logistics_joined(items, inventory, users, centers, extra_item_columns=("created_at_ts",))
    f = fct_logistics_optimization(j.filter(F.col("created_at_ts").isNotNull()), radius_km)
    return f.groupBy("dc_name", month_bucket("created_at_ts").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("items"),
        exact_sum_or_zero("sale_price").alias("total_sale_price"),
        exact_sum_or_zero("estimated_shipping_cost").alias("total_shipping_cost"),
        exact_sum_or_zero("net_profit_margin").alias("total_margin"),
        exact_mean("distance_km").alias("avg_distance_km"),
    )


def fct_logistics_optimization(joined: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Distance, estimated shipping cost and net margin (an amount) per sold item."""
    km = distance_km("user_lng", "user_lat", "dc_lng", "dc_lat", radius_km)
    return (
        joined.withColumn("distance_km", km)
        .withColumn("estimated_shipping_cost", shipping_cost("distance_km"))
        .withColumn(
            "net_profit_margin", net_margin("sale_price", "product_cost", "estimated_shipping_cost")
        )
    )


def margin_by_depot(logistics: DataFrame) -> DataFrame:
    """Per depot name: items, sales, unit cost, shipping, margin and mean distance."""
    return logistics.groupBy("dc_name").agg(
        F.count(F.lit(1)).alias("items"),
        exact_sum_or_zero("sale_price").alias("total_sale_price"),
        exact_sum_or_zero("product_cost").alias("total_product_cost"),
        exact_sum_or_zero("estimated_shipping_cost").alias("total_shipping_cost"),
        exact_sum_or_zero("net_profit_margin").alias("total_margin"),
        exact_mean("distance_km").alias("avg_distance_km"),
    )


def _grid_cell(lat: str, lng: str, edge: float) -> list[Column]:
    """The cube of a grid with cells ``edge`` wide, in units of the sphere's radius, that holds a place."""
    up, around = F.radians(lat), F.radians(lng)
    return [F.floor(x / edge) for x in (F.cos(up) * F.cos(around), F.cos(up) * F.sin(around), F.sin(up))]


def nearest_depot_per_user(users: DataFrame, centers: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """The nearest located depot for every located customer row; ties go to the smaller ``dc_id``.

    Places are put on a grid through the globe. A customer's cell and the cells
    around it hold every depot within one cell width, so a depot found that near is
    the nearest one. Places with none so near are searched again with cells four
    times as wide, until the cells span the globe. The first width leaves a few
    depots per cell, so a few depots take one step and many take few pairs.
    """
    depots = centers.filter(F.col("dc_lat").isNotNull() & F.col("dc_lng").isNotNull())
    customers = users.filter(F.col("user_lat").isNotNull() & F.col("user_lng").isNotNull()).select("user_id", "user_lat", "user_lng")
    place = ["user_lat", "user_lng"]
    left, found = customers.select(*place).distinct(), None
    edge = math.sqrt(4 * math.pi * DEPOTS_PER_CELL / max(1, depots.count()))
    km = distance_km("user_lng", "user_lat", "dc_lng", "dc_lat", radius_km)
    while True:
        around = F.array(*[F.struct(*[F.lit(step).alias(axis) for axis, step in zip("xyz", steps)]) for steps in itertools.product((-1, 0, 1), repeat=3)])
        reach = depots.select("*", F.explode(around).alias("step"), F.array(*_grid_cell("dc_lat", "dc_lng", edge)).alias("own"))
        reach = reach.select("dc_id", "dc_name", "dc_lat", "dc_lng", *[(F.col("own")[i] + F.col("step")[axis]).alias(axis) for i, axis in enumerate("xyz")])
        cells = left.select(*place, *[cell.alias(axis) for axis, cell in zip("xyz", _grid_cell(*place, edge))])
        nearest = cells.join(reach, ["x", "y", "z"]).groupBy(*place).agg(F.min(F.struct(km.alias("distance_km"), "dc_id", "dc_name")).alias("best"))
        if edge >= 2:
            found = nearest if found is None else found.unionByName(nearest)
            return customers.join(found, place).select("user_id", "best.dc_id", "best.dc_name", "best.distance_km")
        straight = 2 * F.sin(F.col("best.distance_km") / (2 * radius_km))
        sure = nearest.filter(straight < edge * (1 - 1e-9)).checkpoint()
        found = sure if found is None else found.unionByName(sure)
        left = left.join(sure, place, "left_anti").checkpoint()
        edge *= 4


def stock_turnover(inventory: DataFrame) -> DataFrame:
    """Per product: units received and sold, sell-through, mean days to sell, mean unit cost."""
    days = (epoch_micros("sold_at") - epoch_micros("created_at")) / F.lit(86_400_000_000.0)
    g = inventory.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count("sold_at").alias("sold_units"),
        F.avg(days).alias("avg_days_to_sell"),
        exact_mean("cost").alias("avg_unit_cost"),
    )
    return g.select(
        "product_id", "units", "sold_units",
        (F.col("sold_units") / F.col("units") * F.lit(100.0)).alias("sell_through_pct"),
        "avg_days_to_sell", "avg_unit_cost",
    )


def unsold_stock_by_depot(inventory: DataFrame, centers: DataFrame) -> DataFrame:
    """Per depot id of unsold units (NULL its own row): name, units, cost, oldest receipt."""
    g = inventory.filter(F.col("sold_at").isNull()).groupBy("dc_id").agg(
        F.count(F.lit(1)).alias("unsold_units"),
        exact_sum_or_zero("cost").alias("unsold_cost"),
        F.min("created_at").alias("oldest_received_at"),
    )
    names = broadcast_if_small(centers.select("dc_id", "dc_name"))
    return g.join(names, "dc_id", "left").select(
        "dc_id", "dc_name", "unsold_units", "unsold_cost", "oldest_received_at"
    )


def unmatched_order_items(
    items: DataFrame, inventory: DataFrame, users: DataFrame, centers: DataFrame
) -> DataFrame:
    """Items the logistics join drops, with which match is missing.

    Each parent is reduced to distinct keys before the left joins, so repeated
    customer rows cannot multiply items.
    """
    inv = inventory.select("inventory_item_id", F.col("dc_id").alias("_unit_dc"), F.lit(True).alias("_has_unit"))
    inv = inv.dropDuplicates(["inventory_item_id"])
    usr = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct().withColumn("_has_user", F.lit(True))
    dc = broadcast_if_small(
        centers.select(F.col("dc_id").alias("_unit_dc")).filter(F.col("_unit_dc").isNotNull()).distinct()
        .withColumn("_has_dc", F.lit(True))
    )
    j = (
        items.select("order_item_id", "inventory_item_id", "user_id")
        .join(inv, "inventory_item_id", "left")
        .join(usr, "user_id", "left")
        .join(dc, "_unit_dc", "left")
    )
    out = j.select(
        "order_item_id",
        F.col("_has_unit").isNull().alias("missing_inventory"),
        F.col("_has_user").isNull().alias("missing_customer"),
        (F.col("_has_unit").isNotNull() & F.col("_has_dc").isNull()).alias("missing_depot"),
    )
    return out.filter(F.col("missing_inventory") | F.col("missing_customer") | F.col("missing_depot"))


_HAVERSINE = """(2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)))"""

_LOGISTICS_CTE = f"""{STG_ORDER_ITEMS_CTE}, {STG_INVENTORY_ITEMS_CTE}, {STG_USERS_CTE}, {STG_DISTRIBUTION_CENTERS_CTE},
order_logistics_joined AS (
  SELECT i.order_id, i.product_id, i.sale_price, v.cost AS product_cost, u.user_lat, u.user_lng,
         d.dc_lat, d.dc_lng, d.dc_name
  FROM stg_order_items i JOIN stg_inventory_items v ON i.inventory_item_id = v.inventory_item_id
  JOIN stg_users u ON i.user_id = u.user_id JOIN stg_distribution_centers d ON v.dc_id = d.dc_id),
hv AS (
  SELECT *, pow(sin(radians(dc_lat - user_lat) / 2), 2)
            + cos(radians(user_lat)) * cos(radians(dc_lat)) * pow(sin(radians(dc_lng - user_lng) / 2), 2) AS h
  FROM order_logistics_joined),
km AS (SELECT * EXCLUDE (h), {_HAVERSINE} AS distance_km FROM hv),
ship AS (SELECT *, round(2 + distance_km * 0.05e0, 2) AS estimated_shipping_cost FROM km),
fct_logistics_optimization AS (
  SELECT *, round(sale_price - product_cost - estimated_shipping_cost, 2) + 0e0 AS net_profit_margin FROM ship)"""

ORDER_LOGISTICS_JOINED_SQL = f"WITH {_LOGISTICS_CTE} SELECT * FROM order_logistics_joined"
FCT_LOGISTICS_OPTIMIZATION_SQL = f"WITH {_LOGISTICS_CTE} SELECT * FROM fct_logistics_optimization"

MARGIN_BY_DEPOT_SQL = f"""WITH {_LOGISTICS_CTE}
SELECT dc_name, count(*)::BIGINT AS items,
       coalesce(sum(sale_price::DECIMAL(38,12))::DOUBLE, 0e0) AS total_sale_price,
       coalesce(sum(product_cost::DECIMAL(38,12))::DOUBLE, 0e0) AS total_product_cost,
       coalesce(sum(estimated_shipping_cost::DECIMAL(38,12))::DOUBLE, 0e0) AS total_shipping_cost,
       coalesce(sum(net_profit_margin::DECIMAL(38,12))::DOUBLE, 0e0) AS total_margin,
       avg(distance_km) AS avg_distance_km
FROM fct_logistics_optimization GROUP BY dc_name"""

DIM_PRODUCTS_SQL = f"""WITH {STG_PRODUCTS_CTE}, {STG_DISTRIBUTION_CENTERS_CTE}
SELECT p.product_id, p.product_name, p.product_category, p.product_brand, p.retail_price, p.department,
       d.dc_name AS dispatch_center_name
FROM stg_products p LEFT JOIN stg_distribution_centers d ON p.dc_id = d.dc_id"""

STOCK_TURNOVER_SQL = f"""WITH {STG_INVENTORY_ITEMS_CTE}
SELECT product_id, count(*)::BIGINT AS units, count(sold_at)::BIGINT AS sold_units,
       count(sold_at) * 100e0 / count(*) AS sell_through_pct,
       avg(epoch_us(sold_at) - epoch_us(created_at)) / 86400000000e0 AS avg_days_to_sell,
       avg(cost) AS avg_unit_cost
FROM stg_inventory_items GROUP BY product_id"""

UNSOLD_STOCK_BY_DEPOT_SQL = f"""WITH {STG_INVENTORY_ITEMS_CTE}, {STG_DISTRIBUTION_CENTERS_CTE}
SELECT i.dc_id, d.dc_name, count(*)::BIGINT AS unsold_units,
       coalesce(sum(i.cost::DECIMAL(38,12))::DOUBLE, 0e0) AS unsold_cost, min(i.created_at) AS oldest_received_at
FROM stg_inventory_items i LEFT JOIN stg_distribution_centers d ON i.dc_id = d.dc_id
WHERE i.sold_at IS NULL GROUP BY i.dc_id, d.dc_name"""

UNMATCHED_ORDER_ITEMS_SQL = f"""WITH {STG_ORDER_ITEMS_CTE}, {STG_INVENTORY_ITEMS_CTE}, {STG_USERS_CTE}, {STG_DISTRIBUTION_CENTERS_CTE},
flags AS (
  SELECT i.order_item_id,
         NOT EXISTS (SELECT 1 FROM stg_inventory_items v WHERE v.inventory_item_id = i.inventory_item_id) AS missing_inventory,
         NOT EXISTS (SELECT 1 FROM stg_users u WHERE u.user_id = i.user_id) AS missing_customer,
         EXISTS (SELECT 1 FROM stg_inventory_items v WHERE v.inventory_item_id = i.inventory_item_id
                 AND NOT EXISTS (SELECT 1 FROM stg_distribution_centers d WHERE d.dc_id = v.dc_id)) AS missing_depot
  FROM stg_order_items i)
SELECT * FROM flags WHERE missing_inventory OR missing_customer OR missing_depot"""

NEAREST_DEPOT_PER_USER_SQL = f"""WITH {STG_USERS_CTE}, {STG_DISTRIBUTION_CENTERS_CTE},
u AS (SELECT user_id, user_lat, user_lng, row_number() OVER () AS rid FROM stg_users
      WHERE user_lat IS NOT NULL AND user_lng IS NOT NULL),
pairs AS (
  SELECT u.rid, u.user_id, d.dc_id, d.dc_name,
         pow(sin(radians(d.dc_lat - u.user_lat) / 2), 2)
         + cos(radians(u.user_lat)) * cos(radians(d.dc_lat)) * pow(sin(radians(d.dc_lng - u.user_lng) / 2), 2) AS h
  FROM u CROSS JOIN (SELECT * FROM stg_distribution_centers WHERE dc_lat IS NOT NULL AND dc_lng IS NOT NULL) d),
ranked AS (SELECT *, {_HAVERSINE} AS distance_km FROM pairs),
best AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_km, dc_id) AS k FROM ranked)
SELECT user_id, dc_id, dc_name, distance_km FROM best WHERE k = 1"""


DEPOT_LOAD_BY_MONTH_SQL = f"""WITH {STG_ORDER_ITEMS_CTE}, {STG_INVENTORY_ITEMS_CTE}, {STG_USERS_CTE}, {STG_DISTRIBUTION_CENTERS_CTE},
j AS (
  SELECT i.created_at_ts, i.sale_price, v.cost AS product_cost, u.user_lat, u.user_lng, d.dc_lat, d.dc_lng, d.dc_name
  FROM stg_order_items i JOIN stg_inventory_items v ON i.inventory_item_id = v.inventory_item_id
  JOIN stg_users u ON i.user_id = u.user_id JOIN stg_distribution_centers d ON v.dc_id = d.dc_id
  WHERE i.created_at_ts IS NOT NULL),
hv AS (
  SELECT *, pow(sin(radians(dc_lat - user_lat) / 2), 2)
            + cos(radians(user_lat)) * cos(radians(dc_lat)) * pow(sin(radians(dc_lng - user_lng) / 2), 2) AS h
  FROM j),
km AS (SELECT * EXCLUDE (h), {_HAVERSINE} AS distance_km FROM hv),
ship AS (SELECT *, round(2 + distance_km * 0.05e0, 2) AS estimated_shipping_cost FROM km),
m AS (SELECT *, round(sale_price - product_cost - estimated_shipping_cost, 2) + 0e0 AS net_profit_margin FROM ship)
SELECT dc_name, date_trunc('month', created_at_ts)::TIMESTAMP AS ship_month, count(*)::BIGINT AS items,
       coalesce(sum(sale_price::DECIMAL(38,12))::DOUBLE, 0e0) AS total_sale_price,
       coalesce(sum(estimated_shipping_cost::DECIMAL(38,12))::DOUBLE, 0e0) AS total_shipping_cost,
       coalesce(sum(net_profit_margin::DECIMAL(38,12))::DOUBLE, 0e0) AS total_margin,
       avg(distance_km) AS avg_distance_km
FROM m GROUP BY 1, 2"""
