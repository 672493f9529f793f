"""Staging models: raw tables renamed for the models, timestamps parsed.

Values are kept as exported (no trimming, case folding or de-duplication), so
the data tests downstream can see what the exports really hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.json_doc import integer_member, member, parse_members, visitor_id
from bazaar.functions.timestamps import parse_timestamp

_ts = parse_timestamp


def stg_users(users: DataFrame) -> DataFrame:
    """Customers: ``id`` as ``user_id``, coordinates as ``user_lat``/``user_lng``."""
    return users.select(
        F.col("id").alias("user_id"), "first_name", "last_name", "email", "age", "gender", "state",
        "street_address", "postal_code", "city", "country",
        F.col("latitude").alias("user_lat"), F.col("longitude").alias("user_lng"),
        "traffic_source", _ts("created_at").alias("created_at"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with status, gender and item count renamed and four times parsed."""
    return orders.select(
        "order_id", "user_id", F.col("status").alias("order_status"), F.col("gender").alias("customer_gender"),
        _ts("created_at").alias("created_at_ts"), _ts("returned_at").alias("returned_at"),
        _ts("shipped_at").alias("shipped_at"), _ts("delivered_at").alias("delivered_at"),
        F.col("num_of_item").alias("item_count"),
    )


def stg_order_items(order_lines: DataFrame) -> DataFrame:
    """Order lines (one per unit sold) with ids renamed and four times parsed."""
    return order_lines.select(
        F.col("id").alias("order_item_id"), "order_id", "user_id", "product_id", "inventory_item_id",
        F.col("status").alias("item_status"), _ts("created_at").alias("created_at_ts"),
        _ts("shipped_at").alias("shipped_at"), _ts("delivered_at").alias("delivered_at"),
        _ts("returned_at").alias("returned_at"), "sale_price",
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Catalog products, prefixed names and the depot as ``dc_id``."""
    return products.select(
        F.col("id").alias("product_id"), F.col("cost").alias("product_cost"),
        F.col("category").alias("product_category"), F.col("name").alias("product_name"),
        F.col("brand").alias("product_brand"), "retail_price", "department", "sku",
        F.col("distribution_center_id").alias("dc_id"),
    )


def stg_inventory_items(stock: DataFrame) -> DataFrame:
    """Stock units: depot moved third as ``dc_id``, receipt and sale times parsed and moved last."""
    return stock.select(
        F.col("id").alias("inventory_item_id"), "product_id",
        F.col("product_distribution_center_id").alias("dc_id"), "cost", "product_category",
        "product_name", "product_brand", "product_retail_price", "product_department", "product_sku",
        _ts("created_at").alias("created_at"), _ts("sold_at").alias("sold_at"),
    )


def stg_distribution_centers(depots: DataFrame) -> DataFrame:
    """Depots as ``dc_id``, ``dc_name``, ``dc_lat``, ``dc_lng``."""
    return depots.select(
        F.col("id").alias("dc_id"), F.col("name").alias("dc_name"),
        F.col("latitude").alias("dc_lat"), F.col("longitude").alias("dc_lng"),
    )


CLICKSTREAM_COLUMNS = [
    "event_id", "user_id", "raw_session_id", "event_ts", "event_action", "page_url", "browser",
    "metadata_filename", "ingested_at",
]

_DOC_MEMBERS = ["id", "user_id", "session_id", "created_at", "event_type", "uri", "browser"]


def stg_clickstream(raw: DataFrame, keep_row_number: bool = False, extra_members: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed event fields from each landed JSON document.

    Works the same on a batch table and on a stream. Each document is parsed
    once. Guests (NULL, missing or NaN ``user_id``) and unparseable lines are
    marked ``'anonymous'``. With ``keep_row_number`` the line number of the
    landed file is carried along for ordering ties. ``extra_members`` of the
    documents become text columns of the same name. Raw columns named in ``keep`` are carried along too.
    """
    doc = parse_members("event_data", [*_DOC_MEMBERS, *extra_members])
    parsed = raw.withColumn("_doc", doc)
    d = F.col("_doc")
    cols = [
        integer_member(member(d, "id")).alias("event_id"),
        visitor_id(member(d, "user_id")).alias("user_id"),
        member(d, "session_id").alias("raw_session_id"),
        parse_timestamp(member(d, "created_at")).alias("event_ts"),
        member(d, "event_type").alias("event_action"),
        member(d, "uri").alias("page_url"),
        member(d, "browser").alias("browser"),
        F.col("metadata_filename"),
        F.col("ingested_at"),
    ]
    if keep_row_number:
        cols.append(F.col("metadata_file_row_number"))
    return parsed.select(*cols, *[member(d, name).alias(name) for name in extra_members], *keep)
