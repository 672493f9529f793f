"""Raw table schemas, in export (CSV) column order.

Timestamps stay text in the raw layer; staging parses them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEPOTS = _schema(("id", _L), ("name", _S), ("latitude", _D), ("longitude", _D))

CATALOG_PRODUCTS = _schema(
    ("id", _L), ("cost", _D), ("category", _S), ("name", _S), ("brand", _S),
    ("retail_price", _D), ("department", _S), ("sku", _S), ("distribution_center_id", _L),
)

SHOP_USERS = _schema(
    ("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("age", _L), ("gender", _S),
    ("state", _S), ("street_address", _S), ("postal_code", _S), ("city", _S), ("country", _S),
    ("latitude", _D), ("longitude", _D), ("traffic_source", _S), ("created_at", _S),
)

SHOP_ORDERS = _schema(
    ("order_id", _L), ("user_id", _L), ("status", _S), ("gender", _S), ("created_at", _S),
    ("returned_at", _S), ("shipped_at", _S), ("delivered_at", _S), ("num_of_item", _L),
)

ORDER_LINES = _schema(
    ("id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L), ("inventory_item_id", _L),
    ("status", _S), ("created_at", _S), ("shipped_at", _S), ("delivered_at", _S), ("returned_at", _S),
    ("sale_price", _D),
)

STOCK_UNITS = _schema(
    ("id", _L), ("product_id", _L), ("created_at", _S), ("sold_at", _S), ("cost", _D),
    ("product_category", _S), ("product_name", _S), ("product_brand", _S), ("product_retail_price", _D),
    ("product_department", _S), ("product_sku", _S), ("product_distribution_center_id", _L),
)

WEB_EVENTS = _schema(
    ("id", _L), ("user_id", _D), ("sequence_number", _L), ("session_id", _S), ("created_at", _S),
    ("ip_address", _S), ("city", _S), ("state", _S), ("postal_code", _S), ("browser", _S),
    ("traffic_source", _S), ("uri", _S), ("event_type", _S),
)

RAW_CLICKSTREAM = _schema(
    ("event_data", _S), ("metadata_filename", _S), ("metadata_file_row_number", _L),
    ("ingested_at", T.TimestampNTZType()),
)

LANDING_CSV = _schema(("file_name", _S), ("line_number", _L), ("line", _S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "depots": DEPOTS,
    "catalog_products": CATALOG_PRODUCTS,
    "shop_users": SHOP_USERS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "stock_units": STOCK_UNITS,
    "web_events": WEB_EVENTS,
    "raw_clickstream": RAW_CLICKSTREAM,
    "landing_csv": LANDING_CSV,
}

# Landing folders of the CSV drop and the raw table each one feeds.
CSV_TARGETS: dict[str, tuple[str, T.StructType]] = {
    "raw/users/": ("users", SHOP_USERS),
    "raw/orders/": ("orders", SHOP_ORDERS),
    "raw/order_items/": ("order_items", ORDER_LINES),
    "raw/distribution_centers/": ("distribution_centers", DEPOTS),
    "raw/products/": ("products", CATALOG_PRODUCTS),
    "raw/inventory_items/": ("inventory_items", STOCK_UNITS),
    "raw/events/": ("events", WEB_EVENTS),
}
