"""Staging models as DuckDB SQL, used to cross-check the Spark models.

Each constant is a complete query over the raw tables registered under their
names; the CTE fragments are reused by the cross-check SQL of later models.
"""

from bazaar.functions.timestamps import duckdb_timestamp as _ts

STG_USERS_CTE = f"""stg_users AS (
  SELECT id AS user_id, first_name, last_name, email, age, gender, state, street_address, postal_code,
         city, country, latitude AS user_lat, longitude AS user_lng, traffic_source,
         {_ts('created_at')} AS created_at
  FROM shop_users)"""

STG_ORDERS_CTE = f"""stg_orders AS (
  SELECT order_id, user_id, status AS order_status, gender AS customer_gender,
         {_ts('created_at')} AS created_at_ts, {_ts('returned_at')} AS returned_at,
         {_ts('shipped_at')} AS shipped_at, {_ts('delivered_at')} AS delivered_at, num_of_item AS item_count
  FROM shop_orders)"""

STG_ORDER_ITEMS_CTE = f"""stg_order_items AS (
  SELECT id AS order_item_id, order_id, user_id, product_id, inventory_item_id, status AS item_status,
         {_ts('created_at')} AS created_at_ts, {_ts('shipped_at')} AS shipped_at,
         {_ts('delivered_at')} AS delivered_at, {_ts('returned_at')} AS returned_at, sale_price
  FROM order_lines)"""

STG_PRODUCTS_CTE = """stg_products AS (
  SELECT id AS product_id, cost AS product_cost, category AS product_category, name AS product_name,
         brand AS product_brand, retail_price, department, sku, distribution_center_id AS dc_id
  FROM catalog_products)"""

STG_INVENTORY_ITEMS_CTE = f"""stg_inventory_items AS (
  SELECT id AS inventory_item_id, product_id, product_distribution_center_id AS dc_id, cost,
         product_category, product_name, product_brand, product_retail_price, product_department,
         product_sku, {_ts('created_at')} AS created_at, {_ts('sold_at')} AS sold_at
  FROM stock_units)"""

STG_DISTRIBUTION_CENTERS_CTE = """stg_distribution_centers AS (
  SELECT id AS dc_id, name AS dc_name, latitude AS dc_lat, longitude AS dc_lng FROM depots)"""

STG_USERS_SQL = f"WITH {STG_USERS_CTE} SELECT * FROM stg_users"
STG_ORDERS_SQL = f"WITH {STG_ORDERS_CTE} SELECT * FROM stg_orders"
STG_ORDER_ITEMS_SQL = f"WITH {STG_ORDER_ITEMS_CTE} SELECT * FROM stg_order_items"
STG_PRODUCTS_SQL = f"WITH {STG_PRODUCTS_CTE} SELECT * FROM stg_products"
STG_INVENTORY_ITEMS_SQL = f"WITH {STG_INVENTORY_ITEMS_CTE} SELECT * FROM stg_inventory_items"
STG_DISTRIBUTION_CENTERS_SQL = f"WITH {STG_DISTRIBUTION_CENTERS_CTE} SELECT * FROM stg_distribution_centers"

# Whole-number text to digits, other text unchanged (DuckDB form of the rule).
def _whole(expr: str) -> str:
    dec = f"TRY_CAST({expr} AS DECIMAL(38,6))"
    return (
        f"(CASE WHEN regexp_full_match({expr}, '-?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') AND {dec} = floor({dec}) "
        f"THEN CAST(CAST({dec} AS DECIMAL(38,0)) AS VARCHAR) END)"
    )


def _member(name: str) -> str:
    return f"json_extract_string(doc, '$.\"{name}\"')"


STG_CLICKSTREAM_CTE = f"""click_text AS (
  SELECT *, regexp_replace(event_data, '(:\\s*)NaN(\\s*[,}}])', '\\1null\\2', 'g') AS txt FROM raw_clickstream),
click_valid AS (SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS vdoc FROM click_text),
click_docs AS (SELECT *, CASE WHEN json_type(vdoc) = 'OBJECT' THEN vdoc END AS doc FROM click_valid),
click_members AS (
  SELECT {_member('id')} AS m_id, {_member('user_id')} AS m_user, {_member('session_id')} AS m_session,
         {_member('created_at')} AS m_created, {_member('event_type')} AS m_type, {_member('uri')} AS m_uri,
         {_member('browser')} AS m_browser, metadata_filename, metadata_file_row_number, ingested_at
  FROM click_docs),
stg_clickstream_lineage AS (
  SELECT TRY_CAST({_whole('m_id')} AS BIGINT) AS event_id,
         CASE WHEN m_user IS NULL THEN 'anonymous' ELSE coalesce({_whole('m_user')}, m_user) END AS user_id,
         m_session AS raw_session_id, {_ts('m_created')} AS event_ts, m_type AS event_action, m_uri AS page_url,
         m_browser AS browser, metadata_filename, ingested_at, metadata_file_row_number
  FROM click_members)"""

STG_CLICKSTREAM_SQL = f"""WITH {STG_CLICKSTREAM_CTE}
SELECT event_id, user_id, raw_session_id, event_ts, event_action, page_url, browser, metadata_filename, ingested_at
FROM stg_clickstream_lineage"""
