"""Data tests and reconciliation jobs over a raw data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import quality, reconcile
from bazaar.operators.references import discover_references
from bazaar.plans.graph import ShopModels


def staged_models(m: ShopModels) -> dict[str, DataFrame]:
    return {
        "stg_users": m.stg_users,
        "stg_orders": m.stg_orders,
        "stg_order_items": m.stg_order_items,
        "stg_products": m.stg_products,
        "stg_inventory_items": m.stg_inventory_items,
        "stg_distribution_centers": m.stg_distribution_centers,
    }


def run_check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unique_keys_report(staged_models(ShopModels(spark, source_dir)))


def run_check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_report(staged_models(ShopModels(spark, source_dir)))


def run_check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.relationships_report(staged_models(ShopModels(spark, source_dir)))


def run_check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_accepted_values(ShopModels(spark, source_dir).stg_order_items, "item_status")


def run_check_non_negative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_non_negative_revenue(ShopModels(spark, source_dir).customer_360)


def run_data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return quality.quality_report(staged_models(m), m.customer_360)


def run_orders_users_match_count(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return reconcile.orders_users_match_count(m.table("shop_orders"), m.table("shop_users"))


def run_ordering_users_intersect(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return reconcile.ordering_users_intersect(m.table("shop_orders"), m.table("shop_users"))


def run_ingest_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.ingest_freshness(ShopModels(spark, source_dir).table("raw_clickstream"))


def run_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files loaded in the hour before the table's latest load time."""
    raw = ShopModels(spark, source_dir).table("raw_clickstream")
    as_of = raw.agg(F.max("ingested_at")).scalar()
    return reconcile.load_history(raw, as_of, 1)


def run_unparseable_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    names = ["shop_users", "shop_orders", "order_lines", "stock_units", "web_events", "raw_clickstream"]
    return reconcile.unparseable_timestamps({n: m.table(n) for n in names})


#: The seven exports of the shop.
EXPORTS = ("depots", "catalog_products", "shop_users", "shop_orders", "order_lines", "stock_units", "web_events")


def run_discover_references(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return discover_references({name: m.table(name) for name in EXPORTS})
