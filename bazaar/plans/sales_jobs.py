"""Sales and revenue jobs over a raw data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import companions, sales
from bazaar.plans.graph import ShopModels
from bazaar.plans.outputs import write_model


def run_fct_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = write_model(spark, source_dir, "fct_daily_sales", ShopModels(spark, source_dir).fct_daily_sales)
    return sales.newest_first(stored, "sales_date")


def run_fct_revenue_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    stored = write_model(spark, source_dir, "fct_revenue_performance", m.fct_revenue_performance)
    return sales.newest_first(stored, "report_date")


def run_latest_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.latest_days(ShopModels(spark, source_dir).fct_daily_sales, "sales_date", 30)


def run_latest_revenue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.latest_days(ShopModels(spark, source_dir).fct_revenue_performance, "report_date", 30)


def run_monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return sales.monthly_revenue_by_category(m.stg_order_items, m.stg_products)


def run_returns_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return sales.returns_by_category(m.stg_order_items, m.stg_products)


def run_daily_orders_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return sales.daily_orders_reconciliation(m.fct_daily_sales, m.fct_revenue_performance)


def run_also_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    return companions.also_bought(write_model(spark, source_dir, "baskets", companions.baskets(ShopModels(spark, source_dir).revenue_items)))
