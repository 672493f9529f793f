"""Logistics and stock jobs over a raw data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import logistics, reorder, stock_history
from bazaar.plans.graph import ShopModels
from bazaar.plans.outputs import write_model


def run_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_model(spark, source_dir, "dim_products", ShopModels(spark, source_dir).dim_products)


def run_order_logistics_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopModels(spark, source_dir).order_logistics_joined


def run_fct_logistics_optimization(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return write_model(spark, source_dir, "fct_logistics_optimization", m.fct_logistics_optimization)


def run_margin_by_depot(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.margin_by_depot(ShopModels(spark, source_dir).fct_logistics_optimization)


def run_nearest_depot_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return logistics.nearest_depot_per_user(m.stg_users, m.stg_distribution_centers)


def run_stock_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    return logistics.stock_turnover(ShopModels(spark, source_dir).stg_inventory_items)


def run_unsold_stock_by_depot(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return logistics.unsold_stock_by_depot(m.stg_inventory_items, m.stg_distribution_centers)


def run_unmatched_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return logistics.unmatched_order_items(
        m.stg_order_items, m.stg_inventory_items, m.stg_users, m.stg_distribution_centers
    )


def run_depot_load_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return logistics.depot_load_by_month(m.stg_order_items, m.stg_inventory_items, m.stg_users, m.stg_distribution_centers)


def run_monthly_inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_history.monthly_inventory_turnover(ShopModels(spark, source_dir).stg_inventory_items)


def run_depot_choice_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return stock_history.depot_choice_savings(m.stg_order_items, m.stg_inventory_items, m.stg_users, m.stg_distribution_centers)


def run_stock_reorder_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan and backtest; the forecast's error is stored beside them as ``reorder_forecast_error``."""
    m = ShopModels(spark, source_dir)
    plan = write_model(spark, source_dir, "stock_reorder_plan", reorder.stock_reorder_plan(m.stg_products, m.stg_order_items, m.stg_inventory_items))
    write_model(spark, source_dir, "reorder_forecast_error", reorder.forecast_error(plan))
    return plan.drop("latest_units")
