"""Staged models over a raw data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans.graph import ShopModels


def run_stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopModels(spark, source_dir).stg_users


def run_stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopModels(spark, source_dir).stg_orders


def run_stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopModels(spark, source_dir).stg_order_items


def run_stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopModels(spark, source_dir).stg_products


def run_stg_inventory_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopModels(spark, source_dir).stg_inventory_items


def run_stg_distribution_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopModels(spark, source_dir).stg_distribution_centers
