"""The model graph over one raw data folder.

Each property is a lazy DataFrame built from the models it reads, so a mart's
plan is the whole chain from the Parquet scans and Catalyst prunes columns and
pushes filters down to the files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import customers, logistics, sales, sessions, staging
from bazaar.plans.outputs import write_model
from bazaar.session import prepare
from bazaar.sources.tables import RawTables


class ShopModels:
    """Staged, intermediate and mart models of one raw data folder."""

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = prepare(spark)
        self.source_dir = source_dir
        self.raw = RawTables(spark, source_dir)
        self._overrides = overrides or {}

    def table(self, name: str) -> DataFrame:
        """A raw table, or the replacement given for it."""
        if name in self._overrides:
            return self._overrides[name]
        return self.raw.read(name)

    # staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.table("shop_users"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.table("shop_orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.table("order_lines"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.table("catalog_products"))

    @cached_property
    def stg_inventory_items(self) -> DataFrame:
        return staging.stg_inventory_items(self.table("stock_units"))

    @cached_property
    def stg_distribution_centers(self) -> DataFrame:
        return staging.stg_distribution_centers(self.table("depots"))

    @cached_property
    def stg_clickstream_lineage(self) -> DataFrame:
        """Staged clickstream plus the file line number used to order ties."""
        return staging.stg_clickstream(self.table("raw_clickstream"), keep_row_number=True)

    @cached_property
    def stg_clickstream(self) -> DataFrame:
        return self.stg_clickstream_lineage.select(*staging.CLICKSTREAM_COLUMNS)

    # customers
    @cached_property
    def revenue_items(self) -> DataFrame:
        return customers.revenue_items(self.stg_order_items)

    @cached_property
    def user_value(self) -> DataFrame:
        return customers.user_value(self.revenue_items)

    @cached_property
    def customer_360(self) -> DataFrame:
        return customers.customer_360(self.stg_users, self.user_value)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.dim_customers(self.stg_users)

    # sales
    @cached_property
    def fct_daily_sales(self) -> DataFrame:
        return sales.fct_daily_sales(self.stg_orders)

    @cached_property
    def fct_revenue_performance(self) -> DataFrame:
        return sales.fct_revenue_performance(self.stg_order_items)

    # logistics
    @cached_property
    def dim_products(self) -> DataFrame:
        return logistics.dim_products(self.stg_products, self.stg_distribution_centers)

    @cached_property
    def order_logistics_joined(self) -> DataFrame:
        return logistics.order_logistics_joined(
            self.stg_order_items, self.stg_inventory_items, self.stg_users, self.stg_distribution_centers
        )

    @cached_property
    def fct_logistics_optimization(self) -> DataFrame:
        return logistics.fct_logistics_optimization(self.order_logistics_joined)

    # clickstream
    @cached_property
    def sessionized_lineage(self) -> DataFrame:
        """Sessionized events plus the file line number (for per-session first rows).

        Sessions need the events twice, as rows and summed up. So the staged events
        are stored first, and each document is read and parsed once.
        """
        staged = write_model(self.spark, self.source_dir, "staged_clickstream", self.stg_clickstream_lineage)
        return sessions.sessionize(staged, keep_row_number=True)

    @cached_property
    def int_sessionized_events(self) -> DataFrame:
        return self.sessionized_lineage.select(*sessions.SESSIONIZED_COLUMNS)

    @cached_property
    def fct_clickstream_sessions(self) -> DataFrame:
        return sessions.fct_clickstream_sessions(self.int_sessionized_events, self.stg_users)
