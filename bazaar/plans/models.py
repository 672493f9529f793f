"""Rebuilding every model from the raw tables, in dependency order.

Views are published as temporary views and recomputed when read; tables are
written as new Parquet versions and published as views over the stored files, so later models read the stored result. A model whose
build fails is reported, and every model that depends on it is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.frames import union_all
from bazaar.operators import customers, logistics, sales, sessions, staging
from bazaar.sources.tables import materialize_table, materialize_view


@dataclass(frozen=True)
class ModelSpec:
    name: str
    materialization: str  # 'view' or 'table'
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


def _raw(name: str) -> str:
    return f"raw:{name}"


MODEL_SPECS: list[ModelSpec] = [
    ModelSpec("stg_users", "view", (_raw("shop_users"),), staging.stg_users),
    ModelSpec("stg_orders", "view", (_raw("shop_orders"),), staging.stg_orders),
    ModelSpec("stg_order_items", "view", (_raw("order_lines"),), staging.stg_order_items),
    ModelSpec("stg_products", "view", (_raw("catalog_products"),), staging.stg_products),
    ModelSpec("stg_inventory_items", "view", (_raw("stock_units"),), staging.stg_inventory_items),
    ModelSpec("stg_distribution_centers", "view", (_raw("depots"),), staging.stg_distribution_centers),
    ModelSpec(
        "stg_clickstream", "view", (_raw("raw_clickstream"),),
        lambda raw: staging.stg_clickstream(raw, keep_row_number=True),
    ),
    ModelSpec(
        "int_sessionized_events", "view", ("stg_clickstream",),
        lambda events: sessions.sessionize(events, keep_row_number=True),
    ),
    ModelSpec(
        "int_customer_orders", "table", ("stg_users", "stg_order_items"),
        lambda users, items: customers.customer_360(users, customers.user_value(customers.revenue_items(items))),
    ),
    ModelSpec(
        "int_order_logistics_joined", "view",
        ("stg_order_items", "stg_inventory_items", "stg_users", "stg_distribution_centers"),
        logistics.order_logistics_joined,
    ),
    ModelSpec(
        "fct_clickstream_sessions", "table", ("int_sessionized_events", "stg_users"),
        lambda events, users: sessions.fct_clickstream_sessions(events, users),
    ),
    ModelSpec("fct_daily_sales", "table", ("stg_orders",), sales.fct_daily_sales),
    ModelSpec("fct_revenue_performance", "table", ("stg_order_items",), sales.fct_revenue_performance),
    ModelSpec(
        "fct_logistics_optimization", "table", ("int_order_logistics_joined",), logistics.fct_logistics_optimization
    ),
    ModelSpec("dim_customers", "table", ("stg_users",), customers.dim_customers),
    ModelSpec("dim_products", "table", ("stg_products", "stg_distribution_centers"), logistics.dim_products),
]

# Columns a published model exposes (lineage columns used for ordering stay internal).
_PUBLIC_COLUMNS = {
    "stg_clickstream": staging.CLICKSTREAM_COLUMNS,
    "int_sessionized_events": sessions.SESSIONIZED_COLUMNS,
}

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("materialization", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


class ModelsFailed(RuntimeError):
    """Some models of a rebuild could not be built; the message names them and the causes."""


class ModelRun:
    """Outcome of one rebuild: built models, with internal columns, and per-model status."""

    def __init__(self) -> None:
        self.published: dict[str, DataFrame] = {}
        self.status: dict[str, str] = {}
        self.errors: dict[str, str] = {}

    def check(self) -> None:
        """Raise an error if any model failed."""
        if self.errors:
            skipped = [name for name, status in self.status.items() if status == "skipped"]
            causes = "\n".join(f"{name}: {cause}" for name, cause in self.errors.items())
            raise ModelsFailed(f"models failed:\n{causes}\nskipped for that: {', '.join(skipped) or 'none'}")

    def public(self, name: str) -> DataFrame:
        df = self.published[name]
        cols = _PUBLIC_COLUMNS.get(name)
        return df.select(*cols) if cols else df


def rebuild_all_models(
    spark: SparkSession,
    raw_tables: Callable[[str], DataFrame],
    warehouse_dir: str,
    view_prefix: str = "",
) -> ModelRun:
    """Build every model after its inputs; return what was published.

    ``raw_tables(name)`` returns a raw table. Tables are written below
    ``warehouse_dir``; views are registered as ``<view_prefix><model>``.
    """
    run = ModelRun()
    for spec in MODEL_SPECS:
        missing = [i for i in spec.inputs if not i.startswith("raw:") and run.status.get(i) != "ok"]
        if missing:
            run.status[spec.name] = "skipped"
            continue
        try:
            args = [raw_tables(i[4:]) if i.startswith("raw:") else run.published[i] for i in spec.inputs]
            df = spec.build(*args)
            if spec.materialization == "table":
                df = materialize_table(df, f"{warehouse_dir}/{spec.name}")
            run.published[spec.name] = df
            materialize_view(run.public(spec.name), f"{view_prefix}{spec.name}")
            run.status[spec.name] = "ok"
        except Exception as exc:  # a failing model must not stop unrelated ones
            run.status[spec.name] = "failed"
            run.errors[spec.name] = str(exc)[:2000]
    return run


def rebuild_report(spark: SparkSession, run: ModelRun) -> DataFrame:
    """One row per model: materialization and row count (NULL if not built).

    The counts of all models are computed as one union of aggregates.
    """
    parts = []
    for spec in MODEL_SPECS:
        if run.status.get(spec.name) == "ok":
            n = run.public(spec.name).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            n = spark.createDataFrame([(None,)], "row_count bigint")
        parts.append(n.select(F.lit(spec.name).alias("model"), F.lit(spec.materialization).alias("materialization"),
                              "row_count"))
    return union_all(*parts)
