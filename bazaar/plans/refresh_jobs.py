"""Whole-job entry points: model rebuild, row-count reconciliation, the daily
batch refresh (CSV drop, rebuild, tests) and the clickstream job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import quality, reconcile
from bazaar.operators.sessions import fct_clickstream_sessions, sessionize
from bazaar.operators.staging import stg_clickstream, stg_users
from bazaar.plans.csv_ingest import RAW_TABLE_OF_TARGET, appended_rows, ingest_csv_drop
from bazaar.plans.graph import ShopModels
from bazaar.plans.models import ModelRun, rebuild_all_models, rebuild_report
from bazaar.plans.outputs import output_path
from bazaar.sources.clickstream_files import events_json_export, write_json_lines
from bazaar.sources.tables import materialize_table
from bazaar.streaming.ingest import stream_backfill


def run_rebuild_all_models(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    run = rebuild_all_models(spark, m.table, output_path(spark, source_dir, "models"))
    run.check()
    return rebuild_report(spark, run)


def run_model_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    models = {
        "raw_clickstream": m.table("raw_clickstream"),
        "stg_users": m.stg_users,
        "stg_orders": m.stg_orders,
        "stg_order_items": m.stg_order_items,
        "stg_products": m.stg_products,
        "stg_inventory_items": m.stg_inventory_items,
        "stg_distribution_centers": m.stg_distribution_centers,
        "stg_clickstream": m.stg_clickstream,
        "int_sessionized_events": m.int_sessionized_events,
        "int_customer_orders": m.customer_360,
        "int_order_logistics_joined": m.order_logistics_joined,
        "fct_clickstream_sessions": m.fct_clickstream_sessions,
        "fct_daily_sales": m.fct_daily_sales,
        "fct_revenue_performance": m.fct_revenue_performance,
        "fct_logistics_optimization": m.fct_logistics_optimization,
        "dim_customers": m.dim_customers,
        "dim_products": m.dim_products,
    }
    return reconcile.model_row_counts(models)


def _tests_over(run: ModelRun) -> DataFrame:
    """All data tests of the models that were built."""
    built = {name: run.public(name) for name, status in run.status.items() if status == "ok"}
    return quality.quality_report({name: built[name] for name, _ in quality.MODEL_KEYS if name in built}, built.get("int_customer_orders"))


def daily_batch_refresh(spark: SparkSession, base: ShopModels, state_dir: str) -> DataFrame:
    """Load the landed CSV drop, rebuild every model, run all data tests.

    Loaded rows are appended to the raw users, orders and order lines (kept as
    appended partitions next to the base tables), rejected lines are
    quarantined, files loaded before are skipped. The test report is stored
    and returned. If a model fails, the others are still built and tested and the
    report is stored, but the job then ends with an error that names the causes.
    """
    ingest_csv_drop(spark, base.table("landing_csv"), f"{state_dir}/csv")

    def raw_table(name: str) -> DataFrame:
        df = base.table(name)
        if name in RAW_TABLE_OF_TARGET.values():
            extra = appended_rows(spark, f"{state_dir}/csv", name)
            if extra is not None:
                df = df.unionByName(extra.select(*df.columns))
        return df

    run = rebuild_all_models(spark, raw_table, f"{state_dir}/models")
    report = materialize_table(_tests_over(run), f"{state_dir}/test_report")
    run.check()
    return report


def run_daily_batch_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_batch_refresh(spark, ShopModels(spark, source_dir), output_path(spark, source_dir, "daily_refresh"))


def clickstream_end_to_end(spark: SparkSession, base: ShopModels, work_dir: str) -> DataFrame:
    """Export batch events as JSON files, ingest them as a stream (stopping and
    restarting on the checkpoint), stage, sessionize and store the journey mart."""
    landing = f"{work_dir}/landing"
    write_json_lines(events_json_export(base.table("web_events")), f"{landing}/click-stream-raw")
    table, checkpoint = f"{work_dir}/raw_clickstream", f"{work_dir}/checkpoint"
    stream_backfill(spark, landing, table, checkpoint)
    raw = stream_backfill(spark, landing, table, checkpoint)
    events = sessionize(stg_clickstream(raw, keep_row_number=True))
    mart = fct_clickstream_sessions(events, stg_users(base.table("shop_users")))
    return materialize_table(mart, f"{work_dir}/fct_clickstream_sessions")


def run_clickstream_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    work = output_path(spark, source_dir, f"clickstream_job/{uuid.uuid4().hex[:12]}")
    return clickstream_end_to_end(spark, ShopModels(spark, source_dir), work)


def run_events_json_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the batch events and write them as JSON Lines files."""
    exported = events_json_export(ShopModels(spark, source_dir).table("web_events"))
    folder = output_path(spark, source_dir, "events_export")
    stored = materialize_table(exported, f"{folder}/documents")
    write_json_lines(stored, f"{folder}/click-stream-raw")
    return stored
