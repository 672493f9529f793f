"""Clickstream jobs over a raw data folder (batch, over the whole raw table)."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import attribution, clickstream, page_paths, reach
from bazaar.operators.event_archive import EventArchive
from bazaar.operators.sessions import sessionize
from bazaar.operators.staging import stg_clickstream
from bazaar.plans.graph import ShopModels
from bazaar.plans.outputs import output_path, write_model


def run_stg_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopModels(spark, source_dir).stg_clickstream


def run_sessionize_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopModels(spark, source_dir).int_sessionized_events


def run_fct_clickstream_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return write_model(spark, source_dir, "fct_clickstream_sessions", m.fct_clickstream_sessions)


def run_session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.session_summary(ShopModels(spark, source_dir).sessionized_lineage)


def run_session_counts_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.session_counts_by_user(ShopModels(spark, source_dir).int_sessionized_events)


def run_daily_active_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.daily_active_visitors(ShopModels(spark, source_dir).int_sessionized_events)


def run_approx_daily_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.approx_daily_visitors(ShopModels(spark, source_dir).int_sessionized_events)


def run_event_action_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.event_action_funnel(ShopModels(spark, source_dir).int_sessionized_events)


def run_top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.top_pages(ShopModels(spark, source_dir).stg_clickstream, 20)


def run_approx_top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.approx_top_pages(ShopModels(spark, source_dir).stg_clickstream, 20, 0.001)


def run_late_events_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.late_events_report(ShopModels(spark, source_dir).stg_clickstream)


def run_duplicate_event_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.duplicate_event_deliveries(ShopModels(spark, source_dir).stg_clickstream)


def run_distinct_event_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.distinct_event_users(ShopModels(spark, source_dir).stg_clickstream)


def run_user_session_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.user_session_windows(ShopModels(spark, source_dir).stg_clickstream)


def run_approx_session_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = clickstream.session_summary(ShopModels(spark, source_dir).sessionized_lineage)
    return clickstream.approx_session_duration_quantiles(summary)


def run_approx_fulfilment_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.approx_fulfilment_quantiles(ShopModels(spark, source_dir).stg_orders)


def run_customer_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModels(spark, source_dir)
    return clickstream.customer_journey(clickstream.session_summary(m.sessionized_lineage, with_cart=True), m.stg_users)


def run_session_depth_by_browser(spark: SparkSession, source_dir: str) -> DataFrame:
    return clickstream.session_depth_by_browser(ShopModels(spark, source_dir).sessionized_lineage)


def run_order_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with their revenue and the last event before them. Events are stored once parsed, and once more when
    sessions are numbered, as both steps read them twice."""
    m = ShopModels(spark, source_dir)
    extra = ("traffic_source",)
    staged = write_model(spark, source_dir, "staged_touches", stg_clickstream(m.table("raw_clickstream"), keep_row_number=True, extra_members=extra))
    touches = attribution.customer_touches(sessionize(staged, keep_row_number=True, extra_columns=extra))
    return attribution.order_attribution(m.stg_orders, m.stg_order_items, write_model(spark, source_dir, "customer_touches", touches))


def run_visitor_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add this folder's events to its stored daily summaries, then answer all windows from these."""
    root = output_path(spark, source_dir, "visitor_days")
    reach.add_visitors(spark, ShopModels(spark, source_dir).stg_clickstream, root, time.time_ns())
    return reach.visitor_reach(reach.stored_days(spark, root))


def run_frequent_page_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    views = page_paths.session_views(ShopModels(spark, source_dir).sessionized_lineage)
    return page_paths.frequent_page_paths(write_model(spark, source_dir, "session_views", views))


def run_event_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add this folder's new event lines to its archive and return the archive."""
    archive = EventArchive(spark, output_path(spark, source_dir, "event_archive"))
    archive.add(ShopModels(spark, source_dir).table("raw_clickstream"))
    return archive.events()
