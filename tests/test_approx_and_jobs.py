"""Approximate reports within their stated error, whole jobs, and plans."""

import datetime as dt
import math
from pyspark.sql import functions as F

from bazaar.operators import clickstream
from bazaar.operators.lifetime_value import evaluate
from bazaar.plans import clickstream_jobs, refresh_jobs
from bazaar.operators.quality import quality_report
from bazaar.plans.graph import ShopModels
from bazaar.plans.csv_ingest import appended_rows, ingest_csv_drop
from bazaar.sources.landing_csv import load_folder, rejected_lines
from bazaar.plans.models import rebuild_all_models, rebuild_report


def test_approx_daily_visitors_within_five_percent(spark, sf_mid):
    m = ShopModels(spark, sf_mid)
    exact = {r["activity_date"]: r["visitors"] for r in clickstream.daily_active_visitors(m.int_sessionized_events).collect()}
    approx = {r["activity_date"]: r for r in clickstream.approx_daily_visitors(m.int_sessionized_events).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day]["approx_visitors"] - n) <= math.ceil(0.05 * n)


def test_approx_top_pages_within_bound(spark, sf_mid):
    m = ShopModels(spark, sf_mid)
    views = {r["page_url"]: r["views"] for r in clickstream.page_views(m.stg_clickstream).collect()}
    n = sum(views.values())
    e = 0.001
    got = clickstream.approx_top_pages(m.stg_clickstream.repartition(5), 20, e).collect()
    kth = sorted(views.values(), reverse=True)[19]
    assert [r["view_rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r["approx_views"] - views[r["page_url"]]) <= e * n
        assert views[r["page_url"]] >= kth - 2 * e * n
    listed = {r["page_url"] for r in got}
    assert all(u in listed for u, v in views.items() if v > kth + 2 * e * n)


def _rank_ok(values, estimate, q, tol):
    s = sorted(values)
    lo = next(i for i, v in enumerate(s, 1) if v == estimate)
    hi = max(i for i, v in enumerate(s, 1) if v == estimate)
    target = q * len(s)
    return lo - tol * len(s) <= target <= hi + tol * len(s)


def test_approx_quantiles_rank_error(spark, sf_mid):
    m = ShopModels(spark, sf_mid)
    summary = clickstream.session_summary(m.sessionized_lineage)
    durations = [r[0] for r in summary.select("duration_seconds").collect() if r[0] is not None]
    q = clickstream.approx_session_duration_quantiles(summary).first()
    assert q["sessions"] == len(durations)
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert _rank_ok(durations, q[name], p, 0.01)
    months = clickstream.approx_fulfilment_quantiles(m.stg_orders).collect()
    assert sum(r["orders"] for r in months) == m.stg_orders.filter(F.col("created_at_ts").isNotNull()).count()


def test_clickstream_job_matches_direct_sessionization(spark, sf_small):
    out = refresh_jobs.run_clickstream_end_to_end(spark, sf_small)
    m = ShopModels(spark, sf_small)
    events = m.table("web_events")
    assert out.select("event_id").distinct().count() == events.count()
    got = {r["event_id"]: r["enhanced_session_id"] for r in out.collect()}
    for r in events.select("id", "session_id").collect():
        if r["session_id"] is None:
            assert got[r["id"]] is None
        else:
            assert got[r["id"]].startswith(r["session_id"] + "-")


def test_sessions_parse_each_document_once(spark, sf_small):
    for job in (clickstream_jobs.run_sessionize_events, clickstream_jobs.run_session_summary):
        assert "from_json" not in _plan(job(spark, sf_small))  # the stored staged events are read instead


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf_mid):
    m = ShopModels(spark, sf_mid)
    plan = m.stg_order_items.filter(F.col("order_id") == 5).select("order_id", "sale_price")._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,5)]" in text
    assert "ReadSchema: struct<order_id:bigint,sale_price:double>" in text


def test_sessionize_never_windows_a_whole_raw_session(spark, sf_mid):
    plan = _plan(ShopModels(spark, sf_mid).int_sessionized_events)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_b1" in line or "_gkey" in line for line in windows)


def test_rebuild_skips_dependents_of_a_failed_model(spark, sf_small, scratch):
    m = ShopModels(spark, sf_small)

    def raw_tables(name):
        if name == "stock_units":
            raise FileNotFoundError("stock export missing")
        return m.table(name)

    run = rebuild_all_models(spark, raw_tables, f"{scratch}/models", view_prefix="t_")
    assert run.status["stg_inventory_items"] == "failed"
    assert run.status["int_order_logistics_joined"] == "skipped"
    assert run.status["fct_logistics_optimization"] == "skipped"
    assert run.status["fct_daily_sales"] == "ok" and run.status["dim_products"] == "ok"
    counts = {r["model"]: r["row_count"] for r in rebuild_report(spark, run).collect()}
    assert counts["fct_logistics_optimization"] is None and counts["fct_daily_sales"] > 0


def test_customer_journey_matches_a_direct_join(spark, sf_small):
    m = ShopModels(spark, sf_small)
    journey = clickstream_jobs.run_customer_journey(spark, sf_small)
    summary = {r["enhanced_session_id"]: r for r in clickstream.session_summary(m.sessionized_lineage).collect()}
    customers_by_id = {}
    for u in m.stg_users.collect():
        customers_by_id.setdefault(str(u["user_id"]), []).append(u)
    expected = []
    for sid, s in summary.items():
        for u in customers_by_id.get(s["user_id"], []):
            name = None if u["first_name"] is None or u["last_name"] is None else f"{u['first_name']} {u['last_name']}"
            expected.append((u["user_id"], name, sid, s["event_count"], s["has_purchase"]))
    got = [(r["user_id"], r["customer_name"], r["enhanced_session_id"], r["event_count"], r["has_purchase"])
           for r in journey.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_heavy_hitter_summary_stays_small_and_within_bound(spark):
    # a made-up click log: two hot urls and a long tail of one-off urls
    rows = [("/hot",)] * 3000 + [("/warm",)] * 800 + [(f"/tail/{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "page_url string").repartition(3)
    e = 0.01
    got = {r["page_url"]: r["approx_views"] for r in clickstream.approx_top_pages(df, 5, e).collect()}
    n = len(rows)
    assert abs(got["/hot"] - 3000) <= e * n and abs(got["/warm"] - 800) <= e * n
    assert got["/hot"] <= 3000 and got["/warm"] <= 800
    per_task = df.mapInPandas(clickstream._heavy_hitters(e, 5), "page_url string, n long")
    assert per_task.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= math.ceil(1 / e) + 5


def test_daily_refresh_reports_on_the_appended_tables(spark, sf_small):
    base = ShopModels(spark, sf_small)
    landing = base.table("landing_csv")
    appended = {
        "shop_users": base.table("shop_users").unionByName(load_folder(landing, "raw/users/")),
        "shop_orders": base.table("shop_orders").unionByName(load_folder(landing, "raw/orders/")),
        "order_lines": base.table("order_lines").unionByName(load_folder(landing, "raw/order_items/")),
    }
    m = ShopModels(spark, sf_small, overrides=appended)
    staged = {
        "stg_users": m.stg_users, "stg_orders": m.stg_orders, "stg_order_items": m.stg_order_items,
        "stg_products": m.stg_products, "stg_inventory_items": m.stg_inventory_items,
        "stg_distribution_centers": m.stg_distribution_centers,
    }
    expected = sorted(tuple(r) for r in quality_report(staged, m.customer_360).collect())
    got = sorted(tuple(r) for r in refresh_jobs.run_daily_batch_refresh(spark, sf_small).collect())
    assert got == expected


def test_csv_ingest_appends_loaded_rows_and_quarantines_rejects(spark, sf_small, scratch):
    landing = ShopModels(spark, sf_small).table("landing_csv")
    state = f"{scratch}/csv"
    ledger = {r["file_name"]: r for r in ingest_csv_drop(spark, landing, state).collect()}
    for folder, target in (("raw/users/", "shop_users"), ("raw/orders/", "shop_orders"), ("raw/order_items/", "order_lines")):
        rows = appended_rows(spark, state, target)
        expected = load_folder(landing, folder)
        assert sorted(map(tuple, rows.select(*expected.columns).collect()), key=str) == sorted(
            map(tuple, expected.collect()), key=str
        )
        assert sum(r["loaded_rows"] for f, r in ledger.items() if f.startswith(folder)) == expected.count()
    quarantine = spark.read.parquet(f"{state}/quarantine").select("file_name", "line_number", "line", "reason")
    assert sorted(map(tuple, quarantine.collect())) == sorted(map(tuple, rejected_lines(landing).collect()))
    again = {r["file_name"]: tuple(r) for r in ingest_csv_drop(spark, landing, state).collect()}
    assert again == {f: tuple(r) for f, r in ledger.items()}
    assert appended_rows(spark, state, "shop_users").count() == load_folder(landing, "raw/users/").count()
