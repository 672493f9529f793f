"""Reports on small built tables, against rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from bazaar.operators import clickstream, logistics, reconcile, sales, staging
from tests.builders import raw, ts

EVENTS = (
    "event_id long, user_id string, enhanced_session_id string, event_ts timestamp_ntz, event_action string, "
    "browser string, metadata_filename string, ingested_at timestamp_ntz"
)


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def _items(spark, rows):
    names = ["order_id", "user_id", "product_id", "status", "created_at", "sale_price"]
    return staging.stg_order_items(raw(spark, "order_lines", [{"id": i, **dict(zip(names, row))} for i, row in enumerate(rows)]))


def _events(spark, rows):
    time = lambda text: text and ts(f"2024-{text}")
    return spark.createDataFrame([(*row[:3], time(row[3]), *row[4:7], time(row[7])) for row in rows], EVENTS)


@pytest.fixture(scope="module")
def sold(spark):
    return _items(spark, [
        (1, 7, 1, "Complete", "2024-01-31 23:59:59 UTC", 10.0),
        (1, 7, 1, "Shipped", "2024-01-31 23:59:59 UTC", 0.1),
        (2, 7, 2, "Complete", "2024-02-01 00:00:00 UTC", 0.2),
        (3, 7, 1, "Returned", "2024-03-01 00:00:00 UTC", 50.0),  # no revenue, so no activity in March
        (4, 7, 1, "Complete", "2025-01-05 00:00:00 UTC", None),
        (5, 8, 9, "Complete", "2024-01-02 00:00:00 UTC", 5.0),  # product 9 is in no catalog
        (6, 9, 2, "Cancelled", "2024-01-02 00:00:00 UTC", 7.0),
        (7, None, 3, "Processing", "2024-02-02 00:00:00 UTC", 3.0),
        (8, 9, 3, "Complete", None, 4.0),
        (9, 9, 3, None, "2024-02-02 00:00:00 UTC", 6.0),
        (None, 9, 1, "Complete", "2024-02-03 00:00:00 UTC", 1.0),
    ])


@pytest.fixture(scope="module")
def catalog(spark):
    return staging.stg_products(raw(spark, "catalog_products", [{"id": 1, "category": "Socks"}, {"id": 2, "category": "socks"}, {"id": 3}]))


def test_monthly_revenue_by_category(sold, catalog):
    assert _rows(sales.monthly_revenue_by_category(sold, catalog)) == [
        (ts("2024-01-01"), "Socks", 10.1, 2, 1),
        (ts("2024-02-01"), "Socks", 1.0, 1, 0),
        (ts("2024-02-01"), "socks", 0.2, 1, 1),
        (ts("2024-02-01"), None, 3.0, 1, 1),
        (ts("2025-01-01"), "Socks", 0.0, 1, 1),
    ]


def test_returns_by_category(sold, catalog):
    assert _rows(sales.returns_by_category(sold, catalog)) == [("Socks", 5, 1, 50.0, 20.0), ("socks", 2, 0, 0.0, 0.0), (None, 3, 0, 0.0, 0.0)]


def test_days_of_orders_and_of_items_are_compared(spark, sold):
    orders = staging.stg_orders(raw(spark, "shop_orders", [
        {"order_id": 1, "created_at": "2024-01-31 10:00:00 UTC"}, {"order_id": 1, "created_at": "2024-01-31 11:00:00 UTC"},
        {"order_id": 2, "created_at": "2024-01-31 12:00:00 UTC"}, {"order_id": 3, "created_at": "2024-06-01 00:00:00 UTC"}, {"order_id": 4},
    ]))
    days = sold.filter("created_at_ts is null or created_at_ts < '2024-02-02'")
    assert _rows(sales.daily_orders_reconciliation(sales.fct_daily_sales(orders), sales.fct_revenue_performance(days))) == [
        (ts("2024-01-02"), 0, 2, -2), (ts("2024-01-31"), 2, 1, 1), (ts("2024-02-01"), 0, 1, -1), (ts("2024-06-01"), 1, 0, 1)]


def test_margin_by_depot(spark):
    names = "dc_name string, sale_price double, product_cost double, estimated_shipping_cost double, net_profit_margin double, distance_km double"
    shipped = spark.createDataFrame([
        ("North", 0.1, 1.0, 5.0, -5.9, 10.0), ("North", 0.2, None, 7.0, None, 20.0), ("north", 3.0, 1.0, None, None, None), (None, 4.0, 1.0, 5.0, -2.0, 0.0)], names)
    assert _rows(logistics.margin_by_depot(shipped)) == [
        ("North", 2, 0.3, 1.0, 12.0, -5.9, 15.0), ("north", 1, 3.0, 1.0, 0.0, 0.0, None), (None, 1, 4.0, 1.0, 5.0, -2.0, 0.0)]


def test_depot_load_counts_matched_items_of_each_month(spark):
    lines = [{"id": i, "user_id": user, "inventory_item_id": unit, "created_at": at, "sale_price": 20.0} for i, (user, unit, at) in enumerate([
        (1, 1, "2024-01-01 00:00:00 UTC"), (1, 2, "2024-01-31 00:00:00 UTC"), (1, 1, "2024-02-01 00:00:00 UTC"), (1, 1, None),
        (2, 1, "2024-01-01 00:00:00 UTC"), (1, 3, "2024-01-01 00:00:00 UTC"), (1, 9, "2024-01-01 00:00:00 UTC")])]
    units = [{"id": 1, "cost": 4.0, "product_distribution_center_id": 1}, {"id": 2, "cost": 6.0, "product_distribution_center_id": 1},
             {"id": 3, "cost": 6.0, "product_distribution_center_id": 5}]
    users = [{"id": 1, "latitude": 10.0, "longitude": 20.0}]
    depots = [{"id": 1, "name": "North", "latitude": 10.0, "longitude": 20.0}]
    got = _rows(logistics.depot_load_by_month(
        staging.stg_order_items(raw(spark, "order_lines", lines)), staging.stg_inventory_items(raw(spark, "stock_units", units)),
        staging.stg_users(raw(spark, "shop_users", users)), staging.stg_distribution_centers(raw(spark, "depots", depots))))
    base = 2.0  # shipping over no distance
    assert got == [("North", ts("2024-01-01"), 2, 40.0, 2 * base, 30.0 - 2 * base, 0.0), ("North", ts("2024-02-01"), 1, 20.0, base, 16.0 - base, 0.0)]


@pytest.fixture(scope="module")
def stock(spark):
    day = "2024-01-{:02d} 00:00:00 UTC".format
    rows = [(1, 1, day(1), day(3), 2.0), (1, 1, day(2), "2024-01-02 12:00:00 UTC", None), (1, 1, day(9), None, 4.0), (1, 8, day(5), None, 0.1),
            (2, None, None, None, None), (3, 1, day(4), day(3), 1.0), (3, 1, None, day(3), 1.0), (1, 1, day(7), None, 0.2)]
    names = ["product_id", "product_distribution_center_id", "created_at", "sold_at", "cost"]
    return staging.stg_inventory_items(raw(spark, "stock_units", [{"id": i, **dict(zip(names, row))} for i, row in enumerate(rows)]))


def test_stock_turnover(stock):
    assert _rows(logistics.stock_turnover(stock)) == [(1, 5, 2, 40.0, 1.25, 1.575), (2, 1, 0, 0.0, None, None), (3, 2, 2, 100.0, -1.0, 1.0)]


def test_unsold_stock_by_depot(spark, stock):
    depots = staging.stg_distribution_centers(raw(spark, "depots", [{"id": 1, "name": "North"}, {"id": 2, "name": "South"}]))
    assert _rows(logistics.unsold_stock_by_depot(stock, depots)) == [
        (1, "North", 2, 4.2, ts("2024-01-07")), (8, None, 1, 0.1, ts("2024-01-05")), (None, None, 1, 0.0, None)]


@pytest.fixture(scope="module")
def visits(spark):
    return _events(spark, [
        (1, "7", "a|1", "01-01 23:50:00", " Product", "Firefox", "f1", "01-02 00:50:00"),  # an hour late, not more
        (2, "7", "a|1", "01-02 00:10:00", "PURCHASE ", "Chrome", "f1", "01-02 01:10:01"),
        (2, "7", "a|1", "01-02 00:10:00", "PURCHASE ", "Chrome", "f2", "01-03 00:00:00"),
        (3, "7", "a|2", "01-02 09:00:00", "product page", None, "f2", "01-02 08:00:00"),  # loaded before it happened
        (4, "anonymous", "b|1", "01-01 08:00:00", "cart", "Firefox", "f2", "01-04 08:00:00"),
        (4, "anonymous", "b|1", "01-01 08:00:00", "cart", "Firefox", "f2", "01-04 08:00:00"),
        (5, "anonymous", "c|1", None, "purchase", "Firefox", "f3", "01-04 08:00:00"),
        (None, " 7", None, "01-01 08:00:00", "purchase", "Chrome", "f3", "01-04 07:00:00"),
        (None, " 7", None, None, None, None, "f3", "01-04 07:00:00"),
    ])


def test_session_counts_by_user(visits):
    assert _rows(clickstream.session_counts_by_user(visits)) == [(" 7", 0, 2), ("7", 2, 4), ("anonymous", 2, 3)]


def test_session_depth_by_browser(visits):
    assert _rows(clickstream.session_depth_by_browser(visits)) == [("Firefox", 3, 2.0, 2, pytest.approx(200 / 3)), (None, 1, 1.0, 0, 0.0)]


def test_funnel_counts_a_session_on_its_first_day(visits):
    assert _rows(clickstream.event_action_funnel(visits)) == [(ts("2024-01-01"), 2, 1, 1, 1), (ts("2024-01-02"), 1, 0, 0, 0)]


def test_late_events_report(visits):
    assert _rows(clickstream.late_events_report(visits)) == [
        (ts("2024-01-02"), 3, 1, 3601), (ts("2024-01-03"), 1, 1, 85_800), (ts("2024-01-04"), 3, 3, 259_200)]


def test_duplicate_event_deliveries(visits):
    assert _rows(clickstream.duplicate_event_deliveries(visits)) == [
        (2, 2, 2, ts("2024-01-02 01:10:01"), ts("2024-01-03")), (4, 2, 1, ts("2024-01-04 08:00:00"), ts("2024-01-04 08:00:00"))]


def test_distinct_event_users(visits):
    assert _rows(clickstream.distinct_event_users(visits)) == [(" 7",), ("7",), ("anonymous",)]


def test_load_reports(visits):
    assert _rows(reconcile.ingest_freshness(visits)) == [(9, ts("2024-01-04 08:00:00"))]
    assert _rows(reconcile.ingest_freshness(visits.limit(0))) == [(0, None)]
    assert _rows(reconcile.load_history(visits, F.lit(ts("2024-01-04 08:00:00")).cast("timestamp_ntz"))) == [
        ("f2", 2, ts("2024-01-04 08:00:00")), ("f3", 3, ts("2024-01-04 08:00:00"))]
    assert _rows(reconcile.load_history(visits, F.lit(ts("2024-01-04 07:59:59")).cast("timestamp_ntz"))) == [("f3", 2, ts("2024-01-04 07:00:00"))]


def test_orders_meet_customers(spark):
    orders = raw(spark, "shop_orders", [{"order_id": i, "user_id": user} for i, user in enumerate([1, 1, 2, 3, None])])
    users = raw(spark, "shop_users", [{"id": i} for i in [1, 1, 2, 4, None]])
    assert _rows(reconcile.orders_users_match_count(orders, users)) == [(5,)]
    assert _rows(reconcile.orders_users_match_count(orders, users.limit(0))) == [(0,)]
    assert _rows(reconcile.ordering_users_intersect(orders, users)) == [(1,), (2,)]


def test_unparseable_timestamps(spark):
    good, impossible = "2024-02-29 00:00:00 UTC", "2023-02-30 00:00:00 UTC"
    documents = [f'{{"created_at": "{impossible}"}}', '{"created_at": NaN}', '{"created_at": null}', "{}", f'{{"created_at": "{good}"}}', f'{{"created_at": "{impossible}"']
    tables = {
        "shop_users": raw(spark, "shop_users", [{"created_at": at} for at in (good, impossible, impossible, None)]),
        "shop_orders": raw(spark, "shop_orders", [{"created_at": good, "shipped_at": "soon"}]),
        "order_lines": raw(spark, "order_lines", [{"returned_at": ""}, {"delivered_at": good}]),
        "stock_units": raw(spark, "stock_units", []),
        "web_events": raw(spark, "web_events", [{"created_at": "yesterday"}]),
        "raw_clickstream": raw(spark, "raw_clickstream", [{"event_data": document} for document in documents]),
    }
    got = {(table, column): n for table, column, n in _rows(reconcile.unparseable_timestamps(tables))}
    bad = {("shop_users", "created_at"): 2, ("shop_orders", "shipped_at"): 1, ("order_lines", "returned_at"): 1,
           ("web_events", "created_at"): 1, ("raw_clickstream", "created_at"): 1}
    assert len(got) == 13 and {key: n for key, n in got.items() if n} == bad


def test_fulfilment_quantiles(spark):
    # order i of 100 ships after i hours; every second one arrives after 2i hours
    hour = "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, {}, 0, 0)".format
    orders = spark.range(1, 101).selectExpr(
        "timestamp_ntz'2024-01-01' as created_at_ts", f"{hour('int(id)')} as shipped_at", f"if(id % 2 = 0, {hour('int(2 * id)')}, null) as delivered_at")
    waiting = spark.sql("select timestamp_ntz'2024-02-01' as created_at_ts, cast(null as timestamp_ntz) as shipped_at, cast(null as timestamp_ntz) as delivered_at")
    got = _rows(clickstream.approx_fulfilment_quantiles(orders.unionByName(waiting)))
    assert got[1] == (ts("2024-02-01"), 1, 0, None, None, None, None)
    month, n, shipped, *quantiles = got[0]
    assert (month, n, shipped) == (ts("2024-01-01"), 100, 100)
    # within one place of the exact rank
    assert [low <= value <= high for value, (low, high) in zip(quantiles, [(49, 51), (89, 91), (96, 104), (176, 184)])] == [True] * 4
