"""Edge cases of the customer, sales and logistics models on small built rows."""

import datetime as dt
import math

import numpy as np
import pytest

from bazaar.operators import logistics, sales, staging
from bazaar.operators.quality import check_non_negative_revenue, quality_report
from tests.builders import raw

T = "2024-01-01 10:00:00 UTC"


def _items(spark, rows):
    recs = [
        {"id": i, "order_id": o, "user_id": u, "product_id": 1, "inventory_item_id": 100 + i, "status": s,
         "created_at": c, "sale_price": p}
        for i, (o, u, s, p, c) in enumerate(rows, start=1)
    ]
    return staging.stg_order_items(raw(spark, "order_lines", recs))


def test_daily_revenue_counts_returns_twice(spark):
    items = _items(spark, [
        (1, 1, "Complete", 100.0, T), (2, 1, "Returned", 25.0, T), (3, 1, "Cancelled", 40.0, T),
        (4, 1, "Returned", 30.0, "2024-01-02 10:00:00"),
        (5, 1, "Shipped", 10.0, "2024-01-03 10:00:00"), (6, 1, "Returned", 20.0, "2024-01-03 11:00:00"),
        (7, 1, None, 5.0, "2024-01-03 12:00:00"),
        (8, 1, "Complete", 1.0, "not a time"),
    ])
    rows = {r["report_date"]: r for r in sales.fct_revenue_performance(items).collect()}
    d1, d2, d3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    assert (rows[d1]["gross_revenue"], rows[d1]["returned_value"], rows[d1]["total_orders"]) == (100.0, 25.0, 3)
    assert (rows[d1]["net_revenue"], rows[d1]["return_rate_pct"]) == (75.0, 25.0)
    assert (rows[d2]["gross_revenue"], rows[d2]["net_revenue"], rows[d2]["return_rate_pct"]) == (0.0, -30.0, 0.0)
    assert (rows[d3]["gross_revenue"], rows[d3]["net_revenue"], rows[d3]["return_rate_pct"]) == (10.0, -10.0, 200.0)
    assert rows[None]["gross_revenue"] == 1.0


def test_daily_sales_previous_observed_day(spark):
    orders = staging.stg_orders(raw(spark, "shop_orders", [
        {"order_id": 1, "user_id": 1, "status": "Complete", "created_at": "2024-01-01 08:00:00", "num_of_item": 2},
        {"order_id": 2, "user_id": 1, "status": "Returned", "created_at": "2024-01-01 09:00:00", "num_of_item": 1},
        {"order_id": 2, "user_id": 1, "status": "Returned", "created_at": "2024-01-01 09:00:00", "num_of_item": 1},
        {"order_id": 3, "user_id": 2, "status": "Cancelled", "created_at": "2024-01-05T08:00:00", "num_of_item": 4},
        {"order_id": 4, "user_id": 2, "status": "Complete", "created_at": "junk", "num_of_item": 1},
    ]))
    rows = sales.fct_daily_sales(orders).collect()
    by_day = {r["sales_date"]: r for r in rows}
    first, fifth = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)
    assert (by_day[first]["total_orders"], by_day[first]["total_items_sold"], by_day[first]["total_returns"]) == (2, 4, 2)
    assert by_day[first]["previous_day_orders"] is None
    assert by_day[fifth]["previous_day_orders"] == 2
    assert by_day[None]["previous_day_orders"] == 1
    latest = sales.latest_days(sales.fct_daily_sales(orders), "sales_date", 1).collect()
    assert [r["sales_date"] for r in latest] == [fifth]


@pytest.mark.parametrize(
    "user,center,km,ship,margin",
    [
        ((0, 0), (0, 0), 0.0, 2.0, 28.0),
        ((0, 0), (0, 1), 111.195, 7.56, 22.44),
        ((60, 0), (60, 1), 55.597, 4.78, 25.22),
        ((0, 179.5), (0, -179.5), 111.195, 7.56, 22.44),
        ((0, 0), (0, 180), 20015.087, 1002.75, -972.75),
        ((None, 0), (0, 0), None, None, None),
    ],
)
def test_logistics_distance_cost_margin(spark, user, center, km, ship, margin):
    items = _items(spark, [(1, 1, "Cancelled", 50.0, T)])
    inv = staging.stg_inventory_items(raw(spark, "stock_units", [
        {"id": 101, "product_id": 1, "cost": 20.0, "product_distribution_center_id": 5}
    ]))
    users = staging.stg_users(raw(spark, "shop_users", [{"id": 1, "latitude": user[0], "longitude": user[1]}]))
    dcs = staging.stg_distribution_centers(raw(spark, "depots", [
        {"id": 5, "name": "D", "latitude": center[0], "longitude": center[1]}
    ]))
    r = logistics.fct_logistics_optimization(logistics.order_logistics_joined(items, inv, users, dcs)).collect()
    assert len(r) == 1
    if km is None:
        assert r[0]["distance_km"] is None and r[0]["estimated_shipping_cost"] is None
        assert r[0]["net_profit_margin"] is None
    else:
        assert math.isclose(round(r[0]["distance_km"], 3), km, abs_tol=1e-9)
        assert r[0]["estimated_shipping_cost"] == ship and r[0]["net_profit_margin"] == margin


def test_logistics_drops_unmatched_and_explains(spark):
    items = _items(spark, [(1, 1, "Complete", 5.0, T), (2, 1, "Complete", 5.0, T), (3, None, "Complete", 5.0, T)])
    inv = staging.stg_inventory_items(raw(spark, "stock_units", [
        {"id": 101, "product_id": 1, "cost": 1.0, "product_distribution_center_id": 5},
        {"id": 102, "product_id": 1, "cost": 1.0, "product_distribution_center_id": 12},
    ]))
    users = staging.stg_users(raw(spark, "shop_users", [{"id": 1, "latitude": 1.0, "longitude": 1.0}] * 2))
    dcs = staging.stg_distribution_centers(raw(spark, "depots", [{"id": 5, "name": "D", "latitude": 0.0, "longitude": 0.0}]))
    joined = logistics.order_logistics_joined(items, inv, users, dcs)
    assert joined.count() == 2  # item 1 twice (repeated customer row), items 2 and 3 dropped
    flags = {r["order_item_id"]: tuple(r)[1:] for r in logistics.unmatched_order_items(items, inv, users, dcs).collect()}
    assert flags == {2: (False, False, True), 3: (True, True, False)}


def test_nearest_depot_tie_goes_to_smaller_id(spark):
    users = staging.stg_users(raw(spark, "shop_users", [
        {"id": 1, "latitude": 0.0, "longitude": 0.0}, {"id": 2, "latitude": None, "longitude": 3.0},
    ]))
    dcs = staging.stg_distribution_centers(raw(spark, "depots", [
        {"id": 9, "name": "east", "latitude": 0.0, "longitude": 1.0},
        {"id": 4, "name": "west", "latitude": 0.0, "longitude": -1.0},
        {"id": 2, "name": "nowhere", "latitude": None, "longitude": None},
    ]))
    rows = logistics.nearest_depot_per_user(users, dcs).collect()
    assert [(r["user_id"], r["dc_id"], r["dc_name"]) for r in rows] == [(1, 4, "west")]


def test_nearest_of_many_depots(spark):
    draw = np.random.default_rng(4)
    depots = [(i, f"d{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(draw.uniform(20, 60, 20_000), draw.uniform(-120, 40, 20_000)))]
    depots += [(30_000, "copy", *depots[7][2:]), (30_001, "nowhere", None, 5.0)]
    users = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(draw.uniform(-90, 90, 60), draw.uniform(-180, 180, 60)))]
    users += [(1, *users[1][1:]), (70, *depots[7][2:]), (71, None, 1.0), (72, 90.0, 0.0), (73, 0.0, 180.0)]
    got = logistics.nearest_depot_per_user(
        spark.createDataFrame(users, "user_id long, user_lat double, user_lng double"),
        spark.createDataFrame(depots, "dc_id long, dc_name string, dc_lat double, dc_lng double")).collect()
    at = np.radians([d[2:] for d in depots[:-1]])
    expected = []
    for user_id, *place in users:
        if None not in place:
            lat, lng = np.radians(place)
            h = np.sin((at[:, 0] - lat) / 2) ** 2 + np.cos(lat) * np.cos(at[:, 0]) * np.sin((at[:, 1] - lng) / 2) ** 2
            best = int(h.argmin())
            expected.append((user_id, depots[best][0], round(2 * 6371.0 * math.asin(math.sqrt(h[best])), 6)))
    assert sorted((r.user_id, r.dc_id, round(r.distance_km, 6)) for r in got) == sorted(expected)
