"""Stock history, depot choice and order attribution on hand-made rows with known answers."""

import random

from pyspark.sql import functions as F

from bazaar.operators import attribution, staging, stock_history
from tests.builders import raw, ts


def test_last_event_at_or_before_an_order(spark):
    orders = spark.createDataFrame(
        [(1, "a", ts("2024-01-01 10:30:00")), (2, "a", ts("2024-03-01 00:00:00")), (3, "a", ts("2023-01-01 00:00:00")),
         (4, None, ts("2024-01-02 00:00:00")), (5, "a", None), (6, "b", ts("2024-01-01 00:00:00")), (1, "a", ts("2024-01-01 10:30:00"))],
        "id long, who string, at timestamp_ntz")
    events = [("a", ts("2024-01-01 10:30:00"), 7), ("a", ts("2024-01-01 10:30:00"), None), ("a", ts("2024-01-01 10:30:01"), 9),
              ("a", ts("2024-01-01 09:00:00"), 99), ("a", None, 1), (None, ts("2024-01-01 00:00:00"), 2)]
    events = spark.createDataFrame(events, "who string, ts timestamp_ntz, event long").select("who", F.struct("ts", "event").alias("last"))
    found = attribution.last_at_or_before(orders, events, "who", "at", "last").select("id", "last.event").collect()
    assert sorted(map(tuple, found)) == [(1, 7), (1, 7), (2, 9), (3, None), (4, None), (5, None), (6, None)]


def test_busy_customer_is_split_and_equals_brute_force(spark):
    draw = random.Random(1)
    at = lambda: ts(f"2024-01-{draw.randint(1, 28):02} {draw.randint(0, 23):02}:{draw.randint(0, 3):02}:00")
    events = [("busy" if i % 3 else f"u{i % 7}", at(), i) for i in range(3000)]
    orders = [(i, draw.choice(["busy", "u1", "u2", "u9"]), at()) for i in range(200)]
    frame = spark.createDataFrame(events, "who string, ts timestamp_ntz, event long").select("who", F.struct("ts", "event").alias("last"))
    found = attribution.last_at_or_before(spark.createDataFrame(orders, "id long, who string, at timestamp_ntz"), frame, "who", "at", "last")
    best = {i: max(((when, event) for key, when, event in events if key == who and when <= moment), default=(None, None))[1] for i, who, moment in orders}
    assert dict(found.select("id", "last.event").collect()) == best


def test_month_end_stock(spark):
    units = [
        {"id": 1, "created_at": "2024-01-31 23:59:59 UTC", "sold_at": "2024-04-01 00:00:00 UTC", "cost": 10.0, "product_distribution_center_id": 1},
        {"id": 2, "created_at": "2024-02-01 00:00:00 UTC", "sold_at": "2024-02-01 00:00:00 UTC", "cost": 4.0, "product_distribution_center_id": 1},
        {"id": 3, "created_at": "2024-02-10 00:00:00 UTC", "sold_at": "2024-02-09 00:00:00 UTC", "cost": 99.0, "product_distribution_center_id": 1},
        {"id": 4, "created_at": "2024-03-05 00:00:00 UTC", "sold_at": "2024-03-06 00:00:00 UTC", "cost": 6.0},
    ]
    found = stock_history.monthly_inventory_turnover(staging.stg_inventory_items(raw(spark, "stock_units", units))).collect()
    assert sorted((str(r[0])[:7], *r[1:]) for r in found if r["dc_id"]) == [
        ("2024-01", 1, 1, 10.0, 0.0, 0.0), ("2024-02", 1, 1, 10.0, 4.0, 0.4), ("2024-03", 1, 1, 10.0, 0.0, 0.0), ("2024-04", 1, 0, 0.0, 10.0, 2.0)]
    assert [(str(r[0])[:7], *r[1:]) for r in found if not r["dc_id"]] == [("2024-03", None, 0, 0.0, 6.0, None)]
    assert stock_history.monthly_inventory_turnover(staging.stg_inventory_items(raw(spark, "stock_units", []))).collect() == []


def test_nearest_depot_with_stock(spark):
    depots = [{"id": i, "name": f"d{i}", "latitude": 0.0, "longitude": float(x)} for i, x in ((1, 9), (2, 1), (3, -1), (4, 0))]
    unit = lambda i, depot, since, until: {"id": i, "product_id": 5, "product_distribution_center_id": depot, "created_at": since, "sold_at": until}
    units = [
        unit(1, 1, "2024-01-01 00:00:00", "2024-05-01 12:00:00"), unit(2, 3, "2024-02-01 00:00:00", "2024-03-01 00:00:00"),
        unit(3, 2, "2024-03-01 00:00:00", None), unit(4, 4, "2024-06-01 00:00:00", None), unit(5, 3, "2024-02-15 00:00:00", "2024-04-01 00:00:00"),
    ]
    items = [{"id": n, "user_id": 1, "product_id": 5, "inventory_item_id": 1, "created_at": when} for n, when in enumerate(
        ["2024-01-15 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00", "2024-04-01 00:00:01", "2024-06-01 00:00:00", None])]
    users = [{"id": 1, "latitude": 0.0, "longitude": 0.0}] * 2
    found = stock_history.depot_choice_savings(
        staging.stg_order_items(raw(spark, "order_lines", items)), staging.stg_inventory_items(raw(spark, "stock_units", units)),
        staging.stg_users(raw(spark, "shop_users", users)), staging.stg_distribution_centers(raw(spark, "depots", depots))).collect()
    # depots 2 and 3 are equally far; the smaller id wins while both hold the product
    assert sorted((r["order_item_id"], r["best_dc_id"]) for r in found) == sorted([(0, 1), (1, 3), (2, 2), (3, 2), (4, 4)] * 2)
    assert all(abs(r["shipping_saving"] - 0.05 * (r["distance_km"] - r["best_distance_km"])) < 1e-9 and r["shipping_saving"] >= 0 for r in found)
