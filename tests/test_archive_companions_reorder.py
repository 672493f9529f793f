"""Event archive, products bought together and the reorder plan, against brute force on small tables."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from bazaar.operators import reorder, staging
from bazaar.operators.companions import also_bought
from bazaar.operators.event_archive import EventArchive
from bazaar.plans.graph import ShopModels
from bazaar.schemas import RAW_CLICKSTREAM
from tests.builders import raw, ts


def test_companions_equal_a_count_of_all_pairs(spark):
    draw = random.Random(4)
    bought = {(user, draw.randint(1, 30)) for user in range(40) for _ in range(draw.choice([1, 2, 4]))}
    bought |= {(100 + i, p) for i in range(4) for p in range(1, 41) if draw.random() < 0.8}  # resellers
    products = defaultdict(set)
    for user, product in bought:
        products[user].add(product)
    buyers, shared = Counter(p for _, p in bought), Counter(pair for own in products.values() for pair in permutations(own, 2))
    rows = spark.createDataFrame(sorted(bought), "user_id long, product_id long")
    for k, large in ((3, 5), (10, 5), (3, 1000), (2, 1)):
        best = defaultdict(list)
        for (a, b), n in sorted(shared.items(), key=lambda item: (-item[1], buyers[item[0][1]], item[0][1])):
            if n >= 2 and len(best[a]) < k:
                best[a].append((b, n))
        found = [tuple(row) for row in also_bought(rows, k, large).collect()]
        assert sorted(found) == sorted((a, i + 1, b, n) for a, own in best.items() for i, (b, n) in enumerate(own))


def test_archive_in_parts_equals_archive_at_once(spark, scratch):
    event = lambda id, day, page="/": f'{{"id": {id}, "created_at": "2024-{day} 10:00:00", "uri": "{page}", "city": null, "sequence_number": 2.0}}'
    line = lambda text, file, number, at: (text, file, number, ts(f"2024-05-0{at} 00:00:00"))
    first = [line(event(1, "01-05"), "b", 1, 2), line(event(2, "01-06"), "b", 2, 2), line("{broken", "b", 3, 2), line(event(3, "02-01"), "b", 4, 2)]
    later = [
        line(event(1, "03-05", "/early"), "a", 1, 1),  # an earlier delivery that moves the event to another month
        line(event(2, "01-06", "/again"), "c", 1, 3), first[3], line(event(4, "02-02"), "b", 5, 2), line('{"uri": "/"}', "c", 2, 3),
        line('{"id": 5}', "c", 3, 3)]
    rows = lambda lines: spark.createDataFrame(lines, "event_data string, metadata_filename string, metadata_file_row_number long, ingested_at timestamp_ntz")
    parts, whole = EventArchive(spark, f"{scratch}/parts"), EventArchive(spark, f"{scratch}/whole", unit="day")
    parts.add(rows(first))
    parts.add(rows(first + later))
    parts.add(rows(first + later))
    whole.add(rows(first + later))
    in_order = lambda table: sorted(map(tuple, table.collect()), key=str)
    assert in_order(parts.events()) == in_order(whole.events())
    assert in_order(parts.quarantine()) == in_order(whole.quarantine())
    assert {(r.event_id, r.page_url, r.deliveries, r.sequence_number) for r in parts.events().collect()} == {
        (1, "/early", 2, 2), (2, "/", 2, 2), (3, "/", 2, 2), (4, "/", 1, 2), (5, None, 1, None)}
    assert [(r.metadata_filename, r.metadata_file_row_number) for r in parts.quarantine().orderBy("metadata_filename").collect()] == [("b", 3), ("c", 2)]


def test_reorder_plan(spark):
    items = [{"id": i, "product_id": 1, "created_at": when} for i, when in enumerate(
        ["2024-12-31 00:00:00", "2024-10-02 00:00:00", "2024-10-02 00:00:01", "2024-07-04 00:00:00", "2024-07-04 00:00:01", None])]
    units = [{"id": i, "product_id": 1, "created_at": since, "sold_at": until} for i, (since, until) in enumerate([
        ("2024-10-02 00:00:00", None), ("2024-10-02 00:00:01", None), (None, None), ("2024-01-01 00:00:00", "2024-10-02 00:00:00"), ("2024-01-01 00:00:00", "2024-12-31 00:00:01")])]
    tables = [staging.stg_products(raw(spark, "catalog_products", [{"id": 1, "category": "a"}, {"id": 2}, {"id": 3}])),
              staging.stg_order_items(raw(spark, "order_lines", items)), staging.stg_inventory_items(raw(spark, "stock_units", units))]
    rows = {(r.product_id, str(r.cutoff_ts)[:10]): r for r in reorder.stock_reorder_plan(*tables).collect()}
    assert len(rows) == 6
    plan, test = rows[1, "2024-12-31"], rows[1, "2024-10-02"]
    assert (plan.units_on_hand, plan.actual_units, plan.latest_units) == (3, None, 2)
    assert (test.units_on_hand, test.actual_units, test.latest_units) == (2, 2, 2)
    assert all(r.predicted_units >= 0 and r.reorder_units == max(0, r.predicted_units - r.units_on_hand) for r in rows.values())
    # later orders do not change the backtest
    without = tables[1].filter("created_at_ts is null or created_at_ts <= timestamp_ntz'2024-10-02' or order_item_id = 0")
    again = reorder.stock_reorder_plan(tables[0], without, tables[2]).filter("product_id = 1 and actual_units is not null").first()
    assert again.predicted_units == test.predicted_units and again.actual_units == 1
    assert reorder.stock_reorder_plan(tables[0], tables[1].limit(0), tables[2]).collect() == []


def test_forecast_beats_repeating_the_last_count(spark, data_root):
    m = ShopModels(spark, f"{data_root}/sf0.1")
    error = reorder.forecast_error(reorder.stock_reorder_plan(m.stg_products, m.stg_order_items, m.stg_inventory_items)).first()
    assert error.products >= 1000 and error.error <= 0.9 * error.error_of_repeating


def test_new_lines_are_parsed_before_they_are_sorted(spark, scratch, capsys):
    rows = [('{"id": 1, "uri": "/"}', "f.json", 1, dt.datetime(2024, 1, 2)), ("no document", "f.json", 2, dt.datetime(2024, 1, 2))]
    archive = EventArchive(spark, f"{scratch}/archive")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = archive._new_lines(spark.createDataFrame(rows, RAW_CLICKSTREAM))
        new.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and not re.search("SortMergeJoin.*LeftSemi", plan)
    assert plan.index("Window") < plan.index("from_json")
    assert {r["event_id"]: r["event_data"] for r in new.collect()} == {1: None, None: "no document"}
