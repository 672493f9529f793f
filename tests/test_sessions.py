"""Sessionization: boundary cases, agreement with a single-window version,
hot sessions spanning many buckets, and stored sessions that go on."""

import datetime as dt
import json
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.functions.timestamps import epoch_seconds_floor
from bazaar.operators.clickstream import user_session_windows
from bazaar.operators.sessions import (
    SESSIONIZED_COLUMNS,
    event_order,
    fct_clickstream_sessions,
    new_session_flag,
    sessionize,
)
from bazaar.operators.staging import stg_clickstream, stg_users
from bazaar.plans.graph import ShopModels
from tests.builders import raw
from tests.helpers import assert_same_rows, spark_rows

SCHEMA = (
    "event_id bigint, user_id string, raw_session_id string, event_ts timestamp_ntz, event_action string, "
    "page_url string, browser string, metadata_filename string, ingested_at timestamp_ntz, "
    "metadata_file_row_number bigint"
)
LOAD = dt.datetime(2024, 1, 2)


def _events(spark, rows):
    data = [(i, "anonymous", s, t, "home", "/", "b", "f", LOAD, 1) for i, s, t in rows]
    return spark.createDataFrame(data, SCHEMA)


def brute_force(events, gap=1800):
    """The textbook form: one window per raw session."""
    w = Window.partitionBy("raw_session_id").orderBy(*event_order())
    prev = events.withColumn("prev_event_ts", F.lag("event_ts").over(w))
    flag = prev.withColumn("is_new_session_flag", new_session_flag(F.col("prev_event_ts"), F.col("event_ts"), gap))
    seq = F.sum("is_new_session_flag").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = flag.withColumn(
        "enhanced_session_id",
        F.when(F.col("raw_session_id").isNotNull(), F.concat("raw_session_id", F.lit("-"), seq.cast("string"))),
    )
    return out.select(*SESSIONIZED_COLUMNS)


def test_boundaries(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "a", t),
        (2, "a", t + dt.timedelta(seconds=1800)),
        (3, "a", t + dt.timedelta(seconds=3601)),
        (4, "a", t + dt.timedelta(seconds=3601)),
        (5, "b", t + dt.timedelta(microseconds=900_000)),
        (6, "b", t + dt.timedelta(seconds=1801, microseconds=100_000)),
        (7, "b", None),
        (8, "b", None),
        (9, None, t),
    ]
    out = {r["event_id"]: r for r in sessionize(_events(spark, rows)).collect()}
    got = {i: (out[i]["is_new_session_flag"], out[i]["enhanced_session_id"]) for i in out}
    assert got == {
        1: (1, "a-1"), 2: (0, "a-1"), 3: (1, "a-2"), 4: (0, "a-2"),
        5: (1, "b-1"), 6: (1, "b-2"), 7: (0, "b-2"), 8: (1, "b-3"), 9: (1, None),
    }
    assert out[7]["prev_event_ts"] == rows[5][2]
    assert out[8]["prev_event_ts"] is None


def test_matches_single_window_on_random_sessions(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(3000):
        sid = rnd.choice(["hot"] * 6 + ["s1", "s2", "", None, "s3"])
        t = None if rnd.random() < 0.03 else base + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))
        eid = None if rnd.random() < 0.01 else rnd.randint(1, 2500)
        rows.append((eid, sid, t))
    ev = _events(spark, rows)
    assert_same_rows(spark_rows(sessionize(ev)), spark_rows(brute_force(ev)))


def test_hot_session_is_split_over_buckets(spark):
    """A session spanning days is windowed per hour bucket, yet numbering is global."""
    base = dt.datetime(2024, 5, 1)
    rows = [(i, "monitor", base + dt.timedelta(minutes=20 * i)) for i in range(400)]
    rows += [(1000 + i, "monitor", base + dt.timedelta(days=10, minutes=45 * i)) for i in range(50)]
    ev = _events(spark, rows)
    out = sessionize(ev)
    assert_same_rows(spark_rows(out), spark_rows(brute_force(ev)))
    assert out.select("enhanced_session_id").distinct().count() == 1 + 50


def test_journey_keeps_every_event_and_repeats_for_repeated_customers(spark):
    t = dt.datetime(2024, 1, 1)
    data = [
        (1, "7", "s", t, "home", "/", "b", "f", LOAD, 1),
        (2, "anonymous", "s", t, "home", "/", "b", "f", LOAD, 2),
        (3, "99", "s", t, "home", "/", "b", "f", LOAD, 3),
    ]
    ev = sessionize(spark.createDataFrame(data, SCHEMA))
    # customer rows made up for the test
    users = stg_users(raw(spark, "shop_users", [
        {"id": 7, "first_name": "Ana", "last_name": None, "email": "a@example.com"},
        {"id": 7, "first_name": "Ana", "last_name": "Lee", "email": "a@example.com"},
    ]))
    rows = fct_clickstream_sessions(ev, users).collect()
    by_event = {}
    for r in rows:
        by_event.setdefault(r["event_id"], []).append(r)
    assert len(by_event[1]) == 2 and {r["customer_name"] for r in by_event[1]} == {None, "Ana Lee"}
    assert len(by_event[2]) == 1 and by_event[2][0]["user_id"] is None
    assert len(by_event[3]) == 1 and by_event[3][0]["user_id"] is None


def test_visitor_sessions_agree_with_session_window(spark, sf_mid):
    """Independent check with Spark's session windows on second-truncated times.

    A session window closes when the next event is not strictly before the
    last event plus the gap, so a gap of 1801 s on whole seconds keeps events
    exactly 1800 s apart together, as the inactivity rule does.
    """
    events = ShopModels(spark, sf_mid).stg_clickstream
    ours = user_session_windows(events).groupBy("user_id").count()
    known = events.filter(F.col("event_ts").isNotNull() & (F.col("user_id") != "anonymous"))
    whole = known.withColumn("_t", F.timestamp_seconds(epoch_seconds_floor("event_ts")))
    windows = whole.groupBy("user_id", F.session_window("_t", "1801 seconds")).count().groupBy("user_id").count()
    assert_same_rows(spark_rows(ours), spark_rows(windows))
