"""Properties: results do not depend on partitioning, and marts keep their grain."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.operators.sessions import sessionize
from bazaar.plans.graph import ShopModels
from tests.helpers import assert_same_rows, spark_rows
from tests.test_sessions import SCHEMA, brute_force

BASE = dt.datetime(2024, 1, 1)
LOAD = dt.datetime(2024, 2, 1)

event = st.tuples(
    st.one_of(st.none(), st.integers(min_value=1, max_value=40)),
    st.sampled_from(["a", "b", "", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=6 * 3600)),
    st.integers(min_value=0, max_value=999_999),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(event, min_size=1, max_size=60), parts=st.integers(min_value=1, max_value=7))
def test_sessionize_ignores_partitioning(spark, rows, parts):
    data = [
        (eid, "anonymous", sid, None if sec is None else BASE + dt.timedelta(seconds=sec, microseconds=us),
         "home", "/", "b", "f", LOAD, i)
        for i, (eid, sid, sec, us) in enumerate(rows)
    ]
    ev = spark.createDataFrame(data, SCHEMA)
    expected = spark_rows(brute_force(ev))
    assert_same_rows(spark_rows(sessionize(ev.repartition(parts))), expected)


def test_marts_keep_their_grain(spark, sf_mid):
    m = ShopModels(spark, sf_mid)
    assert m.customer_360.count() == m.stg_users.count()
    assert m.int_sessionized_events.count() == m.table("raw_clickstream").count()
    journey = m.fct_clickstream_sessions
    assert journey.count() >= m.int_sessionized_events.count()
    unmatched = journey.filter(F.col("user_id").isNull())
    assert unmatched.filter(F.col("customer_name").isNotNull() | F.col("email").isNotNull()).count() == 0
    assert m.fct_logistics_optimization.count() == m.order_logistics_joined.count()
