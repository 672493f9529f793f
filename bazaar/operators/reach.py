"""Visitors reached over any number of days, from one small summary per day.

A summary is a theta sketch: an estimate of the distinct visitors that can be united with
and intersected with others. Visitors that came on several days count once, which sums of
daily counts can't give. Uniting a summary twice changes nothing, so late or repeated
events are simply added to their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.clickstream import ANONYMOUS
from bazaar.sources.tables import path_exists, prepare_change, replace_partitions

WINDOWS = (7, 30, 90)
#: Sketches keep up to 2^14 visitors exactly and have a standard error of 0.8% beyond.
SKETCH_BITS = 14


def daily_visitors(events: DataFrame) -> DataFrame:
    """Per calendar day, a sketch of the known visitors of staged events: ``day, visitors``."""
    known = events.filter(F.col("event_ts").isNotNull() & (F.col("user_id") != ANONYMOUS))
    return known.groupBy(F.col("event_ts").cast("date").alias("day")).agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("visitors"))


def add_visitors(spark: SparkSession, events: DataFrame, root: str, change_id: int) -> None:
    """Add events, late ones included, to the stored summaries of their days. Only the months they lie in are rewritten.

    Each call needs a ``change_id`` of its own; one that failed can be repeated with it.
    """
    def changed_months() -> DataFrame | None:
        added = daily_visitors(events).withColumn("month", F.trunc("day", "month")).checkpoint()
        months = [row[0] for row in added.select("month").distinct().collect()]  # at most one row per month
        if not months:
            return None
        if path_exists(spark, f"{root}/days"):
            added = added.unionByName(spark.read.parquet(f"{root}/days").filter(F.col("month").isin(months)))
        return added.groupBy("day", "month").agg(F.theta_union_agg("visitors", SKETCH_BITS).alias("visitors")).repartitionByRange("month")

    days = prepare_change(spark, f"{root}/pending", change_id, changed_months, ["month"])
    if days is not None:
        replace_partitions(days, f"{root}/days", ["month"])


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries, one per day with visitors."""
    if not path_exists(spark, f"{root}/days"):
        return spark.createDataFrame([], "day date, visitors binary")
    return spark.read.parquet(f"{root}/days").select("day", "visitors")


def _united(left: str, right: str) -> F.Column:
    """Union of two sketches of which either may be missing."""
    both = F.theta_union(F.col(left), F.col(right), SKETCH_BITS)
    return F.when(F.col(left).isNull(), F.col(right)).when(F.col(right).isNull(), F.col(left)).otherwise(both)


def visitor_reach(days: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Per day with visitors and window: visitors reached, and how many of them came in the window before too.

    ``days`` are the stored summaries. Summaries of 2, 4, 8, ... days are built from each
    other; two of them that overlap cover a window of any length.
    """
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return days.sparkSession.createDataFrame([], "activity_date timestamp_ntz, window_days int, reach bigint, returning_visitors bigint")
    calendar = days.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    spans, length, found = calendar.join(days.select("day", "visitors"), "day", "left"), 1, None

    def with_earlier(spans: DataFrame, back: int) -> DataFrame:
        """Each span united with the one that ends ``back`` days earlier."""
        earlier = spans.select(F.date_add("day", back).alias("day"), F.col("visitors").alias("earlier"))
        return spans.join(earlier, "day", "left").select("day", _united("visitors", "earlier").alias("visitors"))

    for window in sorted(windows):
        while 2 * length <= window:
            spans, length = with_earlier(spans, length).checkpoint(), 2 * length
        whole = with_earlier(spans, window - length).checkpoint() if window > length else spans
        before = whole.select(F.date_add("day", window).alias("day"), F.col("visitors").alias("before"))
        reach = F.theta_sketch_estimate("visitors")
        back = F.when(F.col("before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("visitors", "before"))).otherwise(0)
        rows = whole.join(days.select("day"), "day", "left_semi").join(before, "day", "left").select(
            F.col("day").cast("timestamp_ntz").alias("activity_date"), F.lit(window).alias("window_days"), reach.cast("bigint").alias("reach"),
            F.least(reach, back).cast("bigint").alias("returning_visitors"))
        found = rows if found is None else found.unionByName(rows)
    return found
