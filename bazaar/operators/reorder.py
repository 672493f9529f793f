"""How many units of each product to reorder for the next 90 days.

Orders are counted once per product and period of 90 days, counted back from the last
order. Every period's end is a moment to forecast from: the counts up to it are what is
known, the next count is what to predict. A linear model learns from the moments whose next
count was already known at the cutoff, so a forecast uses nothing that came later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.frames import union_all
from bazaar.functions.timestamps import epoch_micros

PERIOD_DAYS = 90
#: Periods that a forecast looks back on.
KNOWN_PERIODS = 8
#: Days at the end of a period that show where demand is heading.
LATE_DAYS = 30
#: Earlier moments that a forecast is learned from.
LESSONS = 4
FEATURES = ["latest", "at_latest_demand", "at_late_demand"]
PLAN_SCHEMA = "product_id bigint, cutoff_ts timestamp_ntz, units_on_hand bigint, predicted_units double, reorder_units double, actual_units bigint, latest_units bigint"


def _at(moment: dt.datetime) -> F.Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def period_counts(products: DataFrame, items: DataFrame, last: dt.datetime) -> DataFrame:
    """Per product the items of each of the last periods up to ``last``, the newest first: ``counts``, and ``late`` for the periods' last 30 days."""
    days = (epoch_micros(_at(last)) - epoch_micros(F.col("created_at_ts"))) / F.lit(86_400_000_000)
    periods = range(1 + LESSONS + KNOWN_PERIODS)
    dated = items.filter("product_id is not null and created_at_ts is not null").select("product_id", days.alias("days"))
    within = lambda i, length: F.count_if((F.col("days") >= i * PERIOD_DAYS) & (F.col("days") < i * PERIOD_DAYS + length))
    counts = dated.filter(F.col("days") < len(periods) * PERIOD_DAYS).groupBy("product_id").agg(
        F.array(*[within(i, PERIOD_DAYS) for i in periods]).alias("counts"), F.array(*[within(i, LATE_DAYS) for i in periods]).alias("late"))
    none = F.array_repeat(F.lit(0).cast("bigint"), len(periods))
    return products.select("product_id").join(counts, "product_id", "left").withColumns({name: F.coalesce(name, none) for name in ("counts", "late")})


def known_at(counts: DataFrame, back: int) -> DataFrame:
    """What was known ``back`` periods before the last order, and ``next``, the count that followed (NULL if not over).

    A product's share of all orders changes slowly, the number of all orders may not. So the share comes from many
    periods, and is applied to the orders of the latest one and of its last days.
    """
    usual = sum((F.col("counts")[back + i] for i in range(KNOWN_PERIODS)), F.lit(0))
    every, latest, late = counts.agg(F.sum(usual), F.sum(F.col("counts")[back]), F.sum(F.col("late")[back])).first()
    share = usual / F.lit(float(every or 1))
    return counts.select(
        "product_id", F.col("counts")[back].alias("latest_units"), F.col("counts")[back].cast("double").alias("latest"),
        (share * F.lit(float(latest or 0))).alias("at_latest_demand"), (share * F.lit(float(late or 0) * PERIOD_DAYS / LATE_DAYS)).alias("at_late_demand"),
        (F.col("counts")[back - 1] if back else F.lit(None).cast("bigint")).alias("next"))


def forecast(counts: DataFrame, back: int) -> DataFrame:
    """Predicted units of every product for the period after the moment ``back`` periods before the last order."""
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lessons = union_all(*[known_at(counts, back + i) for i in range(1, LESSONS + 1)])
    model = LinearRegression(featuresCol="features", labelCol="next", regParam=0.01, elasticNetParam=0.0).fit(vector.transform(lessons))
    return model.transform(vector.transform(known_at(counts, back))).withColumn("predicted_units", F.greatest("prediction", F.lit(0.0)))


def stock_reorder_plan(products: DataFrame, items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per product the plan from the last order on, and the same from one period earlier, where the outcome is known.

    ``units_on_hand`` counts units received by the cutoff and not sold by then. ``latest_units`` is the count of
    the period up to the cutoff, which :func:`forecast_error` compares with. No products or no dated items give no rows.
    """
    last = items.agg(F.max("created_at_ts")).first()[0]
    if last is None or products.isEmpty():
        return products.sparkSession.createDataFrame([], PLAN_SCHEMA)
    counts = period_counts(products, items, last).checkpoint()
    cutoffs = [last, last - dt.timedelta(days=PERIOD_DAYS)]
    held = lambda at: F.count_if((F.col("created_at") <= _at(at)) & (F.col("sold_at").isNull() | (F.col("sold_at") > _at(at))))
    stock = inventory.filter("product_id is not null").groupBy("product_id").agg(F.array(*[held(at) for at in cutoffs]).alias("held"))
    plans = []
    for back, at in enumerate(cutoffs):
        on_hand = F.coalesce(F.col("held")[back], F.lit(0))
        plans.append(forecast(counts, back).join(stock, "product_id", "left").select(
            "product_id", _at(at).alias("cutoff_ts"), on_hand.alias("units_on_hand"), "predicted_units",
            F.greatest(F.col("predicted_units") - on_hand, F.lit(0.0)).alias("reorder_units"), F.col("next").alias("actual_units"), "latest_units"))
    return union_all(*plans)


def forecast_error(plan: DataFrame) -> DataFrame:
    """Root mean squared error where the outcome is known, of the forecast and of repeating the latest count."""
    rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col(guess) - F.col("actual_units"), F.lit(2))))
    return plan.filter("actual_units is not null").groupBy("cutoff_ts").agg(
        F.count("*").alias("products"), rmse("predicted_units").alias("error"), rmse("latest_units").alias("error_of_repeating"))
