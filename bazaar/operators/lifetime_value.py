"""Predicting a customer's next-year revenue from purchase history.

The learned successor of the rule-based segments: recency, frequency, monetary
value and tenure as of a cutoff time are the features, and the label is the
revenue of the following horizon. Customers who have not bought yet are learned
from like the others; for them, recency counts from registration. The model is fitted on histories that end
one horizon before the last purchase (so the label is observed), then applied
to histories up to the last purchase. Features are aggregates per customer and
the regression is Spark ML's distributed least squares, so nothing is
collected per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import EXACT_DECIMAL
from bazaar.functions.timestamps import epoch_micros
from bazaar.operators.customers import customer_segment

HORIZON_DAYS = 365

FEATURES = ["has_bought", "recency_days", "tenure_days", "frequency", "monetary", "avg_item_price", "recent_orders", "returned_items"]


def _ntz(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _days_between(a: Column, b: Column) -> Column:
    return (epoch_micros(b) - epoch_micros(a)) / F.lit(86_400_000_000.0)


def history_features(users: DataFrame, items: DataFrame, as_of: dt.datetime, recent_days: int = 180) -> DataFrame:
    """Per customer registered, or with items, by ``as_of``: features from items created until then.

    ``items`` are staged order items of any status; revenue counts items that
    are neither cancelled nor returned, and returned items are a feature.
    """
    t = _ntz(as_of)
    h = items.filter(F.col("user_id").isNotNull() & F.col("created_at_ts").isNotNull() & (F.col("created_at_ts") <= t))
    counted = F.col("item_status").isNotNull() & ~F.col("item_status").isin("Cancelled", "Returned")
    recent = F.col("created_at_ts") > F.timestamp_add("DAY", F.lit(-recent_days), t)
    g = h.groupBy("user_id").agg(
        F.min("created_at_ts").alias("_first"),
        F.max(F.when(counted, F.col("created_at_ts"))).alias("_last"),
        F.count_distinct(F.when(counted, F.col("order_id"))).alias("frequency"),
        F.coalesce(F.sum(F.when(counted, F.col("sale_price")).cast(EXACT_DECIMAL)).cast("double"), F.lit(0.0)).alias(
            "monetary"
        ),
        F.coalesce(F.avg(F.when(counted, F.col("sale_price"))), F.lit(0.0)).alias("avg_item_price"),
        F.count_distinct(F.when(counted & recent, F.col("order_id"))).alias("recent_orders"),
        F.count(F.when(F.col("item_status") == "Returned", True)).alias("returned_items"),
    )
    registered = users.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("created_at").alias("_registered"))
    known = registered.join(g, "user_id", "left").filter((F.col("_registered") <= t) | F.col("_first").isNotNull())
    since = F.least("_registered", "_first")  # ignores a null; some orders are older than the registration
    numbers = ["frequency", "monetary", "avg_item_price", "recent_orders", "returned_items"]
    return known.select(
        "user_id",
        F.coalesce((F.col("frequency") > 0).cast("double"), F.lit(0.0)).alias("has_bought"),
        _days_between(F.coalesce("_last", since), t).alias("recency_days"),
        _days_between(since, t).alias("tenure_days"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numbers],
    )


def future_revenue(items: DataFrame, start: dt.datetime, days: int = HORIZON_DAYS) -> DataFrame:
    """Per user: revenue of items created in ``(start, start + days]``."""
    t0, t1 = _ntz(start), _ntz(start + dt.timedelta(days=days))
    counted = F.col("item_status").isNotNull() & ~F.col("item_status").isin("Cancelled", "Returned")
    w = items.filter(
        F.col("user_id").isNotNull() & counted & (F.col("created_at_ts") > t0) & (F.col("created_at_ts") <= t1)
    )
    return w.groupBy("user_id").agg(
        F.coalesce(F.sum(F.col("sale_price").cast(EXACT_DECIMAL)).cast("double"), F.lit(0.0)).alias("label")
    )


def training_set(users: DataFrame, items: DataFrame, cutoff: dt.datetime, days: int = HORIZON_DAYS) -> DataFrame:
    """Features as of ``cutoff`` with the revenue of the following horizon (0 if none)."""
    f = history_features(users, items, cutoff)
    y = future_revenue(items, cutoff, days)
    return f.join(y, "user_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def fit_clv_model(train: DataFrame) -> LinearRegressionModel:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    return LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0).fit(assembled)


def evaluate(model: LinearRegressionModel, data: DataFrame) -> dict[str, float]:
    """RMSE of the model and of a constant (training-mean) baseline on ``data``."""
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data))
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(scored)
    mean = model.summary.predictions.agg(F.avg("label")).first()[0] or 0.0
    base = scored.withColumn("prediction", F.lit(float(mean)))
    base_rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(base)
    return {"rmse": rmse, "baseline_rmse": base_rmse}


def clv_prediction(users: DataFrame, items: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Per customer id: current value, predicted revenue of the next horizon,
    predicted lifetime revenue and the segment that predicted value falls in.

    Customers registered after the last item, or at an unknown time, count as new.
    """
    last = items.agg(F.max("created_at_ts")).first()[0]
    if last is None:
        raise ValueError("no timed order items to learn from")
    cutoff = last - dt.timedelta(days=days)
    model = fit_clv_model(training_set(users, items, cutoff, days))
    current = history_features(users, items, last)
    customers_ = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    zero = {c: 0.0 for c in FEATURES}
    f = customers_.join(current, "user_id", "left").fillna(zero)
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(f))
    predicted = F.greatest(F.col("prediction"), F.lit(0.0))
    return scored.select(
        "user_id", "recency_days", "frequency", "monetary",
        predicted.alias("predicted_next_year_revenue"),
        (F.col("monetary") + predicted).alias("predicted_lifetime_revenue"),
        customer_segment(F.col("monetary") + predicted).alias("predicted_segment"),
    )
