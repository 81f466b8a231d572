"""How likely each customer is to order again soon, learned from what earlier customers did.

The model is fitted at a training day one window before the score day: what customers had
ordered by then, and whether they ordered again within the window, which ends on the score day.
So nothing after the score day reaches the model; it only shows afterwards who did reorder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.views import non_cancelled, v_orders
from shoplens.params import DEFAULT, Params
from shoplens.sources.tables import Shop

#: Orders are counted over so many days before the day the customer is looked at.
RECENT = (90, 180, 365)
FEATURES = ["log_recency", "recency", "log_tenure", "log_orders", *[f"last_{d}" for d in RECENT]]


def state_at(day: dt.date, window: int) -> Column:
    """Aggregate over a customer's orders: what was known at the end of ``day``, and ``reordered`` in the window after it.

    ``orders`` is 0 for customers without an order by then.
    """
    date, end = F.col("order_date"), F.lit(day)
    known = date <= end
    recency = F.datediff(end, F.max(F.when(known, date))).cast("double")
    recent = [F.count(F.when(known & (date > F.date_sub(end, d)), 1)).cast("double").alias(f"last_{d}") for d in RECENT]
    return F.struct(
        F.count(F.when(known, 1)).alias("orders"),
        F.log1p(recency).alias("log_recency"), (recency / 100).alias("recency"),
        F.log1p(F.datediff(end, F.min(date)).cast("double")).alias("log_tenure"),
        F.log1p(F.count(F.when(known, 1)).cast("double")).alias("log_orders"), *recent,
        F.coalesce(F.max((date > end) & (date <= F.date_add(end, window))), F.lit(False)).alias("reordered"),
    )


def fitted_probability(model: PipelineModel) -> Column:
    """The fitted formula as an expression, so that scoring runs in Spark's generated code."""
    channels, fit = model.stages[0].labels, model.stages[-1]
    weights = [float(w) for w in fit.coefficients.toArray()]
    total = F.lit(fit.intercept)
    for name, weight in zip(FEATURES, weights):
        total += F.col(name) * weight
    for channel, weight in zip(channels, weights[len(FEATURES):]):
        total += F.when(F.col("channel") == channel, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def repurchase_scores(shop: Shop, params: Params = DEFAULT) -> DataFrame:
    """Each customer's probability of another order within ``repeat_days`` of ``score_date``, and whether it came.

    Cancelled orders do not count. One aggregate per customer gives the state on both days. If no
    customer had ordered by the training day, all get the probability 0.5.
    """
    window = params.repeat_days
    days = {"past": params.score_date - dt.timedelta(days=window), "now": params.score_date}
    customers = non_cancelled(v_orders(shop)).groupBy("customer_id").agg(
        F.lower(F.trim(F.min("acquisition_channel"))).alias("channel"),
        *[state_at(day, window).alias(name) for name, day in days.items()],
    ).checkpoint()
    on = lambda name: customers.where(f"{name}.orders > 0").select("customer_id", "channel", f"{name}.*")
    past, now = on("past"), on("now")
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"), "reordered")
    model = Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="channel_number", handleInvalid="keep"),
        OneHotEncoder(inputCol="channel_number", outputCol="channel_flags"),
        VectorAssembler(inputCols=[*FEATURES, "channel_flags"], outputCol="features"),
        LogisticRegression(labelCol="label", regParam=1e-4),
    ]).fit(past.withColumn("label", F.col("reordered").cast("double")))
    return now.select("customer_id", fitted_probability(model).alias("probability"), "reordered")
