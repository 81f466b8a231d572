"""Revenue by the traffic channel of the last web visit before each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import MONEY, as_double, pct, rnd
from shoplens.operators.views import v_completed_orders
from shoplens.sources.tables import Shop


def last_touches(events: DataFrame) -> DataFrame:
    """The last session that started on each day of each customer: customer_id, day and touch.

    ``touch`` holds started_at, session_id and traffic_channel; of sessions that started at once,
    the one with the largest session_id counts.
    """
    sessions = events.groupBy("session_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.min("event_time").alias("started_at"),
        F.min("traffic_channel").alias("traffic_channel"),
    )
    return (
        sessions.where("customer_id is not null")
        .groupBy("customer_id", F.to_date("started_at").alias("day"))
        .agg(F.max(F.struct("started_at", "session_id", "traffic_channel")).alias("touch"))
    )


def last_touch_revenue(shop: Shop) -> DataFrame:
    """Orders, customers and revenue by the channel of the last session up to each order's day.

    Orders only have a day, so sessions and orders are both reduced to one row per customer and
    day. One window over these days then carries the last touch forward; however many visits or
    orders a customer has, it sees two rows a day at most.
    """
    orders = v_completed_orders(shop).groupBy("customer_id", F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("order_value").cast(MONEY)).alias("value_dec"))
    days = orders.unionByName(last_touches(shop.web_events), allowMissingColumns=True)
    # rows of the same day are peers, so a session counts for the orders of its day
    until_today = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    credited = days.withColumn("touch", F.max("touch").over(until_today)).where("orders is not null")
    per_customer = credited.groupBy(F.col("touch.traffic_channel").alias("traffic_channel"), "customer_id").agg(
        F.sum("orders").alias("orders"), F.sum("value_dec").alias("value_dec"))
    channels = per_customer.groupBy("traffic_channel").agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("value_dec").alias("value_dec"))
    value = F.coalesce(F.col("value_dec"), F.lit(0))
    return channels.select(
        "traffic_channel", "orders", "customers", rnd(value, 2).alias("net_revenue"),
        pct(value, F.sum("value_dec").over(Window.partitionBy()), 1).alias("pct_of_revenue"),
    ).withColumn("net_revenue", as_double("net_revenue"))
