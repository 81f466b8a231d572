"""How soon customers reorder, with those who have not yet counted for as long as they were observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.timeline import customer_timeline
from shoplens.operators.views import v_orders
from shoplens.params import DEFAULT, Params
from shoplens.sources.tables import Shop


def reorder_curve(shop: Shop, params: Params = DEFAULT) -> DataFrame:
    """Share of each channel's customers who reordered by a number of days after their first order.

    A Kaplan-Meier estimate: customers are at risk from their first order to their second, or to
    the end of the data. They are counted per channel and day first, so the windows are small.
    """
    end = F.lit(params.data_end)
    customers = customer_timeline(v_orders(shop).where(F.col("order_date") <= end), params)
    observed = F.datediff(F.coalesce("second_order_date", end), "first_order_date").alias("days")
    lengths = customers.groupBy("acquisition_channel", observed).agg(
        F.count(F.lit(1)).alias("_customers"), F.count("second_order_date").alias("reorders"))
    channel = Window.partitionBy("acquisition_channel")
    longer = channel.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = channel.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = lengths.withColumn("at_risk", F.sum("_customers").over(longer)).where("reorders > 0")
    left = F.product(1 - F.col("reorders") / F.col("at_risk")).over(so_far)
    return steps.select("acquisition_channel", "days", "at_risk", "reorders", (1 - left).alias("reordered_share"))
