"""Acquisition-channel quality and monthly acquisition mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import MONEY, pct, ratio, rnd
from shoplens.operators.timeline import customer_timeline, repeats_within
from shoplens.operators.views import v_customer_summary, v_orders
from shoplens.params import DEFAULT, Params
from shoplens.sources.tables import Shop


def channel_quality(shop: Shop, params: Params = DEFAULT) -> DataFrame:
    """Customer share, 90-day repeat rate, first-year value and lifetime orders per channel.

    A repeat is the first order on a later day than the first order (same-day
    orders do not count) within ``repeat_days``. The numerator counts every
    repeater, the denominator only customers whose first order leaves a full
    window before the end of the data.
    """
    t = customer_timeline(v_orders(shop), params)
    first = F.col("first_order_date")
    has_year = first < F.lit(params.value_cutoff)
    per_channel = t.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(repeats_within("first_order_date", "next_order_date", params.repeat_days), 1)).alias("_rep"),
        F.count(F.when(first <= F.lit(params.repeat_denominator_end), 1)).alias("_den"),
        F.sum(F.when(has_year, F.coalesce(F.col("revenue_12m_dec"), F.lit(0).cast(MONEY)))).alias("_v12"),
        F.count(F.when(has_year, 1)).alias("_n12"),
        F.avg("orders").alias("_orders"),
    )
    return per_channel.select(
        "acquisition_channel", "customers",
        pct("customers", F.sum("customers").over(Window.partitionBy()), 1).alias("pct_of_new_customers"),
        pct("_rep", "_den", 1).alias("repeat_rate_90d_pct"),
        rnd(ratio("_v12", "_n12"), 2).alias("avg_12m_revenue"),
        rnd("_orders", 2).alias("avg_lifetime_orders"),
    )


def channel_monthly_acquisition(shop: Shop) -> DataFrame:
    """New customers per channel and month with their share."""
    cells = v_customer_summary(shop).groupBy("cohort_month", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    month_total = F.sum("new_customers").over(Window.partitionBy("cohort_month"))
    return cells.withColumn("pct_of_month", pct("new_customers", month_total, 1))
