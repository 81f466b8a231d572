"""Approximate distinct counts and quantiles for very large inputs.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna style sketches
(``percentile_approx``) merge partial states map-side, so no group is ever
collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import month_start, not_exactly
from shoplens.operators.product import customer_revenue
from shoplens.operators.views import v_completed_orders, v_orders
from shoplens.sources.tables import Shop

# relative standard deviation of the distinct-count sketch
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / ACCURACY
QUANTILE_ACCURACY = 10_000


def active_customers_approx(shop: Shop) -> DataFrame:
    """Approximate monthly distinct web visitors and buyers."""
    visitors = shop.web_events.groupBy(month_start("event_time").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("visitors")
    )
    buyers = v_orders(shop).groupBy(F.col("order_month").alias("month")).agg(
        F.approx_count_distinct(F.when(not_exactly("status", "Cancelled"), F.col("customer_id")),
                                DISTINCT_RSD).alias("buyers")
    )
    return visitors.join(buyers, "month", "full_outer").select(
        "month",
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
    )


def order_value_quantiles_approx(shop: Shop) -> DataFrame:
    """Approximate median and 90th percentile order value per month."""
    valued = v_completed_orders(shop).filter(F.col("order_value").isNotNull())
    q = valued.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_value", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("order_month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def revenue_decile_bounds_approx(shop: Shop) -> DataFrame:
    """Nine revenue cut points between customer deciles, ranked from the top.

    Boundary b sits at descending rank b x n / 10, i.e. the ascending quantile
    1 - b / 10. customers_above is exact: one pass compares every customer with the
    nine cuts of a single-row sketch result.
    """
    # read twice, so the customers' sums are kept
    rev = customer_revenue(shop).filter(F.col("revenue").isNotNull()).checkpoint()
    fractions = [1.0 - b / 10.0 for b in range(1, 10)]
    cuts = rev.agg(F.percentile_approx("revenue", fractions, QUANTILE_ACCURACY).alias("_cuts"))
    # the sketch result is one row, so the broadcast is bounded
    counted = (
        rev.withColumn("_one", F.lit(1))
        .join(F.broadcast(cuts.withColumn("_one", F.lit(1))), "_one", "inner")
        .agg(F.first("_cuts").alias("_cuts"), *[
            F.count(F.when(F.col("revenue") > F.col("_cuts")[b - 1], 1)).alias(f"_a{b}")
            for b in range(1, 10)
        ])
    )
    rows = F.array(*[
        F.struct(F.lit(b).alias("boundary"), F.col("_cuts")[b - 1].alias("cut_value"),
                 F.col(f"_a{b}").alias("customers_above"))
        for b in range(1, 10)
    ])
    return counted.select(F.inline(rows)).select(
        F.col("boundary").cast("int"), F.col("cut_value").cast("double"),
        F.col("customers_above").cast("bigint"),
    )
