"""Products that are bought together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import as_double, is_exactly
from shoplens.sources.tables import Shop, real_customers

#: First products of the pairs that one task makes of a basket at a time.
PART = 64


def baskets(shop: Shop) -> DataFrame:
    """Each distinct set of products (sorted array) with the number of completed orders that hold it.

    Orders of test accounts are left out, as are products that are not in the catalogue.
    """
    orders = (
        shop.shop_orders.where(is_exactly("status", "Completed"))
        .join(real_customers(shop.customers).select("customer_id"), "customer_id", "left_semi")
    )
    lines = (
        shop.order_items.select("order_id", "product_id")
        .join(shop.products.select("product_id"), "product_id", "left_semi")
        .join(orders.select("order_id"), "order_id", "left_semi")
    )
    sets = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    return sets.groupBy("products").agg(F.count(F.lit(1)).alias("orders"))


def products_bought_together(shop: Shop) -> DataFrame:
    """Every pair of products that share an order, with how often they do and the lift over chance.

    Most orders repeat a few sets of products, so equal sets are counted first and make their
    pairs once. A set of many products is cut into parts, which are dealt out to all tasks.
    """
    counted = baskets(shop)
    parts = counted.select("*", F.explode(F.sequence(F.lit(0), F.size("products") - 1, F.lit(PART))).alias("_from"))
    firsts = parts.repartition("_from", "products").select(
        "orders", "products", "_from", F.posexplode(F.slice("products", F.col("_from") + 1, PART)).alias("_at", "product_a"))
    later = F.slice("products", F.col("_from") + F.col("_at") + 2, F.size("products"))
    pairs = firsts.select("orders", "product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.sum("orders").alias("orders_together"))
    single = counted.select("orders", F.explode("products").alias("product")).groupBy("product").agg(F.sum("orders").alias("n"))
    side = lambda x: single.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}"))
    everything = counted.agg(F.sum("orders")).scalar()
    return (
        pairs.join(side("a"), "product_a").join(side("b"), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (as_double("orders_together") * as_double(everything) / (as_double("orders_a") * as_double("orders_b"))).alias("lift"),
        )
    )
