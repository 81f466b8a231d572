"""Erase everything held on given customers, to serve deletion requests and purge test accounts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.published import new_set, publish
from shoplens.sources.sinks import overwrite_table, work_folder
from shoplens.sources.tables import Shop, read_product_views, with_default_test_flag


def without_customers(shop: Shop, product_views: DataFrame, erased: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each table before and after the customers of ``erased`` (customer_id) are taken out.

    With a customer go their orders and the lines of these, and every web session in which they
    were ever logged in, as its anonymous events and page views are theirs too.
    """
    orders = shop.shop_orders.join(erased, "customer_id", "left_semi").select("order_id")
    sessions = shop.web_events.join(erased, "customer_id", "left_semi").select("session_id").distinct()
    gone = {
        "customers": (shop.customers, erased, "customer_id"), "shop_orders": (shop.shop_orders, erased, "customer_id"),
        "order_items": (shop.order_items, orders, "order_id"), "web_events": (shop.web_events, sessions, "session_id"),
        "product_views": (product_views, sessions, "session_id"),
    }
    return {name: (table, table.join(keys, key, "left_anti").select(*table.columns)) for name, (table, keys, key) in gone.items()}


def erase_customers_to(spark: SparkSession, shop: Shop, product_views: DataFrame, target: str, erased: DataFrame | None = None) -> DataFrame:
    """Write the five tables without ``erased``, by default all test accounts, and publish them as one set.

    Returns each table's rows kept and erased.
    """
    if erased is None:
        erased = with_default_test_flag(shop.customers).where("is_test_account = 1").select("customer_id")
    folder, counts = new_set(target), []
    for name, (before, after) in without_customers(shop, product_views, erased).items():
        kept = overwrite_table(after, os.path.join(folder, name))
        counts.append((name, kept, before.count() - kept))
    return publish(spark, target, folder, counts).select("table_name", "rows_kept", F.col("rows_left_out").alias("rows_erased"))


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Purge the test accounts from the tables of ``folder`` into the session's shared warehouse."""
    return erase_customers_to(spark, Shop.from_parquet(spark, folder), read_product_views(spark, folder), work_folder(spark, "warehouse", "erased"))
