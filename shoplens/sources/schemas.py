"""Declared schemas of the five raw shop tables and of the page views, in declared column order."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_seen_date", T.DateType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("is_test_account", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("unit_cost", T.DoubleType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
])

WEB_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("traffic_channel", T.StringType()),
])

PRODUCT_VIEWS = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("viewed_at", T.TimestampNTZType()),
    T.StructField("product_id", T.LongType()),
])

# table name -> (schema, primary key column)
TABLES: dict[str, tuple[T.StructType, str]] = {
    "customers": (CUSTOMERS, "customer_id"),
    "products": (PRODUCTS, "product_id"),
    "shop_orders": (SHOP_ORDERS, "order_id"),
    "order_items": (ORDER_ITEMS, "order_item_id"),
    "web_events": (WEB_EVENTS, "event_id"),
}


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match (nullability aside)."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if sorted(got, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        raise SchemaMismatch(
            f"{name}: expected {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}"
        )
