"""Binding of the raw shop tables.

A :class:`Shop` holds one lazy DataFrame per raw table. Reads check the stored
schema against the declared one on request (footer metadata only, no data is
scanned); otherwise the declared schema is applied without inference. Column
pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import PRODUCT_VIEWS, TABLES, check_schema


def read_table(spark: SparkSession, folder: str, name: str, check: bool = False) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` (file or folder) with its declared schema.

    With ``check``, the stored schema (Parquet footers) must match the declaration
    by column names and types, else :class:`SchemaMismatch` is raised; without it the
    declared schema is applied directly and nothing is inferred.
    """
    schema, _ = TABLES[name]
    path = os.path.join(folder, f"{name}.parquet")
    if check:
        df = spark.read.parquet(path)
        check_schema(name, df.schema, schema)
        return df.select(*[f.name for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def read_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """The product pages opened in web sessions, from ``{folder}/product_views.parquet``."""
    return spark.read.schema(PRODUCT_VIEWS).parquet(os.path.join(folder, "product_views.parquet"))


@dataclass
class Shop:
    """The five raw tables of one shop, as lazy DataFrames."""

    customers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    web_events: DataFrame
    # stored copies of derived views (e.g. "v_orders") that reports read instead of
    # recomputing them; filled by batch jobs that run many reports
    prepared: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Shop":
        return cls(**{name: read_table(spark, folder, name) for name in TABLES})

    def replace(self, **tables: DataFrame) -> "Shop":
        """A copy with some tables swapped, e.g. an order batch instead of all orders.

        Stored views are kept only when no table changes.
        """
        current = {name: getattr(self, name) for name in TABLES}
        current.update(tables)
        return Shop(**current, prepared={} if tables else dict(self.prepared))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def with_default_test_flag(customers: DataFrame) -> DataFrame:
    """Apply the declared default: a null ``is_test_account`` means 0."""
    return customers.withColumn(
        "is_test_account", F.coalesce(F.col("is_test_account"), F.lit(0)).cast("int")
    )


def real_customers(customers: DataFrame) -> DataFrame:
    """Customers that are not internal test accounts (null counts as real)."""
    return customers.filter(F.coalesce(F.col("is_test_account"), F.lit(0)) == 0)


def arriving_files(spark: SparkSession, schema: T.StructType, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream; without a limit, a micro-batch takes all waiting files."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(source)
