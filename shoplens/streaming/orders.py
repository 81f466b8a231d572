"""Structured Streaming job over the order feed: daily order counts per status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import SHOP_ORDERS
from shoplens.sources.sinks import KeyedTable
from shoplens.sources.tables import arriving_files

DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("orders", T.LongType()),
])


def daily_orders_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Count orders per (order_date, status) while order rows arrive, late rows included.

    The running counts live in the streaming state (one row per day and status);
    each micro-batch emits the updated counts, which replace the stored rows by key.
    """
    orders = arriving_files(spark, SHOP_ORDERS, source, files_per_trigger)
    counts = orders.groupBy("order_date", "status").agg(F.count(F.lit(1)).alias("orders"))
    (counts.writeStream.outputMode("update")
     .foreachBatch(lambda df, _id: _daily_table(df.sparkSession, target).replace(df))
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return _daily_table(spark, target).read()


def _daily_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, target, DAILY_SCHEMA, ["order_date", "status"])
