"""Reminders of abandoned checkouts, kept current while events and page views arrive.

Both streams run through one streaming aggregate with a row of state for each session: who
it belongs to, when checkout began, whether it ended in a purchase, and the last product
viewed. Each part only grows towards a maximum or minimum, so the order of arrival, late rows
and repeated ones make no difference. A batch hands on the sessions that it touched, and
their entries are added to the list, replaced or taken off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import PRODUCT_VIEWS, WEB_EVENTS
from shoplens.sources.sinks import KeyedTable
from shoplens.sources.tables import arriving_files, real_customers

REMINDERS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("checkout_time", T.TimestampNTZType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
])

#: Keeps the sessions' state on the executors' disks, as it outgrows their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def session_states(events: DataFrame, views: DataFrame) -> DataFrame:
    """One row per session of both tables, which may be streams."""
    name = F.col("event_name")
    seen = events.select(
        "session_id", "customer_id",
        F.when(name == "begin_checkout", F.col("event_time")).alias("checkout_time"),
        (name == "purchase").alias("bought"),
    )
    viewed = views.select("session_id", F.struct("viewed_at", "view_id", "product_id").alias("view"))
    return seen.unionByName(viewed, allowMissingColumns=True).groupBy("session_id").agg(
        F.max("customer_id").alias("customer_id"), F.min("checkout_time").alias("checkout_time"),
        F.coalesce(F.max("bought"), F.lit(False)).alias("bought"), F.max("view").alias("view"),
    )


def reminder_changes(states: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Entries of the sessions that began checkout; ``_removed`` marks those that need no reminder."""
    real = real_customers(customers).select("customer_id", F.lit(True).alias("_real"))
    catalogue = products.select("product_id", "product_name", "category")
    return (
        states.where("checkout_time is not null").withColumn("product_id", F.col("view.product_id"))
        .join(real, "customer_id", "left").join(catalogue, "product_id", "left")
        .select(*REMINDERS.names, (F.col("bought") | F.col("_real").isNull()).alias("_removed"))
    )


def cart_reminders_stream(spark: SparkSession, events: str, views: str, customers: DataFrame, products: DataFrame,
                          target: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Take in what has arrived in the folders ``events`` and ``views``, and return the list of reminders.

    Progress and state are kept in ``checkpoint``. A batch that is run again after a stop logs
    the same entries under the same number.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    states = session_states(
        arriving_files(session, WEB_EVENTS, events, files_per_trigger),
        arriving_files(session, PRODUCT_VIEWS, views, files_per_trigger),
    )

    def merge(batch: DataFrame, number: int) -> None:
        own = batch.sparkSession
        KeyedTable(own, target, REMINDERS, ["session_id"]).log(reminder_changes(batch, customers, products), number)

    (states.writeStream.outputMode("update").foreachBatch(merge)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return KeyedTable(spark, target, REMINDERS, ["session_id"]).read()
