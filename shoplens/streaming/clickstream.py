"""Structured Streaming jobs over the clickstream.

The source is a folder of Parquet files in arrival order (late and redelivered
rows included). Every job keeps its progress in a checkpoint folder and writes
with ``foreachBatch`` through idempotent steps, so a stopped job restarts from
its saved progress and a replayed micro-batch neither loses nor doubles rows.

* :func:`events_dedup_merge` - an event table with one row per event_id.
* :func:`funnel_by_device_stream` - the device funnel, kept current.
* :func:`session_summary_stream` - per-session summaries, kept current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.funnel import device_funnel_from_parts, session_parts, session_summary_from_events
from shoplens.operators.views import EVENT_COLUMNS
from shoplens.params import FUNNEL_STEPS
from shoplens.sources.schemas import WEB_EVENTS
from shoplens.sources.sinks import KeyedTable, overwrite_table, read_partitions, small_tasks, table_exists
from shoplens.sources.tables import arriving_files

def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def unseen_events(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """One row per event_id of ``rows``, without those that ``stored`` has on the same event_date.

    The dates are compared beside the join's key, so whole rows are shuffled once, by event_id.
    """
    fresh = rows.dropDuplicates(["event_id"])
    if stored is None:
        return fresh
    seen = stored.select(F.col("event_id").alias("_seen_id"), F.col("event_date").alias("_seen_date"))
    same = (F.col("event_id") == F.col("_seen_id")) & (F.datediff("event_date", "_seen_date") == 0)
    return fresh.join(seen.hint("merge"), same, "left_anti")


def append_new_events(batch: DataFrame, target: str) -> None:
    """Append the rows of ``batch`` whose event_id is not stored yet.

    Redelivered rows are identical copies, so an earlier delivery sits in the same
    event_date partition; only the partitions of the batch's days are read.
    """
    spark = batch.sparkSession
    rows, stored = batch.withColumn("event_date", F.to_date("event_time")), None
    if table_exists(spark, target):
        days = [r[0] for r in rows.select("event_date").distinct().collect()]
        stored = read_partitions(spark, target, "event_date", days)
    unseen_events(rows, stored).hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(target)


def events_dedup_merge(spark: SparkSession, source: str, target: str, checkpoint: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the clickstream, dropping rows whose event_id was delivered before."""
    stream = arriving_files(spark, WEB_EVENTS, source, files_per_trigger)
    _run(stream.writeStream.foreachBatch(lambda df, _id: append_new_events(df, target)), checkpoint)
    return spark.read.parquet(target).select(*[f.name for f in WEB_EVENTS.fields])


PARTS_SCHEMA = T.StructType(
    [T.StructField("session_id", T.StringType()), T.StructField("device", T.StringType()),
     T.StructField("event_date", T.DateType())]
    + [T.StructField(f"f_{s}", T.IntegerType()) for s in FUNNEL_STEPS]
)


def _parts_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(target, "parts"), PARTS_SCHEMA,
                      ["session_id", "device", "event_date"])


def merge_funnel_batch(batch: DataFrame, target: str) -> None:
    """Fold a batch into the stored (session, device, day) flags and refresh the funnel.

    Flags merge by maximum, so replaying a batch changes nothing.
    """
    spark = batch.sparkSession
    parts = _parts_table(spark, target)
    keys = ["session_id", "device", "event_date"]
    fresh = session_parts(batch.withColumn("event_date", F.to_date("event_time")), keys)
    combined = (
        parts.stored_rows(fresh.select(*keys)).unionByName(fresh)
        .groupBy(*keys).agg(*[F.max(f"f_{s}").alias(f"f_{s}") for s in FUNNEL_STEPS])
    )
    parts.replace(combined)
    whole = parts.read().groupBy("session_id", "device").agg(
        *[F.max(f"f_{s}").alias(f"f_{s}") for s in FUNNEL_STEPS])
    with small_tasks(spark):
        overwrite_table(device_funnel_from_parts(whole), os.path.join(target, "result"))


def funnel_by_device_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Keep the device funnel of the clickstream current in ``target/result``."""
    stream = arriving_files(spark, WEB_EVENTS, source, files_per_trigger)
    _run(stream.writeStream.foreachBatch(lambda df, _id: merge_funnel_batch(df, target)), checkpoint)
    return spark.read.parquet(os.path.join(target, "result"))


SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("traffic_channel", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("events", T.LongType()),
    T.StructField("has_start", T.BooleanType()),
    T.StructField("has_view", T.BooleanType()),
    T.StructField("has_cart", T.BooleanType()),
    T.StructField("has_checkout", T.BooleanType()),
    T.StructField("has_purchase", T.BooleanType()),
])


def touched_summaries(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Summaries of the given ``sessions`` from all ``events``, repeated rows counted once.

    The events are shuffled once, by session, for all steps. Those without a session_id, which
    no plain join would match, are summed up apart and always.
    """
    named = events.join(sessions.hint("merge"), "session_id", "left_semi")
    unnamed = events.where("session_id is null")
    return session_summary_from_events(named.distinct()).unionAll(session_summary_from_events(unnamed.distinct()))


def merge_session_batch(batch: DataFrame, target: str) -> None:
    """Store a batch's events and replace the summaries of the sessions that it touches.

    Summaries are computed from all stored events of a session, however late they came;
    repeated rows count once, so a replayed batch changes nothing.
    """
    spark = batch.sparkSession
    events = os.path.join(target, "events")
    batch.select(*EVENT_COLUMNS).write.mode("append").parquet(events)
    _session_table(spark, target).replace(touched_summaries(spark.read.parquet(events), batch.select("session_id").distinct()))


def session_summary_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-session summaries of the clickstream current in ``target``, late events included."""
    stream = arriving_files(spark, WEB_EVENTS, source, files_per_trigger)
    _run(stream.writeStream.foreachBatch(lambda df, _id: merge_session_batch(df, target)), checkpoint)
    return _session_table(spark, target).read()


def _session_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(target, "summaries"), SESSION_SCHEMA, ["session_id"])
