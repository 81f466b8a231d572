"""Merges into keyed tables: changed partitions, removed keys, replays and late events."""

import datetime as dt
import glob

import pytest
from shoplens.sources import sinks
from shoplens.sources.schemas import WEB_EVENTS
from shoplens.sources.sinks import KeyedTable
from shoplens.streaming.clickstream import session_summary_stream


def test_removed_and_null_keys(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "k long, v string")
    table = KeyedTable(spark, f"{scratch}/table", rows((1, "a")).schema, ["k"])
    assert table.read().count() == 0
    table.replace(rows((1, "a"), (2, "b"), (None, "c")))
    table.replace(rows((None, "d")), replaced_keys=rows((None, ""), (2, "")))
    assert {tuple(r) for r in table.read().collect()} == {(1, "a"), (None, "d")}


def test_late_events_count(spark, scratch):
    event = lambda i, day, name: (i, "s", 1, dt.datetime(2025, 5, day), name, "Mobile", "Email")
    run = lambda: session_summary_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress").collect()
    spark.createDataFrame([event(1, 20, "purchase"), event(1, 20, "purchase")], WEB_EVENTS).write.parquet(f"{scratch}/in")
    assert [r.events for r in run()] == [1]
    spark.createDataFrame([event(2, 1, "session_start")], WEB_EVENTS).write.mode("append").parquet(f"{scratch}/in")
    (row,) = run()
    assert (row.events, row.started_at, row.has_start, row.has_purchase) == (2, dt.datetime(2025, 5, 1), True, True)


def test_merged_tables_are_read_in_small_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "TASK_BYTES", "64k")
    spark.range(0, 320_000, 1, 32).selectExpr("id AS k", "xxhash64(id) AS v").write.parquet(f"{scratch}/in")
    rows = spark.read.parquet(f"{scratch}/in")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    table = KeyedTable(spark, f"{scratch}/table", rows.schema, ["k"])
    table.replace(rows)
    assert len(glob.glob(f"{scratch}/table/*.parquet")) >= 32
    assert table.read().count() == 320_000 and spark.conf.get("spark.sql.files.maxPartitionBytes") == before
