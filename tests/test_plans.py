"""How much the plans of jobs and reports move: whole tables never through the driver, whole rows only once."""

import re

import pytest
from made_shop import made_shop
from shoplens.streaming.clickstream import touched_summaries, unseen_events


def plan_of(rows) -> list[str]:
    return rows._jdf.queryExecution().executedPlan().treeString().split("\n")


def test_new_events_are_shuffled_once(spark):
    rows = made_shop(spark).web_events.selectExpr("*", "date(event_time) as event_date")
    found = unseen_events(rows, rows.where("event_id < 14 and event_id != 2"))
    assert len([line for line in plan_of(found) if "Exchange hashpartitioning" in line]) == 2
    assert sorted(r.event_id for r in found.collect()) == [2, 14, 15, 16]


def test_events_of_touched_sessions_are_shuffled_once(spark):
    events = made_shop(spark).web_events.drop("event_id")
    events = events.union(events.where("session_id = 'b'").selectExpr("null", *events.columns[1:]))
    found = touched_summaries(events, spark.createDataFrame([("a",), ("e",)], "session_id string"))
    # Events and keys meet by session; those without a session are counted apart, distinct ones first.
    assert len([line for line in plan_of(found) if "Exchange hashpartitioning" in line]) == 4
    assert {(r.session_id, r.events) for r in found.collect()} == {("a", 5), ("e", 4), (None, 4)}
