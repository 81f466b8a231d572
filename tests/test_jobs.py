"""Jobs that write tables: sorted files, sets of tables published at once, and reminders from two streams."""

import csv
import glob

import pytest
from made_shop import ROWS, VIEWS, at, made_shop

from shoplens.plans import run_all
from shoplens.sources.schemas import PRODUCT_VIEWS, WEB_EVENTS
from shoplens.streaming.reminders import cart_reminders_stream


def test_sorted_files(spark, scratch):
    listed = {}
    for r in run_all.sorted_report_files_to(spark, made_shop(spark), scratch).collect():
        listed.setdefault(r.report_name, {})[r.position] = r.row_label
    labels = {name: [rows[i + 1] for i in range(len(rows))] for name, rows in listed.items()}
    assert labels == {
        "monthly_kpis": ["2024-01-01", "2024-04-01", "2025-02-01", "2025-03-01", "2025-04-01"],
        "yearly_kpis": ["2024", "2025"],
        "order_status_mix": ["Completed", "Returned", "Cancelled", "completed"],
        "cohort_retention": ["2024-01-01 0", "2024-01-01 13", "2024-02-01 0", "2024-02-01 2", "2024-02-01 13", "2025-03-01 0", "2025-04-01 0"],
        "repeat_rate_by_quarter": ["2024-Q1", "2025-Q1", "2025-Q2"],
        "channel_quality": ["Email", "Paid Search", "Referral"],
        "funnel_by_device": ["Mobile", "Desktop", None],
        "funnel_by_channel": ["Paid Search", "Referral", "Email", "Affiliate"],
        "rfm_segment_summary": ["At Risk (high value)", "Hibernating", "Needs Attention", "New & Promising"],
        "category_performance": ["Home & Kitchen", "Apparel"],
        "revenue_concentration": ["1", "2", "3", "4"],
    }
    for name, wanted in labels.items():
        rows = []
        for path in sorted(glob.glob(f"{scratch}/{name}/part-*.csv")):
            with open(path, newline="", encoding="utf-8") as file:
                rows += list(csv.reader(file))[1:]
        assert [row[0] for row in rows] == [(label or "").split(" ")[0] if name == "cohort_retention" else label or "" for label in wanted], name


def test_reminders_follow_both_streams(spark, scratch):
    shop = made_shop(spark)

    def arrive(events, views):
        for name, rows, schema in (("events", events, WEB_EVENTS), ("views", views, PRODUCT_VIEWS)):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/{name}")
        found = cart_reminders_stream(spark, f"{scratch}/events", f"{scratch}/views", shop.customers, shop.products, f"{scratch}/list", f"{scratch}/progress")
        return {tuple(r) for r in found.collect()}

    a = ("a", 1, at(1, 5, 3), 2, "shirt", "Apparel")
    purchases = [e for e in ROWS["web_events"] if e[4] == "purchase"]
    rest = [e for e in ROWS["web_events"] if e[4] != "purchase"]
    # b has no customer and d is a test account; the purchases of c and e come late
    assert arrive(rest, VIEWS[:2]) == {a, ("c", 2, at(4, 20, 0), None, None, None), ("e", 4, at(3, 1, 2, 2025), None, None, None)}
    assert arrive(purchases[:-1], VIEWS[2:]) == {a, ("e", 4, at(3, 1, 2, 2025), None, None, None)}
    # an earlier checkout of a arrives late, then a view of an unknown product; the events of e's purchase come twice
    late = (90, "a", 1, at(1, 4, 0), "begin_checkout", "Mobile", "Email")
    assert arrive([purchases[-1], purchases[-1], late], [(9, "a", at(1, 6, 0), 77)]) == {("a", 1, at(1, 4, 0), 77, None, None)}
    assert arrive([], []) == {("a", 1, at(1, 4, 0), 77, None, None)}
