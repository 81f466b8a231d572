"""Every report over the made-up shop, with all rows worked out by hand."""

import datetime as dt
import itertools
import math

import pytest
from made_shop import D, at, made_shop

from shoplens.operators import approx, attribution

JAN, FEB, APR = D(2024, 1, 1), D(2024, 2, 1), D(2024, 4, 1)
FEB25, MAR25, APR25 = D(2025, 2, 1), D(2025, 3, 1), D(2025, 4, 1)
RISK, HIBERNATING, ATTENTION, PROMISING = "At Risk (high value)", "Hibernating", "Needs Attention", "New & Promising"
EMPTY = [None] * 12


@pytest.fixture(scope="module")
def shop(spark):
    return made_shop(spark)


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda row: [(x is None, str(x)) for x in row[:3]])


def test_last_touch_ties_and_days(spark):
    events = [
        (1, "s1", 1, dt.datetime(2024, 1, 4, 23), "search", None, "Email"), (2, "s2", 1, dt.datetime(2024, 1, 5, 23), "search", None, "Referral"),
        (3, "s3", 1, dt.datetime(2024, 1, 5, 23), "search", None, "Affiliate"), (4, "s9", 1, dt.datetime(2024, 1, 6, 0), "search", None, "Paid Social"),
    ]
    rows = attribution.last_touch_revenue(made_shop(spark, web_events=events)).collect()
    # two orders on January 5th: s3 starts with s2 and has the larger id; the order of 2025 goes to s9, without a value
    assert in_order(rows) == in_order([("Affiliate", 2, 1, 49.5, 49.7), ("Paid Social", 1, 1, 0.0, 0.0), (None, 3, 3, 50.0, 50.3)])
