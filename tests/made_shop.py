"""A small shop, made up so that the rows of every report can be worked out by hand.

Order values of customers that are not test accounts (value, cost):

====  =====  ==========  =========  ============  ===========
id    cust.  date        status     value, cost   note
====  =====  ==========  =========  ============  ===========
10    1      2024-01-05  Completed  40.0, 13.0
11    1      2024-01-05  Completed  9.5, 4.0      second order of the day
12    1      2025-02-10  Completed  null, 5.0     no price recorded
20    2      2024-02-01  Returned   30.0, 10.0
21    2      2024-04-20  Completed  30.0, 12.0    79 days after the first
22    2      2024-05-01  Cancelled  10.0, 4.0
23    2      2025-03-05  completed  10.0, 4.0     status not in the domain
40    4      2025-03-01  Completed  20.0, 5.0     one line of an unknown product
41    4      2025-03-01  Returned   10.0, 4.0
51    5      2025-04-10  Completed  0.0, 0.0      quantity 0, before first seen
====  =====  ==========  =========  ============  ===========
"""

import datetime as dt

from shoplens.sources.schemas import PRODUCT_VIEWS, TABLES
from shoplens.sources.tables import Shop

D = dt.date


def at(month, day, minute, year=2024):
    return dt.datetime(year, month, day, 12, minute)


ROWS = {
    "customers": [
        (1, D(2024, 1, 1), "Email", "West", 0), (2, D(2024, 1, 1), "Paid Search", "East", None), (3, D(2024, 1, 1), "Email", "West", 1),
        (4, D(2024, 1, 1), "Referral", "West", 0), (5, D(2025, 5, 1), "Email", "East", 0),
    ],
    "products": [(1, "mug", "Home & Kitchen", 10.0, 4.0), (2, "shirt", "Apparel", 20.0, 5.0), (3, "card", "Gift Cards", 50.0, 50.0)],
    "shop_orders": [
        (10, 1, D(2024, 1, 5), "Completed"), (11, 1, D(2024, 1, 5), "Completed"), (12, 1, D(2025, 2, 10), "Completed"),
        (20, 2, D(2024, 2, 1), "Returned"), (21, 2, D(2024, 4, 20), "Completed"), (22, 2, D(2024, 5, 1), "Cancelled"), (23, 2, D(2025, 3, 5), "completed"),
        (30, 3, D(2024, 1, 9), "Completed"), (40, 4, D(2025, 3, 1), "Completed"), (41, 4, D(2025, 3, 1), "Returned"),
        (50, 5, D(2025, 4, 2), "Completed"), (51, 5, D(2025, 4, 10), "Completed"), (60, 99, D(2024, 3, 1), "Completed"),
    ],
    "order_items": [
        (1, 10, 1, 2, 10.0), (2, 10, 2, 1, 20.0), (3, 11, 1, 1, 9.5), (4, 12, 2, 1, None), (5, 20, 2, 2, 15.0), (6, 21, 1, 3, 10.0),
        (7, 22, 1, 1, 10.0), (8, 23, 1, 1, 10.0), (9, 30, 1, 1, 10.0), (10, 40, 2, 1, 20.0), (11, 40, 9, 1, 99.0), (12, 41, 1, 1, 10.0),
        (13, 51, 2, 0, 20.0), (14, 60, 1, 1, 10.0), (15, 70, 1, 1, 10.0),
    ],
    # a: fires one tag twice, once as Desktop, and is abandoned; b: anonymous; c: no device, no start; d: test account; e: delivered again
    "web_events": [
        (1, "a", 1, at(1, 5, 0), "session_start", "Mobile", "Email"), (2, "a", 1, at(1, 5, 1), "product_view", "Mobile", "Email"),
        (3, "a", 1, at(1, 5, 1), "product_view", "Desktop", "Email"), (4, "a", 1, at(1, 5, 2), "add_to_cart", "Mobile", "Email"),
        (5, "a", 1, at(1, 5, 3), "begin_checkout", "Mobile", "Email"),
        (6, "b", None, at(2, 1, 0), "session_start", "Desktop", "Referral"), (7, "b", None, at(2, 1, 1), "add_to_cart", "Desktop", "Referral"),
        (8, "b", None, at(2, 1, 2), "begin_checkout", "Desktop", "Referral"), (9, "b", None, at(2, 1, 3), "purchase", "Desktop", "Referral"),
        (10, "c", 2, at(4, 20, 0), "begin_checkout", None, "Email"), (11, "c", 2, at(4, 20, 1), "purchase", None, "Email"),
        (12, "d", 3, at(3, 1, 0), "begin_checkout", "Mobile", "Affiliate"),
        (13, "e", 4, at(3, 1, 0, 2025), "session_start", "Mobile", "Paid Search"), (13, "e", 4, at(3, 1, 0, 2025), "session_start", "Mobile", "Paid Search"),
        (14, "e", 4, at(3, 1, 1, 2025), "search", "Mobile", "Paid Search"), (15, "e", 4, at(3, 1, 2, 2025), "begin_checkout", "Mobile", "Paid Search"),
        (16, "e", 4, at(3, 1, 3, 2025), "purchase", "Mobile", "Paid Search"),
    ],
}

# a: two views at once, the larger id counts; b: last product unknown; c: last product not recorded; e: none
VIEWS = [
    (1, "a", at(1, 5, 1), 1), (3, "a", at(1, 5, 4), 2), (2, "a", at(1, 5, 4), 1), (4, "b", at(2, 1, 1), 1), (5, "b", at(2, 1, 2), 77),
    (6, "c", at(4, 20, 0), 1), (7, "c", at(4, 20, 2), None), (8, "d", at(3, 1, 0), 1),
]


def made_shop(spark, **rows) -> Shop:
    """The shop, with the rows of some tables replaced."""
    return Shop(**{name: spark.createDataFrame(rows.get(name, ROWS[name]), TABLES[name][0]) for name in TABLES})


def product_views(spark):
    return spark.createDataFrame(VIEWS, PRODUCT_VIEWS)
