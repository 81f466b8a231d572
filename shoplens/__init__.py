"""shoplens: retention, funnel and RFM analytics for an online shop, on Spark.

The library reads five raw tables (customers, products, shop_orders, order_items,
web_events), builds clean semantic views from them and computes data-quality checks,
KPI, cohort, channel, funnel, RFM and product reports as lazy Spark DataFrames.

Entry points:

* :class:`shoplens.sources.tables.Shop` binds the raw tables of one folder.
* :mod:`shoplens.operators` holds the views and reports, one function per report.
* :mod:`shoplens.plans` holds jobs that write tables (loads, view builds, merges,
  the run-all batch).
* :mod:`shoplens.streaming` holds the Structured Streaming jobs.
"""

from shoplens.params import Params
from shoplens.sources.tables import Shop

__all__ = ["Params", "Shop"]
