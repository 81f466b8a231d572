"""Batches of reports written as comma-separated text for people to read.

Reports with an order in ``SORTED_BY`` are sorted across all their files: read from the
first file to the last, their rows are in order.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import channel, cohort, funnel, kpi, product, quality, rfm, views
from shoplens.operators.ranking import numbered
from shoplens.sources.sinks import overwrite_table, work_folder, write_csv_report
from shoplens.sources.tables import Shop

# the suite's named reports, in run order
SUITE = [
    ("row_counts", quality.row_counts),
    ("orphan_and_null_checks", quality.orphan_and_null_checks),
    ("test_account_impact", quality.test_account_impact),
    ("duplicate_events", quality.duplicate_events),
    ("monthly_kpis", kpi.monthly_kpis),
    ("yearly_kpis", kpi.yearly_kpis),
    ("order_status_mix", kpi.order_status_mix),
    ("cohort_retention", cohort.cohort_retention),
    ("repeat_rate_by_quarter", cohort.repeat_rate_by_quarter),
    ("channel_quality", channel.channel_quality),
    ("funnel_by_device", funnel.funnel_by_device),
    ("funnel_by_channel", funnel.funnel_by_channel),
    ("lost_checkout_opportunity", funnel.lost_checkout_opportunity),
    ("rfm_customers", rfm.rfm_customers),
    ("rfm_segment_summary", rfm.rfm_segment_summary),
    ("category_performance", product.category_performance),
    ("revenue_concentration", product.revenue_concentration),
]

# order of the reports that people read from top to bottom; "-" means descending, nulls last
SORTED_BY = {
    "monthly_kpis": ["order_month"],
    "yearly_kpis": ["year"],
    "order_status_mix": ["-orders", "status"],
    "cohort_retention": ["cohort_month", "month_number"],
    "repeat_rate_by_quarter": ["cohort_quarter"],
    "channel_quality": ["-avg_12m_revenue", "acquisition_channel"],
    "funnel_by_device": ["-sessions", "device"],
    "funnel_by_channel": ["-conversion_pct", "traffic_channel"],
    "rfm_segment_summary": ["-revenue", "segment"],
    "category_performance": ["-net_revenue", "category"],
    "revenue_concentration": ["decile"],
}


def order_of(report: str) -> list[Column]:
    """Sort columns of a report in SORTED_BY."""
    return [F.desc_nulls_last(c[1:]) if c[0] == "-" else F.asc_nulls_last(c) for c in SORTED_BY[report]]


def with_stored_orders(spark: SparkSession, shop: Shop, target: str) -> Shop:
    """The shop with its order roll-up stored under ``target``, which all reports then read."""
    path = os.path.join(target, "_v_orders")
    overwrite_table(views.v_orders(shop), path)
    prepared = shop.replace()
    prepared.prepared["v_orders"] = spark.read.parquet(path)
    return prepared


def run_all_reports_to(spark: SparkSession, shop: Shop, target: str) -> DataFrame:
    """Run the suite over ``shop`` and write each report to ``target/<report>``.

    The order roll-up is computed once. Row counts are observed while each report is
    written. Returns (report_name, row_count) in run order.
    """
    prepared = with_stored_orders(spark, shop, target)
    counts = []
    for name, report in SUITE:
        rows = report(prepared)
        if name in SORTED_BY:
            rows = rows.orderBy(*order_of(name))
        counts.append((name, write_csv_report(rows, os.path.join(target, name))))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def run_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report suite over ``folder`` into the session's shared output folder."""
    return run_all_reports_to(spark, Shop.from_parquet(spark, folder), work_folder(spark, "reports"))


def sorted_report_files_to(spark: SparkSession, shop: Shop, target: str) -> DataFrame:
    """Write the reports of SORTED_BY in order, and list their rows: report_name, position and row_label.

    ``row_label`` is the first column as text, for retention cells with the month number. Each
    report is sorted once, by ranges; its files and the positions come from the same sorted rows.
    """
    prepared = with_stored_orders(spark, shop, target)
    reports = dict(SUITE)
    listed = []
    for name in SORTED_BY:
        rows = numbered(reports[name](prepared), order_of(name), "position")
        write_csv_report(rows.drop("position"), os.path.join(target, name))
        parts = [F.col(c).cast("string") for c in (rows.columns[0], "month_number") if c in rows.columns]
        label = F.concat_ws(" ", *parts) if len(parts) > 1 else parts[0]
        listed.append(rows.select(F.lit(name).alias("report_name"), F.col("position").cast("int"), label.alias("row_label")))
    return reduce(DataFrame.unionAll, listed)


def sorted_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sorted reports over ``folder`` into the session's shared output folder."""
    return sorted_report_files_to(spark, Shop.from_parquet(spark, folder), work_folder(spark, "sorted_reports"))
