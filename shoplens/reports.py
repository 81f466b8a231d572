"""Reports run on a folder of raw tables.

Each takes a SparkSession and the folder holding the five raw tables (``customers``,
``products``, ``shop_orders``, ``order_items``, ``web_events`` as Parquet) and returns
the report as a lazy DataFrame. Some also read ``product_views`` there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import approx, attribution, baskets, channel, cohort, funnel, kpi, product, profile, quality, reorder, repurchase, rfm, views
from shoplens.sources.tables import Shop, read_product_views

Report = Callable[[SparkSession, str], DataFrame]


def on_folder(report: Callable[[Shop], DataFrame]) -> Report:
    """A report over a shop as one over the folder of its tables."""
    @wraps(report)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return report(Shop.from_parquet(spark, folder))
    return run


v_orders = on_folder(views.v_orders)
v_completed_orders = on_folder(views.v_completed_orders)
v_customer_summary = on_folder(views.v_customer_summary)
v_events = on_folder(views.v_events)
row_counts = on_folder(quality.row_counts)
orphan_and_null_checks = on_folder(quality.orphan_and_null_checks)
test_account_impact = on_folder(quality.test_account_impact)
duplicate_events = on_folder(quality.duplicate_events)
duplicate_event_groups = on_folder(quality.duplicate_event_groups)
dq_pk_unique = on_folder(quality.dq_pk_unique)
dq_not_null = on_folder(quality.dq_not_null)
dq_fk = on_folder(quality.dq_fk)
dq_domain = on_folder(quality.dq_domain)
monthly_kpis = on_folder(kpi.monthly_kpis)
yearly_kpis = on_folder(kpi.yearly_kpis)
order_status_mix = on_folder(kpi.order_status_mix)
region_monthly_kpis = on_folder(kpi.region_monthly_kpis)
cohort_retention = on_folder(cohort.cohort_retention)
cohort_retention_by_channel = on_folder(cohort.cohort_retention_by_channel)
cohort_retention_by_region = on_folder(cohort.cohort_retention_by_region)
cohort_sizes = on_folder(cohort.cohort_sizes)
cohort_matrix = on_folder(cohort.cohort_matrix)
cohort_revenue_curve = on_folder(cohort.cohort_revenue_curve)
second_order_gap = on_folder(cohort.second_order_gap)
repeat_rate_by_quarter = on_folder(cohort.repeat_rate_by_quarter)
plus_lift = on_folder(cohort.plus_lift)
same_season_lift = on_folder(cohort.same_season_lift)
monthly_new_vs_returning = on_folder(cohort.monthly_new_vs_returning)
channel_quality = on_folder(channel.channel_quality)
channel_monthly_acquisition = on_folder(channel.channel_monthly_acquisition)
funnel_by_device = on_folder(funnel.funnel_by_device)
funnel_by_channel = on_folder(funnel.funnel_by_channel)
device_channel_funnel = on_folder(funnel.device_channel_funnel)
funnel_pct_long = on_folder(funnel.funnel_pct_long)
lost_checkout_opportunity = on_folder(funnel.lost_checkout_opportunity)
abandoned_checkouts = on_folder(funnel.abandoned_checkouts)
session_summary = on_folder(funnel.session_summary)
rfm_customers = on_folder(rfm.rfm_customers)
rfm_segment_summary = on_folder(rfm.rfm_segment_summary)
winback_range = on_folder(rfm.winback_range)
category_performance = on_folder(product.category_performance)
return_rate_flag = on_folder(product.return_rate_flag)
product_performance = on_folder(product.product_performance)
category_monthly_revenue = on_folder(product.category_monthly_revenue)
order_lines_enriched = on_folder(product.order_lines_enriched)
revenue_concentration = on_folder(product.revenue_concentration)
customer_deciles = on_folder(product.customer_deciles)
active_customers_approx = on_folder(approx.active_customers_approx)
order_value_quantiles_approx = on_folder(approx.order_value_quantiles_approx)
revenue_decile_bounds_approx = on_folder(approx.revenue_decile_bounds_approx)
customer_profile = on_folder(profile.customer_profile)
products_bought_together = on_folder(baskets.products_bought_together)
last_touch_revenue = on_folder(attribution.last_touch_revenue)
rfm_segment_migration = on_folder(rfm.rfm_segment_migration)
revenue_bridge = on_folder(product.revenue_bridge)
dashboard_kpis = on_folder(product.dashboard_kpis)
reorder_curve = on_folder(reorder.reorder_curve)
winback_holdout = on_folder(rfm.winback_holdout)
repurchase_scores = on_folder(repurchase.repurchase_scores)


def inject_duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Test copy of the clickstream with deterministic double-fired events added."""
    return quality.inject_duplicate_events(Shop.from_parquet(spark, folder).web_events)


def checkout_abandonment_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned checkouts by the category of the product that the session viewed last."""
    return funnel.checkout_abandonment_by_product(Shop.from_parquet(spark, folder), read_product_views(spark, folder))
