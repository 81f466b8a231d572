"""Chances of another order: what they are learned from, and how good they are."""

import numpy as np
from conftest import data_dir
from made_shop import D, made_shop
from pyspark.sql import functions as F

from shoplens.operators.repurchase import repurchase_scores
from shoplens.params import Params
from shoplens.sources.tables import Shop


def test_later_orders_change_only_what_happened(spark):
    shop = Shop.from_parquet(spark, data_dir("sf0.001"))
    day = Params().score_date
    scores = lambda s: {r.customer_id: (r.probability, r.reordered) for r in repurchase_scores(s).collect()}
    whole = scores(shop)
    known = scores(shop.replace(shop_orders=shop.shop_orders.where(F.col("order_date") <= day)))
    assert {k: round(p, 9) for k, (p, _) in whole.items()} == {k: round(p, 9) for k, (p, _) in known.items()}
    assert any(later for _, later in whole.values()) and not any(later for _, later in known.values())


def test_reordered_within_the_window(spark):
    # Customer 4 ordered twice on March 1st; customer 2's order of March 5th follows, the cancelled one of May 1st does not count.
    rows = repurchase_scores(made_shop(spark), Params(score_date=D(2025, 3, 1))).collect()
    assert {r.customer_id: r.reordered for r in rows} == {1: False, 2: True, 4: False}
    assert all(0 <= r.probability <= 1 for r in rows)


def test_without_earlier_customers(spark):
    rows = repurchase_scores(made_shop(spark), Params(score_date=D(2024, 2, 1))).collect()
    assert {tuple(r) for r in rows} == {(1, 0.5, False), (2, 0.5, True)}


def test_quality(spark):
    rows = repurchase_scores(Shop.from_parquet(spark, data_dir("sf0.01"))).toPandas()
    came, chance = rows.reordered.to_numpy(float), rows.probability.to_numpy()
    ranks = rows.probability.rank().to_numpy()
    yes, no = came.sum(), (1 - came).sum()
    assert (ranks[came == 1].sum() - yes * (yes + 1) / 2) / (yes * no) >= 0.8
    assert np.mean((chance - came) ** 2) <= 0.9 * came.mean() * (1 - came.mean())
