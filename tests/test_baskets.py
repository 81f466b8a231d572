"""Pairs of products against counting them in every order."""

import itertools
import random
from collections import Counter

import pytest
from made_shop import D, made_shop

from shoplens.operators import baskets


@pytest.mark.parametrize("part", [64, 3])
def test_pairs_of_random_baskets(spark, monkeypatch, part):
    monkeypatch.setattr(baskets, "PART", part)
    rng = random.Random(1)
    held = {i: [rng.randint(1, 12) for _ in range(rng.choice([1, 2, 2, 3, 6]))] for i in range(200)} | {200: list(range(1, 101))}
    lines = [(o, p) for o, products in held.items() for p in products] + [(0, 999), (500, 1)]
    rows = {
        "customers": [(1, D(2024, 1, 1), "Email", "West", 0), (2, D(2024, 1, 1), "Email", "West", 1)],
        "products": [(p, "mug", "Apparel", 1.0, 1.0) for p in range(1, 101)],
        "shop_orders": [(o, 2 if o % 10 == 3 else 1, D(2024, 1, 1), "Returned" if o % 10 == 4 else "Completed") for o in held],
        "order_items": [(i, o, p, 0, None) for i, (o, p) in enumerate(lines)],
    }
    counted = [sorted(set(products)) for o, products in held.items() if o % 10 not in (3, 4)]
    single = Counter(itertools.chain.from_iterable(counted))
    pairs = Counter(pair for products in counted for pair in itertools.combinations(products, 2))
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in baskets.products_bought_together(made_shop(spark, **rows)).collect()}
    assert found == {(a, b): (n, single[a], single[b], pytest.approx(n * len(counted) / (single[a] * single[b]))) for (a, b), n in pairs.items()}
