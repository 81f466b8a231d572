"""Positions and groups over whole tables against plain sorting, with the rows spread over many parts."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators.ranking import ntile, numbered


@pytest.fixture()
def many_parts(spark):
    """Keeps Spark from joining the small parts of a sort."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def groups(rows, k):
    """NTILE of sorted rows: sizes differ by at most one, larger groups first."""
    size, larger = divmod(len(rows), k)
    numbers = [g for g in range(1, k + 1) for _ in range(size + (g <= larger))]
    return dict(zip((r[0] for r in rows), numbers, strict=True))


@pytest.mark.parametrize("n", [0, 1, 3, 997])
def test_tiles_of_ties_and_nulls(many_parts, n):
    rng = random.Random(n)
    rows = [(i, rng.choice([None, 1.0, 1.0, 2.5, -3.0]), i % 3) for i in range(n)]
    table = many_parts.createDataFrame(rows, "id int, value double, kind int").repartition(7)
    tiles = lambda df: {r.id: r.tile for r in df.collect()}
    order = lambda r: (r[1] is None, -(r[1] or 0), r[0])
    assert tiles(ntile(table, 5, [F.desc_nulls_last("value"), "id"], "tile")) == groups(sorted(rows, key=order), 5)
    within = {}
    for kind in range(3):
        within |= groups(sorted((r for r in rows if r[2] == kind), key=order), 5)
    assert tiles(ntile(table, 5, [F.desc_nulls_last("value"), "id"], "tile", within="kind")) == within


def test_positions_span_parts(many_parts):
    table = many_parts.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    placed = numbered(table, [F.desc("v")], "position")
    rows = placed.collect()
    assert [(r.v, r.position) for r in rows] == [(999 - i, i + 1) for i in range(1000)]
    assert placed.select(F.spark_partition_id()).distinct().count() > 1
