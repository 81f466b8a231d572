"""Bring each query of a set together with each row of a table, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def each_with_each(
    rows: DataFrame, queries: DataFrame, row_key: str, query_key: str, shard_rows: int, block_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
) -> DataFrame:
    """What `compare` finds for shards of `rows` and blocks of `queries`; each shard meets each block once.

    Rows with equal keys share a shard or block. Shards hold about `shard_rows` rows, blocks about
    `block_rows`, so memory does not grow with the tables. Both are copied through a shuffle, the
    rows once for each block and the queries once for each shard; nothing is broadcast.
    """
    shards, blocks = (max(1, -(-x.count() // size)) for x, size in ((rows, shard_rows), (queries, block_rows)))
    deal = lambda key, parts, seed: F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = rows.select(deal(row_key, shards, 1).alias("_shard"), every(blocks).alias("_block"), "*")
    right = queries.select(every(shards).alias("_shard"), deal(query_key, blocks, 2).alias("_block"), "*")
    meet = lambda a, b: compare(a.drop_columns(["_shard", "_block"]), b.drop_columns(["_shard", "_block"]))
    return left.groupBy("_shard", "_block").cogroup(right.groupBy("_shard", "_block")).applyInArrow(meet, schema)
