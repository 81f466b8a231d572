"""Deal documents to shards of nearly equal size, keeping equal texts together."""

from __future__ import annotations

import heapq
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.stored import stored
from shoplens.operators.ranking import numbered

#: Groups with a larger share of the whole size than one in so many are matched with their rows by broadcast.
LARGE = 8192


def longest_first(sizes: dict[int, int], shards: int) -> dict[int, Counter[int]]:
    """How many items of each size each shard gets, for the number of items of each size (above 0).

    Items go, largest first, to the shard with the least load; of equal loads, to the first shard.
    Many items of one size are placed at once: they fill all shards up to a level, and only the few
    that are left go one by one.
    """
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, count in sorted(sizes.items(), reverse=True):
        given: Counter[int] = Counter()
        if count > shards:
            # A shard takes items for as long as its load is below the level.
            taken = lambda level: [max(0, -((load - level) // size)) for load, _ in loads]
            low, high = loads[0][0], loads[0][0] + size * count + 1
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if sum(taken(middle)) <= count else (low, middle)
            given.update({shard: n for (_, shard), n in zip(loads, taken(low), strict=True) if n})
            loads = [(load + given[shard] * size, shard) for load, shard in loads]
            heapq.heapify(loads)
        for _ in range(count - given.total()):
            load, shard = loads[0]
            given[shard] += 1
            heapq.heapreplace(loads, (load + size, shard))
        placed[size] = given
    return placed


def balanced_shards(rows: DataFrame, key: str, group: str, size: str, shards: int) -> DataFrame:
    """`rows` with shard (int) and slot (long), the row's place in its shard, without gaps from 0.

    Rows equal in `group` (a long, not null) go to one shard; `key` orders the rows of a shard, and
    `size` is above 0. Groups go, largest first, to the shard with the least load. The driver holds
    the distinct sizes of groups and how many groups have each, not the groups. An empty table
    gives no rows.
    """
    rows = stored(rows)
    total = rows.agg(F.sum(size)).first()[0] or 0
    groups = numbered(rows.groupBy(F.col(group).alias("_g")).agg(F.sum(size).alias("_size")), [F.desc("_size"), "_g"], "_at")
    sizes = {r["_size"]: r["count"] for r in groups.groupBy("_size").count().collect()}
    placed = longest_first(sizes, shards)
    # Groups of one size follow one another; each shard takes a run of them, up to the place in `ends`.
    order = sorted(placed, reverse=True)
    firsts = accumulate((sizes[s] for s in order), initial=1)
    runs = pa.table({
        "_size": pa.array(order, pa.int64()), "_first": pa.array(list(firsts)[: len(order)], pa.int64()),
        "_ends": pa.array([list(accumulate(placed[s].values())) for s in order], pa.list_(pa.int64())),
        "_shards": pa.array([list(placed[s]) for s in order], pa.list_(pa.int32())),
    })
    place = F.col("_at") - F.col("_first")
    run = F.size(F.filter("_ends", lambda end: end <= place))
    homes = stored(groups.join(rows.sparkSession.createDataFrame(runs), "_size").select("_g", "_size", F.get("_shards", run).alias("shard")))
    # A group with many rows isn't gathered in one task: there are fewer than LARGE such groups, and all tasks get them.
    large = F.broadcast(homes.where(F.col("_size") > total / LARGE).select("_g", "shard"))
    small = homes.where(F.col("_size") <= total / LARGE).select("_g", "shard")
    keyed = rows.withColumn("_g", F.col(group))
    dealt = keyed.join(large, "_g").unionByName(keyed.join(large, "_g", "left_anti").join(small, "_g")).drop("_g")
    counts = {r["shard"]: r["count"] for r in dealt.groupBy("shard").count().collect()}
    before = F.array(*map(F.lit, accumulate((counts.get(s, 0) for s in range(shards - 1)), initial=0)))
    return numbered(dealt, ["shard", key], "_at").withColumn("slot", F.col("_at") - 1 - F.get(before, F.col("shard"))).drop("_at")


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Shard of each document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    A document's size is the UTF-8 bytes of its text plus 8; a null text counts as empty. The
    law "bytes" says that the shards' sizes are near equal; grown_shard, the place in case of one
    more shard, is null under it.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    dealt = balanced_shards(rows, "doc_id", "text_hash", "size", shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
