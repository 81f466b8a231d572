"""Positions and NTILE groups over a whole table, without sending it through one task.

``row_number() OVER (ORDER BY ...)`` and ``ntile(k) OVER (ORDER BY ...)`` without a
partition put every row into one task. Here Spark sorts the table by ranges on all
executors, each row notes its place within its part, and the sizes of the parts before
it are added. The ranges split on the whole sort order, tie-break included, so many equal
values do not end up together. The same steps serve a table of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() holds the part above this bit and the row's place below it
_PART_BIT = 33


def numbered(df: DataFrame, order: list[str | Column], out: str) -> DataFrame:
    """Add column ``out``: each row's position in ``order``, from 1.

    The rows stay sorted: written to files, they can be read from the first file to the
    last. The sorted rows are checkpointed, so the positions hold if an executor is lost.
    """
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", _PART_BIT)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    # one row for each part of the sort, so the broadcast is bounded by the number of tasks
    joined = placed.withColumn("_part", part).join(F.broadcast(starts), "_part", "inner")
    place = F.col("_at").bitwiseAND((1 << _PART_BIT) - 1)
    return joined.select(*df.columns, (F.col("_start") + place + 1).alias(out))


def tile_of(rank: Column, n: Column, k: int) -> Column:
    """Group of a rank from 1 among n rows in k groups, whose sizes differ by at most one, larger ones first."""
    size, larger = F.floor(n / k), n % k
    in_larger = larger * (size + 1)
    return F.when(rank <= in_larger, F.floor((rank - 1) / (size + 1)) + 1).otherwise(
        larger + F.floor((rank - 1 - in_larger) / F.greatest(size, F.lit(1))) + 1
    ).cast("int")


def ntile(df: DataFrame, k: int, order: list[str | Column], out: str, within: str | None = None) -> DataFrame:
    """Add column ``out`` = NTILE(k) in ``order``, which must end in a tie-break.

    With ``within``, each value of that column (never null) is split into k groups of its own.
    """
    ranked = numbered(df, [within, *order] if within else order, "_rank")
    if within is None:
        n = F.lit(ranked.count())
        return ranked.withColumn(out, tile_of(F.col("_rank"), n, k)).drop("_rank")
    groups = ranked.groupBy(within).agg(F.count(F.lit(1)).alias("_n"), (F.min("_rank") - 1).alias("_before"))
    rank = F.col("_rank") - F.col("_before")
    return ranked.join(groups, within, "inner").withColumn(out, tile_of(rank, F.col("_n"), k)).select(*df.columns, out)
