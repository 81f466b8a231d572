"""Filter a large table by many ids before a shuffle, with a bitmap of fixed size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. It has this size for any number of ids; the more ids, the fewer rows it keeps out.
FILTER_BITS = 1 << 24


def filled(slots: DataFrame) -> bytes:
    """A bitmap of FILTER_BITS bits with those set that the column `slot` numbers from 0."""
    # Spark's bitmaps number their bits from 1.
    parts = slots.select((F.col("slot") + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    held = bytearray(FILTER_BITS // 8)
    for r in parts.collect():
        held[(r.part - 1) * len(r.bits) : r.part * len(r.bits)] = r.bits
    return bytes(held)


def maybe_among(rows: DataFrame, ids: DataFrame, inside: bool = True) -> DataFrame:
    """`rows` whose doc_id is among those of `ids`, with a few others; or the rest, if not `inside`."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    held = filled(ids.select(slot.alias("slot")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(held, np.uint8)
        for batch in batches:
            slots = np.array(batch[batch.num_columns - 1])
            there = bits[slots >> 3] >> (slots & 7) & 1 == int(inside)
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(there, pa.bool_()))

    return rows.select("*", slot.alias("_slot")).mapInArrow(keep, rows.schema)
