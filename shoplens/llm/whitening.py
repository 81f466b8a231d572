"""Whitening: turn vectors so that their components are uncorrelated and vary equally, by exact integer sums."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.stored import stored

#: An entry c counts as the integer floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Entries are smaller than this, which keeps all sums within 38 digits; other vectors take no part.
LARGEST = 2.0**31
#: Rows whose bits are packed into words at once.
ROWS = 8192


@dataclass(frozen=True)
class Whitening:
    """What `fit_whitening` learned: the axes (columns) by falling variance, and exact sums over all vectors."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    @property
    def varying(self) -> int:
        """Number of axes along which the vectors vary at all."""
        return int((self.variances > self.trace * len(self.sums) * np.finfo(float).eps).sum())

    @property
    def explained(self) -> list[float]:
        """Share of the whole variance that lies along each axis; zeros if all vectors are equal."""
        return [float(v / self.trace) if k < self.varying else 0.0 for k, v in enumerate(self.variances)]


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each column, and of the product of each two columns, as unbounded integers.

    Each column, less its minimum, is cut into bit planes, and the bits of 64 rows share a word.
    Two planes' product is the number of bits that both have, times the planes' place values.
    """
    low = x.min(0)
    above = (x - low).T.astype(np.uint64)
    bits = int(above.max()).bit_length() or 1
    planes = np.zeros((len(above), bits, -(-x.shape[0] // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((above >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1)
        planes[:, b, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    places = np.array([1 << b for b in range(bits)], np.int64 if bits <= 24 else object)
    sums = np.bitwise_count(planes).sum(2, dtype=np.int64) @ places
    products = np.zeros((len(above), len(above)), places.dtype)
    for i in range(len(above)):
        for b in range(bits):
            both = np.bitwise_count(planes[i, b] & planes[i:]).sum(2, dtype=np.int64)
            products[i, i:] += both @ places * places[b]
        products[i:, i] = products[i, i:]
    low, sums, products, n = low.astype(object), sums.astype(object), products.astype(object), len(x)
    return sums + n * low, products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _integers(column: pa.Array) -> np.ndarray:
    """The vectors' entries as integers, a row for each vector."""
    return np.floor(SCALE * np.array(column.flatten(), np.float64)).astype(np.int64).reshape(len(column), -1) + OFFSET


def _usable(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors without null, non-finite or enormous entries."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(whole & (F.size("embedding") > 0))


def fit_whitening(embeddings: DataFrame) -> Whitening | None:
    """Learn the axes from all vectors of `embeddings` (vec_id, embedding); None if there are none.

    Vectors that are null, or hold null, non-finite or enormous entries, take no part, nor do those
    of another length than most. Each task sends its sums, whose number depends on the vectors'
    length only. They are exact, so neither order nor partitions change the result.
    """
    rows = _usable(embeddings)
    length = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    if length is None:
        return None

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                x = _integers(batch["embedding"].slice(at, ROWS))
                more = cross_products(x)
                count, sums, products = count + len(x), sums + more[0], products + more[1]
        if count:
            i, j = np.triu_indices(length)
            values = [count, *sums, *products[i, j]]
            yield pa.record_batch({
                "i": pa.array(np.concatenate([np.full(length + 1, -1), i]), pa.int32()),
                "j": pa.array(np.concatenate([np.arange(-1, length), j]), pa.int32()),
                "total": pa.array(map(Decimal, values), pa.decimal128(38, 0)),
            })

    parts = rows.where(F.size("embedding") == length).select("embedding").mapInArrow(added, "i int, j int, total decimal(38,0)")
    totals = {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    count, sums = totals[-1, -1], [totals[-1, j] for j in range(length)]
    # Centred while all are integers; only the quotients are rounded.
    centred = np.array([[(count * totals[min(i, j), max(i, j)] - sums[i] * sums[j]) / count**2 for j in range(length)] for i in range(length)])
    variances, axes = np.linalg.eigh(centred)
    return Whitening(count, sums, axes[:, ::-1], np.maximum(variances[::-1], 0), float(np.trace(centred)))


def whiten(embeddings: DataFrame, by: Whitening, components: int = 8) -> DataFrame:
    """vec_id, `whitened` (the first components, as an array) and `deviation` of each vector that `fit_whitening` would take.

    `deviation` is the exact sum over all entries x of (n * x - S) ** 2, with n vectors and the
    entry's sum S over all of them; null beyond 38 digits. A component along which the vectors do
    not vary is null. Repeated rows and ids stay as they are.
    """
    length, count = len(by.sums), by.count
    middle = np.array([s // count for s in by.sums], np.int64)
    rest = np.array([s % count for s in by.sums], np.int64)
    components = min(components, length)
    varying = min(components, by.varying)
    turn = by.axes[:, :varying] / np.sqrt(by.variances[:varying])

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _integers(batch["embedding"]) - middle
            largest = int(np.abs(x).max())
            kind = np.int64 if length * largest * max(largest, count) < 1 << 62 else object
            squares, mixed = (x.astype(kind) ** 2).sum(1).astype(object), (x.astype(kind) @ rest.astype(kind)).astype(object)
            deviation = squares * count**2 - 2 * count * mixed + sum(int(r) ** 2 for r in rest)
            whitened = np.full((len(x), components), np.nan)
            whitened[:, :varying] = (x - rest / count) @ turn
            values = pa.array(whitened.ravel(), mask=np.isnan(whitened).ravel())
            yield pa.record_batch({
                "vec_id": batch["vec_id"],
                "deviation": pa.array([Decimal(d) if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)),
                "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * components, values),
            })

    same = _usable(embeddings).where(F.size("embedding") == length)
    kind = same.schema["vec_id"].dataType.simpleString()
    return same.mapInArrow(turned, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest difference between the covariance of the first `components` of `whitened` and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    entry = lambda i, j: F.covar_pop(F.col("whitened")[i], F.col("whitened")[j])
    return whitened.agg(F.array_max(F.array(*[F.abs(entry(i, j) - int(i == j)) for i, j in pairs]))).first()[0] if pairs else None


def whitening_report(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """A row for each vector and component: its value, and how well the whole is whitened.

    Columns: vec_id, component (from 1), n (number of vectors), deviation (see `whiten`; null if
    it does not fit in a long), whitened, explained (the component's share of the variance) and
    identity_error, measured over all whitened vectors. No vectors, no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    by = fit_whitening(embeddings)
    if by is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    rows = stored(whiten(embeddings, by, components))
    error = identity_error(rows, min(components, by.varying))
    each = rows.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(by.count).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, by.explained[:components]))[F.col("at")].alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
