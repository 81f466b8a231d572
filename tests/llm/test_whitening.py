"""Whitened vectors against sums by plain integers and the definition of whitening."""

import numpy as np
import pytest
from conftest import data_dir

from shoplens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation int, whitened string"


def integers(row):
    return [int(np.floor(1024 * float(np.float32(c)))) + 100_000 for c in row]


def check(rows, embeddings):
    """Every column of the report by plain integers and by what whitening promises."""
    x = [integers(e) for _, e in embeddings]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(found) == n * min(8, len(sums))
    for (vec_id, _), row in zip(embeddings, x, strict=True):
        assert found[vec_id, 1].deviation == sum((n * a - s) ** 2 for a, s in zip(row, sums, strict=True))
    centred = np.array(x, float) - np.array(sums) / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    white = np.array([[found[i, k + 1].whitened for k in range(min(8, len(sums)))] for i, _ in embeddings])
    assert np.allclose(white.T @ white / n, np.eye(white.shape[1]), atol=1e-6)
    for k in range(white.shape[1]):
        # A component's covariance with the vectors is the eigenvector times the root of its value.
        axis = centred.T @ white[:, k] / n / np.sqrt(values[k])
        assert np.allclose(covariance @ axis, values[k] * axis, atol=1e-6 * values[0]) and abs(np.linalg.norm(axis) - 1) < 1e-6
        assert all(abs(found[i, k + 1].explained - values[k] / values.sum()) < 1e-6 for i, _ in embeddings)
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_vectors(spark, folder):
    table = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet")
    whole = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    check(whitening.whitening_report(table).collect(), whole)


def test_odd_vectors_and_columns(spark):
    rng = np.random.default_rng(3)
    good = [(i, [float(np.float32(c)) for c in rng.normal(size=3) * (1, 30, 5000)]) for i in range(40)]
    bad = [(50, None), (51, [1.0, None, 2.0]), (52, [float("nan"), 1.0, 2.0]), (53, [float("inf"), 1.0, 2.0]), (54, []), (55, [1.0]), (56, [1e30, 1.0, 1.0])]
    rows = spark.createDataFrame([(i, e, 7, "x") for i, e in good + bad], SCHEMA)
    check(whitening.whitening_report(rows.repartition(5)).collect(), good)


def test_vectors_that_do_not_vary(spark):
    make = lambda *rows: whitening.whitening_report(spark.createDataFrame([(i, e, 1, "x") for i, e in rows], SCHEMA)).collect()
    assert make() == [] and make((1, None)) == []
    same = {(r.vec_id, r.component, r.deviation, r.whitened, r.explained) for r in make((None, [0.5, 0.5]), (1, [0.5, 0.5]))}
    assert same == {(i, k, 0, None, 0.0) for i in (None, 1) for k in (1, 2)}
    first, second = [r for r in make((1, [0.0, 0.5]), (2, [1.0, 0.5])) if r.vec_id == 1]
    assert abs(first.whitened) == pytest.approx(1) and first.explained == pytest.approx(1) and second.whitened is None


def test_products_of_wide_columns():
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(-(1 << 40), 1 << 40, 300), rng.integers(0, 3, 300), np.full(300, 9)])
    sums, products = whitening.cross_products(x)
    plain = [[int(v) for v in column] for column in x.T]
    assert sums.tolist() == [sum(c) for c in plain]
    assert products.tolist() == [[sum(a * b for a, b in zip(c, d, strict=True)) for d in plain] for c in plain]
