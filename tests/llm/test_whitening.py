"""Exact product sums and whitened embeddings against plain linear algebra, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from keyed_analytics.llm.whitening import product_sums, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("rows, size, most", [(1, 3, 5), (64, 2, 1), (130, 4, 300), (65, 2, 2 ** 61), (999, 7, 60)])
def test_product_sums_are_exact(rows, size, most):
    values = np.random.default_rng(rows).integers(-most, most, (rows, size))
    values[:, 0] = values[0, 0]
    exact = values.astype(object)
    sums, products = product_sums(values)
    assert sums == list(exact.sum(axis=0)) and (products == exact.T @ exact).all()


def test_whitened_vectors_by_plain_algebra(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    rows = [(i, [float(c) for c in v], "mine") for i, v in enumerate([*vectors, *vectors[:1].repeat(200, axis=0)])]
    odd = [(-1, None, ""), (-2, [1.0, None] + [0.0] * 4, ""), (-3, [float("nan")] * 6, ""), (-4, [float("-inf")] * 6, ""), (-5, [], ""), (-6, [1.0], "")]
    found = {r["vec_id"]: r for r in whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()}
    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    variances, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(found) == list(range(500))
    for i, row in found.items():
        at = x[i if i < 300 else 0]
        assert row["n"] == len(fit) and row["identity_error"] < 1e-9
        assert row["deviation"] == sum((len(fit) * int(c) - int(s)) ** 2 for c, s in zip(at, fit.sum(axis=0)))
        for k, part in enumerate(row["whitened"]):
            value = (at - fit.mean(axis=0)) @ components[:, -1 - k] / np.sqrt(variances[-1 - k])
            assert part["component"] == k + 1 and abs(part["value"]) == pytest.approx(abs(value), abs=1e-9)
            assert part["explained"] == pytest.approx(variances[-1 - k] / variances.sum())


def test_flat_huge_and_missing_vectors(spark):
    table = lambda rows: spark.createDataFrame([(i, v, "") for i, v in enumerate(rows)], SCHEMA)
    assert whiten(table([])).count() == whiten(table([None, [None]])).count() == 0
    line = whiten(table([[0.0, 1.0, 2.0], [1.0, 1.0, 2.0], [1.0, 1.0, 2.0]])).collect()
    assert [[c["value"] for c in r["whitened"]] for r in line if r["vec_id"]] == [[pytest.approx(line[1]["whitened"][0]["value"]), None, None]] * 2
    assert [c["value"] for c in whiten(table([[5.0, 5.0]])).first()["whitened"]] == [None, None]
    assert whiten(table([[1e30, 0.0], [-1e30, 1.0]])).count() == 2
