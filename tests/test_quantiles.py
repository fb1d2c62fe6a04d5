"""Exact quantiles against numpy. The values are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.operators.quantiles import exact_quantiles

SHARES = (0.0, 0.25, 0.5, 0.9, 1.0)


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 20_011])
@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_quantiles_match_numpy(spark, rows, accuracy):
    rng = np.random.default_rng(rows)
    data = {"a": rng.normal(size=rows), "b": rng.integers(0, 3, rows).astype(float), "c": np.where(rng.random(rows) < 0.4, np.nan, rng.exponential(size=rows))}
    table = [tuple(None if np.isnan(v) else float(v) for v in row) + (None,) for row in zip(*data.values())]
    got = exact_quantiles(spark.createDataFrame(table, "a double, b double, c double, d double"), ["a", "b", "c", "d"], SHARES, accuracy)
    for name, values in data.items():
        there = values[~np.isnan(values)]
        assert got[name] == (pytest.approx(np.quantile(there, SHARES).tolist()) if len(there) else [None] * 5)
    assert got["d"] == [None] * 5
