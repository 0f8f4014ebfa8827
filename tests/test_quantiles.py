"""Exact quantiles against NumPy, including groups larger than the sketch."""

import numpy as np
import pytest

from reelbase.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(3)
    vals = {"a": rng.integers(0, 50, 3000).astype(float),   # many repeats
            "b": rng.normal(size=500), "c": np.array([1.0, 2.0, 3.0, 10.0])}
    rows = [(g, float(v)) for g, arr in vals.items() for v in arr] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in exact_quantiles(df, "g", "x", [0.25, 0.5, 0.75], accuracy)
           .collect()}
    for g, arr in vals.items():
        want = np.quantile(arr, [0.25, 0.5, 0.75])
        assert got[g]["n"] == len(arr)
        assert [got[g][f"q{i}"] for i in range(3)] == pytest.approx(list(want))
    assert [got["c"]["q0"], got["c"]["q1"], got["c"]["q2"]] == [1.75, 2.5, 4.75]
