"""Exact quantiles from sketch brackets agree with NumPy's linear percentiles."""

from __future__ import annotations

import numpy as np
import pytest

from fxloom.operators.features import bracket_counts, exact_quantiles, quantile_brackets

PROBS = (0.25, 0.5, 0.75)


@pytest.fixture(scope="module")
def values(spark):
    # made-up groups: a long one with many ties, a small one, one row, a
    # constant group and NULLs that must be ignored
    rng = np.random.default_rng(7)
    groups = {
        "long": np.round(rng.normal(0, 1, 5000), 2).tolist(),
        "small": [3.0, 1.0, 2.0, 2.0, 10.0],
        "single": [4.5],
        "flat": [1.25] * 40,
    }
    rows = [("EURUSD", tf, "close", float(v)) for tf, vs in groups.items() for v in vs]
    rows += [("EURUSD", "small", "close", None), ("EURUSD", "single", "close", None)]
    df = spark.createDataFrame(rows, "pair string, timeframe string, feature string, value double")
    return df, groups


@pytest.mark.parametrize("accuracy", [100, 1_000_000])
def test_matches_numpy_percentiles(spark, values, accuracy):
    df, groups = values
    got = {r.timeframe: r.q for r in exact_quantiles(df, PROBS, accuracy=accuracy).collect()}
    assert set(got) == set(groups)
    for tf, vs in groups.items():
        want = np.percentile(np.array(vs), [p * 100 for p in PROBS], method="linear")
        assert np.allclose(got[tf], want, rtol=1e-12, atol=1e-12), (tf, got[tf], want)


def test_few_values_of_a_long_group_are_ranked(spark):
    data = spark.range(100_000).selectExpr("'EURUSD' AS pair", "rand(3) AS value")
    brackets = quantile_brackets(data, PROBS, ("pair",), "value", 20_000)
    counts = bracket_counts(data, brackets, ("pair",), "value", len(PROBS)).toPandas()
    assert len(counts) < 1000
    assert 70_000 < counts["_m"].sum() < 80_000
