"""Series with their own lengths: each equals the common pipeline run with those lengths alone."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fxloom.operators import features as X
from fxloom.operators import indicators as I
from fxloom.operators import tuned as U
from fxloom.plans import datasets
from tests.frames import bars_frame, random_walk

OWN = {"EURUSD": (50, 14, 12, 26, 14, 20), "GBPUSD": (7, 5, 9, 4, 21, 33), "USDJPY": (90, 30, 3, 40, 5, 8), "NZDUSD": (2, 1, 1, 2, 1, 1)}


@pytest.fixture(scope="module")
def bars(spark):
    series = {(pair, "1hour"): random_walk(420, i, 150 if pair == "USDJPY" else 1.1) for i, pair in enumerate([*OWN, "AUDUSD", "USDCAD"])}
    return bars_frame(spark, series).cache()


@pytest.fixture(scope="module")
def lengths(spark):
    rows = [(pair, "1hour", *own) for pair, own in OWN.items()] + [("USDCAD", "1hour", 50, 14, 12, 26, 14, 2_000_000)]
    return spark.createDataFrame(rows, "pair string, timeframe string, " + ", ".join(f"{c} int" for c in U.LENGTHS))


def test_each_series_equals_the_common_pipeline_with_its_lengths(spark, bars, lengths, tmp_path):
    got = datasets.tuned_training_set(bars, lengths, str(tmp_path)).toPandas()
    assert set(got["pair"]) == set(OWN)
    for pair, (sma, rsi, fast, slow, stoch, win) in OWN.items():
        params = I.IndicatorParams(sma_len=sma, rsi_len=rsi, macd_fast=fast, macd_slow=slow, stoch_len=stoch)
        names = ["open", "high", "low", "close", "volume", *params.names()[:-1]]
        rows = X.labelled_rows(I.build_indicators(bars.filter(F.col("pair") == pair), params), win)
        scaled = X.scale_features(rows, X.scaler_fit(rows, names), names, "_x")
        want = X.chronological_tail(X.add_sequences(scaled, "_x", win)).orderBy("timestamp").toPandas()
        own = got[got["pair"] == pair].sort_values("timestamp").reset_index(drop=True)
        assert list(own["timestamp"]) == list(want["timestamp"]) and list(own["split"]) == list(want["split"])
        assert own["features"][0].tolist() == names
        for a, b in zip(own.itertuples(), want.itertuples()):
            assert (a.y_up, a.y_dn) == pytest.approx((b.y_up, b.y_dn))
            assert [v for x in a.seq for v in x] == pytest.approx([v for x in b.seq for v in x], rel=1e-7, abs=1e-7)
    counts = {r.pair: r.samples for r in spark.read.parquet(f"{tmp_path}/sample_counts").collect()}
    assert counts == {**got.groupby("pair").size().to_dict(), "AUDUSD": 0, "USDCAD": 0}


def test_small_blocks_change_nothing(bars, lengths):
    def rows(size):
        return U.tuned_indicators(bars, lengths, size).orderBy("pair", "position").toPandas()

    whole, cut = rows(10_000), rows(1)
    assert len(whole) == len(cut)
    for name in (*U.FEATURES, "atr", "position"):
        assert cut[name].tolist() == pytest.approx(whole[name].tolist(), rel=1e-9, abs=1e-9)


def test_only_complete_records_of_whole_numbers_count(spark):
    good = dict(zip(U.LENGTHS, (50, 14, 12, 26, 14, 20)))
    bodies = {"A": good, "B": {**good, "win": 20.5}, "C": {**good, "rsi_len": 0}, "D": {k: v for k, v in good.items() if k != "win"},
              "E": {**good, "sma_len": "50"}, "F": {**good, "win": 20.0}}
    rows = [(i, pair, "1hour", "indicators", None, json.dumps(body)) for i, (pair, body) in enumerate(bodies.items())]
    records = spark.createDataFrame(rows, "param_id long, pair string, timeframe string, stage string, written_at timestamp, body string")
    assert sorted(r.pair for r in U.series_lengths(records).collect()) == ["A", "F"]


def test_nothing_tuned_gives_no_rows(bars, lengths, tmp_path):
    assert datasets.tuned_training_set(bars, lengths.limit(0), str(tmp_path)).count() == 0


def test_sequences_of_each_class_are_made_once(bars, lengths, tmp_path):
    """The split needs no second pass over the sequences."""
    classes = {(own[-1] - 1).bit_length() for own in OWN.values()}
    plan = datasets.tuned_training_set(bars, lengths, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(") == len(classes)


def test_series_without_lengths_are_dropped_before_the_shuffle(spark, small):
    """Bars of series without lengths are never sorted out of repeats: the semi-join lies below the aggregate."""
    from fxloom.operators.tuned import of_known_series
    from fxloom.plans.series import clean_series

    lengths = spark.createDataFrame([("EURUSD", "1hour", 50)], "pair string, timeframe string, sma_len int")
    plan = of_known_series(clean_series(spark, small), lengths)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")
