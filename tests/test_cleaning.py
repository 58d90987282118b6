"""Cleaning, deduplication, positions, splits and request windows on small built rows."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom.operators import bars as B
from fxloom.operators.positions import SERIES_ROWS, chronological_split, with_positions
from tests.frames import bars_frame, random_walk

RAW_SCHEMA = T.StructType([
    T.StructField("bar_id", T.LongType()), T.StructField("pair", T.StringType()),
    T.StructField("timeframe", T.StringType()), T.StructField("t", T.LongType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])
T0 = 1_704_067_200_000  # 2024-01-01 00:00 UTC in epoch milliseconds
NAN = float("nan")


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_repeated_time_with_missing_volume(spark):
    df = raw(spark, [
        (1, "EURUSD", "15minute", T0, 1.1, 1.2, 1.0, 1.15, None),
        (2, "EURUSD", "15minute", T0, 1.1, 1.3, 1.0, 1.25, 10.0),
        (3, "EURUSD", "15minute", T0 + 900_000, 1.2, 1.3, 1.1, 1.2, NAN),
    ])
    clean = B.clean_bars(df).collect()
    assert [(r.bar_id, r.close) for r in clean] == [(2, 1.25)]
    kept = B.first_arrival(B.drop_null_ohlc(B.typed_bars(df))).orderBy("t").collect()
    assert [(r.bar_id, r.volume) for r in kept] == [(1, None), (3, None)]


def test_first_arrival_ignores_input_order(spark):
    rows = [(i, "USDJPY", "1hour", T0 + (i % 7) * 3_600_000, 150.0 + i, 151.0 + i, 149.0, 150.5, 1.0)
            for i in range(40)]
    a = B.clean_bars(raw(spark, rows)).toPandas().sort_values("t").reset_index(drop=True)
    b = B.clean_bars(raw(spark, rows[::-1]).repartition(5)).toPandas().sort_values("t").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    assert a["bar_id"].tolist() == list(range(7))


def test_dedup_values_treats_missing_as_equal(spark):
    ts = [datetime.datetime(2024, 1, 1, h) for h in range(4)]
    rows = [("EURUSD", "1hour", ts[0], 1.0, 1.1, 0.9, 1.05, None),
            ("EURUSD", "1hour", ts[1], 1.0, 1.1, 0.9, 1.05, None),
            ("EURUSD", "1hour", ts[2], 1.0, 1.1, 0.9, 1.05, 5.0),
            ("GBPUSD", "1hour", ts[3], 1.0, 1.1, 0.9, 1.05, None)]
    from tests.frames import BAR_SCHEMA
    out = B.dedup_values(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("pair", "timestamp").collect()
    assert [(r.pair, r.timestamp.hour) for r in out] == [("EURUSD", 0), ("EURUSD", 2), ("GBPUSD", 3)]


def test_forward_fill_across_days_matches_pandas(spark):
    walk = random_walk(300, seed=2)
    df = bars_frame(spark, {("EURUSD", "1hour"): walk}, step=datetime.timedelta(hours=1))
    holes = df.withColumn("_i", F.monotonically_increasing_id())
    holes = holes.select(*[F.when((F.hour("timestamp") % 5 == 1) | (F.dayofmonth("timestamp") == 3), None)
                           .otherwise(F.col(c)).alias(c) if c in B.VALUES else F.col(c) for c in df.columns])
    got = B.forward_fill(holes).toPandas().sort_values("timestamp").reset_index(drop=True)
    want = holes.toPandas().sort_values("timestamp").reset_index(drop=True)
    want[list(B.VALUES)] = want[list(B.VALUES)].ffill()
    pd.testing.assert_frame_equal(got[want.columns], want)


def test_leading_gap_stays_missing(spark):
    from tests.frames import BAR_SCHEMA
    rows = [("EURUSD", "1day", datetime.datetime(2024, 1, d), None, None, None, None, None) for d in (1, 2)]
    rows.append(("EURUSD", "1day", datetime.datetime(2024, 1, 3), 1.0, 1.0, 1.0, 1.0, 1.0))
    out = B.forward_fill(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("timestamp").collect()
    assert [r.close for r in out] == [None, None, 1.0]


def test_positions_span_day_buckets(spark):
    walk = random_walk(500, seed=4)
    df = bars_frame(spark, {("EURUSD", "5minute"): walk, ("AUDUSD", "5minute"): walk},
                    step=datetime.timedelta(minutes=5))
    pdf = with_positions(df).toPandas()
    for _, g in pdf.groupby("pair"):
        g = g.sort_values("timestamp")
        assert g["position"].tolist() == list(range(500))
        assert (g[SERIES_ROWS] == 500).all()


def test_chronological_split_is_the_last_fifth(spark):
    df = with_positions(bars_frame(spark, {("EURUSD", "1day"): random_walk(23, seed=1)},
                                   step=datetime.timedelta(days=1)))
    pdf = chronological_split(df).toPandas().sort_values("position")
    assert pdf["split"].tolist() == ["train"] * 18 + ["validation"] * 5


def test_holdout_cut_at_month_end(spark):
    from tests.frames import BAR_SCHEMA
    times = [datetime.datetime(2024, 2, 29, 10, 0), datetime.datetime(2024, 2, 29, 10, 15),
             datetime.datetime(2024, 5, 31, 10, 15)]
    df = spark.createDataFrame([("EURUSD", "15minute", t, 1.0, 1.0, 1.0, 1.0, 1.0) for t in times], BAR_SCHEMA)
    out = B.holdout_split(df, 3).orderBy("timestamp").collect()
    assert [r.split for r in out] == ["train", "holdout", "holdout"]
    assert {r.split for r in B.holdout_split(df, 0).collect()} == {"train"}


def test_resample_to_hours(spark):
    walk = random_walk(12, seed=9)
    df = bars_frame(spark, {("EURUSD", "15minute"): walk})
    out = B.resample(df).orderBy("bucket_start").toPandas()
    assert len(out) == 3
    first = out.iloc[0]
    assert first["open"] == walk["open"][0] and first["close"] == walk["close"][3]
    assert first["high"] == np.max(walk["high"][:4]) and first["low"] == np.min(walk["low"][:4])
    assert first["volume"] == np.sum(walk["volume"][:4]) and first["bar_count"] == 4
