"""Import of a tree of bar files: keys from paths as text, and faulty trees refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fxloom.sources.series_files import import_series_files, series_key
from tests.frames import bars_frame, random_walk


def _write(bars, tree, pair, timeframe, drop=()):
    rows = bars.withColumn("volume", F.when(F.col("open") > 1.1, F.col("volume"))).drop("pair", "timeframe", *drop)
    rows.coalesce(1).write.parquet(f"{tree}/{pair}/{timeframe}/{pair}_{timeframe}.parquet")


def test_bars_keep_their_values_and_get_their_paths_names(spark, tmp_path):
    bars, tree = bars_frame(spark, {("x", "y"): random_walk(30, 1)}), str(tmp_path / "tree")
    names = [("EURUSD", "15minute"), ("eurusd", "1day"), ("2024-01-01", "007"), ("A+b c%", "été=1")]
    for pair, timeframe in names:
        _write(bars, tree, pair, timeframe)
    got = import_series_files(spark, tree, str(tmp_path / "out"))
    assert got.columns == ["pair", "timeframe", "timestamp", "open", "high", "low", "close", "volume"]
    assert {(r.pair, r.timeframe): r["count"] for r in got.groupBy("pair", "timeframe").count().collect()} == dict.fromkeys(names, 30)
    own = got.filter(F.col("pair") == "007").union(got.filter(F.col("timeframe") == "007")).orderBy("timestamp").collect()
    want = bars.withColumn("volume", F.when(F.col("open") > 1.1, F.col("volume"))).orderBy("timestamp").collect()
    assert [tuple(r)[2:] for r in own] == [tuple(r)[2:] for r in want]
    assert any(r.volume is None for r in own)


@pytest.mark.parametrize("column", ["volume", "close", "timestamp"])
def test_a_file_without_a_column_fails_the_import(spark, tmp_path, column):
    bars, tree = bars_frame(spark, {("x", "y"): random_walk(5, 1)}), str(tmp_path / "tree")
    _write(bars, tree, "EURUSD", "1hour")
    _write(bars, tree, "GBPUSD", "1hour", drop=(column,))
    with pytest.raises(Exception, match=f"GBPUSD_1hour.parquet.* lacks the column {column}"):
        import_series_files(spark, tree, str(tmp_path / "out"))


def test_keys_of_paths(spark):
    paths = {"s3a://b/x/EURUSD/1hour/EURUSD_1hour.parquet": ("EURUSD", "1hour"), "file:/x/a%20b/1%2B/f.parquet/part-0.parquet": ("a b", "1+"), "EURUSD_1hour.parquet": None}
    rows = spark.createDataFrame([(p,) for p in paths], "path string").select("path", series_key(F.col("path")).alias("key")).collect()
    assert {r.path: r.key and tuple(r.key) for r in rows} == paths
