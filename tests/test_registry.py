"""Parameter merging, version retention and champion promotion."""

from __future__ import annotations

import datetime

from fxloom.operators import registry as R

RUN_SCHEMA = ("run_id bigint, pair string, timeframe string, artifact string, version string, slot string, "
              "created_at timestamp_ntz, metrics string")
DAY = datetime.datetime(2024, 6, 1)


def runs(spark, rows):
    return spark.createDataFrame(rows, RUN_SCHEMA)


def test_retention_keeps_the_newest_stamp_only(spark):
    df = runs(spark, [
        (1, "EURUSD", "1hour", "scaler", "20240101000000", "candidate", DAY, None),
        (2, "EURUSD", "1hour", "scaler", "20240102000000", "candidate", DAY, None),
        (3, "EURUSD", "1hour", "scaler", "20240103000000", "candidate", DAY, None),
        (4, "EURUSD", "1hour", "scaler", "latest", "candidate", DAY, None),
        (5, "EURUSD", "1hour", "forecaster", "20240104-000000", "candidate", DAY, None),
        (6, "GBPUSD", "1hour", "scaler", "20230101000000", "candidate", DAY, None),
    ])
    got = {r.run_id: r.action for r in R.version_retention(df).collect()}
    assert got == {1: "expire", 2: "expire", 3: "keep", 6: "keep"}
