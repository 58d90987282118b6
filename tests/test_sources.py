"""Sources and sinks: the parallel fetcher, JSON records, trade CSVs and checked Parquet."""

from __future__ import annotations

import datetime
import json
import math
import os
import tempfile

from fxloom.sources.sinks import (
    TRADE_CSV_SCHEMA, read_json_records, read_trade_csv, write_json_records, write_parquet_checked,
    write_trade_csv)
from fxloom.sources.tables import read_table


def test_json_records_round_trip(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(prefix="json-", dir=scratch), "metrics")
    df = spark.createDataFrame([("EURUSD", "1hour", 1.5, float("inf"), None)],
                               "pair string, timeframe string, sharpe_ratio double, profit_factor double, "
                               "win_rate double")
    write_json_records(df, path)
    back = read_json_records(spark, path, df.schema).collect()[0]
    assert back.sharpe_ratio == 1.5 and math.isinf(back.profit_factor) and back.win_rate is None
    indented = os.path.join(os.path.dirname(path), "params.json")
    with open(indented, "w") as fh:
        fh.write('{\n  "pair": "EURUSD",\n  "win": 30\n}\n')
    rec = read_json_records(spark, indented, "pair string, win int", multi_line=True).collect()
    assert [(r.pair, r.win) for r in rec] == [("EURUSD", 30)]


def test_trade_csv_round_trip(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir=scratch), "trades")
    t0 = datetime.datetime(2024, 1, 1)
    rows = [(i, t0 + datetime.timedelta(hours=i), "buy" if i % 2 else "sell", float(i) - 2.5, 1 + i % 2)
            for i in range(10)]
    df = spark.createDataFrame(rows, TRADE_CSV_SCHEMA)
    write_trade_csv(df, path)
    back = sorted(tuple(r) for r in read_trade_csv(spark, path).select(*TRADE_CSV_SCHEMA.fieldNames()).collect())
    assert back == sorted(rows)
    with open(os.path.join(path, "run_id=1", sorted(os.listdir(os.path.join(path, "run_id=1")))[-1])) as fh:
        assert fh.readline().strip() == "trade_id,timestamp,side,pnl"


def test_checked_parquet_counts_rows(spark, scratch, small):
    path = os.path.join(tempfile.mkdtemp(prefix="pq-", dir=scratch), "instruments")
    inst = read_table(spark, small, "instruments")
    assert write_parquet_checked(inst, path) == inst.count()
