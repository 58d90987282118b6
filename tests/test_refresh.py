"""Refreshing stored series: which windows are asked for, and that a second refresh adds nothing."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from fxloom.plans.refresh import newer_bars, open_windows, refresh
from fxloom.sources.tables import read_table


def test_a_second_refresh_adds_nothing(spark, small, tmp_path):
    run = refresh(spark, small, str(tmp_path))
    stored = run.table("stored/bars").unionByName(run.table("vendor/bars"))
    assert run.table("vendor/bars").count() > 0
    windows = open_windows(stored, read_table(spark, small, "ingest_requests"))
    assert newer_bars(windows, read_table(spark, small, "fetch_responses")).isEmpty()
    # resuming a finished refresh reads no source table
    assert refresh(spark, "/no/such/tables", str(tmp_path)).table("vendor/bars").count() == run.table("vendor/bars").count()


def test_only_windows_that_can_hold_newer_bars_are_asked_for(spark):
    """Requests and stored bars are made up for the test."""
    day = datetime.date
    requests = spark.createDataFrame(
        [(1, " eurusd", "1hour", day(2024, 1, 1), day(2024, 3, 20)), (2, "USDJPY", "1hour", day(2024, 1, 1), day(2024, 1, 5))],
        "request_id long, pair string, timeframe string, start_date date, end_date date").withColumn("requested_at", F.lit(datetime.datetime(2024, 4, 1)))
    stored = spark.createDataFrame([("EURUSD", "1hour", datetime.datetime(2024, 3, 2, 5))], "pair string, timeframe string, timestamp timestamp_ntz")
    asked = {(r.pair, r.win_start) for r in open_windows(stored, requests).collect()}
    assert asked == {("EURUSD", day(2024, 2, 1)), ("EURUSD", day(2024, 3, 3)), ("USDJPY", day(2024, 1, 1))}
