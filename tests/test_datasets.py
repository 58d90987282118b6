"""What the training-data and threshold jobs leave in their run folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fxloom.plans import datasets as D
from fxloom.sources.sinks import dataset_dir, read_json_records


def newest_run(spark, kind, root):
    runs = os.path.join(dataset_dir(spark, kind, root), "runs")
    return max((os.path.join(runs, name) for name in os.listdir(runs)), key=os.path.getmtime)


def test_training_set_keeps_scaler_and_sample_counts(spark, small, monkeypatch):
    bars = D.read_table(spark, small, "bars")
    short = bars.limit(1).withColumn("pair", F.lit("SHORT"))
    monkeypatch.setattr(D, "read_table", lambda *args: bars.unionByName(short))
    got = D.build_training_set_job(spark, small).groupBy("pair", "timeframe").count().collect()
    run = newest_run(spark, "training_set", small)
    counts = {(r.pair, r.timeframe): r.samples for r in spark.read.parquet(f"{run}/sample_counts").collect()}
    assert {k: n for k, n in counts.items() if n} == {(r.pair, r.timeframe): r["count"] for r in got}
    assert [n for (pair, _), n in counts.items() if pair == "SHORT"] == [0]
    scaled = {(r.pair, r.timeframe) for r in spark.read.parquet(f"{run}/scaler").where("scale > 0").collect()}
    assert scaled >= {(r.pair, r.timeframe) for r in got}


def test_threshold_search_keeps_merged_records(spark, small):
    best = {(r.pair, r.timeframe): r for r in D.search_trading_params_job(spark, small).collect()}
    run = newest_run(spark, "trading_params", small)
    records = read_json_records(spark, f"{run}/params", "pair string, timeframe string, params map<string,double>").collect()
    assert len(records) == len(best) > 0
    earlier = {}
    for r in D.merge_params(D.read_table(spark, small, "series_params"), ("indicators", "architecture")).collect():
        earlier.setdefault((r.pair, r.timeframe), {})[r.param] = r.value
    assert set(earlier) & set(best)
    for r in records:
        b = best[r.pair, r.timeframe]
        assert r.params == earlier.get((r.pair, r.timeframe), {}) | {
            "take_profit": b.take_profit, "stop_loss": b.stop_loss, "buy_threshold": b.buy_threshold,
            "sell_threshold": b.sell_threshold, "sharpe_ratio": b.score}


def test_sequences_are_made_once(spark, small):
    """The split needs no second pass over the sequences, which are many times larger than the rows."""
    rows = D.cut_lineage(D.labelled(spark, small), "rows")
    made = D.training_set(rows, D.X.scaler_fit(rows))
    assert made._jdf.queryExecution().optimizedPlan().toString().count("collect_list(") == 1
    want = D.X.chronological_tail(D.X.add_sequences(rows.withColumn("_x", F.array("close")), "_x", D.WINDOW))
    key = ["pair", "timeframe", "timestamp", "split"]
    assert sorted(made.select(key).collect()) == sorted(want.select(key).collect())
