"""Size guards: broadcasts only for sides checked small, trial grids only under their bound."""

from __future__ import annotations

import pytest

from fxloom.operators.trading import trial_grid
from fxloom.session import bounded_broadcast


def _join_plan(spark, side) -> str:
    big = spark.range(1000).withColumnRenamed("id", "k")
    return big.join(side, "k")._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        side = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _join_plan(spark, bounded_broadcast(side, max_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_side_keeps_the_shuffled_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        side = spark.range(11).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" not in _join_plan(spark, bounded_broadcast(side, max_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_trial_grid_refuses_tables_over_its_bound(spark):
    trials = spark.createDataFrame(
        [(i, 1.0, 1.0, 0.5, 0.5) for i in range(5)],
        "trial_id long, take_profit double, stop_loss double, buy_threshold double, sell_threshold double")
    assert [t["trial_id"] for t in trial_grid(trials, max_trials=5)] == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError):
        trial_grid(trials, max_trials=4)
