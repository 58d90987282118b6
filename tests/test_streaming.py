"""Streaming ingestion keeps the first-arrived complete bar, whatever the batch boundaries."""

from __future__ import annotations

import os
import tempfile

from fxloom.sources.tables import SCHEMAS
from fxloom.streaming.bar_stream import read_bar_stream, read_bar_table, start_bar_ingest

NAN = float("nan")
T0 = 1_704_067_200_000


def _bar(bar_id, t, close, pair="EURUSD"):
    return (bar_id, 1, pair, "15minute", None, 0, t, 1.0, 1.2, 0.9, close, 5.0, 3, None)


DELIVERIES = [
    [_bar(1, T0, NAN), _bar(2, T0 + 900_000, 1.1), _bar(3, T0, 1.05, pair="USDJPY")],
    [_bar(5, T0 + 900_000, 1.3), _bar(4, T0, 1.15)],
    [_bar(6, T0 + 1_800_000, 1.2), _bar(7, T0 + 900_000, 1.4)],
]


def _run(spark, folder: str, files_per_batch: int | None) -> list:
    table = os.path.join(folder, "table")
    query = start_bar_ingest(read_bar_stream(spark, os.path.join(folder, "in"), files_per_batch), table,
                             os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return sorted((r.pair, r.timestamp, r.close, r.bar_id) for r in read_bar_table(spark, table).collect())


def test_late_revisions_never_replace_the_first_complete_bar(spark, scratch):
    results = []
    for per_batch in (1, None):
        folder = tempfile.mkdtemp(prefix="stream-", dir=scratch)
        for i, rows in enumerate(DELIVERIES):
            spark.createDataFrame(rows, SCHEMAS["bars"]).coalesce(1).write.parquet(
                os.path.join(folder, "in", f"delivery={i}"))
        results.append(_run(spark, folder, per_batch))
    assert results[0] == results[1]
    got = {(p, b) for p, _, _, b in results[0]}
    assert got == {("EURUSD", 4), ("EURUSD", 2), ("EURUSD", 6), ("USDJPY", 3)}
