"""Keeping stored series up to date: only what is newer than a series' last bar is fetched, and appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.functions.columns import epoch_ms_to_timestamp
from fxloom.operators.bars import PRICES, VALUES
from fxloom.operators.ingest import PRICE_SOURCES
from fxloom.plans.fetching import VENDOR_FETCH_SQL, fetched_windows
from fxloom.plans.ingest import DECODED_SQL, INGEST_BARS_SQL, SERIES_OUT, ingested_series
from fxloom.session import bounded_broadcast
from fxloom.sources import vendor as V
from fxloom.sources.sinks import run_dir
from fxloom.sources.stages import Stage, StagedRun
from fxloom.sources.tables import read_table


def open_windows(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Request windows that can hold bars after the last one of their series in ``stored``, with its time ``last``.

    A series is known by its request's pair, trimmed and in upper case. All windows
    of a series that isn't stored are open.
    """
    newest = stored.groupBy(*SERIES).agg(F.max("timestamp").alias("last"))
    pair = F.upper(F.regexp_replace("pair", r"^\s+|\s+$", ""))
    windows = V.request_windows(requests).withColumn("pair", pair).join(bounded_broadcast(newest), list(SERIES), "left")
    return windows.filter(F.col("last").isNull() | (F.col("win_end") >= F.to_date("last"))).select(
        "request_id", "requested_at", *SERIES, "win_start", "win_end", "last")


def newer_bars(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """Bars with all prices that the vendor delivered for ``windows`` after each series' ``last`` one.

    Of bars at the same time the newest request's counts (the highest id, if two are
    as new), and of its bars the first delivered.
    """
    fetched = fetched_windows(windows, responses).filter(F.col("outcome") == "fetched")
    decoded = V.decode_results(fetched.select("request_id", "requested_at", *SERIES, "last", "win_start", "body"))
    bars = decoded.withColumn("timestamp", epoch_ms_to_timestamp("t")).withColumnsRenamed({v: k for k, v in PRICE_SOURCES.items()})
    bars = bars.dropna(subset=["timestamp", *PRICES]).filter(F.col("last").isNull() | (F.col("timestamp") > F.col("last")))
    order = F.struct("requested_at", "request_id", (-F.unix_date("win_start")).alias("earlier"), (-F.col("pos")).alias("first"))
    best = bars.groupBy(*SERIES, "timestamp").agg(F.max_by(F.struct(*VALUES, "request_id"), order).alias("bar"))
    return best.select(*SERIES, "timestamp", "bar.*")


def refresh(spark: SparkSession, root: str, path: str) -> StagedRun:
    """Start or resume a refresh at ``path``: the stored series are kept as they are, new bars go beside them."""
    def store(stage: Stage) -> None:
        stage.store("bars", ingested_series(spark, root))

    def append(stage: Stage) -> None:
        windows = open_windows(stage.read("stored/bars"), read_table(spark, root, "ingest_requests"))
        stage.store("bars", newer_bars(windows, read_table(spark, root, "fetch_responses")).select(*SERIES_OUT))

    run = StagedRun(spark, path)
    run.stage("stored", store)
    run.stage("vendor", append)
    return run


def refresh_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored bar, and the vendor's newer ones, with the ``source`` of each."""
    run = refresh(spark, root, run_dir(spark, "refresh", root))
    stored, new = [run.table(f"{source}/bars").withColumn("source", F.lit(source)) for source in ("stored", "vendor")]
    return stored.unionByName(new)


# Reference SQL (DuckDB) for the job above.
REFRESH_SERIES_SQL = f"""
WITH stored AS ({INGEST_BARS_SQL}),
fetched AS ({VENDOR_FETCH_SQL}),
newest AS (SELECT pair, timeframe, max(timestamp) AS last FROM stored GROUP BY ALL),
wanted AS (
  SELECT f.request_id, f.win_start, f.win_end, f.body, q.requested_at, q.timeframe,
         upper(regexp_replace(q.pair, '^\\s+|\\s+$', '', 'g')) AS pair
  FROM fetched f JOIN ingest_requests q USING (request_id) WHERE f.outcome = 'fetched'),
resp AS (SELECT w.*, n.last FROM wanted w LEFT JOIN newest n USING (pair, timeframe)
         WHERE n.last IS NULL OR w.win_end >= n.last::DATE),{DECODED_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pair, timeframe, epoch_ms(t)
                               ORDER BY requested_at DESC, request_id DESC, win_start, pos) AS rn
  FROM decoded
  WHERE t IS NOT NULL AND o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
    AND (last IS NULL OR epoch_ms(t) > last))
SELECT *, 'stored' AS source FROM stored
UNION ALL
SELECT pair, timeframe, epoch_ms(t) AS timestamp, o, h, l, c, v, request_id, 'vendor' FROM ranked WHERE rn = 1"""
