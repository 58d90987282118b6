"""Vendor fetch jobs: what became of every request window, and which to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.functions.columns import nan_to_null
from fxloom.plans.ingest import DECODED_SQL, FETCH_WINDOWS_SQL
from fxloom.sources import vendor as V
from fxloom.sources.tables import read_table

WINDOW_KEY = ["request_id", "win_start"]
PRICES = ("open", "high", "low", "close")


def fetched_windows(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """``windows`` with the response that decided each: outcome, attempts, http_status and body, a fetched one's only."""
    answered = windows.join(V.deciding_responses(responses), WINDOW_KEY, "left")
    fetched = F.coalesce((F.col("http_status") == 200) & V.body_is_object("body"), F.lit(False))
    outcome = F.when(F.col("attempts").isNull(), "unanswered").when(fetched, "fetched").otherwise("failed")
    return (answered.withColumn("outcome", outcome).withColumn("attempts", F.coalesce("attempts", F.lit(0)))
            .withColumn("body", F.when(F.col("outcome") == "fetched", F.col("body"))))


def vendor_fetch_job(spark: SparkSession, root: str) -> DataFrame:
    """Every request window with the response that decided it, replayed from the recorded responses."""
    windows = V.request_windows(read_table(spark, root, "ingest_requests")).select("request_id", "win_start", "win_end")
    result = fetched_windows(windows, read_table(spark, root, "fetch_responses"))
    failed = (result.filter("outcome = 'failed'").groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("failed_windows")))
    return result.join(failed, "request_id", "left").select(
        *WINDOW_KEY, "win_end", "outcome", "attempts", "http_status", "body",
        F.coalesce("failed_windows", F.lit(0)).cast("long").alias("failed_windows"))


def refetch_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Request windows that delivered no bar with all four prices, with their last response's status."""
    pair = F.upper(F.regexp_replace("pair", r"^\s+|\s+$", "")).alias("pair")
    windows = V.request_windows(read_table(spark, root, "ingest_requests")).select(*WINDOW_KEY, "win_end", pair, "timeframe")
    responses = read_table(spark, root, "fetch_responses")
    decoded = V.decode_results(responses.filter("http_status = 200").select(*WINDOW_KEY, "body"))
    bars = read_table(spark, root, "bars").select(*WINDOW_KEY, *[nan_to_null(c).alias(c) for c in PRICES])
    delivered = (bars.dropna(subset=list(PRICES)).select(*WINDOW_KEY).distinct()
                 .unionByName(decoded.dropna(subset=["o", "h", "l", "c"]).select(*WINDOW_KEY).distinct()))
    last = responses.groupBy(*WINDOW_KEY).agg(F.max_by("http_status", "response_id").alias("last_status"))
    return windows.join(delivered, WINDOW_KEY, "left_anti").join(last, WINDOW_KEY, "left").select(
        *WINDOW_KEY, "win_end", "pair", "timeframe", "last_status")


# Reference SQL (DuckDB) for the jobs above.
VENDOR_FETCH_SQL = f"""
WITH windows AS ({FETCH_WINDOWS_SQL}),
tries AS (SELECT *, row_number() OVER (PARTITION BY request_id, win_start ORDER BY response_id) AS n FROM fetch_responses),
ends AS (
  SELECT request_id, win_start, coalesce(min(n) FILTER (WHERE http_status < 400), max(n)) AS attempts
  FROM tries WHERE n <= 5 GROUP BY ALL),
outcomes AS (
  SELECT w.request_id, w.win_start, w.win_end,
         CASE WHEN e.attempts IS NULL THEN 'unanswered'
              WHEN t.http_status = 200 AND t.body IS NOT NULL AND json_valid(t.body) AND json_type(t.body) = 'OBJECT'
              THEN 'fetched' ELSE 'failed' END AS outcome,
         coalesce(e.attempts, 0)::INTEGER AS attempts, t.http_status, t.body
  FROM windows w LEFT JOIN ends e USING (request_id, win_start)
  LEFT JOIN tries t ON t.request_id = e.request_id AND t.win_start = e.win_start AND t.n = e.attempts)
SELECT request_id, win_start, win_end, outcome, attempts, http_status, CASE WHEN outcome = 'fetched' THEN body END AS body,
       count(*) FILTER (WHERE outcome = 'failed') OVER (PARTITION BY request_id) AS failed_windows
FROM outcomes"""

REFETCH_PLAN_SQL = f"""
WITH windows AS ({FETCH_WINDOWS_SQL}),
resp AS (SELECT * FROM fetch_responses WHERE http_status = 200),{DECODED_SQL},
delivered AS (
  SELECT request_id, win_start FROM bars
  WHERE NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
  UNION SELECT request_id, win_start FROM decoded
  WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL),
latest AS (SELECT request_id, win_start, arg_max(http_status, response_id) AS last_status FROM fetch_responses GROUP BY ALL)
SELECT w.request_id, w.win_start, w.win_end, upper(regexp_replace(q.pair, '^\\s+|\\s+$', '', 'g')) AS pair, q.timeframe,
       l.last_status
FROM windows w JOIN ingest_requests q USING (request_id) LEFT JOIN latest l USING (request_id, win_start)
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.request_id = w.request_id AND d.win_start = w.win_start)"""
