"""Insight jobs over a landing folder: symbol risk, daily bars from quotes, customer segments and loan approvals.

The ``*_SQL`` constants state the same results in plain SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finloom.operators import customers as C
from finloom.operators import markets as M
from finloom.plans.common import hand_off_parquet, run_folder
from finloom.sources.tables import load

SEGMENT_FEATURES = ("annual_income", "credit_score", "account_balance")


def symbol_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volatility, beta against the equal-weighted market and largest drawdown of every symbol."""
    return M.symbol_risk(load(spark, base_dir, "bars"))


SYMBOL_RISK_SQL = r"""
WITH cells AS (
  SELECT upper(trim(symbol)) AS symbol, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
         try_cast(trim(high) AS DOUBLE) AS high, try_cast(trim(low) AS DOUBLE) AS low, try_cast(trim(close) AS DOUBLE) AS close
  FROM bars),
prices AS (
  SELECT symbol, date, avg(DISTINCT least(greatest(close, least(high, low)), greatest(high, low))) AS price
  FROM cells WHERE date IS NOT NULL AND isfinite(high) AND isfinite(low) AND isfinite(close) AND high > 0 AND low > 0 AND close > 0 GROUP BY ALL),
days AS (
  SELECT symbol, date, price / lag(price) OVER w - 1 AS change, 1 - price / max(price) OVER w AS drawdown
  FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY date)),
both_ways AS (SELECT *, CASE WHEN change IS NOT NULL THEN avg(change) OVER (PARTITION BY date) END AS market FROM days)
SELECT symbol, count(change) AS returns, stddev_samp(change) * sqrt(252) AS volatility,
       CASE WHEN var_samp(market) > 0 THEN covar_samp(change, market) / var_samp(market) END AS beta, max(drawdown) AS max_drawdown
FROM both_ways GROUP BY symbol
"""


def quote_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bar per symbol and day from the fetched minute quotes; a later fetch replaces the minutes fetched before."""
    return M.quote_bars(load(spark, base_dir, "quote_payloads"))


QUOTE_DAILY_BARS_SQL = """
WITH fetched AS (
  SELECT symbol, fetched_at, payload, payload->'$.chart.result[0].timestamp' AS times, payload->'$.chart.result[0].indicators.quote[0]' AS quotes
  FROM quote_payloads),
places AS (SELECT *, unnest(range(json_array_length(times)::BIGINT)) AS place FROM fetched),
cells AS (
  SELECT symbol, fetched_at, payload, place, to_timestamp((times->>('$[' || place || ']'))::BIGINT)::TIMESTAMP AS ts,
         (quotes->>('$.open[' || place || ']'))::DOUBLE AS open, (quotes->>('$.high[' || place || ']'))::DOUBLE AS high,
         (quotes->>('$.low[' || place || ']'))::DOUBLE AS low, (quotes->>('$.close[' || place || ']'))::DOUBLE AS close,
         coalesce((quotes->>('$.volume[' || place || ']'))::DOUBLE::BIGINT, 0) AS volume
  FROM places),
once AS (
  SELECT * FROM cells WHERE ts IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, payload DESC, place DESC) = 1)
SELECT symbol, ts::DATE AS date, arg_min(open, ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume)::BIGINT AS volume, count(*) AS minutes
FROM once GROUP BY ALL
"""


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five segments of customers with similar income, credit score and balance, numbered by income."""
    profiles = load(spark, base_dir, "kyc_profiles").select("customer_id", *SEGMENT_FEATURES)
    return C.customer_segments(profiles, SEGMENT_FEATURES)


def loan_approval_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance of approval of each past application, by models that never saw it, with their quality on every row.

    A model of all applications is saved with its preparation, for scoring new ones.
    """
    applications = load(spark, base_dir, "loan_applications")
    folder = run_folder(spark, "loans", base_dir)
    scored = hand_off_parquet(C.unseen_approvals(applications, "Loan_ID", "Loan_Status"), f"{folder}/scored")
    quality = C.rank_quality(scored)
    if quality is not None:
        C.fit_approvals(applications, "Loan_ID", "Loan_Status").save(f"{folder}/model/{uuid.uuid4().hex}")
    predicted = F.when(F.col("probability") >= 0.5, "Y").otherwise("N")
    return scored.select("Loan_ID", "actual", "probability", predicted.alias("predicted"), F.lit(quality).cast("double").alias("auc"))
