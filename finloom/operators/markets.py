"""Risk figures per symbol from daily bars, and daily bars from fetched minute quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finloom.functions.columns import parse_number, parse_ymd_date
from finloom.sources.quotes import flatten_quotes

TRADING_DAYS = 252  # a year
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def symbol_risk(bars: DataFrame) -> DataFrame:
    """Per symbol: number of daily returns, their annualised volatility, beta against the equal-weighted market and the
    largest drawdown.

    Bars without a real date or without prices above 0 don't count, and a close outside its day's range takes the nearer
    bound. Rows shrink to one per symbol and day before anything is ordered, so the windows hold no more than a symbol's days.
    """
    cells = bars.select(F.upper(F.trim("symbol")).alias("symbol"), F.when(F.col("date").rlike(DATE_PATTERN), parse_ymd_date(F.col("date"))).alias("date"),
                        *(parse_number(F.col(name)).alias(name) for name in ("high", "low", "close")))
    real = cells.where("date IS NOT NULL AND high > 0 AND low > 0 AND close > 0")
    within = F.least(F.greatest("close", F.least("high", "low")), F.greatest("high", "low"))
    prices = real.select("symbol", "date", within.alias("close")).distinct().groupBy("symbol", "date").agg(F.avg("close").alias("price"))
    by_date = Window.partitionBy("symbol").orderBy("date")
    days = prices.select("symbol", "date", (F.col("price") / F.lag("price").over(by_date) - 1).alias("change"),
                         (1 - F.col("price") / F.max("price").over(by_date)).alias("drawdown"))
    market = days.groupBy("date").agg(F.avg("change").alias("market"))
    moved = F.when(F.col("change").isNotNull(), F.col("market"))
    spread = F.var_samp(moved)
    return days.join(market, "date").groupBy("symbol").agg(
        F.count("change").alias("returns"), (F.stddev_samp("change") * F.sqrt(F.lit(TRADING_DAYS))).alias("volatility"),
        F.when(spread > 0, F.covar_samp("change", moved) / spread).alias("beta"), F.max("drawdown").alias("max_drawdown"))


def quote_bars(payloads: DataFrame) -> DataFrame:
    """One bar per symbol and day from fetched quote documents; of a minute fetched more than once, the last fetch counts.

    Fetches of the same time are told apart by their documents' text, and repeats within a document by their place, so loading
    anything again, or in another order, changes nothing.
    """
    version = F.dense_rank().over(Window.partitionBy("symbol", "fetched_at").orderBy("payload"))
    minutes = flatten_quotes(payloads.withColumn("version", version), carry=("symbol", "fetched_at", "version"), position="place")
    values = F.struct("open", "high", "low", "close", "volume")
    once = minutes.groupBy("symbol", "ts").agg(F.max_by(values, F.struct("fetched_at", "version", "place")).alias("bar")).select("symbol", "ts", "bar.*")
    first = F.when(F.col("open").isNotNull(), F.col("ts"))
    return once.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.min_by("open", first).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("minutes"))
