"""Buying and selling pressure from the order message stream: quantities per symbol and window of order time.

A topic delivers messages late, out of order and more than once. Every batch therefore keeps a digest of each message
that it counted, by day of the order time, and a later batch looks up its own messages in the days that they belong to.
Nothing is dropped for coming after newer messages, as a watermark would do; only a message's own delay counts. Sums are
stored per batch, and a batch that is replayed after a failure replaces its own earlier attempt.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finloom.functions.columns import second_time
from finloom.streaming.ingest import handle_new_files
from finloom.streaming.messages import TOPIC_SCHEMA, decode

WINDOW_SCHEMA = "symbol string, window_start timestamp_ntz, orders long, buy_quantity long, sell_quantity long"


def countable(messages: DataFrame, late_hours: int) -> DataFrame:
    """``digest``, ``symbol``, ``side``, ``quantity`` and ``at`` of valid messages that came in time, one for each text."""
    rows = decode(messages).where("is_valid").select(
        F.unhex(F.sha2("value", 256)).alias("digest"), "event_ts", "order.symbol", "order.side", "order.quantity",
        second_time(F.col("order.timestamp")).alias("at"))
    in_time = F.col("event_ts") <= F.col("at") + F.expr(f"INTERVAL {int(late_hours)} HOURS")
    return rows.where(F.col("symbol").isNotNull() & F.col("side").isin("BUY", "SELL") & in_time).drop("event_ts").dropDuplicates(["digest"])


def window_sums(messages: DataFrame, minutes: int) -> DataFrame:
    quantity = F.coalesce("quantity", F.lit(0))
    return messages.groupBy("symbol", F.window("at", f"{minutes} minutes")["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.when(F.col("side") == "BUY", quantity).otherwise(0)).alias("buy_quantity"),
        F.sum(F.when(F.col("side") == "SELL", quantity).otherwise(0)).alias("sell_quantity"))


def order_flow(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str, file_glob: str | None = None,
               minutes: int = 5, late_hours: int = 24, max_files_per_batch: int | None = None) -> DataFrame:
    """Count the messages landed since the last run and return all windows so far."""
    counted, sums = f"{out_path}/counted", f"{out_path}/sums"

    def count(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        rows = countable(batch, late_hours).withColumn("day", F.to_date("at"))
        try:
            seen = session.read.parquet(counted).where(F.col("batch") < number)
        except AnalysisException:
            seen = None
        if seen is not None:  # both sides hold the day, so only files of the batch's days are read
            rows = rows.join(seen.select("day", "digest"), ["day", "digest"], "left_anti")
        here = f"{counted}/batch={number}"
        rows.write.mode("overwrite").partitionBy("day").parquet(here)
        written = session.read.schema(rows.schema).parquet(here)
        window_sums(written, minutes).write.mode("overwrite").parquet(f"{sums}/batch={number}")

    handle_new_files(spark, source_dir, TOPIC_SCHEMA, checkpoint, count, file_glob=file_glob, max_files_per_batch=max_files_per_batch)
    try:
        parts = spark.read.parquet(sums)
    except AnalysisException:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    return parts.groupBy("symbol", "window_start").agg(*(F.sum(name).alias(name) for name in ("orders", "buy_quantity", "sell_quantity")))
