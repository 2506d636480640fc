"""Bring daily-bar feeds with headers of their own into one bar table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finloom.functions.columns import col
from finloom.functions.roles import ROLE_WORDS, bar_roles


def standard_bars(feed: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """``feed`` under the standard names symbol, date, open, high, low, close and volume, as text.

    Cells stay as they are; a role that no column plays is null throughout.
    """
    roles = bar_roles(feed.columns, mapping)
    return feed.select(*((col(roles[role]) if roles[role] else F.lit(None)).cast("string").alias(role) for role in ROLE_WORDS))


def append_feeds(spark: SparkSession, feeds: Iterable[tuple[str, Mapping[str, str] | None]], table: str) -> DataFrame:
    """Append each landed Parquet batch (its folder and the caller's mapping, if any) to the bar table in folder ``table``.

    Nothing is deduplicated. Returns the whole table.
    """
    for folder, mapping in feeds:
        standard_bars(spark.read.parquet(folder), mapping).write.mode("append").parquet(table)
    return spark.read.parquet(table)
