"""Locate the raw tables of a landing folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables a landing folder holds, by the name each is stored and registered under.
TABLE_NAMES = ("bars", "trade_orders", "order_messages", "quote_payloads", "accounts", "ledger",
               "kyc_profiles", "statement_lines", "loan_applications", "audit_risk")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
