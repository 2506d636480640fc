"""Governance jobs over a landing folder: a map of personal data, and a ledger that is shared without ids.

``sensitive_data_sql`` states one table's part of the map in plain SQL; the tests compare the two.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finloom.operators import governance as G
from finloom.operators import warehouse as W
from finloom.plans.common import run_folder
from finloom.plans.warehouse_jobs import curated_schema, register_landing
from finloom.sources.tables import TABLE_NAMES, load

TAG_COMMENT = "personal data: "


def sensitive_data_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan every text column of the raw tables for personal data, and tag those that hold it in the catalog."""
    parts = [G.sensitive_columns(load(spark, base_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in TABLE_NAMES]
    found = reduce(DataFrame.unionAll, parts)
    rows = found.collect()  # one for each column
    schema = register_landing(spark, base_dir)
    for row in rows:
        if row.tag:
            W.comment_column(spark, W.qualified(schema, row.table_name), row.column_name, TAG_COMMENT + row.tag)
    return spark.createDataFrame(rows, found.schema)


def sensitive_data_sql(table: str, columns: list[str]) -> str:
    """The map of one table in plain SQL."""
    parts = [f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS filled, count(*) FILTER (v SIMILAR TO '[^@]+@[^@]+\\.[^@]+') AS email,
       count(*) FILTER (v SIMILAR TO '\\+[0-9]{{10,15}}') AS phone, count(*) FILTER (v SIMILAR TO '[A-Za-z]{{5}}[0-9]{{4}}[A-Za-z]') AS tax_id,
       count(*) FILTER (v SIMILAR TO '[0-9]{{9,18}}') AS long_number,
       CASE WHEN 2 * email > filled THEN 'email' WHEN 2 * phone > filled THEN 'phone' WHEN 2 * tax_id > filled THEN 'tax_id'
            WHEN 2 * long_number > filled THEN 'long_number' END AS tag
FROM (SELECT regexp_replace("{name}", '\\s', '', 'g') AS v FROM {table}) WHERE v <> ''""" for name in columns]
    return " UNION ALL ".join(parts)


def pseudonymised_ledger(spark: SparkSession, base_dir: str, key: bytes) -> DataFrame:
    """Write and return the shared ledger: account and customer ids become tokens under ``key``, and only dates, types and
    amounts are copied. A customer's token is null where the account is unknown."""
    owners = load(spark, base_dir, "accounts").select("account_id", F.col("customer_id").alias("customer_token"))
    entries = load(spark, base_dir, "ledger").select("account_id", "transaction_date", "transaction_type", "debit_amount", "credit_amount")
    rows = entries.join(owners, "account_id", "left").withColumnRenamed("account_id", "account_token")
    shared = G.with_tokens(rows, key, ["account_token", "customer_token"]).select(
        "account_token", "customer_token", "transaction_date", "transaction_type", "debit_amount", "credit_amount")
    schema = curated_schema(base_dir)
    W.ensure_schema(spark, schema)
    target = W.qualified(schema, "shared_ledger")
    shared.write.mode("overwrite").option("path", run_folder(spark, "warehouse", base_dir, "shared_ledger", uuid.uuid4().hex)).saveAsTable(target)
    return spark.table(target)
