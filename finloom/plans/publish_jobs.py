"""Publishing jobs: one read to many formats, partitioned layouts, statistics documents, and the
intraday bar load from quote documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finloom.operators import analytics as A
from finloom.operators import warehouse as W
from finloom.plans.common import run_folder, save_document
from finloom.plans.warehouse_jobs import curated_schema
from finloom.sources.files import read_table, write_csv, write_multi, write_partitioned
from finloom.sources.quotes import flatten_quotes
from finloom.sources.tables import load

PUBLISH_FORMATS = ("parquet", "orc", "json", "csv")
ROUND_TRIP_SCHEMA = T.StructType([
    T.StructField("format", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("columns_read", T.IntegerType()), T.StructField("same_values", T.BooleanType()),
])


def read_back(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    """Read a published copy with the source's column types."""
    if fmt == "csv":
        return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    copy = spark.read.format(fmt).load(path)
    return copy.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def multiset_fingerprint(df: DataFrame) -> tuple:
    """Row count plus two independent sums of 64-bit row hashes, in one pass with no shuffle.

    Equal multisets of rows (nulls and repeats included) give equal fingerprints; different ones
    collide with negligible probability. ``exceptAll`` would give the same answer with two full
    shuffles per comparison.
    """
    cols = [F.col(c) for c in df.columns]
    first = F.xxhash64(*cols).cast("decimal(38,0)")
    second = F.xxhash64(F.lit("finloom"), *cols).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)), F.sum(first), F.sum(second)).first()
    return tuple(row)


def format_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ledger from one read to Parquet, ORC, JSON lines and header CSV, then check each
    copy reads back with the same rows, columns and values."""
    ledger = load(spark, base_dir, "ledger")
    targets = [(fmt, run_folder(spark, "publish", base_dir, f"ledger_{fmt}")) for fmt in PUBLISH_FORMATS]
    write_multi(ledger, targets, mode="overwrite")
    expected = multiset_fingerprint(ledger)
    rows = []
    for fmt, path in targets:
        copy = read_back(spark, fmt, path, ledger.schema)
        raw_columns = len(spark.read.option("header", True).csv(path).columns) if fmt == "csv" \
            else len(spark.read.format(fmt).load(path).columns)
        found = multiset_fingerprint(copy)
        rows.append((fmt, found[0], raw_columns, found == expected))
    return spark.createDataFrame(rows, ROUND_TRIP_SCHEMA)


def partitioned_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish orders as Parquet with one folder per symbol; return rows per folder read back."""
    orders = load(spark, base_dir, "trade_orders")
    path = run_folder(spark, "publish", base_dir, "orders_by_symbol")
    write_partitioned(orders, path, ["symbol"], mode="overwrite")
    back = spark.read.schema(orders.schema).parquet(path)
    return back.groupBy("symbol").agg(F.count(F.lit(1)).alias("row_count"))


PARTITIONED_PUBLISH_SQL = "SELECT symbol, count(*) AS row_count FROM trade_orders GROUP BY symbol"


def ledger_stats_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account and ledger statistics as one row, also written as a JSON document."""
    accounts = A.account_stats(load(spark, base_dir, "accounts")).first().asDict()
    ledger = A.ledger_totals(load(spark, base_dir, "ledger")).first().asDict()
    save_document(spark, {"accounts": accounts, "ledger": ledger},
                   run_folder(spark, "publish", base_dir, "ledger_stats"))
    row = {**accounts, **ledger}
    schema = ("total_accounts bigint, active_accounts bigint, total_balance double, "
              "avg_balance double, total_entries bigint, total_debits double, total_credits double")
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(row[c] for c in cols)], schema)


LEDGER_STATS_REPORT_SQL = """
SELECT a.*, l.* FROM (
  SELECT count(*) AS total_accounts,
         count(*) FILTER (WHERE account_status = 'ACTIVE') AS active_accounts,
         sum(current_balance::DECIMAL(38,2))::DOUBLE AS total_balance,
         sum(current_balance::DECIMAL(38,2))::DOUBLE / count(*) AS avg_balance FROM accounts) a,
 (SELECT count(*) AS total_entries, sum(debit_amount::DECIMAL(38,2))::DOUBLE AS total_debits,
         sum(credit_amount::DECIMAL(38,2))::DOUBLE AS total_credits FROM ledger) l
"""


def quote_flatten_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten the quote documents into minute bars and append them to the intraday bar table."""
    bars = flatten_quotes(load(spark, base_dir, "quote_payloads"))
    schema = curated_schema(base_dir)
    W.ensure_schema(spark, schema)
    table = W.qualified(schema, "intraday_bars")
    writer = bars.write.mode("append")
    if not spark.catalog.tableExists(table):  # a table keeps the location it was created with
        writer = writer.option("path", run_folder(spark, "publish", base_dir, "intraday_bars"))
    writer.saveAsTable(table)
    return bars


QUOTE_FLATTEN_LOAD_SQL = """
WITH p AS (
  SELECT symbol, fetched_at,
         json_extract(payload, '$.chart.result[0]') AS r FROM quote_payloads),
z AS (
  SELECT symbol, fetched_at,
         unnest(json_extract(r, '$.timestamp')::BIGINT[]) AS epoch,
         unnest(json_extract(r, '$.indicators.quote[0].open')::DOUBLE[]) AS open,
         unnest(json_extract(r, '$.indicators.quote[0].high')::DOUBLE[]) AS high,
         unnest(json_extract(r, '$.indicators.quote[0].low')::DOUBLE[]) AS low,
         unnest(json_extract(r, '$.indicators.quote[0].close')::DOUBLE[]) AS close,
         unnest(json_extract(r, '$.indicators.quote[0].volume')::DOUBLE[]) AS volume
  FROM p WHERE r IS NOT NULL AND json_type(r) = 'OBJECT')
SELECT symbol, make_timestamp(epoch * 1000000) AS ts, open, high, low, close,
       coalesce(volume, 0)::BIGINT AS volume, fetched_at
FROM z WHERE close IS NOT NULL AND epoch IS NOT NULL
"""


def load_orders(spark: SparkSession, table: str, csv_path: str, schema: T.StructType, copy_path: str) -> DataFrame:
    """Load orders from their catalog table, or from a header CSV file where there is none, and keep a raw CSV copy.

    ``source`` tells where they came from: table or file. Raises an error if both are missing.
    """
    source = "table" if spark.catalog.tableExists(table) else "file"
    orders = read_table(spark, table, csv_path, schema=schema)
    write_csv(orders, copy_path)
    return orders.select(F.lit(source).alias("source"), *orders.columns)
