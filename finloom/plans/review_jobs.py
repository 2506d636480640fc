"""Review jobs over a landing folder: linked customers, wash trades, unusual withdrawals and monthly balances.

The ``*_SQL`` constants state the same results in plain SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finloom.operators import review as R
from finloom.operators.graph import linked_groups, shared_value_links
from finloom.sources.tables import load

IDENTITY_COLUMNS = ("pan", "aadhaar", "phone", "email")


def customer_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers registered under several ids: those that share a tax id, identity number, phone or email, directly or
    through others."""
    profiles = load(spark, base_dir, "kyc_profiles").select("customer_id", *IDENTITY_COLUMNS)
    plain = {name: F.nullif(F.lower(F.regexp_replace(name, r"(?U)\s", "")), F.lit("")) for name in IDENTITY_COLUMNS}
    groups = linked_groups(profiles.select(F.col("customer_id").alias("id")), shared_value_links(profiles, "customer_id", plain))
    return groups.select(F.col("id").alias("customer_id"), "group_id", "group_size")


CUSTOMER_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE held AS (
  SELECT DISTINCT customer_id, kind, lower(regexp_replace(value, '\s', '', 'g')) AS value
  FROM (SELECT customer_id, unnest(['pan', 'aadhaar', 'phone', 'email']) AS kind, unnest([pan, aadhaar, phone, email]) AS value FROM kyc_profiles)
  WHERE regexp_replace(value, '\s', '', 'g') <> ''),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM held a JOIN held b USING (kind, value)),
reached AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM kyc_profiles
  UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
"""


def wash_trade_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with which one trader bought and sold a symbol within five minutes at nearly the same price."""
    return R.wash_trades(load(spark, base_dir, "trade_orders"))


WASH_TRADE_SCREEN_SQL = """
WITH executed AS (
  SELECT *, try_strptime(execution_time, '%Y-%m-%d %H:%M:%S') AS at, execution_price::DECIMAL(30, 6) AS price FROM trade_orders
  WHERE order_status IN ('FILLED', 'PARTIAL') AND execution_price > 0)
SELECT b.trader_id, b.symbol, b.order_id AS buy_order_id, s.order_id AS sell_order_id, min(abs(date_diff('second', b.at, s.at))) AS seconds_apart
FROM executed b JOIN executed s ON b.trader_id = s.trader_id AND b.symbol = s.symbol AND b.side = 'BUY' AND s.side = 'SELL'
  AND abs(date_diff('second', b.at, s.at)) <= 300 AND abs(s.price - b.price) * 100 <= b.price
GROUP BY ALL
"""


def unusual_withdrawals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bank withdrawals far above what the same account withdrew in the 90 days before."""
    return R.unusual_withdrawals(load(spark, base_dir, "statement_lines"))


UNUSUAL_WITHDRAWALS_SQL = """
WITH taken AS (SELECT account_no, txn_date, withdrawal_amt FROM statement_lines WHERE withdrawal_amt IS NOT NULL),
known AS (
  SELECT *, count(*) OVER before AS history_count, avg(withdrawal_amt) OVER before AS history_mean,
         avg(withdrawal_amt) OVER before + 3 * stddev_samp(withdrawal_amt) OVER before AS threshold
  FROM taken WINDOW before AS (PARTITION BY account_no ORDER BY txn_date RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT * FROM known WHERE history_count >= 10 AND withdrawal_amt > threshold * (1 + 1e-9)
"""


def monthly_account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cash flow and balance of every account with ledger entries, quiet months included."""
    return R.monthly_balances(load(spark, base_dir, "ledger"), load(spark, base_dir, "accounts"))


MONTHLY_ACCOUNT_BALANCES_SQL = """
WITH once AS (SELECT DISTINCT ON (entry_id) * FROM ledger),
flows AS (
  SELECT account_id, date_trunc('month', transaction_date)::DATE AS month, count(*) AS entries, any_value(current_balance)::DECIMAL(38, 2) AS start,
         sum(credit_amount::DECIMAL(18, 2)) AS money_in, sum(debit_amount::DECIMAL(18, 2)) AS money_out
  FROM once JOIN accounts USING (account_id) GROUP BY ALL),
months AS (
  SELECT account_id, start, unnest(generate_series(min(month), (SELECT max(month) FROM flows), INTERVAL 1 MONTH))::DATE AS month
  FROM flows GROUP BY account_id, start),
filled AS (
  SELECT account_id, month, months.start, coalesce(entries, 0) AS entries, coalesce(money_in, 0) AS money_in, coalesce(money_out, 0) AS money_out
  FROM months LEFT JOIN flows USING (account_id, month)),
closed AS (SELECT *, start + sum(money_in - money_out) OVER (PARTITION BY account_id ORDER BY month) AS closing FROM filled)
SELECT account_id, month, entries, (closing - money_in + money_out)::DOUBLE AS opening_balance, money_in::DOUBLE AS money_in,
       money_out::DOUBLE AS money_out, closing::DOUBLE AS closing_balance
FROM closed
"""
