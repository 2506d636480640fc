"""Analysis jobs over a landing folder of raw tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from ``base_dir`` and returns the
result DataFrame. The ``*_SQL`` constants state the same results in plain SQL over the raw tables
(registered as views under their own names); the tests compare the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finloom.operators import analytics as A
from finloom.sources.tables import load


def verified_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.verified_customers(load(spark, base_dir, "kyc_profiles"))


VERIFIED_CUSTOMERS_SQL = "SELECT * FROM kyc_profiles WHERE kyc_status = 'VERIFIED'"


def high_income_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.high_income_customers(load(spark, base_dir, "kyc_profiles"))


HIGH_INCOME_CUSTOMERS_SQL = """
SELECT customer_id, first_name, annual_income FROM kyc_profiles WHERE annual_income > 1000000
"""


def risky_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.risky_customers(load(spark, base_dir, "kyc_profiles"))


RISKY_CUSTOMERS_SQL = """
SELECT * FROM kyc_profiles WHERE credit_score < 650 OR credit_default = 'yes'
"""


def loan_approval_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.loan_approval_rate(load(spark, base_dir, "loan_applications"))


LOAN_APPROVAL_RATE_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE Loan_Status = 'Y') / count(*) AS approval_rate_pct
FROM loan_applications
"""


def loan_status_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.loan_status_share(load(spark, base_dir, "loan_applications"))


LOAN_STATUS_SHARE_SQL = """
SELECT Credit_History, Loan_Status,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY Credit_History) AS share
FROM loan_applications WHERE Credit_History IS NOT NULL
GROUP BY Credit_History, Loan_Status
"""


def loan_total_income(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.loan_total_income(load(spark, base_dir, "loan_applications"))


LOAN_TOTAL_INCOME_SQL = """
SELECT Loan_ID, ApplicantIncome, CoapplicantIncome,
       ApplicantIncome + CoapplicantIncome AS TotalIncome
FROM loan_applications WHERE ApplicantIncome + CoapplicantIncome > 10000
"""


def high_risk_audits(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.high_risk_audits(load(spark, base_dir, "audit_risk"))


HIGH_RISK_AUDITS_SQL = "SELECT * FROM audit_risk WHERE Risk = 1"


def audit_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.audit_risk_summary(load(spark, base_dir, "audit_risk"))


AUDIT_RISK_SUMMARY_SQL = """
SELECT Risk, avg(Audit_Risk) AS mean_audit_risk, avg(Inherent_Risk) AS mean_inherent_risk,
       avg(CONTROL_RISK) AS mean_control_risk
FROM audit_risk GROUP BY Risk
"""


def risky_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.risky_locations(load(spark, base_dir, "audit_risk"))


RISKY_LOCATIONS_SQL = """
SELECT LOCATION_ID, avg(Risk) AS mean_risk FROM audit_risk GROUP BY LOCATION_ID
HAVING avg(Risk) > 0.5
"""


def audit_risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.audit_risk_score(load(spark, base_dir, "audit_risk"))


AUDIT_RISK_SCORE_SQL = """
SELECT LOCATION_ID, Inherent_Risk, CONTROL_RISK, Detection_Risk, Audit_Risk,
       Inherent_Risk * CONTROL_RISK * Detection_Risk AS audit_risk_score
FROM audit_risk
"""


def account_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.account_stats(load(spark, base_dir, "accounts"))


ACCOUNT_STATS_SQL = """
SELECT count(*) AS total_accounts,
       count(*) FILTER (WHERE account_status = 'ACTIVE') AS active_accounts,
       sum(current_balance::DECIMAL(38,2))::DOUBLE AS total_balance,
       sum(current_balance::DECIMAL(38,2))::DOUBLE / count(*) AS avg_balance
FROM accounts
"""


def ledger_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.ledger_totals(load(spark, base_dir, "ledger"))


LEDGER_TOTALS_SQL = """
SELECT count(*) AS total_entries,
       sum(debit_amount::DECIMAL(38,2))::DOUBLE AS total_debits,
       sum(credit_amount::DECIMAL(38,2))::DOUBLE AS total_credits
FROM ledger
"""


def active_account_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.active_account_entries(load(spark, base_dir, "ledger"),
                                    load(spark, base_dir, "accounts"))


ACTIVE_ACCOUNT_ENTRIES_SQL = """
SELECT l.*, a.account_number, a.customer_id, a.account_type, a.account_status, a.opening_date,
       a.branch_code AS account_branch_code, a.currency, a.current_balance, a.available_balance,
       a.overdraft_limit, a.interest_rate, a.last_transaction_date
FROM ledger l JOIN accounts a ON l.account_id = a.account_id
WHERE a.account_status = 'ACTIVE'
"""


def account_dormancy(spark: SparkSession, base_dir: str, as_of: date = date(2024, 12, 31),
                     days: int = 30) -> DataFrame:
    return A.account_dormancy(load(spark, base_dir, "ledger"), load(spark, base_dir, "accounts"),
                              as_of, days)


ACCOUNT_DORMANCY_SQL = """
SELECT account_id, max(transaction_date) AS last_entry_date,
       CAST(DATE '2024-12-31' - max(transaction_date) AS INTEGER) AS days_since
FROM ledger
WHERE transaction_date <= DATE '2024-12-31'
  AND account_id IN (SELECT account_id FROM accounts WHERE account_status = 'ACTIVE')
GROUP BY account_id
HAVING DATE '2024-12-31' - max(transaction_date) > 30
"""


def account_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.account_summary(load(spark, base_dir, "ledger"))


ACCOUNT_SUMMARY_SQL = """
SELECT account_id,
       sum(debit_amount::DECIMAL(38,2))::DOUBLE AS money_out,
       sum(credit_amount::DECIMAL(38,2))::DOUBLE AS money_in,
       arg_max(balance, entry_id) FILTER (WHERE balance IS NOT NULL) AS last_balance
FROM ledger GROUP BY account_id
"""


def high_value_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.high_value_entries(load(spark, base_dir, "ledger"))


HIGH_VALUE_ENTRIES_SQL = """
SELECT * FROM ledger WHERE debit_amount > 100000 OR credit_amount > 100000
"""


def running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.running_balance(load(spark, base_dir, "ledger"), load(spark, base_dir, "accounts"))


RUNNING_BALANCE_SQL = """
SELECT l.entry_id, l.account_id, l.debit_amount, l.credit_amount,
       round(a.current_balance::DECIMAL(38,2)
             + sum(l.credit_amount::DECIMAL(38,2) - l.debit_amount::DECIMAL(38,2)) OVER (
                 PARTITION BY l.account_id ORDER BY l.entry_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)::DOUBLE AS running_balance
FROM ledger l JOIN accounts a ON l.account_id = a.account_id
"""


def ledger_balance_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose reported ledger balances depart from the recomputed running balance."""
    return A.ledger_balance_drift(load(spark, base_dir, "ledger"), load(spark, base_dir, "accounts"))


LEDGER_BALANCE_DRIFT_SQL = """
WITH r AS (
  SELECT l.entry_id, l.account_id, l.balance,
         (a.current_balance::DECIMAL(38,2)
          + sum(l.credit_amount::DECIMAL(38,2) - l.debit_amount::DECIMAL(38,2)) OVER (
              PARTITION BY l.account_id ORDER BY l.entry_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS cum
  FROM ledger l JOIN accounts a ON l.account_id = a.account_id)
SELECT account_id, count(*) AS entries, count(balance) AS reported,
       count(*) FILTER (WHERE abs(balance - cum) > 0.005) AS mismatches,
       min(entry_id) FILTER (WHERE abs(balance - cum) > 0.005) AS first_mismatch_entry,
       max(abs(balance - cum)) AS max_abs_drift
FROM r GROUP BY account_id
"""


def market_symbol_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-symbol quality counts of the raw daily bars, to see which feeds need attention."""
    return A.symbol_quality(load(spark, base_dir, "bars"))


_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{_NUM}') THEN trim({c})::DOUBLE END"


MARKET_SYMBOL_QUALITY_SQL = f"""
WITH b AS (SELECT *, try_strptime(date, '%Y-%m-%d')::DATE AS d, {_num('close')} AS c,
                  {_num('high')} AS h, {_num('low')} AS l FROM bars),
s AS (SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE d IS NULL) AS undated,
             count(*) FILTER (WHERE c IS NULL) AS bad_close,
             count(*) FILTER (WHERE h < l) AS high_below_low,
             count(*) FILTER (WHERE c < l OR c > h) AS close_outside_range
      FROM b GROUP BY symbol),
r AS (SELECT symbol, sum(n - 1) AS repeated_rows
      FROM (SELECT symbol, count(*) AS n FROM bars
            GROUP BY symbol, date, open, high, low, close, volume) GROUP BY symbol),
k AS (SELECT symbol, sum(n - 1) AS repeated_dates
      FROM (SELECT symbol, d, count(*) AS n FROM b WHERE d IS NOT NULL GROUP BY symbol, d)
      GROUP BY symbol)
SELECT s.symbol, rows, coalesce(repeated_rows, 0)::BIGINT AS repeated_rows,
       coalesce(repeated_dates, 0)::BIGINT AS repeated_dates, undated, bad_close, high_below_low,
       close_outside_range
FROM s LEFT JOIN r ON s.symbol IS NOT DISTINCT FROM r.symbol
       LEFT JOIN k ON s.symbol IS NOT DISTINCT FROM k.symbol
"""


def order_message_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late order messages arrive after their order time, per symbol and hour."""
    return A.message_latency(load(spark, base_dir, "order_messages"))


ORDER_MESSAGE_LATENCY_SQL = """
WITH m AS (
  SELECT json_extract_string(value, '$.symbol') AS symbol,
         try_strptime(json_extract_string(value, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS ts,
         event_ts
  FROM order_messages WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
d AS (SELECT symbol, hour(ts) AS hour,
             (epoch_us(event_ts) - epoch_us(ts)) / 1000000.0 AS delay FROM m WHERE ts IS NOT NULL)
SELECT symbol, hour::INT AS hour, count(*) AS messages,
       count(*) FILTER (WHERE delay > 600) AS late_messages,
       avg(delay) AS mean_delay_sec, max(delay) AS max_delay_sec
FROM d GROUP BY symbol, hour
"""


def total_deposits(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.total_deposits(load(spark, base_dir, "statement_lines"))


TOTAL_DEPOSITS_SQL = """
SELECT coalesce(sum(deposit_amt::DECIMAL(38,2))::DOUBLE, 0.0) AS total_deposits
FROM statement_lines
"""


def large_withdrawals(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.large_withdrawals(load(spark, base_dir, "statement_lines"))


LARGE_WITHDRAWALS_SQL = "SELECT * FROM statement_lines WHERE withdrawal_amt > 100000"


def statement_account_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.statement_account_summary(load(spark, base_dir, "statement_lines"))


# The latest-dated balance is open when several lines share that date, so the SQL
# states only the sums; tests check last_balance against the set of admissible values.
STATEMENT_ACCOUNT_SUMS_SQL = """
SELECT account_no,
       coalesce(sum(withdrawal_amt::DECIMAL(38,2))::DOUBLE, 0.0) AS money_out,
       coalesce(sum(deposit_amt::DECIMAL(38,2))::DOUBLE, 0.0) AS money_in
FROM statement_lines GROUP BY account_no
"""


def symbol_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.symbol_history(load(spark, base_dir, "bars"))


SYMBOL_HISTORY_SQL = """
SELECT symbol, try_strptime(date, '%Y-%m-%d')::DATE AS date, open, high, low, close, volume
FROM bars WHERE symbol = 'VRDX.XN'
"""


def pct_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.pct_change(load(spark, base_dir, "bars"))


def slippage(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.slippage(load(spark, base_dir, "trade_orders"))


SLIPPAGE_SQL = """
SELECT order_id, symbol, order_price, execution_price,
       execution_price - order_price AS slippage,
       avg(execution_price - order_price) OVER () AS mean_slippage
FROM trade_orders
"""


def fill_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.fill_rate(load(spark, base_dir, "trade_orders"))


FILL_RATE_SQL = """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'FILLED') AS filled_orders,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_orders,
       100.0 * count(*) FILTER (WHERE order_status = 'FILLED') / count(*) AS fill_rate_pct
FROM trade_orders
"""


def volume_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.volume_by_symbol(load(spark, base_dir, "trade_orders"))


VOLUME_BY_SYMBOL_SQL = """
SELECT symbol, sum(volume)::BIGINT AS total_volume FROM trade_orders GROUP BY symbol
"""


def trade_fill_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """When liquidity is thin: fills per symbol and trading hour."""
    return A.fill_by_hour(load(spark, base_dir, "trade_orders"))


TRADE_FILL_BY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT * FROM trade_orders),
t AS (SELECT symbol, hour(coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'),
                                   try_strptime(timestamp, '%Y-%m-%d %H:%M'),
                                   try_strptime(timestamp, '%Y/%m/%d %H:%M:%S'),
                                   try_strptime(timestamp, '%Y/%m/%d %H:%M'))) AS hour,
             quantity, executed_quantity, order_status FROM d)
SELECT symbol, hour::INT AS hour, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'FILLED') AS filled_orders,
       sum(quantity)::BIGINT AS ordered_quantity, sum(executed_quantity)::BIGINT AS executed_quantity,
       CASE WHEN sum(quantity) <> 0 THEN sum(executed_quantity)::DOUBLE / sum(quantity)::DOUBLE END
         AS fill_ratio
FROM t WHERE hour IS NOT NULL GROUP BY symbol, hour
"""


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.status_summary(load(spark, base_dir, "trade_orders"))


STATUS_SUMMARY_SQL = """
SELECT order_status, count(*) AS order_count, round(avg(order_price), 2) AS avg_order_price
FROM trade_orders GROUP BY order_status ORDER BY order_count DESC
"""
