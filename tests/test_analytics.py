"""Analysis jobs against their equivalent SQL on the sample tables and on the odd-row copy."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from finloom.operators import analytics as A
from finloom.plans import analytics_jobs as J
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (J.verified_customers, J.VERIFIED_CUSTOMERS_SQL),
    (J.high_income_customers, J.HIGH_INCOME_CUSTOMERS_SQL),
    (J.risky_customers, J.RISKY_CUSTOMERS_SQL),
    (J.loan_approval_rate, J.LOAN_APPROVAL_RATE_SQL),
    (J.loan_status_share, J.LOAN_STATUS_SHARE_SQL),
    (J.loan_total_income, J.LOAN_TOTAL_INCOME_SQL),
    (J.high_risk_audits, J.HIGH_RISK_AUDITS_SQL),
    (J.audit_risk_summary, J.AUDIT_RISK_SUMMARY_SQL),
    (J.risky_locations, J.RISKY_LOCATIONS_SQL),
    (J.audit_risk_score, J.AUDIT_RISK_SCORE_SQL),
    (J.account_stats, J.ACCOUNT_STATS_SQL),
    (J.ledger_totals, J.LEDGER_TOTALS_SQL),
    (J.active_account_entries, J.ACTIVE_ACCOUNT_ENTRIES_SQL),
    (J.account_dormancy, J.ACCOUNT_DORMANCY_SQL),
    (J.account_summary, J.ACCOUNT_SUMMARY_SQL),
    (J.high_value_entries, J.HIGH_VALUE_ENTRIES_SQL),
    (J.running_balance, J.RUNNING_BALANCE_SQL),
    (J.total_deposits, J.TOTAL_DEPOSITS_SQL),
    (J.large_withdrawals, J.LARGE_WITHDRAWALS_SQL),
    (J.symbol_history, J.SYMBOL_HISTORY_SQL),
    (J.slippage, J.SLIPPAGE_SQL),
    (J.fill_rate, J.FILL_RATE_SQL),
    (J.volume_by_symbol, J.VOLUME_BY_SYMBOL_SQL),
    (J.status_summary, J.STATUS_SUMMARY_SQL),
    (J.ledger_balance_drift, J.LEDGER_BALANCE_DRIFT_SQL),
    (J.market_symbol_quality, J.MARKET_SYMBOL_QUALITY_SQL),
    (J.order_message_latency, J.ORDER_MESSAGE_LATENCY_SQL),
    (J.trade_fill_by_hour, J.TRADE_FILL_BY_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_statement_summary(spark, request, folder):
    base = request.getfixturevalue(folder)
    out = J.statement_account_summary(spark, base)
    con = duck_for(base)
    assert_same(out.select("account_no", "money_out", "money_in"), con,
                J.STATEMENT_ACCOUNT_SUMS_SQL)
    admissible = {
        (acct, bal) for acct, bal in con.execute(
            "SELECT account_no, balance_amt FROM statement_lines s WHERE balance_amt IS NOT NULL "
            "AND txn_date = (SELECT max(txn_date) FROM statement_lines t WHERE "
            "t.account_no IS NOT DISTINCT FROM s.account_no AND t.balance_amt IS NOT NULL)"
        ).fetchall()}
    for row in out.collect():
        if row.last_balance is not None:
            assert (row.account_no, row.last_balance) in admissible


def test_account_dormancy_counts_days_to_the_given_date(spark):
    ledger = spark.createDataFrame(
        [("old", date(2024, 1, 1)), ("old", date(2024, 1, 1)), ("old", date(2024, 3, 1)),
         ("edge", date(2024, 1, 11)), ("closed", date(2024, 1, 1)), ("later", date(2024, 3, 1))],
        "account_id string, transaction_date date")
    accounts = spark.createDataFrame(
        [("old", "ACTIVE"), ("edge", "ACTIVE"), ("closed", "CLOSED"), ("later", "ACTIVE"), ("none", "ACTIVE")],
        "account_id string, account_status string")
    found = A.account_dormancy(ledger, accounts, date(2024, 1, 31), 20).collect()
    assert [tuple(r) for r in found] == [("old", date(2024, 1, 1), 30)]


def test_pct_change_brute_force(spark):
    rows = [("A", "2024-01-02", "10"), ("A", "2024-1-3", "11"), ("A", "2024-01-04", "n/a"),
            ("A", "2024-01-05", "12"), ("A", "2024-01-05", "12"), ("A", "05/01/2024", "9"),
            ("B", "2024-01-02", "0"), ("B", "2024-01-03", "5"), (" a", "2024-01-03", "7"),
            ("A", "2024-01-08", "6")]
    bars = spark.createDataFrame(
        [(s, d, "1", "1", "1", c, "1") for s, d, c in rows],
        "symbol string, date string, open string, high string, low string, close string, volume string")
    from finloom.operators.analytics import pct_change
    got = {(r.symbol, str(r.date)): r.pct_change for r in pct_change(bars).collect()}
    assert got[("A", "2024-01-02")] is None
    assert got[("A", "2024-01-03")] == pytest.approx(0.1)
    assert got[("A", "2024-01-04")] is None
    assert got[("A", "2024-01-05")] is None
    assert got[("A", "2024-01-08")] == pytest.approx(-0.5)
    assert got[("B", "2024-01-03")] is None
    assert got[(" a", "2024-01-03")] is None
    assert ("A", "None") not in got


def test_running_balance_hot_account_split(spark):
    """One account holding most rows gives the same balances however many slices it is cut into."""
    from finloom.operators.analytics import running_balance
    ledger = spark.range(0, 3000).select(
        F.format_string("LED%010d", F.col("id")).alias("entry_id"),
        F.when(F.col("id") % 10 < 8, F.lit("HOT")).otherwise(F.format_string("C%d", F.col("id") % 7))
        .alias("account_id"),
        F.when(F.col("id") % 2 == 0, (F.col("id") % 97) + 0.25).otherwise(0.0).alias("debit_amount"),
        F.when(F.col("id") % 2 == 1, (F.col("id") % 89) + 0.5).otherwise(0.0).alias("credit_amount"))
    ledger = ledger.unionByName(ledger.limit(5))
    accounts = ledger.select("account_id").distinct().withColumn("current_balance", F.lit(1000.01))
    got = sorted((r.entry_id, r.running_balance) for r in running_balance(ledger, accounts).collect())
    pdf = ledger.toPandas().sort_values("entry_id", kind="stable")
    pdf["flow"] = (pdf.credit_amount * 100).round().astype(int) - (pdf.debit_amount * 100).round().astype(int)
    pdf["bal"] = (100001 + pdf.groupby("account_id")["flow"].cumsum()) / 100
    expected = sorted(zip(pdf.entry_id, pdf.bal))
    assert len(got) == len(expected)
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert [round(g[1], 2) for g in got] == [round(e[1], 2) for e in expected]
