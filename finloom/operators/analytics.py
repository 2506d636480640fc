"""Financial analyses over accounts, ledger, statements, customers, loans, audits, bars and orders.

Each function takes the input tables as DataFrames and returns a DataFrame; thresholds are
parameters. Filters and projections reach the Parquet scan; aggregates combine map-side, so a key
holding a large share of the rows is reduced before the shuffle. Money sums are exact decimals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finloom.functions.columns import (
    money, money_sum, parse_number, parse_time_text, parse_ymd_date,
)
from finloom.operators.sequence import lag_within, running_sum_within
from finloom.streaming.messages import decode


# ---------------------------------------------------------------- customers
def verified_customers(kyc: DataFrame) -> DataFrame:
    """Profiles whose KYC status is exactly VERIFIED; every matching row is kept."""
    return kyc.where(F.col("kyc_status") == F.lit("VERIFIED"))


def high_income_customers(kyc: DataFrame, threshold: int = 1_000_000) -> DataFrame:
    return (kyc.where(F.col("annual_income") > F.lit(threshold))
            .select("customer_id", "first_name", "annual_income"))


def risky_customers(kyc: DataFrame, score_below: int = 650) -> DataFrame:
    """Credit score below the limit, or a credit default recorded as exactly ``yes``."""
    return kyc.where((F.col("credit_score") < F.lit(score_below))
                     | (F.col("credit_default") == F.lit("yes")))


# ---------------------------------------------------------------- loans
def loan_approval_rate(loans: DataFrame) -> DataFrame:
    approved = F.count_if(F.col("Loan_Status") == F.lit("Y"))
    return loans.agg(F.try_divide(approved * F.lit(100.0), F.count(F.lit(1)))
                     .alias("approval_rate_pct"))


def loan_status_share(loans: DataFrame) -> DataFrame:
    """Share of each status within its credit history; the pair table is small, so the window is."""
    pairs = (loans.where(F.col("Credit_History").isNotNull())
             .groupBy("Credit_History", "Loan_Status").agg(F.count(F.lit(1)).alias("n")))
    per_history = Window.partitionBy("Credit_History")
    return pairs.select("Credit_History", "Loan_Status",
                        (F.col("n") / F.sum("n").over(per_history)).alias("share"))


def loan_total_income(loans: DataFrame, threshold: int = 10_000) -> DataFrame:
    total = F.col("ApplicantIncome") + F.col("CoapplicantIncome")
    return (loans.select("Loan_ID", "ApplicantIncome", "CoapplicantIncome",
                         total.alias("TotalIncome"))
            .where(F.col("TotalIncome") > F.lit(threshold)))


# ---------------------------------------------------------------- audits
def high_risk_audits(audits: DataFrame) -> DataFrame:
    return audits.where(F.col("Risk") == F.lit(1))


def audit_risk_summary(audits: DataFrame) -> DataFrame:
    return audits.groupBy("Risk").agg(
        F.avg("Audit_Risk").alias("mean_audit_risk"),
        F.avg("Inherent_Risk").alias("mean_inherent_risk"),
        F.avg("CONTROL_RISK").alias("mean_control_risk"))


def risky_locations(audits: DataFrame, above: float = 0.5) -> DataFrame:
    return (audits.groupBy("LOCATION_ID").agg(F.avg("Risk").alias("mean_risk"))
            .where(F.col("mean_risk") > F.lit(above)))


def audit_risk_score(audits: DataFrame) -> DataFrame:
    """Inherent times control times detection risk; the recorded Audit_Risk is carried alongside."""
    score = F.col("Inherent_Risk") * F.col("CONTROL_RISK") * F.col("Detection_Risk")
    return audits.select("LOCATION_ID", "Inherent_Risk", "CONTROL_RISK", "Detection_Risk",
                         "Audit_Risk", score.alias("audit_risk_score"))


# ---------------------------------------------------------------- accounts and ledger
def _account_stats_columns():
    return [
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_if(F.col("account_status") == F.lit("ACTIVE")).alias("active_accounts"),
        money_sum(F.col("current_balance")).alias("total_balance"),
    ]


def account_stats(accounts: DataFrame) -> DataFrame:
    stats = accounts.agg(*_account_stats_columns())
    return stats.withColumn("avg_balance",
                            F.try_divide(F.col("total_balance"), F.col("total_accounts")))


def ledger_totals(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.count(F.lit(1)).alias("total_entries"),
                      money_sum(F.col("debit_amount")).alias("total_debits"),
                      money_sum(F.col("credit_amount")).alias("total_credits"))


def active_account_entries(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rows of ACTIVE accounts with the account's other columns.

    ``account_id`` is unique in accounts, so the join never multiplies rows. Adaptive execution
    broadcasts the filtered accounts when they are small and splits hot accounts otherwise.
    """
    side = (accounts.where(F.col("account_status") == F.lit("ACTIVE"))
            .withColumnRenamed("branch_code", "account_branch_code"))
    joined = ledger.join(side, on="account_id", how="inner")
    account_cols = [c for c in side.columns if c != "account_id"]
    return joined.select(*ledger.columns, *account_cols)


def account_dormancy(ledger: DataFrame, accounts: DataFrame, as_of: date, days: int) -> DataFrame:
    """ACTIVE accounts whose last ledger entry up to ``as_of`` is more than ``days`` days old.

    Later entries are ignored; accounts without an earlier one are left out. The ledger is reduced
    to one row per account before it meets the accounts.
    """
    last = (ledger.where(F.col("transaction_date") <= F.lit(as_of))
            .groupBy("account_id").agg(F.max("transaction_date").alias("last_entry_date"))
            .withColumn("days_since", F.date_diff(F.lit(as_of), F.col("last_entry_date")))
            .where(F.col("days_since") > F.lit(days)))
    return last.join(accounts.where(F.col("account_status") == F.lit("ACTIVE")), "account_id", "left_semi")


def account_summary(ledger: DataFrame) -> DataFrame:
    """Per account: money out, money in, and the balance of its greatest entry_id with a balance."""
    order_if_present = F.when(F.col("balance").isNotNull(), F.col("entry_id"))
    return ledger.groupBy("account_id").agg(
        money_sum(F.col("debit_amount")).alias("money_out"),
        money_sum(F.col("credit_amount")).alias("money_in"),
        F.max_by(F.col("balance"), order_if_present).alias("last_balance"))


def high_value_entries(ledger: DataFrame, threshold: float = 100_000) -> DataFrame:
    return ledger.where((F.col("debit_amount") > F.lit(threshold))
                        | (F.col("credit_amount") > F.lit(threshold)))


def running_balance(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening balance plus cumulative credits minus debits in entry_id order, exact in cents.

    The cumulative sum is split across tasks for busy accounts (see ``running_sum_within``); the
    opening balance is joined to the small per-slice offsets, which also drops entries whose
    account is unknown, so the ledger itself is never shuffled by account.
    """
    flows = ledger.select("entry_id", "account_id", "debit_amount", "credit_amount",
                          (money(F.col("credit_amount")) - money(F.col("debit_amount")))
                          .alias("__flow"))
    opening = accounts.select("account_id", money(F.col("current_balance")).alias("__open"))
    summed = running_sum_within(flows, ["account_id"], ["entry_id"], "__flow", "__cum",
                                initial=opening, initial_col="__open")
    balance = F.round(F.col("__cum"), 2).cast("double")
    return summed.select("entry_id", "account_id", "debit_amount", "credit_amount",
                         balance.alias("running_balance"))


def ledger_balance_drift(ledger: DataFrame, accounts: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per account: how many entries report a balance that differs from the recomputed running
    balance by more than ``tolerance``, the first such entry (entry_id order), and the largest
    absolute difference. Entries without a reported balance are not compared."""
    flows = ledger.select("entry_id", "account_id", "balance",
                          (money(F.col("credit_amount")) - money(F.col("debit_amount")))
                          .alias("__flow"))
    opening = accounts.select("account_id", money(F.col("current_balance")).alias("__open"))
    summed = running_sum_within(flows, ["account_id"], ["entry_id"], "__flow", "__cum",
                                initial=opening, initial_col="__open")
    drift = F.abs(F.col("balance") - F.col("__cum").cast("double"))
    off = drift > F.lit(tolerance)
    return summed.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("balance").alias("reported"),
        F.count_if(off).alias("mismatches"),
        F.min(F.when(off, F.col("entry_id"))).alias("first_mismatch_entry"),
        F.max(drift).alias("max_abs_drift"))


# ---------------------------------------------------------------- bank statements
def total_deposits(lines: DataFrame) -> DataFrame:
    return lines.agg(F.coalesce(money_sum(F.col("deposit_amt")), F.lit(0.0))
                     .alias("total_deposits"))


def large_withdrawals(lines: DataFrame, threshold: float = 100_000) -> DataFrame:
    return lines.where(F.col("withdrawal_amt") > F.lit(threshold))


def statement_account_summary(lines: DataFrame) -> DataFrame:
    """Per account: money out, money in (0 when none) and the latest-dated reported balance."""
    date_if_present = F.when(F.col("balance_amt").isNotNull(), F.col("txn_date"))
    return lines.groupBy("account_no").agg(
        F.coalesce(money_sum(F.col("withdrawal_amt")), F.lit(0.0)).alias("money_out"),
        F.coalesce(money_sum(F.col("deposit_amt")), F.lit(0.0)).alias("money_in"),
        F.max_by(F.col("balance_amt"), date_if_present).alias("last_balance"))


# ---------------------------------------------------------------- bars
def symbol_history(bars: DataFrame, symbol: str = "VRDX.XN") -> DataFrame:
    """One symbol's bars (exact text match), date parsed, other columns as landed."""
    return (bars.where(F.col("symbol") == F.lit(symbol))
            .select("symbol", parse_ymd_date(F.col("date")).alias("date"),
                    "open", "high", "low", "close", "volume"))


def pct_change(bars: DataFrame) -> DataFrame:
    """Fractional close-to-close return per symbol in date order; null on the first bar.

    Repeated whole rows are dropped and undated rows are left out. The lag is split across tasks
    for symbols holding many rows.
    """
    rows = (bars.dropDuplicates()
            .select("symbol", parse_ymd_date(F.col("date")).alias("date"),
                    parse_number(F.col("close")).alias("close"))
            .where(F.col("date").isNotNull()))
    lagged = lag_within(rows, ["symbol"], ["date", "close"], "close", "__prev")
    change = F.when(F.col("__prev") != F.lit(0.0), F.col("close") / F.col("__prev") - F.lit(1.0))
    return lagged.select("symbol", "date", "close", change.alias("pct_change"))


def symbol_quality(bars: DataFrame) -> DataFrame:
    """Per symbol (exact text) of the raw bars: rows, repeated whole rows, rows sharing a date,
    undated rows, unparseable closes, high below low and close outside [low, high]."""
    date = parse_ymd_date(F.col("date"))
    close, high, low = (parse_number(F.col(c)) for c in ("close", "high", "low"))
    per_symbol = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(date.isNull()).alias("undated"),
        F.count_if(close.isNull()).alias("bad_close"),
        F.count_if(high < low).alias("high_below_low"),
        F.count_if((close < low) | (close > high)).alias("close_outside_range"))
    copies = (bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("__n"))
              .groupBy(F.col("symbol").alias("__s1"))
              .agg(F.sum(F.col("__n") - F.lit(1)).alias("repeated_rows")))
    dated = (bars.select("symbol", date.alias("__d")).where("__d IS NOT NULL")
             .groupBy("symbol", "__d").agg(F.count(F.lit(1)).alias("__n"))
             .groupBy(F.col("symbol").alias("__s2"))
             .agg(F.sum(F.col("__n") - F.lit(1)).alias("repeated_dates")))
    joined = (per_symbol.join(copies, F.col("symbol").eqNullSafe(F.col("__s1")), "left")
              .join(dated, F.col("symbol").eqNullSafe(F.col("__s2")), "left"))
    return joined.select("symbol", "rows", F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows"),
                         F.coalesce("repeated_dates", F.lit(0)).alias("repeated_dates"),
                         "undated", "bad_close", "high_below_low", "close_outside_range")


def message_latency(messages: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per symbol and hour of the order time: decoded messages, how many arrived later than
    ``late_after_seconds`` after their order time, and the mean and largest delay in seconds.
    Malformed messages and messages without a readable time are left out; redeliveries count."""
    decoded = decode(messages).where("is_valid")
    order_ts = parse_time_text(F.col("order.timestamp"))
    delay = F.timestamp_diff("MICROSECOND", order_ts, F.col("event_ts")) / F.lit(1_000_000.0)
    rows = decoded.select(F.col("order.symbol").alias("symbol"), F.hour(order_ts).alias("hour"),
                          delay.alias("delay")).where(F.col("delay").isNotNull())
    return rows.groupBy("symbol", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay") > F.lit(late_after_seconds)).alias("late_messages"),
        F.avg("delay").alias("mean_delay_sec"), F.max("delay").alias("max_delay_sec"))


# ---------------------------------------------------------------- trade orders
def slippage(trades: DataFrame) -> DataFrame:
    """Execution minus order price per row, with the mean over all rows on every row.

    The mean is one number; it is computed first and attached as a literal.
    """
    diff = F.col("execution_price") - F.col("order_price")
    mean = trades.agg(F.avg(diff)).first()[0]
    return trades.select("order_id", "symbol", "order_price", "execution_price",
                         diff.alias("slippage"),
                         F.lit(mean).cast("double").alias("mean_slippage"))


def fill_rate(trades: DataFrame) -> DataFrame:
    filled = F.count_if(F.col("order_status") == F.lit("FILLED"))
    total = F.count(F.lit(1))
    return trades.agg(
        total.alias("total_orders"), filled.alias("filled_orders"),
        F.count_if(F.col("order_status") == F.lit("CANCELLED")).alias("cancelled_orders"),
        F.try_divide(filled * F.lit(100.0), total).alias("fill_rate_pct"))


def volume_by_symbol(trades: DataFrame) -> DataFrame:
    return trades.groupBy("symbol").agg(F.sum("volume").alias("total_volume"))


def fill_by_hour(trades: DataFrame) -> DataFrame:
    """Per symbol and hour of the order time, over distinct order rows: orders, FILLED orders,
    ordered and executed quantity, and the fill ratio (executed over ordered, null when nothing
    was ordered). Rows whose time does not parse are left out."""
    rows = trades.dropDuplicates().select(
        "symbol", F.hour(parse_time_text(F.col("timestamp"))).alias("hour"), "quantity",
        "executed_quantity", "order_status").where(F.col("hour").isNotNull())
    grouped = rows.groupBy("symbol", "hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == F.lit("FILLED")).alias("filled_orders"),
        F.sum("quantity").alias("ordered_quantity"),
        F.sum("executed_quantity").alias("executed_quantity"))
    ratio = F.try_divide(F.col("executed_quantity").cast("double"),
                         F.col("ordered_quantity").cast("double"))
    return grouped.withColumn("fill_ratio", F.when(F.col("ordered_quantity") != 0, ratio))


def status_summary(trades: DataFrame) -> DataFrame:
    """Orders and mean order price (2 places, half away from zero) per exact status text."""
    return (trades.groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.round(F.avg("order_price"), 2).alias("avg_order_price"))
            .orderBy(F.desc("order_count")))
