"""Screens for fraud and market-abuse review, and balances over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finloom.functions.columns import money, second_time

# ---------------------------------------------------------------- trades
def wash_trades(trades: DataFrame, seconds: int = 300, percent: int = 1) -> DataFrame:
    """Pairs of a buy and a sell in which one trader traded a symbol with at most ``seconds`` between them, at prices
    at most ``percent`` of the buy's price apart.

    Only executed orders count (FILLED or PARTIAL, with a price and a real execution time). Time is cut into spans of
    ``seconds``, and a buy meets the sells of its own span and of the two beside it: a busy trader's orders are never all
    paired, and spread over many tasks. Prices are compared as decimals. ``seconds_apart`` is the least of a pair.
    """
    at = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), second_time(F.col("execution_time")))
    executed = (trades.where(F.col("order_status").isin("FILLED", "PARTIAL") & (F.col("execution_price") > 0) & F.col("side").isin("BUY", "SELL"))
                .select("trader_id", "symbol", "side", "order_id", at.alias("at"), F.col("execution_price").try_cast("decimal(30,12)").alias("price"))
                .where("at IS NOT NULL AND price IS NOT NULL").distinct())
    span = F.floor(F.col("at") / seconds)
    buys = executed.where("side = 'BUY'").select("trader_id", "symbol", F.explode(F.sequence(span - 1, span + 1)).alias("span"),
                                                 F.col("order_id").alias("buy_order_id"), F.col("at").alias("bought"), F.col("price").alias("paid"))
    sells = executed.where("side = 'SELL'").select("trader_id", "symbol", span.alias("span"),
                                                   F.col("order_id").alias("sell_order_id"), F.col("at").alias("sold"), F.col("price").alias("got"))
    apart = F.abs(F.col("sold") - F.col("bought"))
    near = (apart <= seconds) & (F.abs(F.col("got") - F.col("paid")) * 100 <= F.col("paid") * percent)
    return (buys.join(sells, ["trader_id", "symbol", "span"]).where(near)
            .groupBy("trader_id", "symbol", "buy_order_id", "sell_order_id").agg(F.min(apart).alias("seconds_apart")))


# ---------------------------------------------------------------- bank statements
def unusual_withdrawals(lines: DataFrame, days: int = 90, at_least: int = 10, deviations: float = 3.0) -> DataFrame:
    """Withdrawals above the mean of the same account's withdrawals in the ``days`` before by more than ``deviations``
    sample standard deviations; those of the same day are no history. Needs ``at_least`` earlier withdrawals.

    The history is summed by account and day first, so the moving window runs over days and the lines of a busy account
    stay spread over tasks. Amounts are taken from the account's mean before they are squared, which keeps the
    deviation exact for large, similar amounts; what exceeds the threshold only by rounding isn't flagged.
    """
    taken = lines.where("withdrawal_amt IS NOT NULL").select("account_no", "txn_date", "withdrawal_amt")
    centres = taken.groupBy("account_no").agg(F.avg("withdrawal_amt").alias("centre"))
    off = F.col("withdrawal_amt") - F.col("centre")
    daily = (taken.join(centres, "account_no").groupBy("account_no", "txn_date", "centre")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(off).alias("s"), F.sum(off * off).alias("q")))
    before = Window.partitionBy("account_no").orderBy(F.unix_date("txn_date")).rangeBetween(-days, -1)
    n, s, q = (F.sum(name).over(before) for name in ("n", "s", "q"))
    history = (daily.select("account_no", "txn_date", "centre", n.alias("n"), s.alias("s"), q.alias("q")).where(F.col("n") >= max(2, at_least)))
    spread = F.sqrt(F.greatest((F.col("q") - F.col("s") * F.col("s") / F.col("n")) / (F.col("n") - 1), F.lit(0.0)))
    history = history.withColumn("history_mean", F.col("centre") + F.col("s") / F.col("n")).withColumn("threshold", F.col("history_mean") + deviations * spread)
    above = F.col("withdrawal_amt") - F.col("threshold") > 1e-9 * F.greatest(F.abs("threshold"), F.lit(1.0))
    return (taken.join(history, ["account_no", "txn_date"]).where(above)
            .select("account_no", "txn_date", "withdrawal_amt", F.col("n").alias("history_count"), "history_mean", "threshold"))


# ---------------------------------------------------------------- accounts and ledger
def monthly_balances(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Entries, money in and out and balances per account and month, from the account's first entry to the last month
    that any account has entries in; balances carry over months without entries.

    Entries posted twice (equal ``entry_id``) count once and unknown accounts are left out. Only monthly sums meet the
    calendar and the balances, which are exact decimals until the end.
    """
    once = ledger.select("entry_id", "account_id", "transaction_date", "credit_amount", "debit_amount").dropDuplicates(["entry_id"])
    month = F.trunc("transaction_date", "month")
    flows = once.groupBy("account_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum(money(F.col("credit_amount"))).alias("money_in"), F.sum(money(F.col("debit_amount"))).alias("money_out"))
    flows = flows.join(accounts.select("account_id", money(F.col("current_balance")).alias("start")), "account_id")
    last = flows.agg(F.max("month").alias("last"))  # a single row
    calendar = (flows.groupBy("account_id", "start").agg(F.min("month").alias("first")).crossJoin(F.broadcast(last))
                .select("account_id", "start", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    zero = F.lit(0).cast("decimal(38,2)")
    rows = calendar.join(flows.drop("start"), ["account_id", "month"], "left").select(
        "account_id", "month", "start", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("money_in", zero).alias("money_in"), F.coalesce("money_out", zero).alias("money_out"))
    net = F.col("money_in") - F.col("money_out")
    closing = F.col("start") + F.sum(net).over(Window.partitionBy("account_id").orderBy("month"))
    rows = rows.withColumn("closing", closing)
    return rows.select("account_id", "month", "entries", (F.col("closing") - net).cast("double").alias("opening_balance"),
                       F.col("money_in").cast("double").alias("money_in"), F.col("money_out").cast("double").alias("money_out"),
                       F.col("closing").cast("double").alias("closing_balance"))
