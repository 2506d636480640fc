"""Review jobs and landed batches: against SQL on the sample and odd-row tables, and on small cases."""

from __future__ import annotations

import json
import random
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from finloom.operators.graph import linked_groups, shared_value_links
from finloom.operators.merge import current_rows, merge_batch
from finloom.operators.review import monthly_balances, unusual_withdrawals, wash_trades
from finloom.streaming.messages import is_json_object


# ---------------------------------------------------------------- merging batches
def test_batches_in_any_cut_and_order_give_the_same_table(spark, tmp_path):
    rng = random.Random(1)
    rows = [(f"k{rng.randrange(60)}", rng.choice([None, *range(9)]), rng.choice("abc")) for _ in range(400)]
    expected = {}
    for key, number, name in rows:
        best = expected.get(key)
        if best is None or (-1 if number is None else number, name) > (-1 if best[0] is None else best[0], best[1]):
            expected[key] = (number, name)
    for trial, size in enumerate((400, 90, 33)):
        rng.shuffle(rows)
        batches = [rows[k:k + size] for k in range(0, len(rows), size)]
        path = str(tmp_path / str(trial))
        for number, batch in enumerate([*batches, batches[0]]):  # the first batch lands again
            merge_batch(spark.createDataFrame(batch, "key string, number int, name string"), path, number, ["key"], ["number", "name"], buckets=8)
        assert {r.key: (r.number, r.name) for r in current_rows(spark, path).collect()} == expected


def test_a_replayed_batch_replaces_its_own_attempt(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "key int, state int"
    merge_batch(spark.createDataFrame([(k, 1) for k in range(50)], schema), path, 0, ["key"], ["state"])
    before = sorted(current_rows(spark, path).select("key", "state").collect())
    merge_batch(spark.createDataFrame([(3, 9)], schema), path, 1, ["key"], ["state"])
    merge_batch(spark.createDataFrame([(3, 2)], schema), path, 1, ["key"], ["state"])
    after = sorted(current_rows(spark, path).select("key", "state").collect())
    assert [tuple(r) for r in after] == [(k, 2 if k == 3 else s) for k, s in before]


def land(spark, rows, schema, folder: Path, table: str, name: str):
    """Put ``rows`` as one more file into the folder of a table."""
    target = folder / f"{table}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    made = folder / f"made-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(made))
    shutil.copy(next(made.glob("part-*")), target / f"{name}.parquet")


# ---------------------------------------------------------------- order flow
def message(offset, at, side="BUY", quantity=5, delay=1, symbol="AAA", **more):
    """A made-up order message."""
    value = json.dumps({"order_id": str(offset), "symbol": symbol, "timestamp": at.strftime("%Y-%m-%d %H:%M:%S"), "side": side, "quantity": quantity} | more)
    return ("orders", 0, offset, at + timedelta(minutes=delay), None, value)


def test_only_whole_json_objects_are_valid(spark):
    good = ['{"a":1}', ' {"a":{"b":[1]}} ', "{}", '{"a":null}']
    bad = ["{'a':1}", '{"a":1} trailing', '{"a":1}}', '{"a":1}]', '{"a":1},{"a":2}', '{"a":1},"b":{}', "[1]", "1", "", '{"a":', "null", None]
    found = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert [r.t for r in found if r.ok] == good


# ---------------------------------------------------------------- linked customers
def test_long_chains_and_a_value_shared_by_many(spark):
    chain = [(f"c{k:04d}", f"p{k // 2}", f"m{(k + 1) // 2}") for k in range(1000)]
    crowd = [(f"x{k:04d}", "one phone", None) for k in range(3000)]
    rows = spark.createDataFrame(chain + crowd + crowd[:5] + [("alone", None, None)], "id string, phone string, mail string")
    links = shared_value_links(rows, "id", {"phone": F.col("phone"), "mail": F.col("mail")})
    assert links.count() == 999 + 2999
    groups = linked_groups(rows.select("id"), links).groupBy("group_id", "group_size").count().collect()
    assert sorted(map(tuple, groups)) == [("alone", 1, 1), ("c0000", 1000, 1000), ("x0000", 3000, 3000)]


# ---------------------------------------------------------------- wash trades
def test_wash_trades_at_the_limits(spark):
    schema = "trader_id string, symbol string, side string, order_id string, order_status string, execution_price double, execution_time string"
    buy = ("t", "s", "BUY", "b", "FILLED", 100.0, "2024-07-01 10:00:00")
    sells = [("t", "s", "SELL", "in", "PARTIAL", 101.0, "2024-07-01 10:05:00"), ("t", "s", "SELL", "in", "FILLED", 99.0, "2024-07-01 09:58:00"),
             ("t", "s", "SELL", "late", "FILLED", 100.0, "2024-07-01 10:05:01"), ("t", "s", "SELL", "dear", "FILLED", 101.01, "2024-07-01 10:00:00"),
             ("u", "s", "SELL", "other", "FILLED", 100.0, "2024-07-01 10:00:00"), ("t", "s", "SELL", "open", "CANCELLED", 100.0, "2024-07-01 10:00:00"),
             ("t", "s", "SELL", "when", "FILLED", 100.0, "2024-02-30 10:00:00")]
    found = wash_trades(spark.createDataFrame([buy, buy, *sells], schema)).collect()
    assert [tuple(r) for r in found] == [("t", "s", "b", "in", 120)]


# ---------------------------------------------------------------- withdrawals and balances
def test_unusual_withdrawals_by_hand(spark):
    def lines(account, amounts, last):
        return [(account, date(2024, 1, 1) + timedelta(days=k), a) for k, a in enumerate(amounts)] + [(account, date(2024, 2, 1), x) for x in last]

    rows = lines("flat", [0.1] * 12, [0.1, 0.2]) + lines("few", [1.0] * 9, [50.0]) + lines("old", [1.0, 3.0] * 5, [5.1, 5.2, None])
    rows += [("gone", date(2023, 1, 1), 1.0)] * 20 + [("gone", date(2024, 1, 1), 99.0)]
    found = unusual_withdrawals(spark.createDataFrame(rows, "account_no string, txn_date date, withdrawal_amt double")).collect()
    got = sorted((r.account_no, r.withdrawal_amt, r.history_count, round(r.history_mean, 9), round(r.threshold, 9)) for r in found)
    assert got == [("flat", 0.2, 12, 0.1, 0.1), ("old", 5.2, 10, 2.0, 5.16227766)]


def test_balances_carry_over_quiet_months(spark):
    ledger = spark.createDataFrame(
        [("1", "a", date(2024, 1, 31), 0.1, 0.0), ("2", "a", date(2024, 1, 1), 0.2, 0.0), ("2", "a", date(2024, 1, 1), 0.2, 0.0),
         ("3", "a", date(2024, 4, 2), 0.0, 5.0), ("4", "b", date(2024, 4, 2), 1.0, 0.0), ("5", "unknown", date(2024, 9, 2), 1.0, 0.0)],
        "entry_id string, account_id string, transaction_date date, credit_amount double, debit_amount double")
    accounts = spark.createDataFrame([("a", 10.0), ("b", 0.0), ("c", 1.0)], "account_id string, current_balance double")
    found = sorted(tuple(r) for r in monthly_balances(ledger, accounts).where("month < DATE'2024-05-01'").collect())
    assert found == [
        ("a", date(2024, 1, 1), 2, 10.0, 0.3, 0.0, 10.3), ("a", date(2024, 2, 1), 0, 10.3, 0.0, 0.0, 10.3),
        ("a", date(2024, 3, 1), 0, 10.3, 0.0, 0.0, 10.3), ("a", date(2024, 4, 1), 1, 10.3, 0.0, 5.0, 5.3), ("b", date(2024, 4, 1), 1, 0.0, 1.0, 0.0, 1.0)]
