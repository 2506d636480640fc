"""Symbol risk, quote bars, segments, loan approvals, personal data and tokens: against SQL, laws and small cases."""

from __future__ import annotations

import hashlib
import hmac
import json
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import types as T
from finloom.operators import customers, governance, markets
from finloom.plans import governance_jobs as G
from finloom.plans import insight_jobs as J
from finloom.sources.feeds import append_feeds
from finloom.sources.tables import load
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [(J.symbol_risk, J.SYMBOL_RISK_SQL), (J.quote_daily_bars, J.QUOTE_DAILY_BARS_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_for(base), sql)


def test_risk_worked_by_hand(spark):
    """A falls from 110 to 55 and B stays; the last bar of A is no bar."""
    rows = [("A", "2024-01-01", "200", "50", "100"), (" a", "2024-1-2", "200", "50", "110"), ("A", "2024-01-03", "60", "50", "55"), ("A", "2024-02-30", "9", "9", "9"),
            ("A", "2024-01-03", "50", "60", "55"), ("A", "2024-01-04", "9", "9", "n/a"), *((("B", f"2024-01-0{k}", "7", "7", "9") for k in (1, 2, 3)))]
    found = {r.symbol: r for r in markets.symbol_risk(spark.createDataFrame(rows, "symbol string, date string, high string, low string, close string")).collect()}
    assert found["A"].returns == 2 and found["A"].max_drawdown == pytest.approx(0.5)
    assert found["A"].volatility == pytest.approx(0.6 / 2**0.5 * 252**0.5) and found["A"].beta == pytest.approx(2)
    assert (found["B"].volatility, found["B"].beta, found["B"].max_drawdown) == (0, 0, 0)


def test_later_quotes_replace_their_minutes_in_any_order(spark):
    def fetched(hour, *minutes):
        quote = {name: [m[1] for m in minutes] for name in ("open", "high", "low", "close", "volume")}
        text = json.dumps({"chart": {"result": [{"timestamp": [m[0] for m in minutes], "indicators": {"quote": [quote]}}]}})
        return "A", datetime(2024, 1, 1, hour), text

    rows = [fetched(9, (60, 5.0), (120, 6.0)), fetched(10, (120, 2.0), (180, 3.0), (180, 4.0)), fetched(8, (60, 9.0))]
    for order in (rows, rows[::-1], rows + rows):
        found = markets.quote_bars(spark.createDataFrame(order, "symbol string, fetched_at timestamp, payload string")).collect()
        assert [tuple(r) for r in found] == [("A", date(1970, 1, 1), 5.0, 5.0, 2.0, 4.0, 11, 3)]


# ---------------------------------------------------------------- customers
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_segments_keep_their_laws(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = J.customer_segments(spark, base).toPandas()
    source = load(spark, base, "kyc_profiles").select(*found.columns[:-1]).toPandas()
    assert sorted(map(repr, found.iloc[:, :-1].values.tolist())) == sorted(map(repr, source.values.tolist()))
    values = found[list(J.SEGMENT_FEATURES)].astype(float)
    points = ((values - values.mean()) / values.std(ddof=0)).fillna(0).to_numpy()
    segment = found.segment.to_numpy()
    assert set(segment) == {1, 2, 3, 4, 5}
    centres = np.array([points[segment == k].mean(axis=0) for k in range(1, 6)])
    assert (np.diff(centres[:, 0]) >= 0).all()
    apart = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = apart[np.arange(len(points)), segment - 1]
    assert (own <= apart.min(axis=1) + 1e-9).mean() >= 0.99
    assert own.sum() <= 0.65 * ((points - points.mean(axis=0)) ** 2).sum()
    again = J.customer_segments(spark, base).toPandas()
    assert sorted(map(repr, again.values.tolist())) == sorted(map(repr, found.values.tolist()))


@pytest.mark.parametrize("different", [0, 1, 2, 5, 6])
def test_few_customers_fill_as_many_segments(spark, different):
    rows = [(k, float(k)) for k in range(different)] * 3
    found = customers.customer_segments(spark.createDataFrame(rows, "a int, b double"), ["a", "b"]).collect()
    assert len(found) == len(rows) and len({r.segment for r in found}) == min(5, different)
    assert len({(r.a, r.segment) for r in found}) == different


def test_loan_chances_come_from_models_that_never_saw_the_loan(spark, sf001):
    found = J.loan_approval_model(spark, sf001).collect()
    actual = {r.Loan_ID: r.Loan_Status for r in load(spark, sf001, "loan_applications").collect() if r.Loan_Status in ("Y", "N")}
    assert {r.Loan_ID: r.actual for r in found} == actual and len(found) == len(actual)
    assert all(0 <= r.probability <= 1 and r.predicted == ("Y" if r.probability >= 0.5 else "N") for r in found)
    approved, rejected = ([r.probability for r in found if r.actual == kind] for kind in "YN")
    share = np.mean([(a > b) + (a == b) / 2 for a in approved for b in rejected])
    assert {round(r.auc, 9) for r in found} == {round(share, 9)} and share > 0.6
    assert sorted(J.loan_approval_model(spark, sf001).collect()) == sorted(found)


def test_outcomes_are_no_input_of_their_own_chance(spark, sf001):
    loans = load(spark, sf001, "loan_applications").limit(150).toPandas()
    schema = load(spark, sf001, "loan_applications").schema
    one = loans.Loan_ID[0]
    turned = loans.assign(Loan_Status=[("N" if s == "Y" else "Y") if i == one else s for i, s in zip(loans.Loan_ID, loans.Loan_Status, strict=True)])
    chances = []
    for table in (loans, turned):
        rows = [tuple(None if v != v else v for v in row) for row in table.astype(object).values.tolist()]
        rows = [tuple(int(v) if v is not None and isinstance(f.dataType, T.LongType) else v for v, f in zip(row, schema, strict=True)) for row in rows]
        scored = customers.unseen_approvals(spark.createDataFrame(rows, schema), "Loan_ID", "Loan_Status")
        chances.append(scored.where(f"Loan_ID = '{one}'").first().probability)
    assert chances[0] == chances[1]


def test_saved_loan_model_scores_new_values(spark, tmp_path):
    rows = [(str(k), "ab"[k % 2], float(k % 7), "YN"[k % 2]) for k in range(60)] + [("x", None, None, "Y"), ("y", "", 1.0, None)]
    loans = spark.createDataFrame(rows, "id string, kind string, `the income` double, status string")
    customers.fit_approvals(loans, "id", "status").save(str(tmp_path / "model"))
    new = spark.createDataFrame([("n", "never seen", None), ("m", "a", 1.0)], "id string, kind string, `the income` double")
    found = {r.id: r.prediction for r in PipelineModel.load(str(tmp_path / "model")).transform(new).collect()}
    assert len(found) == 2 and found["m"] == 1.0


@pytest.mark.parametrize("rows", [[], [("1", 1.0, "Y")], [("1", 1.0, "Y"), ("2", 2.0, "Y"), ("3", None, "Y")]])
def test_too_few_loans_to_judge(spark, rows):
    scored = customers.unseen_approvals(spark.createDataFrame(rows, "id string, income double, status string"), "id", "status")
    assert scored.count() == len(rows) and customers.rank_quality(scored) is None


def test_kinds_of_personal_data(spark):
    """All values are made up."""
    rows = [("a@b.test", "+91 5034065262"), ("a@b", "ABCDE1234F"), (" ", "1234 5678 9012"), (None, "12345678"), ("@b.c", "+123"), ("a@b@c.d", "abcde1234f")]
    found = [tuple(r) for r in governance.sensitive_columns(spark.createDataFrame(rows, "a string, `b.c` string")).collect()]
    assert found == [("a", 4, 1, 0, 0, 0, None), ("b.c", 6, 0, 1, 2, 1, None)]


def test_tokens_are_keyed_digests_of_the_ids(spark):
    """The keys are made up."""
    ids = ["A1", "A2", "a1", "", "é", None, "A1"]
    rows = spark.createDataFrame([(name,) for name in ids], "id string")
    letters = str.maketrans("0123456789abcdef", "abcdefghijklmnop")
    for key in (b"some key", b"another key", b"long" * 40):
        found = governance.with_tokens(rows, key, ["id"])
        expected = [None if name is None else hmac.new(key, name.encode(), hashlib.sha256).hexdigest().translate(letters) for name in ids]
        assert [r.id for r in found.collect()] == expected
        plan = found._jdf.queryExecution().toString()
        assert key.decode() not in plan and key.hex() not in plan.lower()
    with pytest.raises(ValueError):
        governance.with_tokens(rows, b"", ["id"])


def test_shared_ledger_holds_every_entry(spark, odd_dir):
    shared = G.pseudonymised_ledger(spark, odd_dir, b"made up")
    owner = {r.account_id: r.customer_id for r in load(spark, odd_dir, "accounts").collect()}
    entries = load(spark, odd_dir, "ledger").collect()
    rows = shared.collect()
    assert len(rows) == len(entries) and len({r.account_token for r in rows}) == len({r.account_id for r in entries})
    assert len({r.customer_token for r in rows}) == len({owner.get(r.account_id) for r in entries})


def test_feeds_are_appended_under_standard_names(spark, tmp_path):
    spark.createDataFrame([("", "x", " 1 ")] * 2, "c string, s string, d string").write.parquet(str(tmp_path / "a"))
    spark.createDataFrame([("2024-01-01", None, 3)], "Date string, STOCK string, `1.open` int").write.parquet(str(tmp_path / "b"))
    found = append_feeds(spark, [(str(tmp_path / "a"), {"close": "C", "symbol": "s", "date": "d"}), (str(tmp_path / "b"), None)], str(tmp_path / "all"))
    assert found.columns == ["symbol", "date", "open", "high", "low", "close", "volume"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, [("x", " 1 ", None, None, None, "", None)] * 2 + [(None, "2024-01-01", "3", None, None, None, None)]))
