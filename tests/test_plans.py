"""Physical plan checks: no Python in the hot path, pushdown and pruning reach the scans."""

from __future__ import annotations

import datetime as dt

from cardwise.operators.activity import scoring_transactions
from cardwise.operators.insurance import classify_insurance
from cardwise.operators.joins import attach_customer
from cardwise.operators.ranking import positions
from cardwise.plans import campaign_queries as cq
from cardwise.plans import scoring_queries as sq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python_udf_and_pushes_filters(spark, sf0001):
    plan = _plan(sq.merchant_scores(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [In(feed, [credit,debit])" in plan
    # Only the columns the score needs are read from the transaction feed.
    assert "ReadSchema: struct<feed:string,account_no:string,merchant_name:string,date_of_txn:string,category:string>" in plan
    # Block codes are not needed for scoring, so the statement feed is never scanned.
    assert "statement_feed" not in plan


def test_campaigns_have_no_python_udf(spark, sf0001):
    for df in (cq.mandatory_campaign(spark, sf0001), cq.credit_activation_campaign(spark, sf0001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_positions_do_not_sort_a_whole_category(spark, sf0001):
    plan = _plan(sq.customer_merchant_scores(spark, sf0001))
    # The row-numbering window is partitioned by category and weight range, not category alone.
    assert "__range" in plan


def test_positions_shuffle_each_row_once(spark):
    rows = [("g", 1.0 + k % 3, f"m{k % 5}", f"u{k}") for k in range(300)]
    ranked = positions(spark.createDataFrame(rows, "g string, w double, m string, u string"), "g", "w", ["m", "u"], split_ties=True)
    assert len(ranked.collect()) == 300
    final = _plan(ranked).split("== Initial Plan ==")[0]
    # One shuffle for the rows, two for the counts per range.
    assert "isFinalPlan=true" in final and final.count("Exchange hashpartitioning") == 3


def test_transactions_with_their_customer_are_not_joined_again(spark):
    accounts = spark.createDataFrame([("a1", "u1")], "account_no string, ucic string")
    day = dt.date(2016, 6, 1)
    card = spark.createDataFrame(
        [("a1", "credit", day, 5.0, "m", " Petrol ", "t1"), ("a2", "debit", day, 6.0, "m", "Petrol", "t2")],
        "account_no string, type string, date_of_txn date, amount double, cleaned_merchant_name string, "
        "cleaned_merchant_category string, tid string",
    )
    joined = attach_customer(card, accounts).localCheckpoint()
    for use in (lambda t: scoring_transactions(t, accounts, day), lambda t: classify_insurance(t, accounts)):
        assert "Join" not in _plan(use(joined))
        assert [r.asDict() for r in use(joined).collect()] == [r.asDict() for r in use(card).collect()]
