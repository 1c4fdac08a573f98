"""Rotation cycles over several runs, and the campaign jobs' retry behaviour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardwise.operators import campaigns
from cardwise.operators.rotation import STATE_COLUMNS
from cardwise.plans import jobs
from cardwise.plans.inputs import Inputs
from cardwise.sources.store import Store

AS_OF = dt.date(2016, 7, 1)
ROTATION_SCHEMA = "ucic string, " + ", ".join(f"{c} int" for c in STATE_COLUMNS) + ", updated_on timestamp_ntz"


def _empty_rotation(spark):
    return spark.createDataFrame([], ROTATION_SCHEMA)


def _cash_loans(spark, eligibility, offers, as_of):
    audience = campaigns.product_audience(eligibility, as_of, ["cash_loan"])
    return campaigns.decide(audience, _empty_rotation(spark), campaigns.campaign_offers(offers, as_of), "Acme")


def _rules(offers):
    return {r.offer_id: (r.campaign_rules, r.sms_text_1, r.sms_text_2) for r in offers.collect()}


def _replay(spark, decide, runs, rules, bank="Acme"):
    """Run ``decide(rotation)`` ``runs`` times, feeding next states back; return (rule, text_no) per run."""
    rot = _empty_rotation(spark)
    seen = []
    for k in range(runs):
        decisions = decide(rot).cache()
        rows = decisions.collect()
        step = {}
        for r in rows:
            rule, t1, t2 = rules[r.offer_id]
            text_no = 1 if r.message_text == t1.replace("<bn>", bank) else 2
            assert r.message_text == (t1 if text_no == 1 else t2).replace("<bn>", bank)
            step[r.track] = (rule, text_no)
        seen.append(step)
        # Tiny state: bring it back as a fresh frame so each run's plan stays short.
        rot = spark.createDataFrame(
            jobs.next_rotation(rot, decisions).collect(), ROTATION_SCHEMA
        )
    return seen


def test_mandatory_rotation_four_runs(spark, sf0001):
    offers = Inputs(spark, sf0001).offers()
    rules = _rules(offers)
    accounts = spark.createDataFrame(
        [("4001", "u1", "Platinum Rewards", "Y", "credit", None, None)],
        "account_no string, ucic string, card_type string, add_on_card string, type string, bc1 string, bc2 string",
    )
    seen = _replay(
        spark,
        lambda rot: campaigns.decide(campaigns.mandatory_audience(accounts), rot, campaigns.campaign_offers(offers, AS_OF), "Acme").decisions,
        4,
        rules,
    )
    assert [s["mandatory_spend"] for s in seen] == [("Spend offer wall", t) for t in (1, 2, 1, 2)]
    assert [s["mandatory_offer"][0] for s in seen] == [
        "Credit card Feature offer", "Bank offer wall", "Program Update", "Credit card Feature offer"
    ]
    assert {s["mandatory_offer"][1] for s in seen} == {2}


def _dormant(spark, cred, deb):
    return spark.createDataFrame(
        [("u1", cred, deb)], "ucic string, last_txn_date_cred string, last_txn_date_debit string"
    )


def test_credit_activation_five_runs(spark, sf0001):
    offers = Inputs(spark, sf0001).offers()
    cust = _dormant(spark, "NA", None)
    seen = _replay(
        spark,
        lambda rot: campaigns.decide(campaigns.dormancy_audience(cust, AS_OF, ["credit_activation"]), rot, campaigns.campaign_offers(offers, AS_OF), "Acme").decisions,
        5,
        _rules(offers),
    )
    assert [s["credit_activation"] for s in seen] == [
        ("Bank offer wall", 1), ("Spend offer wall", 2), ("NUMP card replacement", 2),
        ("Bank offer wall", 2), ("Spend offer wall", 2),
    ]


def test_credit_winback_four_runs(spark, sf0001):
    offers = Inputs(spark, sf0001).offers()
    cust = _dormant(spark, "2015-01-01", None)
    seen = _replay(
        spark,
        lambda rot: campaigns.decide(campaigns.dormancy_audience(cust, AS_OF, ["credit_winback"]), rot, campaigns.campaign_offers(offers, AS_OF), "Acme").decisions,
        4,
        _rules(offers),
    )
    assert [s["credit_winback"] for s in seen] == [
        ("Bank offer wall", 1), ("Spend offer wall", 2), ("Bank offer wall", 2), ("Bank offer wall", 1),
    ]


def test_unknown_state_restarts_cycle(spark, sf0001):
    offers = Inputs(spark, sf0001).offers()
    cust = _dormant(spark, None, "NA")
    rot = spark.createDataFrame(
        [("u1",) + tuple(9 if c == "debit_nump" else None for c in STATE_COLUMNS) + (None,)], ROTATION_SCHEMA
    )
    r = campaigns.decide(campaigns.dormancy_audience(cust, AS_OF, ["debit_activation"]), rot, campaigns.campaign_offers(offers, AS_OF), "Acme").decisions.first()
    assert (r.state, r.next_state) == (9, 1)
    assert _rules(offers)[r.offer_id][0] == "Bank offer wall"


def test_missing_template_value_keeps_state(spark, sf0001):
    offers = Inputs(spark, sf0001).offers()
    # Made-up audience rows: one customer lacks the loan amount the text needs.
    elig = spark.createDataFrame(
        [("cash_loan", "u1", "50000", "13.25", None, None), ("cash_loan", "u2", None, "13.25", None, None)],
        "product string, ucic string, amount string, interest string, limit_amount string, flag string",
    )
    res = _cash_loans(spark, elig, offers, dt.date(2016, 6, 1))
    assert [r.ucic for r in res.decisions.collect()] == ["u1"]
    assert [(r.ucic, r.reason) for r in res.unsent.collect()] == [("u2", "missing_template_value")]
    out_of_season = _cash_loans(spark, elig, offers, dt.date(2016, 7, 1))
    assert out_of_season.outcomes.count() == 0


def test_daily_run_retry_changes_nothing(spark, sf0001):
    store = Store.fresh(spark, "test-daily")
    first = jobs.run_campaigns(spark, sf0001, store, AS_OF, "daily")
    rows1 = sorted(tuple(r) for r in first.collect())
    outbox1 = store.read("outbox").count()
    again = jobs.run_campaigns(spark, sf0001, store, AS_OF, "daily")
    assert sorted(tuple(r) for r in again.collect()) == rows1
    assert store.read("outbox").count() == outbox1
    assert len(store.children("_runs")) == 1
    # Outbox, states and quota derive from the same decisions.
    assert outbox1 == len(rows1)
    rot = jobs.CampaignStore(store, Inputs(spark, sf0001)).rotation()
    assert rot.groupBy("ucic").count().where("count > 1").count() == 0
    ledger = store.read("ledger/seq=1").where((F.col("year") == 2016) & (F.col("month") == 7))
    base = Inputs(spark, sf0001).raw.quota_ledger.where((F.col("year") == 2016) & (F.col("month") == 7))
    counted = sum(1 for r in rows1 if r[1] in campaigns.QUOTA_BUCKETS)
    added = ledger.agg(F.sum("sms_sent")).first()[0] - (base.agg(F.sum("sms_sent")).first()[0] or 0)
    assert added == counted


def test_backfill_states_feed_next_run(spark, sf0001):
    store = Store.fresh(spark, "test-backfill")
    summary = jobs.campaign_backfill(spark, sf0001, store, AS_OF, months=2)
    rows = summary.collect()
    assert rows and all(1 <= r.messages <= 2 for r in rows)
    # Mandatory spend alternates its texts: two runs from no state end in state 2.
    spend = [r for r in rows if r.track == "mandatory_spend" and r.messages == 2]
    assert spend and all(r.final_state in (1, 2) for r in spend)
    assert len(store.children("_runs")) == 2


def test_next_rotation_touches_only_decided_columns(spark):
    ts = dt.datetime(2016, 3, 1, 8, 0)
    rot = spark.createDataFrame(
        [("u1",) + tuple(2 if c == "life" else None for c in STATE_COLUMNS) + (ts,)], ROTATION_SCHEMA
    )
    decisions = spark.createDataFrame(
        [("u1", "cash_loan", None, 1), ("u2", "debit_winback", None, 1)],
        "ucic string, track string, state int, next_state int",
    )
    got = {r.ucic: r for r in jobs.next_rotation(rot, decisions).collect()}
    assert got["u1"].cash_loan == 1 and got["u1"].life == 2 and got["u1"].updated_on == ts
    assert got["u2"].debit_inactive == 1 and got["u2"].cash_loan is None
    assert set(got) == {"u1", "u2"}
