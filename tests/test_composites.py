"""Queries without reference SQL, checked against exact versions, their parts or brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwise.operators import scores
from cardwise.operators.rotation import TRACK_COLUMNS, TRANSITIONS
from cardwise.plans import campaign_queries as cq
from cardwise.plans import ingest_queries as iq
from cardwise.plans import jobs
from cardwise.plans import scoring_queries as sq
from cardwise.plans.inputs import Inputs
from cardwise.sources.store import Store
from cardwise.sources.tables import FEED_TABLES


def _rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_approx_pair_quartiles_within_bound(spark, sf001):
    exact = sq.customer_merchant_scores(spark, sf001)
    weights = scores.customer_merchant_weights(Inputs(spark, sf001).scoring_transactions(), dt.date(2016, 7, 1))
    approx = scores.approx_pair_quartiles(weights)
    key = ["ucic", "cleaned_merchant_category", "cleaned_merchant_name"]
    j = exact.alias("e").join(approx.alias("a"), key).select(
        "e.id", "e.quartile", F.col("a.quartile").alias("aq"), "e.cleaned_merchant_category"
    )
    n = exact.groupBy("cleaned_merchant_category").agg(F.count(F.lit(1)).alias("n"))
    bad = j.join(n, "cleaned_merchant_category").where(F.col("quartile") != F.col("aq"))
    near = None
    for k in (1, 2, 3):
        d = F.abs(F.col("id") - k * F.floor(F.col("n") / 4)) <= F.col("n") * 0.01
        near = d if near is None else near | d
    assert approx.count() == exact.count()
    assert bad.where(~near).count() == 0


def test_approx_term_reach_within_two_percent(spark, sf001):
    exact = {r.range_subcat: (r.doc_freq, r.total_docs) for r in sq.document_frequency(spark, sf001).collect()}
    approx = sq.approx_term_reach(spark, sf001).collect()
    assert {r.range_subcat for r in approx} == set(exact)
    for r in approx:
        df, total = exact[r.range_subcat]
        assert abs(r.approx_customers - df) <= 0.02 * df
        assert abs(r.approx_total - total) <= 0.02 * total


def test_rotation_step_matches_brute_force(spark, sf001):
    got = _rows(cq.rotation_step(spark, sf001))
    table = {}
    for t, s, rule, text_no, nxt in TRANSITIONS:
        table[(t, s)] = (rule, text_no, nxt)
    want = Counter()
    for r in Inputs(spark, sf001).raw.rotation_log.collect():
        for track, col in TRACK_COLUMNS.items():
            st = r[col]
            rule, text_no, nxt = table.get((track, st), table[(track, None)])
            want[(r.ucic, track, st, rule, text_no, nxt)] += 1
    assert got == want


def test_group_runs_equal_their_campaigns(spark, sf001):
    as_of = dt.date(2016, 6, 1)
    soft = cq.soft_mandatory_run(spark, sf001, as_of)
    parts = (
        cq.cash_loan_campaign(spark, sf001, as_of)
        .unionByName(cq.card_insurance_campaign(spark, sf001, as_of))
        .unionByName(cq.limit_enhancement_campaign(spark, sf001, as_of))
    )
    assert _rows(soft) == _rows(parts)
    dorm = cq.dormancy_campaign_run(spark, sf001)
    parts = (
        cq.credit_activation_campaign(spark, sf001)
        .unionByName(cq.credit_winback_campaign(spark, sf001))
        .unionByName(cq.debit_activation_campaign(spark, sf001))
        .unionByName(cq.debit_winback_campaign(spark, sf001))
    )
    assert _rows(dorm) == _rows(parts)
    assert dorm.groupBy("ucic").count().where("count > 4").count() == 0


def test_day_run_equals_union_of_groups(spark, sf0001):
    day = cq.campaign_day_run(spark, sf0001)
    parts = (
        cq.mandatory_campaign(spark, sf0001)
        .unionByName(cq.soft_mandatory_run(spark, sf0001, dt.date(2016, 7, 1)))
        .unionByName(cq.renewal_campaign(spark, sf0001))
        .unionByName(cq.dormancy_campaign_run(spark, sf0001))
    )
    assert _rows(day) == _rows(parts)
    assert day.groupBy("ucic", "track").count().where("count > 1").count() == 0


def test_overlapping_groups_send_each_message_once(spark, sf0001):
    store, as_of = Store.fresh(spark, "test-overlap"), dt.date(2016, 6, 1)
    first = jobs.run_campaigns(spark, sf0001, store, as_of, "soft_mandatory")
    day = jobs.run_campaigns(spark, sf0001, store, as_of, "daily")
    assert first.count() > 0
    assert day.join(first, ["ucic", "track"]).count() == 0
    runs = store.read("outbox").count()
    assert jobs.run_campaigns(spark, sf0001, store, as_of, "soft_mandatory").count() == first.count()
    assert jobs.run_campaigns(spark, sf0001, store, as_of, "renewal").count() == 0
    assert store.read("outbox").count() == runs


def test_retry_after_a_failed_run_reads_the_delivery_anew(spark, sf0001, monkeypatch):
    delivery, store, as_of = Store.fresh(spark, "test-delivery"), Store.fresh(spark, "test-failed"), dt.date(2016, 7, 1)
    raw = Inputs(spark, sf0001).raw
    for name in FEED_TABLES:
        getattr(raw, name).write.parquet(delivery.path(f"{name}.parquet"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.CampaignStore, "record", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.run_campaigns(spark, delivery.root, store, as_of)
    # The customer list is corrected in the same folder before the retry.
    half = raw.holder_feed.where(F.crc32("ucic") % 2 == 0)
    half.write.mode("overwrite").parquet(delivery.path("holder_feed.parquet"))
    clean = _rows(jobs.run_campaigns(spark, delivery.root, Store.fresh(spark, "test-clean"), as_of))
    assert _rows(jobs.run_campaigns(spark, delivery.root, store, as_of)) == clean
    assert clean.total() < cq.campaign_day_run(spark, sf0001).count()


def test_rotation_log_is_the_same_however_often_it_is_stored(spark, sf0001, monkeypatch):
    logs = []
    for runs in (2, 30):
        monkeypatch.setattr(jobs, "ROTATION_RUNS", runs)
        store, inp = Store.fresh(spark, "test-rotation"), Inputs(spark, sf0001)
        state = {r.ucic: r.asDict() for r in inp.raw.rotation_log.collect()}
        for as_of in (dt.date(2016, 6, 1), dt.date(2016, 8, 1), dt.date(2016, 10, 1)):
            for r in jobs.run_campaigns(spark, sf0001, store, as_of, "cash_loan").collect():
                state.setdefault(r.ucic, {c: None for c in inp.raw.rotation_log.columns} | {"ucic": r.ucic})["cash_loan"] = r.next_state
        cs = jobs.CampaignStore(store, inp)
        assert len(store.children("rotation")) == (1 if runs == 2 else 0)
        logs.append({r.ucic: r.asDict() for r in cs.rotation().collect()})
        assert logs[-1] == state
    assert logs[0] == logs[1]


def test_outbox_count_adds_each_message_once(spark, sf0001):
    store, as_of = Store.fresh(spark, "test-count"), dt.date(2016, 6, 1)
    inp = Inputs(spark, sf0001)
    jobs.run_campaigns(spark, sf0001, store, as_of)
    after_run = {r.ucic: r for r in jobs.CampaignStore(store, inp).ledger_month(2016, 6).collect()}
    others = _rows(jobs.CampaignStore(store, inp).ledger().where("month != 6 or year != 2016"))
    bucket = {"mandatory": 0, "soft_mandatory": 1, "financial": 1, "auto_reco": 2}
    types = {r.offer_id: bucket.get(r.campaign_type) for r in inp.offers().collect()}
    want = {u: [getattr(r, b) or 0 for b in ("mandatory", "soft_mandatory", "auto_reco")] for u, r in after_run.items()}
    counted = 0
    for r in inp.raw.message_outbox.collect():
        if r.delivery_date and (r.delivery_date.year, r.delivery_date.month) == (2016, 6) and types.get(r.offer_id) is not None:
            want.setdefault(r.customer_code, [0, 0, 0])[types[r.offer_id]] += 1
            counted += 1
    assert counted > 0
    for _ in range(2):
        got = {r.ucic: r for r in jobs.count_outbox(spark, sf0001, store, 2016, 6).collect()}
        assert {u: [r.mandatory, r.soft_mandatory, r.auto_reco] for u, r in got.items()} == want
        assert all(r.sms_sent == sum(want[u]) and r.total_sms == (after_run[u].total_sms if u in after_run else None) for u, r in got.items())
    jobs.run_campaigns(spark, sf0001, store, as_of)
    cs = jobs.CampaignStore(store, inp)
    assert _rows(cs.ledger().where("month != 6 or year != 2016")) == others
    assert {u: r.sms_sent for u, r in got.items()} == {r.ucic: r.sms_sent for r in cs.ledger_month(2016, 6).collect()}


def test_recommendations_count_in_the_automatic_bucket(spark, sf0001):
    store, inp, as_of = Store.fresh(spark, "test-recommend"), Inputs(spark, sf0001), dt.date(2016, 7, 1)
    before = {r.ucic: r.auto_reco or 0 for r in jobs.CampaignStore(store, inp).ledger_month(2016, 7).collect()}
    sent = {r.ucic for r in jobs.recommend_offers(spark, sf0001, store, as_of).collect() if r.message_text}
    assert sent
    for _ in range(2):
        after = {r.ucic: r.auto_reco or 0 for r in jobs.CampaignStore(store, inp).ledger_month(2016, 7).collect()}
        assert after == {u: before.get(u, 0) + (u in sent) for u in {*before, *sent}}
        assert jobs.CampaignStore(store, inp).messages().count() == len(sent)
        jobs.recommend_offers(spark, sf0001, store, as_of)


def test_scoring_run_counts(spark, sf0001):
    counts = {r.output: r.row_count for r in cq.scoring_run(spark, sf0001).collect()}
    assert counts == {
        "merchant_scores": sq.merchant_scores(spark, sf0001).count(),
        "customer_merchant_scores": sq.customer_merchant_scores(spark, sf0001).count(),
        "tfidf_affinity": sq.tfidf_affinity(spark, sf0001).count(),
        "insurance_profile": sq.insurance_profile(spark, sf0001).count(),
    }


def test_feed_ingest_counts_and_rerun(spark, sf0001):
    store = Store.fresh(spark, "test-ingest")
    first = {r.target: (r.written, r.rejected) for r in jobs.feed_ingest_run(spark, sf0001, store).collect()}
    again = {r.target: (r.written, r.rejected) for r in jobs.feed_ingest_run(spark, sf0001, store).collect()}
    assert first == again
    inp = Inputs(spark, sf0001)
    raw = inp.raw
    assert first["customer"][0] == inp.customers().count()
    assert first["account"] == (inp.accounts().count(), inp.accounts_and_rejects()[1].count())
    assert first["transaction"][0] == inp.transactions().count()
    card_lines = raw.txn_feed.where(F.col("feed").isin("credit", "debit")).count()
    assert first["transaction"][0] + first["transaction"][1] == card_lines + raw.savings_feed.count()
    headers = raw.statement_feed.where(F.col("accountno") == "accountno").count()
    assert sum(first["credit_statement"]) + headers == raw.statement_feed.count()


def test_monthly_statement_job_rerun(spark, sf0001):
    store = Store.fresh(spark, "test-monthly")
    a = _rows(jobs.monthly_statement_job(spark, sf0001, store))
    b = _rows(jobs.monthly_statement_job(spark, sf0001, store))
    assert a == b == _rows(cq.account_limits(spark, sf0001))


def test_auto_recommendation_brute_force(spark, sf001):
    got = {r.ucic: r for r in cq.auto_recommendation(spark, sf001).collect()}
    inp = Inputs(spark, sf001)
    txns = inp.scoring_transactions().select("ucic", "type", "date_of_txn").collect()
    offers = [r for r in inp.offers().collect() if r.campaign_type == "auto_reco"]
    as_of = dt.date(2016, 7, 1)
    aff = {}
    import math

    for r in txns:
        days = (as_of - r.date_of_txn).days
        if days >= 0:
            aff[(r.ucic, r.type)] = aff.get((r.ucic, r.type), 0.0) + math.exp(-days / 60.0)
    sched = {o.offer_id for o in cq.offer_schedule(spark, sf001).collect() if o.delivery_date is not None}
    want = {}
    for (ucic, card), a in aff.items():
        for o in offers:
            rel = (o.relationship_type or "").strip().lower()
            if o.offer_id in sched and rel in (card, "any"):
                best = want.get(ucic)
                if best is None or (-a, o.offer_id, card) < (-best[0], best[1], best[2]):
                    want[ucic] = (a, o.offer_id, card)
    assert set(got) == set(want)
    for u, (a, oid, card) in want.items():
        assert got[u].offer_id == oid and got[u].card_type_used == card
        assert got[u].affinity == pytest.approx(a, rel=1e-9)


def test_cohort_restriction_takes_exact_ids(spark, sf0001):
    ids = [r.ucic for r in Inputs(spark, sf0001).customers().select("ucic").limit(3).collect()]
    got = cq.cohort_restriction(spark, sf0001, [ids[0], ids[0], ids[1] + " ", ids[2], "unknown"])
    assert sorted(r.ucic for r in got.collect()) == sorted([ids[0], ids[2]])


def test_cohort_run_then_full_run_equal_one_full_run(spark, sf0001):
    inp, as_of = Inputs(spark, sf0001), dt.date(2016, 7, 1)
    ids = [r.ucic for r in inp.customers().select("ucic").orderBy("ucic").limit(40).collect()]
    cohort = ("chosen", spark.createDataFrame([(u,) for u in ids + ids[:5]], "ucic string"))
    both, single = Store.fresh(spark, "test-cohort"), Store.fresh(spark, "test-whole")
    part = jobs.run_campaigns(spark, sf0001, both, as_of, cohort=cohort)
    assert 0 < part.count() and {r.ucic for r in part.select("ucic").collect()} <= set(ids)
    jobs.run_campaigns(spark, sf0001, both, as_of)
    jobs.run_campaigns(spark, sf0001, single, as_of)
    got, want = jobs.CampaignStore(both, inp), jobs.CampaignStore(single, inp)
    assert _rows(got.messages()) == _rows(want.messages())
    assert _rows(got.rotation()) == _rows(want.rotation())
    assert _rows(got.ledger()) == _rows(want.ledger())


def test_reporting_export_retry_adds_nothing(spark, sf0001):
    rows = {r.target: (r.appended, r.stored) for r in cq.reporting_export_run(spark, sf0001).collect()}
    transactions, customers = iq.transaction_export(spark, sf0001), iq.customer_export(spark, sf0001)
    assert rows == {"transactions": (transactions.count(),) * 2, "customer": (customers.count(),) * 2}


def test_stopped_delivery_of_messages_adds_only_the_missing_ones(spark, sf0001):
    store, target = Store.fresh(spark, "test-deliver"), Store.fresh(spark, "test-messages")
    as_of = dt.date(2016, 6, 1)
    assert jobs.deliver_messages(spark, sf0001, store, target) is None
    jobs.run_campaigns(spark, sf0001, store, as_of, "cash_loan")
    sent = jobs.CampaignStore(store, Inputs(spark, sf0001)).messages()
    # A delivery that stopped after a part of the messages.
    half = sent.where(F.crc32("ucic") % 2 == 0)
    target.append(half, "message_outbox")
    added = jobs.deliver_messages(spark, sf0001, store, target)
    assert 0 < added.count() == sent.count() - half.count() < sent.count()
    assert _rows(target.read("message_outbox"), sent.columns) == _rows(sent)
    assert jobs.deliver_messages(spark, sf0001, store, target) is None
    # The next run's messages follow, and those delivered before stay as they are.
    jobs.run_campaigns(spark, sf0001, store, as_of, "card_insurance")
    more = jobs.deliver_messages(spark, sf0001, store, target).count()
    assert target.read("message_outbox").count() == sent.count() + more > sent.count()


def test_messages_that_come_back_delivered_are_not_counted_again(spark, sf0001):
    store, inp = Store.fresh(spark, "test-returned"), Inputs(spark, sf0001)
    as_of = dt.date(2016, 6, 1)
    jobs.run_campaigns(spark, sf0001, store, as_of, "cash_loan")
    cs = jobs.CampaignStore(store, inp)
    before = cs.uncounted(2016, 6).count()
    sent = cs.messages().select(*inp.raw.message_outbox.columns)
    assert sent.count() > 0
    inp.raw.__dict__["message_outbox"] = inp.raw.message_outbox.unionByName(sent.withColumn("msg_system_id", F.lit(-1).cast("bigint")))
    assert cs.uncounted(2016, 6).count() == before
