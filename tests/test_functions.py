"""Hand-worked cases for the column rules and small operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwise.functions.calendar import nth_weekday_delivery, same_day_delivery, week_of_month
from cardwise.functions.parsing import parse_age, parse_amount, parse_date
from cardwise.functions.scoring import idf, recency_weight
from cardwise.functions.text import render_template
from cardwise.operators.audiences import dormancy_segments, quota_allowance
from cardwise.operators.cleaning import canonicalize, latest_per_key, lookup_dedup, split_valid
from cardwise.operators.insurance import renewals_due
from cardwise.operators.ranking import _key_range, positions, quartile_of
from cardwise.sources.store import upsert


def test_week_of_month(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, d),) for d in (7, 8, 21, 22, 31)], "d date")
    assert [r[0] for r in df.select(week_of_month("d")).collect()] == [1, 2, 3, 4, 4]


def test_recency_weight(spark):
    df = spark.createDataFrame([(2, 14, "Petrol"), (2, 14, "Apparel")], "n int, d int, c string")
    got = [r[0] for r in df.select(recency_weight("n", "d", "c")).collect()]
    assert got == pytest.approx([0.735759, 1.583779], abs=1e-6)


def test_idf_unsmoothed(spark):
    df = spark.createDataFrame([(2, 1), (2, 2)], "n long, d long")
    got = [r[0] for r in df.select(idf("n", "d")).collect()]
    assert got == pytest.approx([0.693147, 0.0], abs=1e-6)


def test_nth_weekday_delivery(spark):
    df = spark.createDataFrame(
        [(2, "Monday", dt.datetime(2015, 11, 3, 9, 30, 5)), (4, "Thursday", dt.datetime(2015, 1, 1, 18, 0)),
         (5, "Monday", dt.datetime(2015, 1, 1, 9, 0)), (1, "Funday", dt.datetime(2015, 1, 1, 9, 0)),
         (1, "Friday", None)],
        "w int, d string, t timestamp_ntz",
    )
    got = [r[0] for r in df.select(nth_weekday_delivery("w", "d", "t", dt.date(2016, 1, 20))).collect()]
    assert got == [dt.datetime(2016, 1, 11, 9, 30, 5), dt.datetime(2016, 1, 28, 18, 0), None, None, None]


def test_same_day_delivery(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 11, 3, 14, 15, 1),), (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(same_day_delivery("t", dt.date(2016, 7, 1))).collect()]
    assert got == [dt.datetime(2016, 7, 1, 14, 15, 1), None]


def test_render_template_literal(spark):
    df = spark.createDataFrame([("<bn>: <pql>", "$5"), ("<bn>: <pql>", None), ("<bn> <x>", None)], "t string, v string")
    got = [r[0] for r in df.select(render_template("t", {"<bn>": F.lit("Acme"), "<pql>": F.col("v")})).collect()]
    assert got == ["Acme: $5", None, "Acme <x>"]


def test_render_template_backslash(spark):
    df = spark.createDataFrame([("fee <pql> \\ month", "\\1$0")], "t string, v string")
    got = df.select(render_template("t", {"<pql>": F.col("v")})).first()[0]
    assert got == "fee \\1$0 \\ month"


def test_parsing(spark):
    df = spark.createDataFrame(
        [("2016-02-30", "1,234.50", " 42 "), ("2016-01-05", "", "NA"), ("20160315", "-12.3", "999"),
         ("31/01/2016", None, "")],
        "d string, a string, g string",
    )
    got = df.select(parse_date("d"), parse_amount("a"), parse_age("g")).collect()
    assert [r[0] for r in got] == [None, dt.date(2016, 1, 5), None, None]
    assert [None if r[1] is None else str(r[1]) for r in got] == ["1234.50", None, "-12.30", None]
    assert [r[2] for r in got] == [42, None, 999, None]


def test_canonicalize(spark):
    lookup = spark.createDataFrame([("a", "A"), ("B", "B")], "raw_value string, clean_value string")
    df = spark.createDataFrame([("a",), ("B",), ("c",), (None,)], "m string")
    got = canonicalize(df, lookup, "m", "clean").select("m", "clean", "verify").collect()
    assert sorted((r[1], r[2]) for r in got if r[0] is not None) == [("A", 1), ("B", 0), ("c", 0)]
    assert [(r[1], r[2]) for r in got if r[0] is None] == [(None, 0)]


def test_lookup_dedup_never_multiplies(spark):
    # Made-up lookup rows: one raw value mapped to two clean values, one repeated row.
    nm = spark.createDataFrame(
        [("merchant", "x", "B"), ("merchant", "x", "A"), ("merchant", "y", "Y"), ("merchant", "y", "Y"),
         ("merchant", None, "Z"), ("merchant", "z", None)],
        "kind string, raw_value string, clean_value string",
    )
    got = {(r.raw_value, r.clean_value, r.candidates) for r in lookup_dedup(nm).collect()}
    assert got == {("x", "A", 2), ("y", "Y", 1), ("z", None, 0)}


def test_split_valid_partitions_input(spark):
    df = spark.createDataFrame([("1", "u"), ("", "u"), (" ", "u"), (None, "u"), ("2", None), ("3", " ")], "a string, b string")
    ok, bad = split_valid(df, ["a", "b"])
    assert ok.count() == 1 and bad.count() == 5


def test_latest_per_key_nulls_lowest(spark):
    df = spark.createDataFrame([("k", "f1", None), ("k", "f1", "x"), ("k", None, "z")], "k string, f string, v string")
    got = latest_per_key(df, ["k"], ["f", "v"], ["v"]).collect()
    assert [(r.k, r.v) for r in got] == [("k", "x")]


def test_upsert_supplied_null_overwrites(spark):
    cur = spark.createDataFrame([("k", 1, 2), ("j", 5, 6)], "key string, x int, y int")
    upd = spark.createDataFrame([("k", None), ("n", 7)], "key string, x int")
    once = upsert(cur, upd, ["key"])
    twice = upsert(once, upd, ["key"])
    want = {("k", None, 2), ("j", 5, 6), ("n", 7, None)}
    assert {tuple(r) for r in once.select("key", "x", "y").collect()} == want
    assert {tuple(r) for r in twice.select("key", "x", "y").collect()} == want


@pytest.mark.parametrize("n, sizes", [(3, [0, 0, 0, 3]), (7, [1, 1, 1, 4]), (8, [2, 2, 2, 2])])
def test_quartile_bucket_sizes(spark, n, sizes):
    df = spark.createDataFrame([("g", float(n - i), f"m{i}") for i in range(n)], "g string, w double, m string")
    ranked = positions(df, "g", "w", ["m"]).withColumn("q", quartile_of(F.col("id"), F.col("group_rows")))
    counts = {r.q: r["count"] for r in ranked.groupBy("q").count().collect()}
    assert [counts.get(q, 0) for q in (1, 2, 3, 4)] == sizes
    assert sorted(r.id for r in ranked.collect()) == list(range(n))


@pytest.mark.parametrize("split_ties", [False, True])
def test_positions_match_a_global_sort(spark, split_ties):
    # Weights spread over many ln-ranges, with ties broken by merchant.
    rows = [("c", float(w % 37) * (1.5 ** (w % 9)), f"m{w % 11}", f"u{w}") for w in range(400)]
    rows += [("c", 0.0, "m1", "u-zero"), ("d", 2.0, "m", "u1")]
    df = spark.createDataFrame(rows, "g string, w double, m string, u string")
    got = {(r.g, r.u): r.id for r in positions(df, "g", "w", ["m", "u"], split_ties=split_ties).collect()}
    for g in ("c", "d"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2], r[3]))
        assert [got[(g, r[3])] for r in ordered] == list(range(len(ordered)))


def test_dormancy_segments(spark):
    cust = spark.createDataFrame(
        [("a", "NA", None), ("b", "2016-01-29", "2016-01-30"), ("c", None, "bad")],
        "ucic string, last_txn_date_cred string, last_txn_date_debit string",
    )
    got = {(r.ucic, r["product"]): r.segment for r in dormancy_segments(cust, dt.date(2016, 4, 30)).collect()}
    assert got[("a", "credit")] == "never_used"
    assert got[("b", "credit")] == "inactive"
    assert got[("b", "debit")] is None
    assert got[("a", "debit")] is None and got[("c", "credit")] is None and got[("c", "debit")] is None


def test_renewals_due(spark):
    prof = spark.createDataFrame(
        [("u", dt.date(2016, 1, 1), 10.0, dt.date(2015, 12, 9), 20.0, dt.date(2016, 1, 2), 30.0)],
        "ucic string, date_of_txn_auto date, amount_auto double, date_of_txn_health date, amount_health double, "
        "date_of_txn_life date, amount_life double",
    )
    got = {(r.kind, r.days_since) for r in renewals_due(prof, dt.date(2016, 12, 1)).collect()}
    assert got == {("auto", 335), ("health", 358)}


def test_quota_allowance(spark):
    mix = spark.createDataFrame(
        [("a", 1, 1), ("b", 1, 2), ("c", 1, 0), ("d", 0, 1), ("e", 2, 0), ("f", 0, 2)],
        "ucic string, credit_accounts long, debit_accounts long",
    )
    got = {r.ucic: r.total_sms for r in quota_allowance(mix, dt.date(2016, 7, 1)).collect()}
    assert got == {"a": 16, "b": 16, "c": 8, "d": 8}


def test_approx_quartiles_place_large_ties_exactly(spark):
    from cardwise.operators.scores import approx_pair_quartiles

    rows = [("c", f"m{i % 7}", f"u{i:04d}", 100.0 + i) for i in range(200)]
    rows += [("c", f"m{i % 13}", f"t{i:04d}", 1.0) for i in range(600)]
    rows += [("c", "m0", f"l{i:04d}", 0.5 - i / 1000.0) for i in range(200)]
    df = spark.createDataFrame(
        rows, "cleaned_merchant_category string, cleaned_merchant_name string, ucic string, merchant_weight double"
    )
    got = {r.ucic: r.quartile for r in approx_pair_quartiles(df).collect()}
    ordered = sorted(rows, key=lambda r: (-r[3], r[1], r[2]))
    n, c = len(rows), len(rows) // 4
    for i, r in enumerate(ordered):
        exact = 1 if i < c else 2 if i < 2 * c else 3 if i < 3 * c else 4
        if r[3] == 1.0:
            assert got[r[2]] == exact
        else:
            near = min(abs(i - k * c) for k in (1, 2, 3)) <= n * 0.01
            assert got[r[2]] == exact or near


def test_outbox_stamp_ignores_session_time_zone(spark):
    from cardwise.operators.outbox import build_outbox

    decisions = spark.createDataFrame(
        [("u1", 501, dt.datetime(2016, 7, 5, 10, 0), 1001, "hi")],
        "ucic string, campaign_id long, delivery_date timestamp_ntz, offer_id long, message_text string",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = build_outbox(decisions, dt.datetime(2016, 7, 1, 6, 30)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.created_on == dt.datetime(2016, 7, 1, 6, 30)
    assert (row.msg_system_id, row.status, row.secondary_offers) == (0, 0, "[]")


@pytest.mark.parametrize("hot_rows", [10, 10**6])
def test_positions_of_a_hot_tie_equal_a_global_sort(spark, hot_rows):
    # One merchant holds most rows at one weight; some customers are null.
    rows = [("g", 2.0, "hot", f"{k * 7919 % 10007:012d}") for k in range(900)]
    rows += [("g", 2.0, None, "5"), ("g", 2.0, "hot", None), ("g", 2.0, "a", "9"), ("g", 3.5, "hot", "1"), ("h", 2.0, "hot", "2")]
    df = spark.createDataFrame(rows, "g string, w double, m string, u string")
    got = {(r.g, r.w, r.m, r.u): r.id for r in positions(df, "g", "w", ["m", "u"], split_ties=True, hot_rows=hot_rows).collect()}
    order = sorted(rows, key=lambda r: (r[0], -r[1], r[2] is None, r[2] or "", r[3] is None, r[3] or ""))
    want = {r: k for g in "gh" for k, r in enumerate(r for r in order if r[0] == g)}
    assert got == want


def test_no_range_holds_a_whole_hot_tie(spark):
    df = spark.createDataFrame([("hot", f"{k:012d}") for k in range(5000)], "m string, u string")
    sizes = [r["count"] for r in _key_range(df, "m", "u", 100).groupBy("__part").count().collect()]
    assert len(sizes) > 40 and max(sizes) < 500 and sum(sizes) == 5000
