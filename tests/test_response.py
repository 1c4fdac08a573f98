"""Response to messages and customer profiles on small invented rows."""

from __future__ import annotations

import datetime as dt

from cardwise.operators.profile import customer_profiles
from cardwise.operators.response import campaign_response


def test_response_counts_each_message_once_and_ignores_its_own_day(spark):
    day = dt.datetime(2016, 5, 1, 9, 0)
    late = dt.datetime(2016, 6, 20, 9, 0)
    outbox = spark.createDataFrame(
        [("a", 1, day, "x", 1), ("a", 1, day, "x", 1), ("b", 1, day, "x", 1), ("c", 1, day, "x", 1)]
        + [("a", 1, late, "x", 1), ("a", 2, day, "x", 0)],
        "customer_code string, offer_id long, delivery_date timestamp_ntz, message_text string, status int",
    )
    used = [("1", dt.date(2016, 5, 31)), ("2", dt.date(2016, 4, 1)), ("2", dt.date(2016, 5, 2)), ("3", dt.date(2016, 5, 1))]
    card = spark.createDataFrame([*used, ("1", dt.date(2016, 3, 31)), ("9", None)], "account_no string, date_of_txn date")
    accounts = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "account_no string, ucic string")
    rows = campaign_response(outbox, card, accounts, dt.date(2016, 7, 1)).collect()
    # Only a's first message reactivates: b was active before, c used the card on the day itself.
    assert [tuple(r) for r in rows] == [(1, 4, 3, 3, 1, 2, 1)]


def test_profile_keeps_customers_without_anything_and_breaks_ties_by_name(spark):
    customers = spark.createDataFrame([("a", "p", "x"), ("b", None, None)], "ucic string, persona string, cleaned_city_name string")
    mix = spark.createDataFrame([("a", 2, 1), ("z", 1, 0)], "ucic string, credit_accounts long, debit_accounts long")
    limits = spark.createDataFrame([("a", 10.5), ("a", None), ("a", 2.0)], "ucic string, crlimit double")
    activity = spark.createDataFrame([("a", dt.date(2016, 1, 1)), ("a", dt.date(2016, 2, 1))], "ucic string, last_txn_date date")
    affinity = spark.createDataFrame([("a", "t", 1.0), ("a", "s", 1.0), ("a", "r", 0.5)], "ucic string, range_subcat string, tf_idfscore double")
    insured = spark.createDataFrame([("a", 1, 0, 0)], "ucic string, has_life_ins int, has_health_ins int, has_auto_ins int")
    got = {r.ucic: tuple(r)[3:] for r in customer_profiles(customers, mix, limits, activity, affinity, insured).collect()}
    assert set(got) == {"a", "b"}
    assert (*got["a"][:2], float(got["a"][2]), *got["a"][3:]) == (2, 1, 12.5, dt.date(2016, 2, 1), "s", 1, 0, 0)
    assert got["b"] == (0, 0, None, None, None, 0, 0, 0)
