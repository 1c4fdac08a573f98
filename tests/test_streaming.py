"""Incremental ingestion: new files only, resumable, equal to the batch result."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwise.operators.ingest import card_transactions_by_feed
from cardwise.sources.store import Store
from cardwise.streaming.incremental import (
    committed_batches,
    finished_parts,
    fold_batches,
    latest_counts,
    read_rejects,
    TXN_FEED_COLUMNS,
    TXN_FEED_SCHEMA,
    ingest_incremental,
    maintain_merchant_activity,
    read_incremental_table,
    read_merchant_activity,
)


def _line(feed, file, acct, merchant, date, amount, category):
    row = dict.fromkeys(TXN_FEED_COLUMNS)
    row.update(feed=feed, source_file=file, account_no=acct, merchant_name=merchant, date_of_txn=date,
               amount=amount, category=category, tid=f"T{file}{acct}{date}")
    return tuple(row[c] for c in TXN_FEED_COLUMNS)


def _files(spark):
    # Made-up delivered lines over three daily files, with a repeat, a blank account and a bad date.
    lines = [
        _line("credit", "cc_1.txt", "41", "SHOP A", "2016-01-01", "10.00", "Apparel"),
        _line("credit", "cc_1.txt", "41", "SHOP A", "2016-01-01", "10.00", "Apparel"),
        _line("debit", "dc_1.txt", "51", "shop b ", "2016-01-02", "1,200.50", "CLOTHING"),
        _line("credit", "cc_2.txt", "", "SHOP A", "2016-01-03", "5.00", "Apparel"),
        _line("credit", "cc_2.txt", "42", "SHOP C", "31/01/2016", "7.00", "Petrol "),
        _line("credit", "cc_3.txt", "41", "SHOP A", "2016-02-01", "8.00", "Apparel"),
        _line("debit", "dc_3.txt", "51", "shop b ", "2016-02-05", "9.00", "CLOTHING"),
    ]
    return spark.createDataFrame(lines, TXN_FEED_SCHEMA)


def _land(df, landing, files):
    part = df.where(F.col("source_file").isin(files)).withColumn("delivery", F.col("source_file"))
    part.write.mode("append").partitionBy("delivery").parquet(landing)


def _name_map(spark):
    return spark.createDataFrame(
        [("merchant", "shop b ", "Shop B"), ("category", "CLOTHING", "Apparel")],
        "kind string, raw_value string, clean_value string",
    )


def test_incremental_ingest_resumes_without_repeats(spark):
    store = Store.fresh(spark, "test-stream")
    feed, nm = _files(spark), _name_map(spark)
    args = (store.path("landing"), nm, store.path("txns"), store.path("rejects"), store.path("ckpt"))
    _land(feed, store.path("landing"), ["cc_1.txt", "dc_1.txt"])
    ingest_incremental(spark, *args, max_files_per_trigger=1)
    first = read_incremental_table(spark, store.path("txns")).count()
    ingest_incremental(spark, *args, max_files_per_trigger=1)  # nothing new: a restart adds nothing
    assert read_incremental_table(spark, store.path("txns")).count() == first == 3
    _land(feed, store.path("landing"), ["cc_2.txt", "cc_3.txt", "dc_3.txt"])
    ingest_incremental(spark, *args, max_files_per_trigger=2)
    got = read_incremental_table(spark, store.path("txns"))
    want, rejects = card_transactions_by_feed(feed, nm)
    cols = got.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*cols).collect()))
    assert read_rejects(spark, store.path("rejects")).count() == rejects.count() == 1


def test_incremental_activity_late_file_updates_group(spark):
    store = Store.fresh(spark, "test-activity")
    feed, nm = _files(spark), _name_map(spark)
    accounts = spark.createDataFrame([("41", "u1"), ("42", "u2"), ("51", "u3")], "account_no string, ucic string")
    as_of = dt.date(2016, 7, 1)
    args = (store.path("landing"), nm, accounts, store.path("act"), store.path("ckpt"))
    _land(feed, store.path("landing"), ["cc_3.txt", "dc_3.txt"])
    maintain_merchant_activity(spark, *args)
    _land(feed, store.path("landing"), ["cc_1.txt", "dc_1.txt", "cc_2.txt"])  # late files
    maintain_merchant_activity(spark, *args)
    got = {(r.cleaned_merchant_category, r.cleaned_merchant_name): (r.txn_count, r.last_txn_date, r.days_from_last_txn)
           for r in read_merchant_activity(spark, store.path("act"), as_of, accounts).collect()}
    assert got == {
        ("Apparel", "SHOP A"): (3, dt.date(2016, 2, 1), 151),
        ("Apparel", "Shop B"): (2, dt.date(2016, 2, 5), 147),
    }
    # Days after the date asked for are stored and appear once it has moved on.
    early = read_merchant_activity(spark, store.path("act"), dt.date(2016, 2, 1), accounts).collect()
    assert all(r.last_txn_date <= dt.date(2016, 2, 1) for r in early) and sum(r.txn_count for r in early) < 5
    assert read_merchant_activity(spark, store.path("none"), as_of, accounts).count() == 0


def test_transactions_before_their_account_count_once_it_arrives(spark):
    store = Store.fresh(spark, "test-late-account")
    feed, nm = _files(spark), _name_map(spark)
    accounts = spark.createDataFrame([("41", "u1"), ("51", "u3")], "account_no string, ucic string")
    as_of = dt.date(2016, 7, 1)

    def activity(folder, known):
        return {tuple(r) for r in read_merchant_activity(spark, store.path(folder), as_of, known).collect()}

    def maintain(folder, landing, known):
        maintain_merchant_activity(spark, store.path(landing), nm, known, store.path(folder), store.path(f"{folder}-ckpt"))

    _land(feed, store.path("landing"), ["cc_1.txt", "dc_1.txt"])
    first = accounts.where("account_no = '41'")
    maintain("act", "landing", first)
    assert {r[1] for r in activity("act", first)} == {"SHOP A"}
    # Account 51 arrives between its two files.
    _land(feed, store.path("landing"), ["cc_2.txt", "cc_3.txt", "dc_3.txt"])
    maintain("act", "landing", accounts)
    maintain("full", "landing", accounts)
    assert activity("act", accounts) == activity("full", accounts)
    assert ("Apparel", "Shop B", 2, dt.date(2016, 2, 5), 147) in activity("act", accounts)


@pytest.mark.parametrize("fold", [2, 3])
def test_folding_batches_keeps_the_result_and_few_folders(spark, fold):
    store = Store.fresh(spark, "test-fold")
    root, day = store.path("act"), dt.date(2016, 1, 5)
    want, opened = {}, None
    accounts = spark.createDataFrame([], "account_no string")
    for batch in range(14):
        counts = {m: batch * 10 + i for i, m in enumerate(["a", "b", None]) if (batch + i) % 3}
        want |= counts
        rows = [("food", m, day, None, n) for m, n in counts.items()]
        frame = spark.createDataFrame(
            rows, "cleaned_merchant_category string, cleaned_merchant_name string, date_of_txn date, waiting_for string, txn_count long"
        )
        frame.coalesce(1).write.parquet(f"{root}/batch_id={batch:012d}")
        if batch == 8:
            opened = read_merchant_activity(spark, root, day, accounts), dict(want)
        fold_batches(spark, root, latest_counts, fold)
        parts = finished_parts(spark, root)
        assert [parts[0].first, parts[-1].last] == [0, batch]
        assert all(a.last + 1 == b.first for a, b in zip(parts, parts[1:], strict=False))
        assert len(parts) <= (fold - 1) * 4
    assert {r.cleaned_merchant_name: r.txn_count for r in read_merchant_activity(spark, root, day, accounts).collect()} == want
    # A reader that began before its folders were folded still gets its result.
    assert {r.cleaned_merchant_name: r.txn_count for r in opened[0].collect()} == opened[1]


def test_half_written_fold_is_ignored(spark):
    store = Store.fresh(spark, "test-half")
    for batch in range(2):
        spark.range(3).coalesce(1).write.parquet(store.path(f"t/batch_id={batch:012d}"))

    def fail(rows):
        return rows.select("batch_id", F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))

    with pytest.raises(Exception, match="stopped"):
        fold_batches(spark, store.path("t"), fail, 2)
    assert committed_batches(spark, store.path("t")).count() == 6
    fold_batches(spark, store.path("t"), fold=2)
    assert len(finished_parts(spark, store.path("t"))) == 1 and committed_batches(spark, store.path("t")).count() == 6
