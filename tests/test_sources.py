"""Sources and sinks by round trip."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardwise.operators.ingest import debit_statements
from cardwise.sources.files import feed_manifest_of, read_delimited, read_feed, read_feed_inferred, read_lookup
from cardwise.sources.records import read_records
from cardwise.sources.relational import key_ranges, missing_rows
from cardwise.sources.store import Store, write_snapshot


def _write_text(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("overwrite").text(path)


def test_read_feed_binds_by_position_and_keeps_text(spark):
    store = Store.fresh(spark, "test-feed")
    # Made-up feed lines: header names differ from the schema; values stay text.
    _write_text(spark, store.path("cc"), ["a|b|c", "4001| 2016-01-05|1,200.50", "4002||", "||x"])
    df = read_feed(spark, store.path("cc"), ["account_no", "date_of_txn", "amount"])
    rows = {(r.account_no, r.date_of_txn, r.amount) for r in df.collect()}
    assert rows == {("4001", " 2016-01-05", "1,200.50"), ("4002", None, None), (None, None, "x")}
    assert set(r.source_file for r in df.collect()) == {df.first().source_file}
    assert df.first().source_file.startswith("part-")


def test_read_lookup(spark):
    store = Store.fresh(spark, "test-lookup")
    _write_text(spark, store.path("city"), ["clean,raw", "Pune,pune ", "Pune,PUNE"])
    got = {(r.raw_value, r.clean_value) for r in read_lookup(spark, store.path("city"), ["clean_value", "raw_value"]).collect()}
    assert got == {("pune ", "Pune"), ("PUNE", "Pune")}


def test_read_feed_inferred_and_debit_statements(spark):
    store = Store.fresh(spark, "test-inferred")
    _write_text(spark, store.path("ds"), ["account_no|month|total", "005001|2016-01|12.5", "|2016-02|3.0", "5002|2016-02|4"])
    raw = read_feed_inferred(spark, store.path("ds"))
    assert dict(raw.dtypes)["total"] == "double"
    rows, rejects = debit_statements(raw)
    assert sorted(r.account_no for r in rows.collect()) == ["005001", "5002"]
    assert rejects.count() == 1


def _delimited_rows(seed: int, count: int) -> list[tuple[str, ...]]:
    """Made-up values with separators, quotes and line breaks, which all tools must read alike."""
    rng = random.Random(seed)
    pieces = ["a", "bc", "|", '"', '""', "\n", "\n\n", " ", 'x"y', "12"]
    return [(str(k), "v" + "".join(rng.choices(pieces, k=rng.randrange(9))), rng.choice(["7", "8.5"])) for k in range(count)]


def _write_delimited(path, rows):
    """Files as the csv module writes them, apart from plain values, where a quote inside is left as it is."""
    path.mkdir()
    expected = {}
    for name in ("one.txt", "two.txt"):
        lines = ["id|note|amount"]
        for key, note, amount in rows:
            plain = not {"|", "\n"} & set(note)
            quoted = note if plain else '"' + note.replace('"', '""') + '"'
            lines.append(f"{key}|{quoted}|{amount}")
            expected[name, key] = (note, amount)
        (path / name).write_text("\n".join(lines) + "\n", newline="")
    return expected


@pytest.mark.parametrize("block", ["40", "700", "128m"])
def test_quoted_line_breaks_survive_in_split_files(spark, tmp_path, block):
    expected = _write_delimited(tmp_path / "feed", _delimited_rows(5, 120))
    path = str(tmp_path / "feed")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = read_feed(spark, path, ["id", "note", "amount"]).collect()
        assert len(rows) == len(expected)
        assert {(r.source_file, r.id): (r.note, r.amount) for r in rows} == expected
        assert read_delimited(spark, path).columns == ["id", "note", "amount"]
        if block == "700":
            assert dict(read_feed_inferred(spark, path).dtypes) == {
                "id": "int", "note": "string", "amount": "double", "source_file": "string"
            }
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_file_without_line_breaks_is_split(spark, tmp_path):
    (tmp_path / "f.txt").write_text("a|b\n" + '1|"x|y"\r\n' * 400, newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows = read_feed(spark, str(tmp_path / "f.txt"), ["a", "b"])
        assert rows.select(F.spark_partition_id()).distinct().count() > 3
        assert rows.groupBy("a", "b").count().collect() == [("1", "x|y", 400)]
        assert read_records(spark, str(tmp_path / "f.txt"), "|").where("number > 1").count() == 400
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_feed_manifest_stems_and_dates(spark):
    files = ["cc_txn_20160105.txt", "cc_stmt_201606.txt", "cc_txn_20160230.txt", "noext", "a.b.20160101", "x_2016011.txt"]
    df = spark.createDataFrame([(f,) for f in files] + [(files[0],)], "source_file string")
    got = {r.source_file: (r.file_stem, r.file_date, r.lines) for r in feed_manifest_of(df, "t").collect()}
    assert got["cc_txn_20160105.txt"] == ("cc_txn_20160105", dt.date(2016, 1, 5), 2)
    assert got["cc_stmt_201606.txt"] == ("cc_stmt_201606", dt.date(2016, 6, 1), 1)
    assert got["cc_txn_20160230.txt"] == ("cc_txn_20160230", None, 1)
    assert got["noext"] == ("noext", None, 1)
    assert got["a.b.20160101"] == ("a.b", None, 1)
    assert got["x_2016011.txt"] == ("x_2016011", None, 1)


def test_snapshot_fails_unless_replace(spark):
    store = Store.fresh(spark, "test-snapshot")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_snapshot(df, store.path("s"))
    with pytest.raises(FileExistsError):
        write_snapshot(df, store.path("s"))
    assert write_snapshot(df.where("x = 1"), store.path("s"), replace=True).count() == 1
    assert store.read("s").count() == 1


def test_failed_replacement_leaves_the_old_table(spark):
    store = Store.fresh(spark, "test-replace")
    old = store.replace(spark.range(10), "t")
    # The last of four tasks fails; the others have written their files by then.
    broken = spark.range(0, 40, 1, 4).select(F.when(F.col("id") < 39, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace(broken, "t")
    assert store.read("t").count() == old.count() == 10
    assert store.replace(spark.range(3), "t").count() == store.read("t").count() == 3
    # A job that began with the old version can go on.
    assert old.count() == 10


def test_write_once_keeps_first_copy(spark):
    store = Store.fresh(spark, "test-once")
    first = store.write_once(spark.createDataFrame([(1,)], "x int"), "t")
    again = store.write_once(spark.createDataFrame([(2,), (3,)], "x int"), "t")
    assert [r.x for r in first.collect()] == [r.x for r in again.collect()] == [1]


def test_missing_rows_are_retry_safe(spark):
    existing = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], "k string, v int")
    once = missing_rows(new, existing)
    assert [tuple(r) for r in once.collect()] == [("c", 3)]
    after = existing.unionByName(once)
    assert missing_rows(new, after).count() == 0
    assert after.where(F.col("k") == "c").count() == 1


def test_retried_export_adds_nothing_when_the_store_assigned_ids(spark):
    rows = spark.createDataFrame([(0, "a", None), (0, "b", 1)], "id int, name string, amount int")
    stored_rows = spark.createDataFrame([(17, "a", None), (18, "b", 1)], "id int, name string, amount int")
    assert missing_rows(rows, stored_rows).count() == 0
    assert missing_rows(rows, stored_rows.limit(1)).count() == 1


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_key_ranges_give_each_row_to_one_reader(spark, parts):
    rows = spark.createDataFrame([(k,) for k in [None, -4, 3, 4, 5, 9, 17, 20, 99]], "id long")
    # The table has grown at both ends since its smallest and largest key were read.
    ranges = key_ranges("id", 3, 20, parts)
    assert len(ranges) == min(parts, 18)
    met = [r.id for part in ranges for r in rows.where(part).collect()]
    assert sorted(met, key=str) == sorted([r.id for r in rows.collect()], key=str)
    assert key_ranges("id", None, None, parts) == ["1 = 1"]
