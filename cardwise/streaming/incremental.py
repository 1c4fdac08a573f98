"""Incremental processing of transaction files as they land, with Structured Streaming.

The landing folder receives delivered feed files (Parquet, one or more per delivery). The file
source remembers which files it has processed in its checkpoint, so a restart reads only new
files and no file is processed twice. Each micro-batch writes its output under its own batch
id, replacing what an interrupted attempt of the same batch left behind, so a retried batch
never duplicates rows.

After each run, finished batches are folded: sixteen neighbouring folders become one, and later sixteen of
those. So a reader opens at most fifteen folders of each size, however many batches there have been, and a row
is rewritten only once per size. Folded folders stay in place for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardwise.operators.ingest import card_transactions_by_feed
from cardwise.sources.store import list_children, path_exists

# Columns of a delivered card transaction line, all text.
TXN_FEED_COLUMNS = [
    "feed",
    "source_file",
    "account_no",
    "cust_id",
    "merchant_name",
    "date_of_txn",
    "amount",
    "description",
    "mcc_code",
    "category",
    "txn_flag",
    "tid",
    "mid",
    "card_flag",
    "tran_type_desc",
    "txn_type",
    "txn_on",
]
TXN_FEED_SCHEMA = StructType([StructField(c, StringType(), True) for c in TXN_FEED_COLUMNS])

# Columns of the incrementally maintained transaction table.
INCREMENTAL_TXN_COLUMNS = [
    "account_no",
    "type",
    "date_of_txn",
    "amount",
    "merchant_name",
    "cleaned_merchant_name",
    "merchant_category",
    "cleaned_merchant_category",
    "verify",
    "txn_flag",
    "tid",
    "source_file",
]


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 200) -> DataFrame:
    """A stream of delivered card transaction lines from the files of ``landing``."""
    return (
        spark.readStream.schema(TXN_FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
        .select(*TXN_FEED_COLUMNS)
    )


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


# Neighbouring folders that are folded into one.
FOLD = 16


class Part(NamedTuple):
    """A folder with the rows of batches ``first`` to ``last``."""

    first: int
    last: int
    path: str

    def size(self, fold: int) -> int:
        """How often batches have been folded into this part."""
        size, width = 0, self.last - self.first + 1
        while width >= fold:
            size, width = size + 1, width // fold
        return size


def finished_parts(spark: SparkSession, root: str) -> list[Part]:
    """The fewest complete folders that hold every finished batch once, in order."""
    found: dict[int, list[Part]] = {}
    for name in list_children(spark, root):
        kind, _, ids = name.partition("=")
        if kind in ("batch_id", "batches"):
            first, _, last = ids.partition("-")
            found.setdefault(int(first), []).append(Part(int(first), int(last or first), f"{root}/{name}"))
    parts: list[Part] = []
    for first in sorted(found):
        if not parts or first > parts[-1].last:
            widest = sorted(found[first], key=lambda part: -part.last)
            parts += next(([part] for part in widest if path_exists(spark, part.path + "/_SUCCESS")), [])
    return parts


def read_parts(spark: SparkSession, root: str, parts: list[Part]) -> DataFrame | None:
    """The rows of some parts, each with the ``batch_id`` that it came with."""
    single = [part.path for part in parts if "/batch_id=" in part.path]
    folded = [part.path for part in parts if "/batches=" in part.path]
    frames = []
    if single:
        batches = spark.read.option("basePath", root).parquet(*single)
        frames.append(batches.withColumn("batch_id", F.col("batch_id").cast("bigint")))
    if folded:
        frames.append(spark.read.parquet(*folded))
    return None if not frames else frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])


def committed_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of every finished batch under ``root``, with its ``batch_id``."""
    return read_parts(spark, root, finished_parts(spark, root))


def fold_batches(
    spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, fold: int = FOLD
) -> None:
    """Write each ``fold`` neighbouring parts of one size as one, until fewer are left of every size.

    ``merge`` may drop rows that later batches replace. A new folder counts once it is complete; if writing
    fails, the parts that it was made of still do.
    """
    while True:
        parts = finished_parts(spark, root)
        runs = [parts[i : i + fold] for i in range(len(parts) - fold + 1)]
        run = next((run for run in runs if len({part.size(fold) for part in run}) == 1), None)
        if run is None:
            return
        rows = merge(read_parts(spark, root, run)).hint("rebalance")
        rows.write.mode("overwrite").parquet(f"{root}/batches={run[0].first:012d}-{run[-1].last:012d}")


def ingest_incremental(
    spark: SparkSession,
    landing: str,
    name_map: DataFrame,
    table: str,
    rejects: str,
    checkpoint: str,
    max_files_per_trigger: int = 200,
) -> None:
    """Clean every not-yet-processed file of ``landing`` into ``table``; rejected lines go to ``rejects``.

    Runs until the files present at start are processed, then stops (``availableNow``). Lines
    are cleaned by the rules of their feed, exactly as the batch loaders do.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, bad = card_transactions_by_feed(batch, name_map)
        rows.select(*INCREMENTAL_TXN_COLUMNS).write.mode("overwrite").parquet(_batch_path(table, batch_id))
        bad.write.mode("overwrite").parquet(_batch_path(rejects, batch_id))

    q = (
        landing_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    fold_batches(spark, table)
    fold_batches(spark, rejects)


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame | None:
    """The rejected lines of all finished batches."""
    return committed_batches(spark, rejects)


def read_incremental_table(spark: SparkSession, table: str) -> DataFrame:
    """The incrementally written transaction table (empty until a batch completes)."""
    df = committed_batches(spark, table)
    if df is None:
        return spark.createDataFrame([], TXN_FEED_SCHEMA).select(
            *[F.lit(None).cast("string").alias(c) for c in INCREMENTAL_TXN_COLUMNS]
        ).limit(0)
    return df.select(*INCREMENTAL_TXN_COLUMNS)


def maintain_merchant_activity(
    spark: SparkSession,
    landing: str,
    name_map: DataFrame,
    accounts: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int = 200,
) -> None:
    """Keep merchant counts per category and day current as files land.

    Days after the current date are counted too and are left out only when the table is read, so
    they appear once their day has come. A streaming aggregation holds the running count of each group in the state
    store (checkpointed with the source progress). Each micro-batch emits only the groups it
    touched, with their totals so far, under its batch id; the current table is, per group, the
    row of the latest batch. Late files update the groups they touch; nothing is rescanned.

    Transactions may arrive before their account does. They are counted apart for each such account
    (``waiting_for``), and readers add them once the account is there.
    """
    lines = landing_stream(spark, landing, max_files_per_trigger)
    rows, _ = card_transactions_by_feed(lines, name_map)
    known = accounts.select("account_no", F.lit(True).alias("known"))
    scoped = rows.where(F.col("date_of_txn").isNotNull() & F.col("account_no").isNotNull()).join(known, "account_no", "left")
    totals = (
        scoped.withColumn("cleaned_merchant_category", F.trim("cleaned_merchant_category"))
        .where(F.col("cleaned_merchant_category").isNotNull())
        .withColumn("waiting_for", F.when(F.col("known").isNull(), F.col("account_no")))
        .groupBy(*ACTIVITY_DAY, "waiting_for")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    q = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    fold_batches(spark, table, latest_counts)


ACTIVITY_DAY = ["cleaned_merchant_category", "cleaned_merchant_name", "date_of_txn"]


def latest_counts(batches: DataFrame) -> DataFrame:
    """Each group's and day's count as its latest batch has it, with that batch; those of unknown accounts apart."""
    latest = F.max(F.struct("batch_id", "txn_count")).alias("latest")
    key = [*ACTIVITY_DAY, "waiting_for"]
    return batches.groupBy(*key).agg(latest).select(*key, "latest.txn_count", "latest.batch_id")


def read_merchant_activity(spark: SparkSession, table: str, as_of: dt.date, accounts: DataFrame) -> DataFrame:
    """Merchant activity up to ``as_of``, with days since the latest transaction.

    Each day of a group counts as its latest batch has it. ``accounts`` are those known by now: transactions
    that arrived before their account count as soon as it is among them. Without any batch there are no rows.
    """
    df = committed_batches(spark, table)
    if df is None:
        df = spark.createDataFrame(
            [],
            "cleaned_merchant_category string, cleaned_merchant_name string, date_of_txn date, waiting_for string, "
            "txn_count long, batch_id long",
        )
    counts = latest_counts(df.where(F.col("date_of_txn") <= F.lit(as_of)))
    arrived = accounts.select(F.col("account_no").alias("waiting_for"))
    columns = [*ACTIVITY_DAY, "txn_count"]
    waited = counts.where(F.col("waiting_for").isNotNull()).join(arrived, "waiting_for", "left_semi").select(*columns)
    last = F.max("date_of_txn")
    return counts.where(F.col("waiting_for").isNull()).select(*columns).unionByName(waited).groupBy(*ACTIVITY_DAY[:2]).agg(
        F.sum("txn_count").cast("bigint").alias("txn_count"),
        last.alias("last_txn_date"),
        F.datediff(F.lit(as_of), last).cast("int").alias("days_from_last_txn"),
    )
