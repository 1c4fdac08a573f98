"""Access to the raw tables a run receives, one Parquet dataset per table in a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwise.sources.store import read_snapshot

# The feeds that the bank's card and account systems deliver as files.
BANK_FEEDS = ["holder_feed", "txn_feed", "savings_feed", "statement_feed"]

# The bank feeds and campaign tables a run reads, as delivered.
FEED_TABLES = [
    *BANK_FEEDS,
    "persona_feed",
    "name_map",
    "merchant_tags",
    "offer_catalog",
    "eligibility_feed",
    "rotation_log",
    "quota_ledger",
    "message_outbox",
    "cohort_list",
]


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan one table of ``folder``: ``<folder>/<name>.<fmt>``.

    Parquet by default, so filters and column selections reach the scan.
    """
    path = f"{folder.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{folder.rstrip('/')}/{name}"
    return spark.read.format(fmt).options(**options).load(path)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the raw tables of one delivery folder; ``feeds`` may hold snapshots of the bank feeds instead."""

    spark: SparkSession
    folder: str
    feeds: str | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if self.feeds and name in BANK_FEEDS:
            return read_snapshot(self.spark, f"{self.feeds}/{name}.parquet")
        if name in FEED_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
