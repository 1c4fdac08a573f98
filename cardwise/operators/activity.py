"""Transaction activity: counts and recency per merchant, audits and calendar features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.calendar import week_of_month
from cardwise.operators.joins import attach_customer, card_transactions


def scoring_transactions(txns: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Card transactions with a known account, dated and not after ``as_of``, with ``ucic``.

    Transactions after the run date are dropped so no recency weight exceeds its count.
    Repeated lines all count. The category is trimmed.
    """
    t = card_transactions(txns).where(F.col("date_of_txn").isNotNull() & (F.col("date_of_txn") <= F.lit(as_of)))
    t = attach_customer(t, accounts)
    return t.withColumn("cleaned_merchant_category", F.trim("cleaned_merchant_category"))


def _activity(t: DataFrame, keys: list[str], as_of: dt.date) -> DataFrame:
    return t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.max("date_of_txn").alias("last_txn_date"),
    ).select(
        *keys,
        F.col("txn_count").cast("bigint"),
        "last_txn_date",
        F.datediff(F.lit(as_of), F.col("last_txn_date")).cast("int").alias("days_from_last_txn"),
    )


def merchant_activity(scoring_txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Count, latest date and days since, per category and merchant; null categories dropped.

    A null merchant is its own group. The aggregate combines map-side, so heavily skewed
    merchants shuffle one partial row per task.
    """
    t = scoring_txns.where(F.col("cleaned_merchant_category").isNotNull())
    return _activity(t, ["cleaned_merchant_category", "cleaned_merchant_name"], as_of)


def customer_merchant_activity(scoring_txns: DataFrame, as_of: dt.date) -> DataFrame:
    """The same per customer, category and merchant; uncategorised transactions stay as a group."""
    return _activity(scoring_txns, ["ucic", "cleaned_merchant_category", "cleaned_merchant_name"], as_of)


def transacting_customers(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers with at least one card transaction on a known account."""
    return attach_customer(card_transactions(txns).select("account_no"), accounts).select("ucic").distinct()


def attribution_audit(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: card transactions, how many have a known account, and the orphans."""
    t = card_transactions(txns).select("account_no")
    acct = accounts.select("account_no", F.lit(True).alias("__known"))
    j = t.join(acct, "account_no", "left")
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.count("__known").cast("bigint").alias("attributed"),
    ).select(
        "transactions",
        "attributed",
        (F.col("transactions") - F.col("attributed")).cast("bigint").alias("orphans"),
    )


def distinct_transactions(txns: DataFrame) -> DataFrame:
    """Repeated transactions collapsed: one row per identifying tuple, with its line count.

    Rows equal on account, type, date, amount, raw and clean merchant, clean category and
    transaction id are one transaction; a line re-sent in a later file counts toward it.
    """
    keys = [
        "account_no",
        "type",
        "date_of_txn",
        "amount",
        "merchant_name",
        "cleaned_merchant_name",
        "cleaned_merchant_category",
        "tid",
    ]
    return txns.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def transaction_calendar(txns: DataFrame) -> DataFrame:
    """Card transactions with weekday name, day, month, year and week of month (1-4)."""
    t = card_transactions(txns).where(F.col("date_of_txn").isNotNull())
    return calendar_features(
        t.select("account_no", "cleaned_merchant_category", "cleaned_merchant_name", "amount", "date_of_txn")
    )


def calendar_features(df: DataFrame, date: str = "date_of_txn") -> DataFrame:
    """Add weekday name, day of month, month, year and week of month (1-4) of ``date``."""
    d = F.col(date)
    return df.select(
        "*",
        F.date_format(d, "EEEE").alias("weekday"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        week_of_month(d).alias("week_no"),
    )
