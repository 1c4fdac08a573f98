"""Campaign audiences: dormant cards, seasonal product lists, cohorts and account mix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.parsing import parse_date

# Months in which each product campaign runs.
SEASONS = {
    "cash_loan": [2, 4, 6, 8, 10, 12],
    "limit_enhancement": [1, 4, 7, 11],
    "card_insurance": [6, 12],
}

# A card unused for more than this many months (by months_between) is inactive.
INACTIVE_AFTER_MONTHS = 3

# The last-transaction value that means the card was never used.
NEVER_USED = "NA"


def dormancy_segments(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer and card product: the last-use value and its segment.

    ``never_used`` for exactly ``NA``; ``inactive`` when the value reads as a date more than
    three fractional months before ``as_of``; null otherwise (null, unreadable, recent).
    Card ownership is not checked.
    """
    long = customers.select(
        "ucic",
        F.explode(
            F.array(
                F.struct(F.lit("credit").alias("product"), F.col("last_txn_date_cred").alias("last_txn_date")),
                F.struct(F.lit("debit").alias("product"), F.col("last_txn_date_debit").alias("last_txn_date")),
            )
        ).alias("__p"),
    ).select("ucic", "__p.product", "__p.last_txn_date")
    d = parse_date("last_txn_date")
    months = F.months_between(F.lit(as_of), d, True)
    segment = F.when(F.col("last_txn_date") == NEVER_USED, F.lit("never_used")).when(
        d.isNotNull() & (months > INACTIVE_AFTER_MONTHS), F.lit("inactive")
    )
    return long.select("ucic", "product", "last_txn_date", segment.alias("segment"))


def in_season(audience: DataFrame, as_of: dt.date, seasons: dict[str, list[int]] | None = None) -> DataFrame:
    """Rows of products whose campaign runs in the month of ``as_of``."""
    s = SEASONS if seasons is None else seasons
    running = [p for p, months in s.items() if as_of.month in months]
    return audience.where(F.col("product").isin(running))


def restrict_to_cohort(df: DataFrame, cohort: DataFrame | list[str]) -> DataFrame:
    """Rows of ``df`` whose ucic is in the cohort; repeats and unknown entries add nothing."""
    if isinstance(cohort, list):
        cohort = df.sparkSession.createDataFrame([(u,) for u in cohort], "ucic string")
    return df.join(cohort.select("ucic"), "ucic", "left_semi")


def account_mix(accounts: DataFrame) -> DataFrame:
    """Credit and debit account counts per customer (each account once)."""
    return accounts.groupBy("ucic").agg(
        F.count_if(F.col("type") == "credit").cast("bigint").alias("credit_accounts"),
        F.count_if(F.col("type") == "debit").cast("bigint").alias("debit_accounts"),
    )


def quota_allowance(mix: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly message allowance from the account mix.

    16 for exactly one credit account with any debit; 8 for a lone credit or a lone debit
    account; every other mix gets no row.
    """
    c, d = F.col("credit_accounts"), F.col("debit_accounts")
    total = F.when((c == 1) & (d >= 1), 16).when(((c == 1) & (d == 0)) | ((c == 0) & (d == 1)), 8)
    return mix.select(
        "ucic",
        F.lit(as_of.year).alias("year"),
        F.lit(as_of.month).alias("month"),
        total.cast("int").alias("total_sms"),
    ).where(F.col("total_sms").isNotNull())


def credit_holders(accounts: DataFrame) -> DataFrame:
    """Customers with a credit account, with the card type of their lowest credit account number."""
    best = F.min(F.struct("account_no", "card_type")).alias("__a")
    return (
        accounts.where(F.col("type") == "credit")
        .groupBy("ucic")
        .agg(best)
        .select("ucic", F.col("__a.card_type").alias("card_type"))
    )
