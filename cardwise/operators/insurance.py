"""Insurance holdings read from card spend, and the renewals they imply."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.joins import attach_customer, card_transactions

# Merchant-name markers of insurance kinds (case-sensitive), and the category of other insurance.
LIFE_MARKER = "life ins"
HEALTH_MARKER = "health"
INSURANCE_CATEGORY = "Insurance"

# A yearly premium is due again 365 days after payment; reminders go 30 and 7 days before.
RENEWAL_OFFSETS_DAYS = [335, 358]

KINDS = ["life", "health", "auto"]


def classify_insurance(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Card transactions on known accounts with life, health and auto insurance flags.

    Life: the clean merchant contains ``life ins``; health: it contains ``health``; both can
    hold. Auto: other spend whose trimmed category is ``Insurance``. A null merchant gives 0.
    """
    t = attach_customer(card_transactions(txns), accounts)
    name = F.col("cleaned_merchant_name")
    life = F.coalesce(name.contains(LIFE_MARKER), F.lit(False))
    health = F.coalesce(name.contains(HEALTH_MARKER), F.lit(False))
    auto = name.isNotNull() & (F.trim("cleaned_merchant_category") == INSURANCE_CATEGORY) & ~life & ~health
    return t.select(
        "ucic",
        "account_no",
        "date_of_txn",
        "amount",
        "cleaned_merchant_name",
        "cleaned_merchant_category",
        "tid",
        life.cast("int").alias("is_life"),
        health.cast("int").alias("is_health"),
        F.coalesce(auto, F.lit(False)).cast("int").alias("is_auto"),
    )


def insurance_profile(classified: DataFrame) -> DataFrame:
    """Per transacting customer: the latest life, health and auto payment and holding flags.

    Transactions are first reduced to one row per customer, kind and payment date with the larger
    amount; spending on other things is one row per customer. Few rows thus reach the choice of the latest
    payment, and the transactions are read once. Customers with no insurance keep a row with nulls and
    zero flags.
    """
    flags = [f"is_{k}" for k in KINDS]
    insured = F.greatest(*flags) == 1
    payments = classified.groupBy("ucic", *flags, F.when(insured, F.col("date_of_txn")).alias("date_of_txn")).agg(
        F.max(F.when(insured, F.col("amount"))).alias("amount")
    )
    dated = F.col("date_of_txn").isNotNull()
    latest = [
        F.max(F.when(dated & (F.col(f"is_{k}") == 1), F.struct("date_of_txn", "amount"))).alias(f"__{k}") for k in KINDS
    ]
    g = payments.groupBy("ucic").agg(*latest)
    cols = ["ucic"]
    for k in KINDS:
        cols += [
            F.col(f"__{k}.amount").alias(f"amount_{k}"),
            F.col(f"__{k}.date_of_txn").alias(f"date_of_txn_{k}"),
            F.col(f"__{k}.date_of_txn").isNotNull().cast("int").alias(f"has_{k}_ins"),
        ]
    return g.select(*cols)


def renewals_due(profile: DataFrame, as_of: dt.date, offsets: list[int] | None = None) -> DataFrame:
    """Policies whose yearly renewal is 30 or 7 days away: paid exactly 335 or 358 days ago."""
    offs = RENEWAL_OFFSETS_DAYS if offsets is None else offsets
    long = profile.select(
        "ucic",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("kind"),
                        F.col(f"date_of_txn_{k}").alias("date_of_txn"),
                        F.col(f"amount_{k}").alias("amount"),
                    )
                    for k in ["auto", "health", "life"]
                ]
            )
        ).alias("p"),
    ).select("ucic", "p.*")
    long = long.withColumn("days_since", F.datediff(F.lit(as_of), F.col("date_of_txn")).cast("int"))
    return long.where(F.col("days_since").isin(offs)).select("ucic", "kind", "date_of_txn", "amount", "days_since")
