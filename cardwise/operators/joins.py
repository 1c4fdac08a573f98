"""Join helpers: customer attachment and the card-transaction slice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def attach_customer(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``ucic`` to transactions and drop those on unknown accounts (orphans).

    ``accounts`` holds one row per account, so the join never multiplies transactions. Only
    the two key columns are taken from it, keeping the join narrow. Transactions that have their
    ``ucic`` already come back as they are, so a job with several uses for them joins them once.
    """
    if "ucic" in txns.columns:
        return txns
    acct = accounts.select("account_no", "ucic")
    return txns.join(acct, "account_no", "inner")


def card_transactions(txns: DataFrame) -> DataFrame:
    """Credit and debit rows of the transaction table (savings excluded)."""
    return txns.where(F.col("type").isin("credit", "debit"))
