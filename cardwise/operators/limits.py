"""Credit and cash limits of card accounts from their statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.cleaning import latest_per_key


def account_limits(accounts: DataFrame, statements: DataFrame) -> DataFrame:
    """Customer, credit limit and cash limit of each credit account, from its latest statement.

    The latest statement has the greatest statement date, then month, then credit limit (nulls
    lowest). Accounts without statements are absent. The per-account choice is a grouped
    ``max(struct)``, so an account with many re-issued statements costs one partial row per task.
    """
    latest = latest_per_key(
        statements.withColumnRenamed("accountno", "account_no"),
        ["account_no"],
        ["stm_date", "month", "crlimit", "cash_limit"],
        ["cash_limit", "crlimit"],
    )
    credit = accounts.where(F.col("type") == "credit").select("account_no", "ucic")
    return credit.join(latest, "account_no", "inner").select("ucic", "account_no", "cash_limit", "crlimit")
