"""One profile per customer, put together from master data, accounts, limits, spending and insurance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.insurance import KINDS


def customer_profiles(
    customers: DataFrame, mix: DataFrame, limits: DataFrame, activity: DataFrame, affinity: DataFrame, insured: DataFrame
) -> DataFrame:
    """Every customer of the master with counts of accounts, total credit limit, last card use, favourite
    merchant sub-category and insurance flags.

    Each source is reduced to one row per customer before it is joined. Counts and flags are 0, other
    values null, where a source has nothing on a customer. Of equally liked sub-categories the first by
    name counts.
    """
    credit = limits.groupBy("ucic").agg(F.sum("crlimit").cast("decimal(28,2)").alias("credit_limit"))
    used = activity.groupBy("ucic").agg(F.max("last_txn_date").alias("last_card_use"))
    liked = F.min(F.struct(-F.round("tf_idfscore", 9), "range_subcat"))["range_subcat"]
    top = affinity.groupBy("ucic").agg(liked.alias("top_subcat"))
    flags = [f"has_{kind}_ins" for kind in KINDS]
    joined = customers.select("ucic", "persona", "cleaned_city_name")
    for part in (mix, credit, used, top, insured.select("ucic", *flags)):
        joined = joined.join(part, "ucic", "left")
    return joined.fillna(0, ["credit_accounts", "debit_accounts", *flags]).select(
        "ucic", "persona", "cleaned_city_name", "credit_accounts", "debit_accounts", "credit_limit", "last_card_use", "top_subcat", *flags
    )
