"""Monthly message quota: allowance, usage counted from messages, and the report of both.

The allowance is reported, never enforced: nothing is suppressed for being over quota.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BUCKETS = ["mandatory", "soft_mandatory", "auto_reco"]

# Quota bucket of each offer type; other types are not counted.
TYPE_BUCKETS = {
    "mandatory": "mandatory",
    "soft_mandatory": "soft_mandatory",
    "financial": "soft_mandatory",
    "auto_reco": "auto_reco",
}

LEDGER_COLUMNS = ["ucic", "year", "month", "total_sms", "sms_sent", *BUCKETS]


def ledger_rows(quota_ledger: DataFrame) -> DataFrame:
    """The ledger with one row per (ucic, year, month); repeated copies of a row collapse."""
    vals = ["total_sms", "sms_sent", *BUCKETS]
    return quota_ledger.groupBy("ucic", "year", "month").agg(*[F.max(v).alias(v) for v in vals])


def bucket_counts(messages: DataFrame) -> DataFrame:
    """Per customer, messages in each bucket. ``messages`` carries ``ucic`` and ``bucket``."""
    return messages.where(F.col("bucket").isNotNull()).groupBy("ucic").agg(
        *[F.count_if(F.col("bucket") == b).cast("int").alias(f"__n_{b}") for b in BUCKETS]
    )


def outbox_buckets(outbox: DataFrame, offers: DataFrame, year: int, month: int) -> DataFrame:
    """Messages of the outbox delivered in the month (``msg_system_id``, ``ucic``), with the quota bucket of
    their offer's type."""
    m = outbox.where((F.year("delivery_date") == year) & (F.month("delivery_date") == month))
    types = F.create_map(*[x for t, b in TYPE_BUCKETS.items() for x in (F.lit(t), F.lit(b))])
    o = offers.select("offer_id", types[F.col("campaign_type")].alias("bucket"))
    return m.join(o, "offer_id", "left").select("msg_system_id", F.col("customer_code").alias("ucic"), "bucket")


def add_usage(ledger: DataFrame, counts: DataFrame, year: int, month: int) -> DataFrame:
    """The month's ledger rows with counted messages added to their buckets.

    Each bucket is the stored value (null as 0) plus the count; ``sms_sent`` is the bucket
    sum; ``total_sms`` stays as stored (null for new rows). One row per customer with a
    ledger row for the month or a counted message.
    """
    cur = ledger_rows(ledger).where((F.col("year") == year) & (F.col("month") == month)).drop("year", "month")
    j = cur.join(counts, "ucic", "full_outer")
    b = {x: (F.coalesce(F.col(x), F.lit(0)) + F.coalesce(F.col(f"__n_{x}"), F.lit(0))).cast("int") for x in BUCKETS}
    return j.select(
        "ucic",
        F.lit(year).cast("int").alias("year"),
        F.lit(month).cast("int").alias("month"),
        F.col("total_sms").cast("int").alias("total_sms"),
        (b["mandatory"] + b["soft_mandatory"] + b["auto_reco"]).cast("int").alias("sms_sent"),
        *[b[x].alias(x) for x in BUCKETS],
    )


def count_messages(month_rows: DataFrame, counts: DataFrame, year: int, month: int) -> DataFrame:
    """A month's ledger rows with a run's messages added to ``sms_sent`` and to their buckets.

    ``counts`` comes from :func:`bucket_counts`. Null counts as 0 when something is added; values to which
    nothing is added stay as stored. Customers without a ledger row get one.
    """
    added = {b: F.coalesce(F.col(f"__n_{b}"), F.lit(0)) for b in BUCKETS}
    added = {"sms_sent": added["mandatory"] + added["soft_mandatory"] + added["auto_reco"], **added}
    return month_rows.drop("year", "month").join(counts, "ucic", "full_outer").select(
        "ucic",
        F.lit(year).alias("year"),
        F.lit(month).alias("month"),
        F.col("total_sms").cast("int").alias("total_sms"),
        *[
            F.when(n > 0, F.coalesce(F.col(c), F.lit(0)) + n).otherwise(F.col(c)).cast("int").alias(c)
            for c, n in added.items()
        ],
    )


def quota_usage(ledger: DataFrame, outbox: DataFrame, offers: DataFrame, year: int, month: int) -> DataFrame:
    """The month's ledger rows after counting the outbox's messages of that month."""
    return add_usage(ledger, bucket_counts(outbox_buckets(outbox, offers, year, month)), year, month)


def quota_report(allowance: DataFrame, usage: DataFrame) -> DataFrame:
    """Allowance beside usage per customer, flagging who is over; nothing is suppressed."""
    a = allowance.select("ucic", "total_sms")
    u = usage.select("ucic", F.col("sms_sent").alias("__sent"))
    j = a.join(u, "ucic", "full_outer")
    sent = F.coalesce(F.col("__sent"), F.lit(0)).cast("int")
    over = F.when(F.col("total_sms").isNotNull() & (sent > F.col("total_sms")), 1).otherwise(0).cast("int")
    return j.select("ucic", F.col("total_sms").cast("int"), sent.alias("sms_sent"), over.alias("over_quota"))


def set_allowance(ledger: DataFrame, allowance: DataFrame) -> DataFrame:
    """The whole ledger with ``total_sms`` of the allowance's (ucic, year, month) set.

    Other columns of existing rows are untouched; new keys get null buckets.
    """
    from cardwise.sources.store import upsert

    return upsert(ledger_rows(ledger), allowance.select("ucic", "year", "month", "total_sms"), ["ucic", "year", "month"]).select(
        *LEDGER_COLUMNS
    )
