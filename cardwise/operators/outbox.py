"""The message outbox and the offer history derived from it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTBOX_COLUMNS = [
    "msg_system_id",
    "customer_code",
    "campaign_id",
    "delivery_date",
    "offer_id",
    "secondary_offers",
    "message_text",
    "status",
    "created_on",
]

# Status of a newly queued message.
QUEUED = 0

# Identity of a message: the same customer, offer, time and text is the same message.
MESSAGE_KEY = ["customer_code", "offer_id", "delivery_date", "message_text"]

# Identity of a message among those of campaign runs.
RUN_KEY = ["ucic", "track", "as_of"]


def build_outbox(decisions: DataFrame, run_ts: dt.datetime, keep: list[str] | None = None) -> DataFrame:
    """Nine-column outbox rows: id 0 (the store assigns it), status queued, no secondary offers.

    Columns of ``decisions`` named in ``keep`` come first.
    """
    return decisions.select(
        *(keep or []),
        F.lit(0).cast("bigint").alias("msg_system_id"),
        F.col("ucic").alias("customer_code"),
        F.col("campaign_id").cast("bigint").alias("campaign_id"),
        F.col("delivery_date").cast("timestamp_ntz").alias("delivery_date"),
        F.col("offer_id").cast("bigint").alias("offer_id"),
        F.lit("[]").alias("secondary_offers"),
        "message_text",
        F.lit(QUEUED).cast("int").alias("status"),
        # From text, so the stamp does not shift with the session or machine time zone.
        F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_on"),
    )


def run_messages(decisions: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Outbox rows of one campaign run, with what identifies each message: ``ucic``, ``track``, ``as_of``."""
    keyed = decisions.select("*", F.lit(as_of).alias("as_of"))
    return build_outbox(keyed, run_ts, RUN_KEY)


def without_messages(outbox: DataFrame, messages: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The rows of ``outbox`` that are none of ``messages``; nulls in the key are equal.

    By default the time of creation tells a run's messages from equal ones of other runs.
    """
    key = key or [*MESSAGE_KEY, "created_on"]
    known = messages.select(*[F.col(k).alias(f"__{k}") for k in key]).distinct()
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key])
    return outbox.join(known, same, "left_anti")


def new_outbox_rows(decisions: DataFrame, existing: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Outbox rows for ``decisions`` that ``existing`` does not already hold (null-safe key)."""
    return without_messages(build_outbox(decisions, run_ts), existing, MESSAGE_KEY)


def offer_history(outbox: DataFrame) -> DataFrame:
    """Which customer was sent which offer: message count (retries included) and first creation."""
    return outbox.groupBy(F.col("customer_code").alias("ucic"), "offer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.min("created_on").cast("timestamp_ntz").alias("first_created_on"),
    )
