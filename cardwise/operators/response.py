"""Response to sent messages: card use before and after them, per offer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.joins import attach_customer
from cardwise.operators.outbox import MESSAGE_KEY

# Status of a message that was sent.
SENT = 1


def campaign_response(
    outbox: DataFrame, card_transactions: DataFrame, accounts: DataFrame, as_of: dt.date, days: int = 30
) -> DataFrame:
    """Per offer: messages sent before ``as_of``, customers reached, and card use around the messages.

    A message is measured once ``days`` days have passed since its delivery. Among the measured ones,
    ``active_before`` and ``active_after`` count those whose customer used a card within that many days
    before and after the day of delivery, ``reactivated`` those active only after it. Repeated copies of a
    message are one message.
    """
    sent = outbox.where((F.col("status") == SENT) & (F.col("delivery_date") < F.lit(as_of))).select(*MESSAGE_KEY).distinct()
    sent = sent.withColumn("day", F.to_date("delivery_date"))

    # One row per customer and day on both sides, so the join grows with days, not with transactions.
    due = sent.select("customer_code", "day").where(F.date_add("day", days) <= F.lit(as_of)).distinct()
    dated = card_transactions.where(F.col("date_of_txn").isNotNull()).select("account_no", "date_of_txn")
    used = attach_customer(dated, accounts).select(F.col("ucic").alias("customer_code"), "date_of_txn").distinct()
    gap = F.datediff("date_of_txn", "day")
    near = due.join(used, "customer_code").where(gap.between(-days, days))
    activity = near.groupBy("customer_code", "day").agg(F.max(gap < 0).alias("before"), F.max(gap > 0).alias("after"))

    measured = F.date_add("day", days) <= F.lit(as_of)
    before, after = (F.coalesce(c, F.lit(False)) for c in ("before", "after"))
    return sent.join(activity, ["customer_code", "day"], "left").groupBy("offer_id").agg(
        F.count("*").alias("messages"),
        F.countDistinct("customer_code").alias("customers"),
        F.count_if(measured).alias("measured"),
        F.count_if(before).alias("active_before"),
        F.count_if(after).alias("active_after"),
        F.count_if(after & ~before).alias("reactivated"),
    )
