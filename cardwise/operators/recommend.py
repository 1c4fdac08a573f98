"""Automatic offer recommendation, counted in the auto-recommendation quota bucket."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.scoring import SLOW_TAU_DAYS
from cardwise.functions.text import BANK_TOKEN, render_template
from cardwise.operators.offers import DEFAULT_BANK_NAME, schedule_offers
from cardwise.operators.quota import ledger_rows

# Offer type recommended automatically.
AUTO_RECO_TYPE = "auto_reco"
# Relationship value of offers open to any card.
ANY_RELATIONSHIP = "any"
CARDS = ("credit", "debit")


def card_affinity(scoring_txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer and card type: recency-weighted activity.

    ``affinity = sum(exp(-days / 60))`` over the customer's transactions on that card type up to
    ``as_of``; the weight discounts old ones, so none are cut off.
    """
    days = F.datediff(F.lit(as_of), F.col("date_of_txn"))
    recent = scoring_txns.where(days >= 0)
    return recent.groupBy("ucic", F.col("type").alias("card")).agg(
        F.sum(F.exp(-days.cast("double") / SLOW_TAU_DAYS)).alias("affinity"),
        F.count(F.lit(1)).cast("bigint").alias("recent_txns"),
    )


def auto_recommendations(
    scoring_txns: DataFrame,
    offers: DataFrame,
    ledger: DataFrame,
    as_of: dt.date,
    bank_name: str = DEFAULT_BANK_NAME,
    per_customer: int = 1,
) -> DataFrame:
    """The best ``per_customer`` automatic offers for each customer who has used a card.

    Candidate offers are the auto-recommendation offers that can be scheduled in the run month;
    an offer's ``relationship_type`` (credit, debit or any) must match a card the customer used.
    Offers are ranked per customer by that card's affinity, then lowest offer id. The month's
    quota headroom (allowance minus messages sent; null when no allowance is stored) is
    reported beside each recommendation; nothing is suppressed.
    """
    cands = schedule_offers(offers.where(F.col("campaign_type") == AUTO_RECO_TYPE), as_of).where(
        F.col("delivery_date").isNotNull()
    )
    rel = offers.select("offer_id", F.lower(F.trim("relationship_type")).alias("relationship_type"))
    cands = cands.join(rel, "offer_id").select(
        "offer_id", "campaign_id", "sms_text_1", "delivery_date", "relationship_type"
    )
    # A card's offers rank by id alone, so only its first few can be chosen by any customer.
    cards = F.when(F.col("relationship_type") == ANY_RELATIONSHIP, F.array(*map(F.lit, CARDS))).otherwise(
        F.array("relationship_type")
    )
    first = Window.partitionBy("card").orderBy("offer_id")
    per_card = (
        cands.withColumn("card", F.explode(cards))
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= per_customer)
        .drop("place")
    )
    pairs = card_affinity(scoring_txns, as_of).join(per_card, "card")
    best = Window.partitionBy("ucic").orderBy(F.col("affinity").desc(), F.col("offer_id").asc(), F.col("card").asc())
    top = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_customer)
    month = ledger_rows(ledger).where((F.col("year") == as_of.year) & (F.col("month") == as_of.month))
    headroom = month.select(
        "ucic", (F.col("total_sms") - F.coalesce(F.col("sms_sent"), F.lit(0))).cast("int").alias("quota_headroom")
    )
    out = top.join(headroom, "ucic", "left")
    return out.select(
        "ucic",
        "offer_id",
        "campaign_id",
        F.col("card").alias("card_type_used"),
        "affinity",
        "recent_txns",
        F.col("rank").cast("int").alias("rank"),
        F.col("delivery_date").cast("timestamp_ntz").alias("delivery_date"),
        render_template(F.col("sms_text_1"), {BANK_TOKEN: F.lit(bank_name)}).alias("message_text"),
        "quota_headroom",
    )
