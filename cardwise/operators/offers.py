"""Offer scheduling, offer choice and template filling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.calendar import nth_weekday_delivery, same_day_delivery
from cardwise.functions.text import BANK_TOKEN, INTEREST_TOKEN, LOAN_AMOUNT_TOKEN, NEW_LIMIT_TOKEN, render_template

# The offer rule chosen per card type; every other rule has one offer whatever the card.
FEATURE_OFFER_RULE = "Credit card Feature offer"

# Bank name filled into the <bn> token unless a run names another.
DEFAULT_BANK_NAME = "Example Bank"

# The offer rule each product audience is sent.
PRODUCT_RULES = {
    "cash_loan": "Cash loan",
    "limit_enhancement": "Limit enhancement",
    "card_insurance": "Card insurance",
}

# Product whose texts each token is filled in; in other texts it stays as it is.
TOKEN_PRODUCTS = {LOAN_AMOUNT_TOKEN: "cash_loan", INTEREST_TOKEN: "cash_loan", NEW_LIMIT_TOKEN: "limit_enhancement"}

OFFER_FIELDS = ["offer_id", "campaign_id", "campaign_rules", "campaign_type", "card_type", "sms_text_1", "sms_text_2"]


def select_offers(
    offers: DataFrame, rules: list[str] | None = None, campaign_types: list[str] | None = None
) -> DataFrame:
    """Offers whose rule or campaign type equals one listed (case matters); ``None`` keeps all."""
    if rules is not None:
        offers = offers.where(F.col("campaign_rules").isin(rules))
    if campaign_types is not None:
        offers = offers.where(F.col("campaign_type").isin(campaign_types))
    return offers


def schedule_offers(offers: DataFrame, as_of: dt.date) -> DataFrame:
    """Offers with ``delivery_date``: the week_no-th named weekday of the run month at the offer's time.

    A week outside 1-4, an unknown weekday or a null time gives null: the offer cannot be
    scheduled this month.
    """
    return offers.select(
        *OFFER_FIELDS,
        nth_weekday_delivery("week_no", "day_of_the_week", "time", as_of).alias("delivery_date"),
    )


def schedule_offers_same_day(offers: DataFrame, as_of: dt.date) -> DataFrame:
    """Offers with ``delivery_date``: the run date at the offer's time of day (null time: null)."""
    return offers.select(*OFFER_FIELDS, same_day_delivery("time", as_of).alias("delivery_date"))


def pick_offers(scheduled: DataFrame, per_card_type: bool = True) -> DataFrame:
    """One offer per rule (and per card type, when asked): the lowest qualifying offer_id.

    Qualifying offers have a delivery date. Groups with no qualifying offer give no row. The
    catalogue is a small reference table, so this is one tiny aggregate.
    """
    keys = ["campaign_rules", "card_type"] if per_card_type else ["campaign_rules"]
    best = F.min(
        F.struct("offer_id", "campaign_id", "sms_text_1", "sms_text_2", "delivery_date", "campaign_type")
    ).alias("__o")
    g = scheduled.where(F.col("delivery_date").isNotNull()).groupBy(*keys).agg(best)
    return g.select(
        *keys,
        "__o.offer_id",
        "__o.campaign_id",
        "__o.sms_text_1",
        "__o.sms_text_2",
        "__o.delivery_date",
    )


def card_offer_match(accounts: DataFrame, picked: DataFrame) -> DataFrame:
    """The feature offer for each credit account's card type (null when there is none)."""
    feat = picked.where(F.col("campaign_rules") == FEATURE_OFFER_RULE).select(
        F.col("card_type").alias("__ct"), "offer_id", "campaign_id"
    )
    credit = accounts.where(F.col("type") == "credit").select("account_no", "ucic", "card_type")
    j = credit.join(feat, credit["card_type"] == F.col("__ct"), "left")
    return j.select("account_no", "ucic", "card_type", "offer_id", "campaign_id")


def template_render(eligibility: DataFrame, offers: DataFrame, bank_name: str = DEFAULT_BANK_NAME) -> DataFrame:
    """Each eligible customer's texts of their product's offers, the product's tokens filled literally.

    One row per product, customer, offer and text number (1, 2). A text needing a null or
    empty value gives a null message.
    """
    rules = F.create_map(*[x for p, r in PRODUCT_RULES.items() for x in (F.lit(p), F.lit(r))])
    aud = eligibility.withColumn("__rule", rules[F.col("product")])
    texts = offers.select(
        "offer_id",
        "campaign_rules",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("text_no"), F.col("sms_text_1").alias("text")),
                F.struct(F.lit(2).alias("text_no"), F.col("sms_text_2").alias("text")),
            )
        ).alias("__t"),
    ).select("offer_id", "campaign_rules", "__t.text_no", "__t.text")
    j = aud.join(texts, aud["__rule"] == texts["campaign_rules"], "inner")
    columns = {LOAN_AMOUNT_TOKEN: "amount", INTEREST_TOKEN: "interest", NEW_LIMIT_TOKEN: "limit_amount"}
    values = {BANK_TOKEN: F.lit(bank_name)}
    for token, column in columns.items():
        # Replaced with itself, a token stays in the text.
        values[token] = F.when(F.col("product") == TOKEN_PRODUCTS[token], F.col(column)).otherwise(F.lit(token))
    return j.select(
        "product",
        "ucic",
        "offer_id",
        F.col("text_no").cast("int").alias("text_no"),
        render_template(F.col("text"), values).alias("message_text"),
    )
