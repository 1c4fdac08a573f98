"""Campaign decisions: who gets which offer and text this run, and their next rotation state.

A campaign is ``audience ⟕ state ⋈ transitions ⋈ offers``: one set-based plan per track instead
of a loop over customers. Every campaign returns its ``decisions`` (one row per customer and
track that gets a message) and ``unsent`` (customers of the audience left out, with the reason:
no qualifying offer, or a template value missing). Unsent customers keep their state.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.text import BANK_TOKEN, INTEREST_TOKEN, LOAN_AMOUNT_TOKEN, NEW_LIMIT_TOKEN, render_template
from cardwise.operators.audiences import credit_holders, dormancy_segments, in_season
from cardwise.functions.calendar import nth_weekday_delivery, same_day_delivery
from cardwise.operators.offers import DEFAULT_BANK_NAME, FEATURE_OFFER_RULE, OFFER_FIELDS
from cardwise.operators.rotation import STATE_COLUMNS, TRACK_COLUMNS, listed_states, transitions_frame

DECISION_COLUMNS = [
    "ucic",
    "track",
    "state",
    "next_state",
    "offer_id",
    "campaign_id",
    "delivery_date",
    "message_text",
]

UNSENT_COLUMNS = ["ucic", "track", "state", "reason"]

# Quota bucket each track's messages count toward; dormancy tracks are not counted. Automatic
# recommendations are a track of their own.
QUOTA_BUCKETS = {
    "mandatory_spend": "mandatory",
    "mandatory_offer": "mandatory",
    "cash_loan": "soft_mandatory",
    "card_insurance": "soft_mandatory",
    "limit_enhancement": "soft_mandatory",
    "renewal_auto": "soft_mandatory",
    "renewal_health": "soft_mandatory",
    "renewal_life": "soft_mandatory",
    "auto_reco": "auto_reco",
}

# Offer types the mandatory campaign may send.
MANDATORY_OFFER_TYPES = ["mandatory"]


class CampaignResult(NamedTuple):
    """Every audience member's outcome; ``reason`` is null for those who get a message."""

    outcomes: DataFrame

    @property
    def decisions(self) -> DataFrame:
        return decisions_of(self.outcomes)

    @property
    def unsent(self) -> DataFrame:
        return unsent_of(self.outcomes)


def decisions_of(outcomes: DataFrame) -> DataFrame:
    """The messages to send: outcomes without a reason."""
    return outcomes.where(F.col("reason").isNull()).select(*DECISION_COLUMNS)


def unsent_of(outcomes: DataFrame) -> DataFrame:
    """Audience members left out, with the reason; they keep their state."""
    return outcomes.where(F.col("reason").isNotNull()).select(*UNSENT_COLUMNS)


# Offer scope of each track: which offers it may send and how they are scheduled. "mandatory":
# mandatory-type offers on the n-th weekday; "monthly": any offer on the n-th weekday;
# "same_day": any offer at its time of day on the run date.
TRACK_SCOPES = {
    "mandatory_spend": "mandatory",
    "mandatory_offer": "mandatory",
    "cash_loan": "monthly",
    "card_insurance": "monthly",
    "limit_enhancement": "monthly",
    "renewal_auto": "same_day",
    "renewal_health": "same_day",
    "renewal_life": "same_day",
    "credit_activation": "same_day",
    "credit_winback": "same_day",
    "debit_activation": "same_day",
    "debit_winback": "same_day",
}

# Template tokens filled from the audience row, and the tracks that fill them; other tracks
# leave the token in the text.
TRACK_TOKENS = {
    LOAN_AMOUNT_TOKEN: ("amount", ["cash_loan"]),
    INTEREST_TOKEN: ("interest", ["cash_loan"]),
    NEW_LIMIT_TOKEN: ("limit_amount", ["limit_enhancement"]),
}

AUDIENCE_COLUMNS = ["ucic", "track", "card_type", "amount", "interest", "limit_amount"]


def audience_of(df: DataFrame, track: str | Column) -> DataFrame:
    """An audience in the common layout: ucic, track and the values the track's texts may need."""
    tr = F.lit(track) if isinstance(track, str) else track
    return df.select(
        "ucic",
        tr.alias("track"),
        *[(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c) for c in AUDIENCE_COLUMNS[2:]],
    )


def campaign_offers(offers: DataFrame, as_of: dt.date, scopes: list[str] | None = None) -> DataFrame:
    """The offer each rule sends (per card type for feature offers), for every offer scope.

    One small aggregate of the catalogue per scope, tagged with ``scope``.
    """
    use = scopes or ["mandatory", "monthly", "same_day"]
    monthly = nth_weekday_delivery("week_no", "day_of_the_week", "time", as_of)
    dates = {
        "mandatory": F.when(F.col("campaign_type").isin(MANDATORY_OFFER_TYPES), monthly),
        "monthly": monthly,
        "same_day": same_day_delivery("time", as_of),
    }
    # Each catalogue row once per scope, with that scope's delivery date; one scan, one aggregate.
    per_scope = offers.select(
        *OFFER_FIELDS,
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("scope"), dates[s].alias("delivery_date")) for s in use])
        ).alias("__s"),
    ).select(*OFFER_FIELDS, "__s.scope", "__s.delivery_date")
    keyed = per_scope.withColumn(
        "card_type", F.when(F.col("campaign_rules") == FEATURE_OFFER_RULE, F.col("card_type"))
    )
    best = F.min(F.struct("offer_id", "campaign_id", "sms_text_1", "sms_text_2", "delivery_date")).alias("__o")
    g = keyed.where(F.col("delivery_date").isNotNull()).groupBy("scope", "campaign_rules", "card_type").agg(best)
    return g.select("scope", "campaign_rules", "card_type", "__o.*")


def _by_track(mapping: dict[str, Column]) -> Column:
    out = None
    for t, c in mapping.items():
        out = F.when(F.col("track") == t, c) if out is None else out.when(F.col("track") == t, c)
    return out


def decide(
    audience: DataFrame, rotation_log: DataFrame, offers: DataFrame, bank_name: str = DEFAULT_BANK_NAME
) -> CampaignResult:
    """Outcomes for an audience of (customer, track) rows across any number of tracks.

    One plan for every track: the audience joins the rotation log once on ucic (each track
    reads its own state column), the broadcast transition table on (track, effective state)
    and the picked offers on (scope, rule, card type). ``offers`` comes from
    :func:`campaign_offers`.
    """
    spark = audience.sparkSession
    log = rotation_log.select("ucic", *[F.col(c).cast("int").alias(f"__s_{c}") for c in STATE_COLUMNS])
    a = audience.join(log, "ucic", "left")
    a = a.withColumn("state", _by_track({t: F.col(f"__s_{c}") for t, c in TRACK_COLUMNS.items()}).cast("int"))
    a = a.withColumn(
        "__eff",
        _by_track({t: F.when(F.col("state").isin(listed_states(t)), F.col("state")) for t in TRACK_COLUMNS}).cast(
            "int"
        ),
    ).withColumn("__scope", _by_track({t: F.lit(s) for t, s in TRACK_SCOPES.items()}))
    tr = transitions_frame(spark).select(
        F.col("track").alias("__ttrack"), F.col("state").alias("__tstate"), "rule", "text_no", "next_state"
    )
    a = a.join(
        F.broadcast(tr),
        (F.col("track") == F.col("__ttrack")) & F.col("__eff").eqNullSafe(F.col("__tstate")),
        "inner",
    )
    o = offers.select(
        F.col("scope").alias("__oscope"),
        F.col("campaign_rules").alias("__rule"),
        F.col("card_type").alias("__card"),
        "offer_id",
        "campaign_id",
        "sms_text_1",
        "sms_text_2",
        "delivery_date",
    )
    match = (
        (F.col("__scope") == F.col("__oscope"))
        & (F.col("rule") == F.col("__rule"))
        & (
            ((F.col("rule") == FEATURE_OFFER_RULE) & (F.col("__card") == F.col("card_type")))
            | ((F.col("rule") != FEATURE_OFFER_RULE) & F.col("__card").isNull())
        )
    )
    j = a.join(o, match, "left")
    text = F.when(F.col("text_no") == 1, F.col("sms_text_1")).otherwise(F.col("sms_text_2"))
    values = {BANK_TOKEN: F.lit(bank_name)}
    for token, (col, tracks) in TRACK_TOKENS.items():
        # A track that does not fill a token replaces it with itself, leaving it in the text.
        values[token] = F.when(F.col("track").isin(tracks), F.col(col)).otherwise(F.lit(token))
    message = render_template(text, values)
    reason = F.when(F.col("offer_id").isNull(), F.lit("no_qualifying_offer")).when(
        message.isNull(), F.lit("missing_template_value")
    )
    outcomes = j.select(
        "ucic",
        "track",
        F.col("state").cast("int").alias("state"),
        F.col("next_state").cast("int").alias("next_state"),
        "offer_id",
        "campaign_id",
        F.col("delivery_date").cast("timestamp_ntz").alias("delivery_date"),
        message.alias("message_text"),
        reason.alias("reason"),
    )
    return CampaignResult(outcomes)


def mandatory_audience(accounts: DataFrame) -> DataFrame:
    """Every credit card holder on both mandatory tracks, with their lowest credit account's card type."""
    holders = credit_holders(accounts)
    return audience_of(holders, "mandatory_spend").unionByName(audience_of(holders, "mandatory_offer"))


def product_audience(eligibility: DataFrame, as_of: dt.date, products: list[str] | None = None) -> DataFrame:
    """Product list members whose campaign runs this month; the track is the product."""
    e = in_season(eligibility, as_of)
    if products is not None:
        e = e.where(F.col("product").isin(products))
    return audience_of(e, F.col("product"))


RENEWAL_TRACKS = {"auto": "renewal_auto", "health": "renewal_health", "life": "renewal_life"}


def renewal_audience(due: DataFrame) -> DataFrame:
    """Customers with a renewal due, one row per due kind, on the kind's renewal track."""
    kinds = F.create_map(*[x for k, t in RENEWAL_TRACKS.items() for x in (F.lit(k), F.lit(t))])
    return audience_of(due.select("ucic", "kind").distinct(), kinds[F.col("kind")])


DORMANCY_TRACKS = {
    "credit_activation": ("credit", "never_used"),
    "credit_winback": ("credit", "inactive"),
    "debit_activation": ("debit", "never_used"),
    "debit_winback": ("debit", "inactive"),
}


def dormancy_audience(customers: DataFrame, as_of: dt.date, tracks: list[str] | None = None) -> DataFrame:
    """Never-used and inactive card holders on their activation or win-back track."""
    segments = dormancy_segments(customers, as_of)
    use = tracks or list(DORMANCY_TRACKS)
    track = _by_segment({t: DORMANCY_TRACKS[t] for t in use})
    return audience_of(segments.withColumn("__track", track).where(F.col("__track").isNotNull()), F.col("__track"))


def _by_segment(mapping: dict[str, tuple[str, str]]) -> Column:
    out = None
    for t, (product, segment) in mapping.items():
        cond = (F.col("product") == product) & (F.col("segment") == segment)
        out = F.when(cond, F.lit(t)) if out is None else out.when(cond, F.lit(t))
    return out
