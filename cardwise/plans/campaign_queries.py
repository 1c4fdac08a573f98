"""Offer, audience, campaign and quota queries over a delivery folder.

Each takes ``(spark, folder)`` (plus optional parameters) and returns a DataFrame. Campaign
queries run as the jobs in :mod:`cardwise.plans.jobs`, in a new store: these write the decisions, and
derive the outbox, rotation states and quota from the stored copy.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import audiences, offers, outbox, quota
from cardwise.operators.limits import account_limits as limits_of
from cardwise.operators.offers import DEFAULT_BANK_NAME
from cardwise.operators.response import campaign_response
from cardwise.operators.rotation import rotation_step as rotation_step_of
from cardwise.plans.inputs import DEFAULT_AS_OF, Inputs
from cardwise.plans import jobs
from cardwise.sources.store import Store

# Run dates of the product campaigns' own season (cash loan and card insurance run in June).
PRODUCT_AS_OF = dt.date(2016, 6, 1)
# Quota month reported by default.
QUOTA_YEAR, QUOTA_MONTH = 2016, 6


# Offers -----------------------------------------------------------------------------------------
def offer_schedule(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each offer's delivery time in the run month (n-th named weekday at its time of day)."""
    s = offers.schedule_offers(Inputs(spark, folder).offers(), as_of)
    return s.select("offer_id", "campaign_rules", "delivery_date")


def same_day_schedule(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each offer's same-day delivery time."""
    s = offers.schedule_offers_same_day(Inputs(spark, folder).offers(), as_of)
    return s.select("offer_id", "campaign_rules", "delivery_date")


def offer_pick(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One schedulable offer per rule and card type, the lowest offer_id."""
    return offers.pick_offers(offers.schedule_offers(Inputs(spark, folder).offers(), as_of), per_card_type=True)


def card_offer_match(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The feature offer of each credit account's card type."""
    inp = Inputs(spark, folder)
    picked = offers.pick_offers(offers.schedule_offers(inp.offers(), as_of), per_card_type=True)
    return offers.card_offer_match(inp.accounts(), picked)


def template_render(spark: SparkSession, folder: str, bank_name: str = DEFAULT_BANK_NAME) -> DataFrame:
    """Product offer texts filled with each eligible customer's values."""
    inp = Inputs(spark, folder)
    return offers.template_render(inp.eligibility(), inp.offers(), bank_name)


def rotation_step(spark: SparkSession, folder: str) -> DataFrame:
    """Rule, text and next state each stored rotation state leads to, for every track."""
    return rotation_step_of(Inputs(spark, folder).raw.rotation_log)


# Audiences --------------------------------------------------------------------------------------
def dormancy_segments(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Never-used and inactive segments for credit and debit cards."""
    return audiences.dormancy_segments(Inputs(spark, folder).customers(), as_of)


def seasonal_audience(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Product audiences whose campaign runs in the month of ``as_of``."""
    return audiences.in_season(Inputs(spark, folder).eligibility(), as_of)


def account_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Credit and debit account counts per customer."""
    return audiences.account_mix(Inputs(spark, folder).accounts())


def quota_allowance(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly message allowance per customer from the account mix."""
    return audiences.quota_allowance(audiences.account_mix(Inputs(spark, folder).accounts()), as_of)


def account_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Credit and cash limit of each credit account from its latest statement."""
    inp = Inputs(spark, folder)
    return limits_of(inp.accounts(), inp.statements_and_rejects()[0])


# Campaigns --------------------------------------------------------------------------------------
def _run_group(spark: SparkSession, folder: str, group: str, as_of: dt.date, bank_name: str) -> DataFrame:
    """Run a campaign group as a job in a new store under the session's checkpoint folder."""
    return jobs.run_campaigns(spark, folder, Store.fresh(spark, f"campaign-{group}"), as_of, group, bank_name)


def mandatory_campaign(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Spend and feature, bank or programme messages for every credit card holder."""
    return _run_group(spark, folder, "mandatory", as_of, bank_name)


def cash_loan_campaign(
    spark: SparkSession, folder: str, as_of: dt.date = PRODUCT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Cash loan offers for listed customers in even months."""
    return _run_group(spark, folder, "cash_loan", as_of, bank_name)


def card_insurance_campaign(
    spark: SparkSession, folder: str, as_of: dt.date = PRODUCT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Card insurance offers for listed customers in June and December."""
    return _run_group(spark, folder, "card_insurance", as_of, bank_name)


def limit_enhancement_campaign(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Limit enhancement offers in January, April, July and November."""
    return _run_group(spark, folder, "limit_enhancement", as_of, bank_name)


def renewal_campaign(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Auto, health and life insurance renewal reminders."""
    return _run_group(spark, folder, "renewal", as_of, bank_name)


def credit_activation_campaign(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Three-step cycle for customers who never used their credit card."""
    return _run_group(spark, folder, "credit_activation", as_of, bank_name)


def credit_winback_campaign(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Three-step cycle for inactive credit card customers."""
    return _run_group(spark, folder, "credit_winback", as_of, bank_name)


def debit_activation_campaign(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Three-step cycle for customers who never used their debit card."""
    return _run_group(spark, folder, "debit_activation", as_of, bank_name)


def debit_winback_campaign(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Alternating trending-offer texts for inactive debit card customers."""
    return _run_group(spark, folder, "debit_winback", as_of, bank_name)


def soft_mandatory_run(
    spark: SparkSession, folder: str, as_of: dt.date = PRODUCT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Cash loan, card insurance and limit enhancement run for one date as one job."""
    return _run_group(spark, folder, "soft_mandatory", as_of, bank_name)


def dormancy_campaign_run(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """The four dormant-card campaigns run for one date as one job."""
    return _run_group(spark, folder, "dormancy", as_of, bank_name)


def campaign_day_run(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Every campaign for one date, with outbox, next states and quota derived from one decision set."""
    return _run_group(spark, folder, "daily", as_of, bank_name)


def cohort_campaign_run(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = DEFAULT_AS_OF,
    bank_name: str = DEFAULT_BANK_NAME,
    cohort: str = "pilot",
) -> DataFrame:
    """The day's campaigns for the customers of one listed cohort only."""
    listed = Inputs(spark, folder).raw.cohort_list.where(F.col("cohort") == cohort).select("ucic")
    store = Store.fresh(spark, "campaign-cohort")
    return jobs.run_campaigns(spark, folder, store, as_of, bank_name=bank_name, cohort=(cohort, listed))


def _after_day_run(
    spark: SparkSession, folder: str, as_of: dt.date, bank_name: str, run_ts: dt.datetime | None = None
) -> jobs.CampaignStore:
    """The campaign tables as one daily run leaves them."""
    store = Store.fresh(spark, "campaign-after")
    jobs.run_campaigns(spark, folder, store, as_of, bank_name=bank_name, run_ts=run_ts)
    return jobs.CampaignStore(store, Inputs(spark, folder))


def campaign_outbox_append(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = DEFAULT_AS_OF,
    bank_name: str = DEFAULT_BANK_NAME,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """The messages that one daily run appends to the outbox, each with its customer, track and run date."""
    return _after_day_run(spark, folder, as_of, bank_name, run_ts).messages()


def rotation_after_run(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """The rotation log after one daily run."""
    return _after_day_run(spark, folder, as_of, bank_name).rotation()


def quota_after_run(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """The quota ledger after one daily run."""
    return _after_day_run(spark, folder, as_of, bank_name).ledger()


def quota_count_after_run(
    spark: SparkSession, folder: str, as_of: dt.date = PRODUCT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """The run month's quota after one daily run and two counts of the outbox, the second of which adds nothing."""
    store = Store.fresh(spark, "campaign-count")
    jobs.run_campaigns(spark, folder, store, as_of, bank_name=bank_name)
    jobs.count_outbox(spark, folder, store, as_of.year, as_of.month)
    return jobs.count_outbox(spark, folder, store, as_of.year, as_of.month)


def campaign_response_report(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Card use before and after the messages sent, per offer."""
    inp = Inputs(spark, folder)
    return campaign_response(inp.raw.message_outbox, inp.card_transactions(), inp.accounts(), as_of, days)


def campaign_backfill(
    spark: SparkSession, folder: str, start: dt.date = DEFAULT_AS_OF, months: int = 6, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Monthly daily runs replayed in order, each reading the states the previous wrote."""
    return jobs.campaign_backfill(spark, folder, Store.fresh(spark, "campaign-backfill"), start, months, bank_name)


# Outbox and quota -------------------------------------------------------------------------------
def outbox_build(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
    bank_name: str = DEFAULT_BANK_NAME,
    group: str = "daily",
) -> DataFrame:
    """Outbox rows for a campaign group's messages, skipping messages already queued."""
    inp = Inputs(spark, folder)
    decisions = jobs.campaign_decisions(inp, inp.raw.rotation_log, as_of, bank_name, group).decisions
    ts = run_ts or dt.datetime(as_of.year, as_of.month, as_of.day)
    return outbox.new_outbox_rows(decisions, inp.raw.message_outbox, ts)


def offer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which customer was sent which offer, from the outbox."""
    return outbox.offer_history(Inputs(spark, folder).raw.message_outbox)


def quota_usage(spark: SparkSession, folder: str, year: int = QUOTA_YEAR, month: int = QUOTA_MONTH) -> DataFrame:
    """The month's quota ledger rows, stored after counting the outbox's messages."""
    return jobs.count_outbox(spark, folder, Store.fresh(spark, "quota"), year, month)


def quota_report(spark: SparkSession, folder: str, year: int = QUOTA_YEAR, month: int = QUOTA_MONTH) -> DataFrame:
    """Allowance beside counted messages per customer for one month."""
    allowance = quota_allowance(spark, folder, dt.date(year, month, 1))
    raw = Inputs(spark, folder).raw
    usage = quota.quota_usage(raw.quota_ledger, raw.message_outbox, raw.offer_catalog, year, month)
    return quota.quota_report(allowance, usage)


def feed_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ingestion into a new store; per-target written and rejected counts."""
    return jobs.feed_ingest_run(spark, folder, Store.fresh(spark, "ingest"))


def reporting_export_run(spark: SparkSession, folder: str) -> DataFrame:
    """Export to new reporting tables, then retry: rows appended at first and rows stored after the retry."""
    target = Store.fresh(spark, "reporting")
    appended = jobs.export_to_reporting_store(spark, folder, target, Store.fresh(spark, "reporting-export"))
    jobs.export_to_reporting_store(spark, folder, target, Store.fresh(spark, "reporting-retry"))
    rows = [
        new.agg(F.count("*").alias("appended")).select(
            F.lit(table).alias("target"), "appended", target.read(table).agg(F.count("*")).scalar().alias("stored")
        )
        for table, new in appended.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def customer_profile_snapshot(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One profile per customer, written to a new store."""
    return jobs.customer_profile_snapshot(spark, folder, Store.fresh(spark, "profiles"), as_of)


def monthly_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statement load and account limits refresh into a new store."""
    return jobs.monthly_statement_job(spark, folder, Store.fresh(spark, "monthly"))


def scoring_run(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scoring refresh into a new store; row count per score table."""
    return jobs.scoring_run(spark, folder, Store.fresh(spark, "scoring"), as_of)


def unsent_report(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME) -> DataFrame:
    """Customers of the day's audiences who get no message, with the reason."""
    inp = Inputs(spark, folder)
    return jobs.campaign_decisions(inp, inp.raw.rotation_log, as_of, bank_name).unsent


def cohort_restriction(spark: SparkSession, folder: str, cohort: DataFrame | list[str] | None = None) -> DataFrame:
    """Customers limited to a list of ids, compared as exact text; by default everyone on the cohort lists."""
    inp = Inputs(spark, folder)
    customers = inp.customers().select("ucic", "persona", "last_txn_date_cred", "last_txn_date_debit")
    return audiences.restrict_to_cohort(customers, inp.raw.cohort_list if cohort is None else cohort)


def auto_recommendation(
    spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Best automatic offer per card user, counted in the quota, with the headroom before it."""
    return jobs.recommend_offers(spark, folder, Store.fresh(spark, "recommendations"), as_of, bank_name)
