"""Scoring queries over a delivery folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardwise.operators import activity, insurance, scores, tfidf
from cardwise.plans.inputs import DEFAULT_AS_OF, Inputs
from cardwise.sources.store import Store


def merchant_activity(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Transactions, last date and days since per category and merchant."""
    return activity.merchant_activity(Inputs(spark, folder).scoring_transactions(as_of), as_of)


def customer_merchant_activity(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Transactions, last date and days since per customer, category and merchant."""
    return activity.customer_merchant_activity(Inputs(spark, folder).scoring_transactions(as_of), as_of)


def merchant_scores(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Merchants ranked in each category by recency-weighted count, with quartiles."""
    return scores.merchant_scores(Inputs(spark, folder).scoring_transactions(as_of), as_of)


def _stored_weights(weights: DataFrame) -> DataFrame:
    """Customer-merchant weights, counted once and stored."""
    return Store.fresh(weights.sparkSession, "weights").replace(weights, "weights")


def customer_merchant_scores(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer-merchant pairs ranked within each category, with quartiles."""
    return scores.customer_merchant_scores(
        Inputs(spark, folder).scoring_transactions(as_of), as_of, keep=_stored_weights
    )


def merchant_rank_in_category(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """1-based merchant rank per category."""
    return scores.rank_in_category(merchant_scores(spark, folder, as_of))


def approx_pair_quartiles(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer-merchant quartiles from the weights at the cutoffs."""
    w = scores.customer_merchant_weights(Inputs(spark, folder).scoring_transactions(as_of), as_of)
    return scores.approx_pair_quartiles(_stored_weights(w))


def tagged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Card transactions with their merchant sub-categories."""
    inp = Inputs(spark, folder)
    return tfidf.tagged_transactions(inp.card_transactions(), inp.accounts(), inp.raw.merchant_tags)


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged transactions per customer and sub-category."""
    return tfidf.term_frequency(tagged_transactions(spark, folder))


def _stored_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged transactions per customer and sub-category, counted once and stored."""
    return Store.fresh(spark, "terms").replace(tfidf.customer_terms(tagged_transactions(spark, folder)), "terms")


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per sub-category, and in total."""
    return tfidf.document_frequency(_stored_terms(spark, folder))


def tfidf_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF affinity of customers to merchant sub-categories."""
    return tfidf.tfidf_affinity(_stored_terms(spark, folder))


def approx_term_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per sub-category."""
    return tfidf.approx_term_reach(tagged_transactions(spark, folder))


def insurance_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Card transactions flagged as life, health or auto insurance payments."""
    inp = Inputs(spark, folder)
    return insurance.classify_insurance(inp.card_transactions(), inp.accounts())


def insurance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Latest insurance payment per kind for each transacting customer."""
    return insurance.insurance_profile(insurance_classification(spark, folder))


def renewals_due(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Insurance renewals 30 or 7 days away."""
    return insurance.renewals_due(insurance_profile(spark, folder), as_of)


def transacting_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a card transaction on a known account."""
    inp = Inputs(spark, folder)
    return activity.transacting_customers(inp.card_transactions(), inp.accounts())


def attribution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed and orphan card transactions."""
    inp = Inputs(spark, folder)
    return activity.attribution_audit(inp.card_transactions(), inp.accounts())


def transaction_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Card transactions with calendar features."""
    return activity.transaction_calendar(Inputs(spark, folder).card_transactions())
