"""Each query against its DuckDB reference SQL, on the delivered tables and on the odd copy."""

from __future__ import annotations

import pytest

from cardwise.plans import campaign_queries as cq
from cardwise.plans import ingest_queries as iq
from cardwise.plans import reference_sql as ref
from cardwise.plans import scoring_queries as sq
from tests.compare import assert_same_rows

CASES = {
    "lookup_dedup": (iq.lookup_table, ref.LOOKUP_DEDUP_SQL),
    "card_account_ingest": (iq.card_account_table, ref.CARD_ACCOUNTS_SQL),
    "credit_customer_ingest": (iq.credit_customer_table, ref.CREDIT_CUSTOMERS_SQL),
    "debit_customer_ingest": (iq.debit_customer_table, ref.DEBIT_CUSTOMERS_SQL),
    "customer_master_upsert": (iq.customer_master_table, ref.CUSTOMER_MASTER_SQL),
    "credit_txn_ingest": (iq.credit_transaction_table, ref.CREDIT_TRANSACTIONS_SQL),
    "debit_txn_ingest": (iq.debit_transaction_table, ref.DEBIT_TRANSACTIONS_SQL),
    "savings_txn_ingest": (iq.savings_transaction_table, ref.SAVINGS_TRANSACTIONS_SQL),
    "unified_transactions": (iq.unified_transaction_table, ref.UNIFIED_TRANSACTIONS_SQL),
    "credit_statement_ingest": (iq.credit_statement_table, ref.CREDIT_STATEMENTS_SQL),
    "feed_manifest": (iq.feed_manifest, ref.FEED_MANIFEST_SQL),
    "offer_catalog_load": (iq.offer_catalog_table, ref.OFFER_CATALOG_SQL),
    "eligibility_list_load": (iq.eligibility_table, ref.ELIGIBILITY_SQL),
    "distinct_transactions": (iq.distinct_transaction_table, ref.DISTINCT_TRANSACTIONS_SQL),
    "transaction_export": (iq.transaction_export, ref.TRANSACTION_EXPORT_SQL),
    "customer_export": (iq.customer_export, ref.CUSTOMER_EXPORT_SQL),
    "account_limits": (cq.account_limits, ref.ACCOUNT_LIMITS_SQL),
    "merchant_activity": (sq.merchant_activity, ref.MERCHANT_ACTIVITY_SQL),
    "customer_merchant_activity": (sq.customer_merchant_activity, ref.CUSTOMER_MERCHANT_ACTIVITY_SQL),
    "merchant_scores": (sq.merchant_scores, ref.MERCHANT_SCORES_SQL),
    "customer_merchant_scores": (sq.customer_merchant_scores, ref.CUSTOMER_MERCHANT_SCORES_SQL),
    "merchant_rank_in_category": (sq.merchant_rank_in_category, ref.MERCHANT_RANK_SQL),
    "tagged_transactions": (sq.tagged_transactions, ref.TAGGED_TRANSACTIONS_SQL),
    "term_frequency": (sq.term_frequency, ref.TERM_FREQUENCY_SQL),
    "document_frequency": (sq.document_frequency, ref.DOCUMENT_FREQUENCY_SQL),
    "tfidf_affinity": (sq.tfidf_affinity, ref.TFIDF_AFFINITY_SQL),
    "insurance_classification": (sq.insurance_classification, ref.INSURANCE_CLASSIFICATION_SQL),
    "insurance_profile": (sq.insurance_profile, ref.INSURANCE_PROFILE_SQL),
    "renewals_due": (sq.renewals_due, ref.RENEWALS_DUE_SQL),
    "transacting_customers": (sq.transacting_customers, ref.TRANSACTING_CUSTOMERS_SQL),
    "attribution_audit": (sq.attribution_audit, ref.ATTRIBUTION_AUDIT_SQL),
    "transaction_calendar": (sq.transaction_calendar, ref.TRANSACTION_CALENDAR_SQL),
    "account_mix": (cq.account_mix, ref.ACCOUNT_MIX_SQL),
    "quota_allowance": (cq.quota_allowance, ref.QUOTA_ALLOWANCE_SQL),
    "offer_schedule": (cq.offer_schedule, ref.OFFER_SCHEDULE_SQL),
    "same_day_schedule": (cq.same_day_schedule, ref.SAME_DAY_SCHEDULE_SQL),
    "offer_pick": (cq.offer_pick, ref.OFFER_PICK_SQL),
    "card_offer_match": (cq.card_offer_match, ref.CARD_OFFER_MATCH_SQL),
    "offer_history": (cq.offer_history, ref.OFFER_HISTORY_SQL),
    "quota_usage": (cq.quota_usage, ref.QUOTA_USAGE_SQL),
    "quota_report": (cq.quota_report, ref.QUOTA_REPORT_SQL),
    "dormancy_segments": (cq.dormancy_segments, ref.DORMANCY_SEGMENTS_SQL),
    "seasonal_audience": (cq.seasonal_audience, ref.SEASONAL_AUDIENCE_SQL),
    "template_render": (cq.template_render, ref.TEMPLATE_RENDER_SQL),
    "cash_loan_campaign": (cq.cash_loan_campaign, ref.CASH_LOAN_CAMPAIGN_SQL),
    "mandatory_campaign": (cq.mandatory_campaign, ref.MANDATORY_CAMPAIGN_SQL),
    "card_insurance_campaign": (cq.card_insurance_campaign, ref.CARD_INSURANCE_CAMPAIGN_SQL),
    "limit_enhancement_campaign": (cq.limit_enhancement_campaign, ref.LIMIT_ENHANCEMENT_CAMPAIGN_SQL),
    "renewal_campaign": (cq.renewal_campaign, ref.RENEWAL_CAMPAIGN_SQL),
    "credit_activation_campaign": (cq.credit_activation_campaign, ref.CREDIT_ACTIVATION_CAMPAIGN_SQL),
    "credit_winback_campaign": (cq.credit_winback_campaign, ref.CREDIT_WINBACK_CAMPAIGN_SQL),
    "debit_activation_campaign": (cq.debit_activation_campaign, ref.DEBIT_ACTIVATION_CAMPAIGN_SQL),
    "debit_winback_campaign": (cq.debit_winback_campaign, ref.DEBIT_WINBACK_CAMPAIGN_SQL),
    "cohort_restriction": (cq.cohort_restriction, ref.COHORT_RESTRICTION_SQL),
}

# Queries whose result may be empty on a given copy of the tables.
MAY_BE_EMPTY = {"renewals_due", "attribution_audit", "renewal_campaign"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sf001(spark, sf001, name):
    fn, sql = CASES[name]
    n = assert_same_rows(fn(spark, sf001), sf001, sql)
    assert n > 0 or name in MAY_BE_EMPTY


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_odd(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)
