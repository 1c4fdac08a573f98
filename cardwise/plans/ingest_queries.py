"""Ingestion queries over a delivery folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardwise.operators import ingest
from cardwise.operators.activity import distinct_transactions
from cardwise.operators.cleaning import lookup_dedup
from cardwise.operators.export import customer_export as customer_export_of
from cardwise.operators.export import transaction_export as transaction_export_of
from cardwise.plans.inputs import Inputs
from cardwise.sources.files import feed_manifest_of


def card_account_table(spark: SparkSession, folder: str) -> DataFrame:
    """Card accounts, one per account number, with block codes of the latest statement."""
    return Inputs(spark, folder).accounts()


def credit_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the credit feed with cleaned city and persona."""
    return Inputs(spark, folder).credit_customers()[0]


def debit_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the debit feed with employment and marital status."""
    return Inputs(spark, folder).debit_customers()[0]


def customer_master_table(spark: SparkSession, folder: str) -> DataFrame:
    """Credit customers with debit customers applied over them as a keyed update."""
    return Inputs(spark, folder).customers()


def credit_transaction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned credit card transactions."""
    raw = Inputs(spark, folder).raw
    return ingest.credit_transactions(raw.txn_feed, raw.name_map)[0]


def debit_transaction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned debit card transactions, categories mapped to the credit taxonomy."""
    raw = Inputs(spark, folder).raw
    return ingest.debit_transactions(raw.txn_feed, raw.name_map)[0]


def savings_transaction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned savings account transactions."""
    return Inputs(spark, folder).savings_and_rejects()[0]


def unified_transaction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Credit, debit and savings transactions in one table."""
    return Inputs(spark, folder).transactions()


def credit_statement_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed monthly credit card statements."""
    return Inputs(spark, folder).statements_and_rejects()[0]


def feed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files of every feed with stem, file date and line count."""
    raw = Inputs(spark, folder).raw
    parts = [
        feed_manifest_of(raw.table(name), name)
        for name in ["holder_feed", "txn_feed", "savings_feed", "statement_feed", "eligibility_feed"]
    ]
    return reduce(DataFrame.unionByName, parts)


def lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning lookups reduced to one clean value per raw value."""
    return lookup_dedup(Inputs(spark, folder).raw.name_map)


def offer_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """The offer catalogue with typed delivery date and send time."""
    return ingest.offer_catalog(Inputs(spark, folder).offers())


def eligibility_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cash loan, limit enhancement and card insurance audiences, one line per product and customer."""
    return Inputs(spark, folder).eligibility()


def distinct_transaction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Unified transactions with repeated lines collapsed and counted."""
    return distinct_transactions(Inputs(spark, folder).transactions())


def transaction_export(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned credit transactions in the 31-column reporting layout."""
    raw = Inputs(spark, folder).raw
    return transaction_export_of(raw.txn_feed, raw.name_map)


def customer_export(spark: SparkSession, folder: str) -> DataFrame:
    """Debit customers in the 19-column customer reporting layout."""
    return customer_export_of(Inputs(spark, folder).debit_customers()[0])
