"""The cleaned core tables of one delivery folder, built lazily from its raw feeds.

Every query starts here, so all of them clean the feeds by the same rules. Nothing is computed
until an action runs; Spark prunes the columns and pushes the filters each query needs down to
the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardwise.operators import ingest
from cardwise.operators.activity import scoring_transactions
from cardwise.sources.tables import Tables

# The campaign run date the feeds are delivered for.
DEFAULT_AS_OF = dt.date(2016, 7, 1)


class Inputs:
    """Raw tables and the cleaned tables derived from them."""

    def __init__(self, spark: SparkSession, folder: str, feeds: str | None = None):
        self.spark = spark
        self.folder = folder
        self.raw = Tables(spark, folder, feeds)

    # Customers and accounts -------------------------------------------------------------
    def accounts_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return ingest.card_accounts(self.raw.holder_feed, self.raw.statement_feed)

    def accounts(self) -> DataFrame:
        return self.accounts_and_rejects()[0]

    def credit_customers(self) -> tuple[DataFrame, DataFrame]:
        return ingest.credit_customers(self.raw.holder_feed, self.raw.name_map, self.raw.persona_feed)

    def debit_customers(self) -> tuple[DataFrame, DataFrame]:
        return ingest.debit_customers(self.raw.holder_feed, self.raw.name_map, self.raw.persona_feed)

    def customers(self) -> DataFrame:
        return ingest.customer_master(self.credit_customers()[0], self.debit_customers()[0])

    # Transactions -----------------------------------------------------------------------
    def card_transactions_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return ingest.card_transactions_by_feed(self.raw.txn_feed, self.raw.name_map)

    def savings_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return ingest.savings_transactions(self.raw.savings_feed)

    def transactions(self) -> DataFrame:
        """The unified transaction table: credit, debit and savings rows."""
        return ingest.unify_transactions(self.card_transactions_and_rejects()[0], self.savings_and_rejects()[0])

    def card_transactions(self) -> DataFrame:
        """Credit and debit rows only; the savings feed is not read."""
        return self.card_transactions_and_rejects()[0]

    def scoring_transactions(self, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
        return scoring_transactions(self.card_transactions(), self.accounts(), as_of)

    # Statements, audiences, offers ------------------------------------------------------
    def statements_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return ingest.credit_statements(self.raw.statement_feed)

    def eligibility(self) -> DataFrame:
        return ingest.eligibility_lists(self.raw.eligibility_feed)

    def offers(self) -> DataFrame:
        return self.raw.offer_catalog
