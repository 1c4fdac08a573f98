"""Raw feeds to the core tables: customers, card accounts, transactions, statements, audiences.

Each loader returns ``(rows, rejects)`` where it drops lines, so valid and rejected lines always
partition the input and rejects can be written beside the table. Lookups are deduplicated before
they join, so they never multiply the rows they clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.parsing import (
    MONEY,
    is_blank,
    parse_age,
    parse_amount,
    parse_amount_plain,
    parse_date,
    parse_timestamp,
)
from cardwise.operators.cleaning import canonicalize, latest_per_key, lookup_of, split_valid
from cardwise.operators.offers import select_offers
from cardwise.sources.store import upsert

# Shared layout of the transaction table, in column order.
TXN_COLUMNS = [
    "account_no",
    "type",
    "date_of_txn",
    "amount",
    "merchant_name",
    "cleaned_merchant_name",
    "merchant_category",
    "cleaned_merchant_category",
    "verify",
    "txn_flag",
    "tran_particular",
    "tid",
    "source_file",
]

TXN_TYPES = {
    "account_no": "string",
    "type": "string",
    "date_of_txn": "date",
    "amount": MONEY,
    "merchant_name": "string",
    "cleaned_merchant_name": "string",
    "merchant_category": "string",
    "cleaned_merchant_category": "string",
    "verify": "int",
    "txn_flag": "string",
    "tran_particular": "string",
    "tid": "string",
    "source_file": "string",
}

CUSTOMER_COLUMNS = [
    "ucic",
    "age",
    "gender",
    "city",
    "cleaned_city_name",
    "verify",
    "employment_status",
    "marital_status",
    "persona",
    "last_txn_date_cred",
    "last_txn_date_debit",
]

ACCOUNT_COLUMNS = ["account_no", "ucic", "card_type", "add_on_card", "type", "bc1", "bc2"]

STATEMENT_AMOUNTS = [
    "tad",
    "late_fee",
    "ovl_fee",
    "othr_fee",
    "mem_fee",
    "service_tax",
    "interest",
    "crlimit",
    "cash_limit",
    "unbilled_principal",
]

STATEMENT_COLUMNS = [
    "customer_code",
    "accountno",
    "month",
    "tad",
    "late_fee",
    "ovl_fee",
    "othr_fee",
    "mem_fee",
    "fee_type",
    "service_tax",
    "interest",
    "bc1",
    "bc2",
    "crlimit",
    "cash_limit",
    "stm_date",
    "pmt_due_date",
    "unbilled_principal",
]


def _txn_layout(df: DataFrame) -> DataFrame:
    """Project onto the shared transaction layout; missing columns become typed nulls."""
    return df.select(
        *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(TXN_TYPES[c]).alias(c)
            for c in TXN_COLUMNS
        ]
    )


def _card_lines(txn_feed: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    lines = txn_feed.where(F.col("feed") == feed)
    return split_valid(lines, ["account_no"])


def credit_transactions(txn_feed: DataFrame, name_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean credit card lines: typed date and amount, mapped merchant, the feed's own category.

    Returns ``(rows, rejects)``; lines with a blank account are rejected, every other line
    (repeats included) gives one row.
    """
    ok, rejects = _card_lines(txn_feed, "credit")
    rows = canonicalize(ok, lookup_of(name_map, "merchant"), "merchant_name", "cleaned_merchant_name")
    rows = rows.select(
        F.trim("account_no").alias("account_no"),
        F.lit("credit").alias("type"),
        parse_date("date_of_txn").alias("date_of_txn"),
        parse_amount("amount").alias("amount"),
        "merchant_name",
        "cleaned_merchant_name",
        F.col("category").alias("cleaned_merchant_category"),
        "verify",
        "txn_flag",
        "tid",
        "source_file",
    )
    return _txn_layout(rows), rejects


def debit_transactions(txn_feed: DataFrame, name_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean debit card lines, mapping merchants and debit merchant types to the credit taxonomy.

    The raw debit type stays in ``merchant_category``; ``verify`` covers the merchant only.
    """
    ok, rejects = _card_lines(txn_feed, "debit")
    rows = canonicalize(ok, lookup_of(name_map, "merchant"), "merchant_name", "cleaned_merchant_name")
    rows = canonicalize(rows, lookup_of(name_map, "category"), "category", "cleaned_merchant_category", verify=None)
    rows = rows.select(
        F.trim("account_no").alias("account_no"),
        F.lit("debit").alias("type"),
        parse_date("date_of_txn").alias("date_of_txn"),
        parse_amount("amount").alias("amount"),
        "merchant_name",
        "cleaned_merchant_name",
        F.col("category").alias("merchant_category"),
        "cleaned_merchant_category",
        "verify",
        "tid",
        "source_file",
    )
    return _txn_layout(rows), rejects


def savings_transactions(savings_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Savings lines in the shared layout: signed amount and narration, no merchant."""
    ok, rejects = split_valid(savings_feed, ["account_no"])
    rows = ok.select(
        F.trim("account_no").alias("account_no"),
        F.lit("savings").alias("type"),
        parse_date("date_of_txn").alias("date_of_txn"),
        parse_amount("amount").alias("amount"),
        "tran_particular",
        "source_file",
    )
    return _txn_layout(rows), rejects


def card_transactions_by_feed(txn_feed: DataFrame, name_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Credit and debit lines cleaned in one pass over the feed, each by the rules of its feed.

    Equivalent to the union of :func:`credit_transactions` and :func:`debit_transactions`, but
    the feed is scanned once and both lookups join once.
    """
    lines = txn_feed.where(F.col("feed").isin("credit", "debit"))
    ok, rejects = split_valid(lines, ["account_no"])
    rows = canonicalize(ok, lookup_of(name_map, "merchant"), "merchant_name", "cleaned_merchant_name")
    rows = canonicalize(rows, lookup_of(name_map, "category"), "category", "__mapped_category", verify=None)
    is_debit = F.col("feed") == "debit"
    rows = rows.select(
        F.trim("account_no").alias("account_no"),
        F.col("feed").alias("type"),
        parse_date("date_of_txn").alias("date_of_txn"),
        parse_amount("amount").alias("amount"),
        "merchant_name",
        "cleaned_merchant_name",
        F.when(is_debit, F.col("category")).alias("merchant_category"),
        F.when(is_debit, F.col("__mapped_category")).otherwise(F.col("category")).alias("cleaned_merchant_category"),
        "verify",
        F.when(~is_debit, F.col("txn_flag")).alias("txn_flag"),
        "tid",
        "source_file",
    )
    return _txn_layout(rows), rejects


def unify_transactions(*parts: DataFrame) -> DataFrame:
    """Multiset union of transaction feeds by column name; nothing is deduplicated."""
    out = None
    for p in parts:
        p = _txn_layout(p)
        out = p if out is None else out.unionByName(p, allowMissingColumns=True)
    return out


def credit_statements(statement_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed monthly credit card statements.

    Header lines loaded as data (``accountno`` equal to the text ``accountno``) are dropped and
    count as neither rows nor rejects. Lines with a blank account are rejects; re-issued
    statements are all kept.
    """
    lines = statement_feed.where(F.col("accountno").isNull() | (F.col("accountno") != "accountno"))
    ok, rejects = split_valid(lines, ["accountno"])
    cols = []
    for c in STATEMENT_COLUMNS:
        if c == "accountno":
            cols.append(F.trim("accountno").alias("accountno"))
        elif c in STATEMENT_AMOUNTS:
            cols.append(parse_amount_plain(c).alias(c))
        elif c in ("stm_date", "pmt_due_date"):
            cols.append(parse_date(c).alias(c))
        else:
            cols.append(F.col(c))
    return ok.select(*cols), rejects


def debit_statements(raw: DataFrame, key: str = "account_no") -> tuple[DataFrame, DataFrame]:
    """Debit statements read with header names and inferred types; lines need the account key.

    The key is compared as text, whatever type inference gave it.
    """
    return split_valid(raw.withColumn(key, F.col(key).cast("string")), [key])


def _latest_statements(statement_feed: DataFrame) -> DataFrame:
    """Each account's latest raw statement line: greatest stm_date, then month, then bc1 (as text)."""
    lines = statement_feed.where(
        (F.col("accountno").isNull() | (F.col("accountno") != "accountno")) & ~is_blank("accountno")
    ).withColumn("__acct", F.trim("accountno"))
    return latest_per_key(
        lines,
        ["__acct"],
        [F.col("stm_date"), F.col("month"), F.col("bc1")],
        ["bc1", "bc2"],
    )


def card_accounts(holder_feed: DataFrame, statement_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The card account table, one row per account, with block codes from the latest statement.

    A line is valid when both ``account_no`` and ``ucic`` are set. Per trimmed account the line
    with the greatest ``source_file`` (then ucic, card type, add-on flag) wins, so repeated and
    re-delivered lines collapse. Credit accounts carry ``bc1``/``bc2`` of their latest statement.
    """
    ok, rejects = split_valid(holder_feed, ["account_no", "ucic"])
    lines = ok.select(
        F.trim("account_no").alias("account_no"),
        F.trim("ucic").alias("ucic"),
        "card_type",
        "add_on_card",
        F.col("feed").alias("type"),
        "source_file",
    )
    accounts = latest_per_key(
        lines,
        ["account_no"],
        ["source_file", "ucic", "card_type", "add_on_card", "type"],
        ["ucic", "card_type", "add_on_card", "type"],
    )
    return attach_statement_codes(accounts, statement_feed), rejects


def attach_statement_codes(accounts: DataFrame, statement_feed: DataFrame) -> DataFrame:
    """Add ``bc1``/``bc2`` (block codes) of each credit account's latest statement line.

    Debit accounts and accounts without statements get nulls. The latest line per account is a
    grouped ``max(struct)``, so the join sees one statement row per account.
    """
    codes = _latest_statements(statement_feed)
    out = accounts.join(codes, (accounts["account_no"] == codes["__acct"]) & (accounts["type"] == "credit"), "left")
    return out.select(*ACCOUNT_COLUMNS)


def attach_persona(customers: DataFrame, persona_feed: DataFrame) -> DataFrame:
    """Add persona and both last-transaction dates; customers without a persona line stay.

    With several lines for a customer the greatest persona (null lowest) wins, with its dates.
    """
    persona = latest_per_key(
        persona_feed,
        ["ucic"],
        ["persona", "last_txn_date_cred", "last_txn_date_debit"],
        ["persona", "last_txn_date_cred", "last_txn_date_debit"],
    )
    return customers.join(persona, "ucic", "left")


def _customers(
    holder_feed: DataFrame, name_map: DataFrame, persona_feed: DataFrame, feed: str
) -> tuple[DataFrame, DataFrame]:
    lines = holder_feed.where(F.col("feed") == feed)
    ok, rejects = split_valid(lines, ["ucic", "account_no"])
    debit = feed == "debit"
    keep = ["city", "gender", "age"] + (["employment_status", "marital_status"] if debit else [])
    latest = latest_per_key(
        ok.withColumn("ucic", F.trim("ucic")).withColumn("__acct", F.trim("account_no")),
        ["ucic"],
        ["source_file", "__acct", *keep],
        keep,
    )
    latest = canonicalize(latest, lookup_of(name_map, "city"), "city", "cleaned_city_name")
    out = attach_persona(latest, persona_feed)
    return (
        out.select(
            "ucic",
            parse_age("age").alias("age"),
            "gender",
            "city",
            "cleaned_city_name",
            "verify",
            (F.col("employment_status") if debit else F.lit(None).cast("string")).alias("employment_status"),
            (F.col("marital_status") if debit else F.lit(None).cast("string")).alias("marital_status"),
            "persona",
            "last_txn_date_cred",
            "last_txn_date_debit",
        ),
        rejects,
    )


def credit_customers(holder_feed: DataFrame, name_map: DataFrame, persona_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers of the credit feed: latest line per ucic, cleaned city, persona and last-use dates.

    Customers without a persona line are kept with null persona fields.
    """
    return _customers(holder_feed, name_map, persona_feed, "credit")


def debit_customers(holder_feed: DataFrame, name_map: DataFrame, persona_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers of the debit feed, with employment and marital status."""
    return _customers(holder_feed, name_map, persona_feed, "debit")


def customer_master(credit_rows: DataFrame, debit_rows: DataFrame) -> DataFrame:
    """Credit customers updated by debit customers on ucic: debit values win, nulls included."""
    return upsert(credit_rows, debit_rows, ["ucic"]).select(*CUSTOMER_COLUMNS)


def eligibility_lists(eligibility_feed: DataFrame) -> DataFrame:
    """Product audience lists: one line per product and trimmed ucic, values kept as text.

    Per key the line with the greatest source file (then amount, interest, limit, flag; nulls
    lowest) wins. Customers are not checked against the customer table.
    """
    ok = eligibility_feed.where(~is_blank("ucic")).withColumn("ucic", F.trim("ucic"))
    values = ["amount", "interest", "limit_amount", "flag"]
    return latest_per_key(ok, ["product", "ucic"], ["source_file", *values], values).select(
        "product", "ucic", *values
    )


def offer_catalog(
    offers: DataFrame, campaign_types: list[str] | None = None, rules: list[str] | None = None
) -> DataFrame:
    """The offer catalogue with a typed delivery date, and the send time of day as one more column.

    Zero, empty or unreadable delivery dates become null. ``send_time`` is ``HH:mm:ss`` of
    ``time``. All other columns stay as delivered. Optional filters keep offers whose type or rule equals one
    listed (case matters).
    """
    return select_offers(offers, rules, campaign_types).withColumns(
        {
            "delivery_date": parse_timestamp(F.col("delivery_date").cast("string")),
            "send_time": F.date_format("time", "HH:mm:ss"),
        }
    )
