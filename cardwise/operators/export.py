"""Exports in the layouts of the relational reporting store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.parsing import parse_date
from cardwise.operators.cleaning import canonicalize, lookup_of

# Reporting layout of exported transactions: (column, type, role). A role of "int0", "dbl0"
# or "str0" marks a column the export has no input for (0, 0.0 or '').
TRANSACTION_EXPORT_LAYOUT = [
    ("id", "int", "int0"),
    ("account_number", "string", "account_no"),
    ("account_id", "string", "str0"),
    ("tier", "string", "str0"),
    ("merchant", "string", "merchant"),
    ("merchant_id", "int", "int0"),
    ("date", "date", "date"),
    ("week_num", "int", "int0"),
    ("month", "int", "int0"),
    ("year", "int", "int0"),
    ("amount", "double", "amount"),
    ("merchant_category", "string", "category"),
    ("category_id", "string", "str0"),
    ("customer_code", "string", "str0"),
    ("customer_id", "int", "int0"),
    ("tid", "string", "tid"),
    ("type", "string", "type"),
    ("service", "string", "str0"),
    ("gender", "string", "str0"),
    ("age", "int", "int0"),
    ("maritial_status", "string", "str0"),
    ("city_id", "int", "int0"),
    ("city", "string", "str0"),
    ("persona_id", "int", "int0"),
    ("persona", "string", "str0"),
    ("latitude", "double", "dbl0"),
    ("longitude", "double", "dbl0"),
    ("verify", "int", "verify"),
    ("is_processed", "int", "int0"),
    ("redemption_flag", "int", "int0"),
    ("campaign_id", "int", "int0"),
]

# Constant fill of each no-input role.
_FILL = {"int0": 0, "dbl0": 0.0, "str0": ""}


def conform(df: DataFrame, layout: list[tuple[str, str, str]], sources: dict[str, Column]) -> DataFrame:
    """One ``select`` onto a fixed layout of ``(column, type, role)``.

    A role names an input expression in ``sources``, or one of the constant fills ``int0``,
    ``dbl0`` and ``str0`` for columns the export has no input for.
    """
    return df.select(
        *[(F.lit(_FILL[role]) if role in _FILL else sources[role]).cast(t).alias(c) for c, t, role in layout]
    )


def transaction_export(txn_feed: DataFrame, name_map: DataFrame) -> DataFrame:
    """Distinct credit transactions in the 31-column reporting layout.

    Lines are distinct over account, date, amount (as double), raw merchant, category and
    transaction id, nulls comparing equal; the merchant is then cleaned.
    """
    lines = txn_feed.where(F.col("feed") == "credit").select(
        "account_no",
        parse_date("date_of_txn").alias("date"),
        F.col("amount").try_cast("double").alias("amount"),
        "merchant_name",
        "category",
        "tid",
    )
    distinct = lines.distinct()
    cleaned = canonicalize(distinct, lookup_of(name_map, "merchant"), "merchant_name", "merchant")
    sources = {
        "account_no": F.col("account_no"),
        "merchant": F.col("merchant"),
        "date": F.col("date"),
        "amount": F.col("amount"),
        "category": F.col("category"),
        "tid": F.col("tid"),
        "type": F.lit("credit"),
        "verify": F.col("verify"),
    }
    return conform(cleaned, TRANSACTION_EXPORT_LAYOUT, sources)


def customer_export(debit_customers: DataFrame) -> DataFrame:
    """Debit customers in the 19-column customer reporting layout."""
    zero = F.lit(0).cast("int")
    return debit_customers.select(
        zero.alias("customer_id"),
        F.col("ucic").alias("customer_code"),
        F.col("persona").alias("persona_name"),
        zero.alias("persona_id"),
        F.col("age").cast("int").alias("age"),
        F.lit(None).cast("date").alias("dob"),
        "gender",
        "marital_status",
        F.col("employment_status").alias("employment_type"),
        F.col("cleaned_city_name").alias("city_name"),
        zero.alias("city_id"),
        F.lit(0.0).alias("latitude"),
        F.lit(0.0).alias("longitude"),
        zero.alias("count"),
        zero.alias("customer_activity"),
        F.col("verify").cast("int").alias("verify"),
        zero.alias("is_processed"),
        F.lit(None).cast("timestamp_ntz").alias("created_on"),
        F.lit(None).cast("timestamp_ntz").alias("updated_on"),
    )
